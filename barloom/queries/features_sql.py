"""DuckDB SQL reference queries for `barloom.queries.features`."""

from barloom.queries.layers_sql import (
    BAR_COLUMNS_SQL,
    TICKER_WINDOW,
    GOLD,
    IN_RANGE,
    IN_WATCHLIST,
    SILVER,
    change,
    exact_ratio,
    feature_formulas,
    features_sql,
    last,
    mean_price,
)

SILVER_OHLCV = f"WITH {SILVER} SELECT {BAR_COLUMNS_SQL} FROM silver"

GOLD_FEATURES = f"WITH {GOLD} SELECT * FROM gold"

GOLD_ORDERED = (
    f"WITH {GOLD} SELECT row_number() OVER (ORDER BY ticker, dt) AS row_no, * FROM gold"
)

RET_1D = f"WITH {GOLD} SELECT ticker, dt, ret_1d FROM gold"
RET_5D = f"WITH {GOLD} SELECT ticker, dt, ret_5d FROM gold"
RET_20D = f"WITH {GOLD} SELECT ticker, dt, ret_20d FROM gold"
VOL_20D = f"WITH {GOLD} SELECT ticker, dt, vol_20d FROM gold"
MA_50 = f"WITH {GOLD} SELECT ticker, dt, ma_50 FROM gold"
MA_200 = f"WITH {GOLD} SELECT ticker, dt, ma_200 FROM gold"
VWAP_10 = f"WITH {GOLD} SELECT ticker, dt, vwap_10 FROM gold"
VOL_ZSCORE = f"WITH {GOLD} SELECT ticker, dt, vol_zscore FROM gold"
RSI_14 = f"WITH {GOLD} SELECT ticker, dt, rsi_14 FROM gold"

RSI_GAIN_LOSS = f"""
WITH {GOLD}
SELECT ticker, dt, avg(greatest(ret_1d, 0)) {last(14)} AS avg_gain,
    avg(greatest(0 - ret_1d, 0)) {last(14)} AS avg_loss
FROM gold {TICKER_WINDOW}
"""

LATEST_PER_TICKER = f"""
WITH {GOLD}
SELECT gold.*, history_rows
FROM gold JOIN (SELECT ticker, max(dt) AS dt, count(*) AS history_rows FROM silver GROUP BY ticker)
USING (ticker, dt)
"""

WATCHLIST_FEATURES = (
    f"WITH {GOLD} SELECT * FROM gold WHERE {IN_WATCHLIST} AND {IN_RANGE}"
)

LIVE_FEATURES = f"""
WITH {SILVER},
newest AS (
    SELECT ticker, ts::DATE AS dt, price AS close, volume
    FROM bronze_quotes WHERE price > 0 AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, price DESC, volume DESC) = 1
),
provisional AS (
    SELECT n.* FROM newest n ANTI JOIN silver s ON s.ticker = n.ticker AND s.dt >= n.dt
),
bars AS (SELECT ticker, dt, close, volume FROM silver UNION ALL SELECT * FROM provisional)
SELECT * FROM ({features_sql("bars")}) SEMI JOIN provisional USING (ticker, dt)
"""


def _features_at_length_sql(n: int) -> str:
    columns = ", ".join(
        f"{formula} AS {name}" for name, formula in feature_formulas(n).items()
    )
    return f"SELECT ticker, dt, {n} AS n, {columns} FROM bars {TICKER_WINDOW}"


FEATURES_BY_LENGTH = f"""
WITH {GOLD}, bars AS (SELECT ticker, dt, close, volume, ret_1d AS r FROM gold)
({_features_at_length_sql(5)}) UNION ALL ({_features_at_length_sql(20)}) UNION ALL ({_features_at_length_sql(250)})
"""

_TYPICAL_TURNOVER = f"sum((high::DECIMAL(28, 4) + low + close) * volume) {last(10)}"

HIGH_LOW_FEATURES = f"""
WITH {SILVER},
ranges AS (
    SELECT *, (greatest(high, low, lag(close) OVER w)::DECIMAL(13, 4)
        - least(high, low, lag(close) OVER w))::DECIMAL(13, 4) AS true_range
    FROM silver {TICKER_WINDOW}
)
SELECT ticker, dt, true_range,
    {mean_price(f"sum(true_range) {last(14)}", f"count(*) {last(14)}")} AS atr_14,
    {mean_price(_TYPICAL_TURNOVER, f"3 * sum(volume) {last(10)}")} AS typical_vwap_10,
    max(high) {last(252)} AS high_252, min(low) {last(252)} AS low_252
FROM ranges {TICKER_WINDOW}
"""

EMA_MACD = f"""
WITH RECURSIVE {SILVER},
bars AS (SELECT ticker, dt, close::DOUBLE AS x, row_number() OVER w AS i FROM silver {TICKER_WINDOW}),
steps AS (
    SELECT ticker, dt, i, x AS fast, x AS slow, 0::DOUBLE AS signal FROM bars WHERE i = 1
    UNION ALL
    SELECT b.ticker, b.dt, b.i, fast + 2 / 13 * (x - fast) AS next_fast,
        slow + 2 / 27 * (x - slow) AS next_slow, signal + 2 / 10 * (next_fast - next_slow - signal)
    FROM steps s JOIN bars b ON b.ticker = s.ticker AND b.i = s.i + 1
)
SELECT ticker, dt, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal
FROM steps
"""

RSI_WILDER = f"""
WITH RECURSIVE {GOLD},
moves AS (
    SELECT ticker, dt, rsi_14, row_number() OVER w AS i, (close - lag(close) OVER w)::DOUBLE AS move
    FROM gold {TICKER_WINDOW}
),
steps AS (
    SELECT ticker, max(i) AS i, sum(greatest(move, 0)) / 14 AS g, sum(greatest(-move, 0)) / 14 AS l
    FROM moves WHERE i <= 15 GROUP BY ticker HAVING max(i) = 15
    UNION ALL
    SELECT m.ticker, m.i, (13 * g + greatest(move, 0)) / 14, (13 * l + greatest(-move, 0)) / 14
    FROM steps s JOIN moves m ON m.ticker = s.ticker AND m.i = s.i + 1
)
SELECT ticker, dt, 100 * (g / nullif(g + l, 0)) AS rsi_wilder, rsi_14
FROM moves LEFT JOIN steps USING (ticker, i)
"""

BARS_RESAMPLE = f"""
WITH {SILVER},
periods AS (
    SELECT ticker, grain, date_trunc(grain, dt)::DATE AS period_start,
        first(open ORDER BY dt) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY dt) AS close, sum(volume)::BIGINT AS volume,
        count(*)::INTEGER AS bar_count
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM silver) GROUP BY ALL
)
SELECT *, {change("close", "lag(close) OVER w")} AS ret
FROM periods WINDOW w AS (PARTITION BY ticker, grain ORDER BY period_start)
"""

MAX_DRAWDOWN = f"""
WITH {SILVER},
troughs AS (
    SELECT * FROM (SELECT ticker, dt, close, max(close) OVER w AS peak FROM silver {TICKER_WINDOW})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {exact_ratio("close", "peak")}, dt) = 1
)
SELECT t.ticker, abs({change("t.close", "t.peak")}) AS max_drawdown,
    max(s.dt) FILTER (s.dt < t.dt) AS peak_dt, if(t.close < t.peak, t.dt, NULL) AS trough_dt,
    min(s.dt) FILTER (s.dt > t.dt) AS recovery_dt
FROM troughs t LEFT JOIN silver s ON s.ticker = t.ticker AND s.close >= t.peak AND t.close < t.peak
GROUP BY t.ticker, t.dt, t.close, t.peak
"""
