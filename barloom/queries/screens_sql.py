"""DuckDB SQL equivalents of the queries in `barloom.queries.screens`."""

from barloom.queries.layers_sql import TICKER_WINDOW, GOLD, change

LATEST_FEATURES = f"WITH {GOLD} SELECT * FROM gold ORDER BY dt DESC, ticker LIMIT 20"

LATEST_SAMPLE = f"""
WITH {GOLD}
SELECT ticker, dt, close, rsi_14, vol_20d FROM gold ORDER BY dt DESC, ticker LIMIT 6
"""

RSI_OVERBOUGHT = (
    f"WITH {GOLD} SELECT ticker, dt, close, rsi_14 FROM gold WHERE rsi_14 > 70"
)

VOLUME_ANOMALIES = f"""
WITH {GOLD}
SELECT ticker, dt, close, volume, vol_zscore FROM gold WHERE vol_zscore > 2
"""

MA_CROSSOVERS = f"""
WITH {GOLD}
SELECT ticker, dt, if(ma_50 > ma_200, 'up', 'down') AS direction, close, ma_50, ma_200
FROM gold WHERE ma_50 != ma_200 {TICKER_WINDOW}
QUALIFY (ma_50 > ma_200) = lag(ma_50 < ma_200) OVER w
"""

OVERBOUGHT_EPISODES = f"""
WITH {GOLD},
numbered AS (
    SELECT *, row_number() OVER w AS i, max(dt) OVER (PARTITION BY ticker) AS final_dt
    FROM gold {TICKER_WINDOW}
),
hits AS (SELECT *, i - row_number() OVER w AS run FROM numbered WHERE rsi_14 > 70 {TICKER_WINDOW})
SELECT ticker, min(dt) AS start_dt, max(dt) AS end_dt, count(*)::INTEGER AS bar_count,
    max(rsi_14) AS peak_rsi, (count(*) FILTER (vol_zscore > 2))::INTEGER AS anomaly_count,
    {change("arg_max(close, dt)", "arg_min(close, dt)")} AS ret, max(dt) = final_dt AS ongoing
FROM hits GROUP BY ticker, run, final_dt
"""

OVERBOUGHT_AFTER_VOLUME_SPIKE = f"""
WITH {GOLD}
SELECT a.ticker, a.dt, a.vol_zscore, count(b.dt)::INTEGER AS match_count,
    min(b.dt) AS overbought_dt, arg_min(b.rsi_14, b.dt) AS rsi_14
FROM gold a LEFT JOIN gold b
    ON b.ticker = a.ticker AND b.rsi_14 > 70 AND b.dt BETWEEN a.dt AND a.dt + 14
WHERE a.vol_zscore > 2 GROUP BY a.ticker, a.dt, a.vol_zscore
"""

SIGNAL_FORWARD_RETURNS = f"""
WITH {GOLD},
ahead AS (
    SELECT horizon, {change("lead(close, horizon) OVER w", "close")} AS ret,
        ['all', if(rsi_14 > 70, 'overbought', NULL), if(vol_zscore > 2, 'volume_anomaly', NULL),
            if(rsi_14 > 70 AND vol_zscore > 2, 'both', NULL)] AS signals
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM gold)
    WINDOW w AS (PARTITION BY ticker, horizon ORDER BY dt)
)
SELECT signal, horizon, count(*) AS event_count, avg(ret) AS mean_ret, median(ret) AS median_ret,
    count(*) FILTER (ret > 0) / count(*) AS up_share
FROM (SELECT horizon, ret, unnest(signals) AS signal FROM ahead)
WHERE signal IS NOT NULL AND ret IS NOT NULL GROUP BY signal, horizon
"""
