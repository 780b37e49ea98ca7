"""DuckDB SQL reference queries for `barloom.queries.audits`."""

from barloom.queries.layers_sql import (
    TICKER_WINDOW,
    GOLD,
    LANDED_BARS,
    SILVER,
    IS_USABLE,
    features_sql,
    last,
    to_ticks,
)

BARS_CONFLICT_AUDIT = f"""
WITH {LANDED_BARS}
SELECT ticker, dt,
    concat_ws(',', if(s.open = f.open, NULL, 'open'), if(s.high = f.high, NULL, 'high'),
        if(s.low = f.low, NULL, 'low'), if(s.close = f.close, NULL, 'close'),
        if(s.volume = f.volume, NULL, 'volume')) AS changed,
    s.close AS stored_close, f.close AS landed_close, deliveries,
    f.usable AND NOT s.usable AS blocks_repair
FROM (SELECT *, {IS_USABLE} AS usable FROM bronze_ohlcv) s
JOIN (SELECT *, {IS_USABLE} AS usable FROM last_bars) f USING (ticker, dt)
WHERE changed != ''
"""

BACKFILL_IMPACT = f"""
WITH {GOLD}, {LANDED_BARS},
usable AS (SELECT * FROM all_loaded WHERE {IS_USABLE}),
restated AS ({features_sql("usable")})
SELECT ticker, dt, (count(*) FILTER (gold.close IS NULL) {last(200)})::INTEGER AS new_in_frame,
    gold.ret_1d AS old_ret_1d, restated.ret_1d AS new_ret_1d,
    gold.ma_200 AS old_ma_200, restated.ma_200 AS new_ma_200
FROM restated LEFT JOIN gold USING (ticker, dt) {TICKER_WINDOW}
QUALIFY gold.close IS NOT NULL AND new_in_frame > 0
"""

FEATURES_AS_LOADED = f"""
WITH {SILVER},
visible AS (
    SELECT bar.dt AS as_of, past.*
    FROM silver bar JOIN silver past ON past.ticker = bar.ticker AND past.dt <= bar.dt
    WHERE bar.loaded_at IS NOT NULL AND coalesce(past.loaded_at <= bar.loaded_at, true)
)
SELECT f.* EXCLUDE (as_of), loaded_at
FROM ({features_sql("visible", "ticker, as_of")}) f JOIN silver USING (ticker, dt)
WHERE dt = as_of
"""

PRICE_SCALE_BREAKS = f"""
WITH {SILVER}
SELECT b.ticker, b.dt, a.dt AS prev_dt, b.close, a.close AS prev_close,
    {to_ticks("b.close")}::DOUBLE / {to_ticks("a.close")}::DOUBLE AS ratio,
    (SELECT count(*) FROM silver WHERE ticker = b.ticker AND dt < b.dt) AS bars_before
FROM silver b ASOF JOIN silver a ON a.ticker = b.ticker AND a.dt < b.dt
WHERE a.loaded_at != b.loaded_at AND (2 * a.close >= 3 * b.close OR 2 * b.close >= 3 * a.close)
"""

LAYER_QUALITY_REPORT = f"""
SELECT ticker, count(*) AS bronze_rows, count(*) FILTER (usable) AS silver_rows,
    count(*) FILTER (open <= 0) AS bad_open, count(*) FILTER (close <= 0) AS bad_close,
    count(*) FILTER (volume < 0) AS bad_volume,
    count(*) FILTER (usable AND volume = 0) AS zero_volume,
    count(*) FILTER (
        usable AND NOT (low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high)
    ) AS range_faults,
    min(dt) FILTER (usable) AS first_dt, max(dt) FILTER (usable) AS last_dt
FROM (SELECT *, {IS_USABLE} AS usable FROM bronze_ohlcv) GROUP BY ticker
"""

BAR_GAPS = f"""
WITH {SILVER},
steps AS (SELECT ticker, lag(dt) OVER w AS prev_dt, dt AS next_dt FROM silver {TICKER_WINDOW})
SELECT s.ticker, prev_dt, next_dt, count(*)::INTEGER AS missing_days,
    count(b.dt)::INTEGER AS blocked_days
FROM steps s
JOIN (SELECT DISTINCT dt FROM bronze_ohlcv) days ON days.dt > prev_dt AND days.dt < next_dt
LEFT JOIN bronze_ohlcv b ON b.ticker = s.ticker AND b.dt = days.dt
GROUP BY ALL
"""

WATCHLIST_FRESHNESS = f"""
WITH {SILVER}
SELECT ticker, list_count, (SELECT max(dt) FROM silver WHERE ticker = l.ticker) AS last_bar_dt,
    ((SELECT max(dt) FROM silver) - (SELECT max(dt) FROM silver WHERE ticker = l.ticker))::INTEGER
        AS days_behind,
    (SELECT max(ts) FROM bronze_quotes WHERE ticker = l.ticker) AS last_quote_ts,
    (SELECT count(*) FROM bronze_quotes WHERE ticker = l.ticker) AS quote_rows
FROM (SELECT ticker, count(DISTINCT list_id) AS list_count FROM watchlists GROUP BY ticker) l
WHERE ticker IS NOT NULL
"""

FEATURE_PROFILE = f"""
WITH {GOLD},
doubles AS (SELECT dt, COLUMNS(* EXCLUDE (ticker, dt, close, volume))::DOUBLE FROM gold)
SELECT date_trunc('month', dt)::DATE AS month_start, feature, count(*) AS row_count,
    count(*) FILTER (x IS NULL) AS null_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev_samp(x) AS stddev_value
FROM doubles UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (dt))))
GROUP BY ALL
"""

CORPORATE_ACTIONS = f"""
WITH {LANDED_BARS},
scales AS (
    SELECT ticker, fetch_id, bar_ts::DATE AS dt, arg_min(adj_close / close, arrival_seq) AS scale
    FROM bar_history SEMI JOIN valid_bars USING (arrival_seq)
    WHERE close > 0 AND adj_close > 0 GROUP BY ALL
),
pairs AS (
    SELECT ticker, dt AS ex_dt, lag(dt) OVER w AS prev_dt
    FROM (SELECT DISTINCT ticker, dt FROM scales) {TICKER_WINDOW}
),
steps AS (
    SELECT p.*, max(a.fetch_id) AS fetch_id, arg_max(a.scale / b.scale, a.fetch_id) AS ratio
    FROM pairs p
    JOIN scales a ON a.ticker = p.ticker AND a.dt = prev_dt
    JOIN scales b ON b.ticker = p.ticker AND b.dt = ex_dt AND b.fetch_id = a.fetch_id
    GROUP BY ALL
)
SELECT *, if(ratio > 0.9 AND ratio < 1, 'dividend', 'split') AS kind
FROM steps WHERE abs(ratio - 1) > 0.001
"""
