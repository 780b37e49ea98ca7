"""DuckDB SQL equivalents of the queries in `barloom.queries.quotes`."""

from barloom.queries.layers_sql import GOLD, SILVER, feature_formulas

QUOTES_BARS_RECONCILE = f"""
WITH {SILVER}
SELECT ticker, dt, count(*) AS quote_count, first(price ORDER BY ts, price) AS first_price,
    max(price) AS high_price, min(price) AS low_price, last(price ORDER BY ts, price) AS last_price,
    close AS bar_close, (last_price - close)::DECIMAL(13, 4) AS close_gap,
    if(close IS NULL, NULL, count(*) FILTER (price < low OR price > high)) AS outside_count
FROM (SELECT ticker, ts, ts::DATE AS dt, price FROM bronze_quotes WHERE price > 0)
LEFT JOIN silver USING (ticker, dt) GROUP BY ticker, dt, close
"""

QUOTES_WITH_FEATURES = f"""
WITH {GOLD}
SELECT q.ticker, ts, price, source, dt AS feature_dt, close, ma_50, vwap_10, vol_20d, rsi_14
FROM bronze_quotes q ASOF LEFT JOIN gold g ON g.ticker = q.ticker AND g.dt < q.ts::DATE
"""

_BY_TIME = "WINDOW w AS (PARTITION BY ticker ORDER BY ts)"

QUOTES_ROLLING_FEATURES = f"""
WITH points AS (
    SELECT ticker, ts, max(price) AS close FROM bronze_quotes WHERE price > 0 GROUP BY ALL
)
SELECT ticker, ts, close AS price, r AS ret_1, {feature_formulas(20)["volatility"]} AS vol_20,
    {feature_formulas(50)["ma"]} AS ma_50
FROM (SELECT *, {feature_formulas(1)["ret"]} AS r FROM points {_BY_TIME}) {_BY_TIME}
"""

HEAVY_TICKERS_APPROX = """
SELECT ticker, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM quote_payloads WHERE ticker IS NOT NULL GROUP BY ticker QUALIFY 100 * estimate >= total_rows
"""

EXACT_QUOTED_TICKERS = """
WITH quoted AS (
    SELECT ts::DATE AS dt, ticker, count(*) AS quotes
    FROM bronze_quotes WHERE price > 0 GROUP BY ALL
)
SELECT dt, sum(quotes)::BIGINT AS quote_count, count(*) AS tickers_day,
    (SELECT count(DISTINCT ticker) FROM quoted WHERE dt BETWEEN q.dt - 6 AND q.dt) AS tickers_7d
FROM quoted q GROUP BY dt
"""

SILVER_QUOTES = """
WITH distinct_quotes AS (
    SELECT ticker, ts, price, volume, source, count(*) AS copies,
        price > 0 AND volume >= 0 AS usable
    FROM bronze_quotes GROUP BY ticker, ts, price, volume, source
),
framed AS (
    SELECT *, if(usable, list_sort(list(price) OVER (
        PARTITION BY ticker, ts::DATE, usable ORDER BY ts, price, volume, source
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)), NULL) AS prices
    FROM distinct_quotes
)
SELECT * EXCLUDE (usable, prices), prices[(len(prices) + 1) // 2] AS local_median,
    CASE WHEN NOT usable THEN 'unusable'
        WHEN len(prices) >= 3 AND (price > 2 * local_median OR 2 * price < local_median)
        THEN 'spike' ELSE 'clean' END AS verdict
FROM framed
"""
