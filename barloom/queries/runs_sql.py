"""DuckDB SQL equivalents of the queries in `barloom.queries.runs`."""

from barloom.queries.defaults import DELIVERY_DAYS
from barloom.queries.layers_sql import (
    BAR_COLUMNS_SQL,
    GOLD,
    IN_RANGE,
    LANDED_BARS,
    LANDED_QUOTES,
    IN_WATCHLIST,
    IS_USABLE,
    features_sql,
)

MARKET_RUN = f"""
WITH {LANDED_BARS}, usable AS (SELECT * FROM listed_loaded WHERE {IS_USABLE})
SELECT ticker, dt, close, rsi_14, vol_20d FROM ({features_sql("usable")})
ORDER BY dt DESC, ticker LIMIT 6
"""

INGEST_RUN = f"""
WITH {LANDED_BARS}, {LANDED_QUOTES}, fetched AS (SELECT * FROM landed WHERE {IN_RANGE})
SELECT *, bars_fetched - bars_rejected - bars_inserted AS bars_skipped
FROM (
    SELECT ticker,
        (SELECT count(*) FROM quotes WHERE ticker = l.ticker AND reasons = '') AS quotes_added,
        (SELECT count(*) FROM quotes WHERE ticker = l.ticker AND reasons != '') AS quotes_rejected,
        (SELECT count(*) FROM fetched WHERE ticker = l.ticker) AS bars_fetched,
        (SELECT count(*) FROM fetched WHERE ticker = l.ticker AND reasons != '') AS bars_rejected,
        (SELECT count(*) FROM new_bars WHERE ticker = l.ticker AND {IN_RANGE}) AS bars_inserted
    FROM (SELECT DISTINCT ticker FROM watchlists WHERE ticker IS NOT NULL) l
)
"""

MARKET_RUN_RESTART = f"""
WITH {LANDED_BARS}, {LANDED_QUOTES},
counted AS (
    SELECT ticker, 1 AS copies FROM bronze_quotes
    UNION ALL BY NAME SELECT ticker, 2 AS copies FROM valid_quotes WHERE {IN_WATCHLIST}
    UNION ALL BY NAME SELECT ticker, close, {IS_USABLE} AS usable FROM listed_loaded
)
SELECT ticker, coalesce(sum(copies), 0)::BIGINT AS quote_rows, count(close) AS bar_rows,
    count(*) FILTER (usable) AS gold_rows, sum(close)::DECIMAL(22, 4) AS close_sum
FROM counted GROUP BY ticker
"""


def _describe_table_sql(display_name: str, table: str) -> str:
    return f"""
SELECT '{display_name}' AS table_name, column_name, ordinal_position::INTEGER AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    column_name != 'loaded_at' AS required, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {table})
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
) JOIN information_schema.columns c USING (column_name)
WHERE c.table_name = '{table}'
"""


LAYER_CATALOG = f"""
{_describe_table_sql("bronze.quotes", "bronze_quotes")}
UNION ALL
{_describe_table_sql("bronze.ohlcv", "bronze_ohlcv")}
"""

PUBLISH_VIEWS = f"WITH {GOLD} SELECT * FROM gold"


def _delivery_number_sql(ts_column: str) -> str:
    return " + ".join(
        ["1", *(f"({ts_column} >= DATE '{day}')::INTEGER" for day in DELIVERY_DAYS)]
    )


MARKET_RUN_SCHEDULED = f"""
WITH {LANDED_BARS}, {LANDED_QUOTES},
delivered AS (SELECT DISTINCT arrival_seq, {_delivery_number_sql("fetched_at")} AS since FROM bar_history),
stored AS (
    SELECT {BAR_COLUMNS_SQL}, 1 AS since FROM bronze_ohlcv
    UNION ALL
    SELECT {BAR_COLUMNS_SQL}, since
    FROM valid_bars JOIN delivered USING (arrival_seq) ANTI JOIN bronze_ohlcv USING (ticker, dt)
    WHERE {IN_WATCHLIST} AND {IN_RANGE}
    QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY since, arrival_seq) = 1
),
by_run AS (SELECT *, unnest(range(since, 5)) AS run_no FROM stored),
newest AS (
    FROM ({features_sql(f"(FROM by_run WHERE {IS_USABLE})", "run_no, ticker")})
    QUALIFY dt = max(dt) OVER (PARTITION BY run_no, ticker)
)
SELECT run_no::INTEGER AS run_no, ticker,
    (SELECT count(*) FROM bronze_quotes WHERE ticker = l.ticker) + (
        SELECT count(*) FROM valid_quotes WHERE ticker = l.ticker AND {_delivery_number_sql("ts")} <= l.run_no
    ) AS quote_rows,
    (SELECT count(*) FROM stored WHERE ticker = l.ticker AND since <= l.run_no) AS bar_rows,
    (
        SELECT count(*) FROM quotes
        WHERE ticker = l.ticker AND reasons != '' AND {_delivery_number_sql("received_at")} <= l.run_no
    ) AS rejected_quotes,
    dt AS last_dt, rsi_14, vol_20d
FROM (SELECT DISTINCT ticker, unnest(range(1, 5)) AS run_no FROM watchlists WHERE {IN_WATCHLIST}) l
LEFT JOIN newest USING (run_no, ticker)
"""

# Totals that compaction must preserve. File counts cannot be checked in SQL.
BRONZE_TOTALS = """
SELECT table_name, ticker, count(*) AS row_count, sum(price)::DECIMAL(22, 4) AS price_sum,
    sum(volume)::BIGINT AS volume_sum, count(*) - count(loaded_at) AS unstamped_rows,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'bronze.quotes' AS table_name, ticker, price, volume, loaded_at FROM bronze_quotes
    UNION ALL SELECT 'bronze.ohlcv', ticker, close, volume, loaded_at FROM bronze_ohlcv
)
GROUP BY ALL
"""
