"""DuckDB SQL equivalents of the queries in `barloom.queries.loads`."""

from barloom.queries.audits_sql import CORPORATE_ACTIONS
from barloom.queries.defaults import LOAD_END
from barloom.queries.layers_sql import (
    BAR_COLUMNS_SQL,
    LANDED_BARS,
    LANDED_QUOTES,
    IN_WATCHLIST,
    IS_USABLE,
    features_sql,
)
from barloom.schemas import BAR_PRICES

QUOTES_LOAD = f"""
WITH {LANDED_QUOTES}
SELECT * EXCLUDE (loaded_at) FROM bronze_quotes UNION ALL SELECT * FROM valid_quotes
"""

QUOTES_APPEND = f"{QUOTES_LOAD} WHERE {IN_WATCHLIST}"

BARS_LOAD = f"WITH {LANDED_BARS} SELECT * FROM listed_loaded"

BARS_INSERT_IF_ABSENT = f"WITH {LANDED_BARS} SELECT * FROM all_loaded"

LOAD_STAMP = (
    f"WITH {LANDED_BARS} SELECT *, TIMESTAMP '{LOAD_END}' AS loaded_at FROM new_bars"
)

BARS_LOAD_ATOMIC = f"""
WITH {LANDED_BARS},
downloads AS (
    SELECT fetch_id, count(DISTINCT arrival_seq) AS bar_rows,
        count(DISTINCT arrival_seq) FILTER (reasons != '') AS invalid_rows,
        invalid_rows = 0 AS committed
    FROM landed GROUP BY fetch_id
),
inserted AS (
    SELECT arg_min(fetch_id, arrival_seq) AS fetch_id
    FROM valid_bars JOIN downloads USING (fetch_id) ANTI JOIN bronze_ohlcv USING (ticker, dt)
    WHERE committed GROUP BY ticker, dt
)
SELECT *, (SELECT count(*) FROM inserted i WHERE i.fetch_id = d.fetch_id) AS inserted_rows
FROM downloads d
"""


def _csv_field(col_name: str) -> str:
    return f"fields[list_position(labels[2:], '{col_name}') + 1]"


HISTORY_FILES_LOAD = rf"""
WITH files AS (
    SELECT file_id, ticker, regexp_split_to_array(body, '\r?\n') AS lines
    FROM history_files WHERE length(ticker) <= 10
),
lines AS (
    SELECT file_id, ticker, string_split(lines[1], ',') AS labels,
        string_split(unnest(lines), ',') AS fields, generate_subscripts(lines, 1) AS line_no
    FROM files
),
bars AS (
    SELECT file_id, line_no, ticker,
        try_cast(regexp_extract(fields[1], '^(\d\d\d\d-\d\d-\d\d)(\D|$)', 1) AS DATE) AS dt,
        try_cast({_csv_field("Open")} AS DECIMAL(12, 4)) AS open,
        try_cast({_csv_field("High")} AS DECIMAL(12, 4)) AS high,
        try_cast({_csv_field("Low")} AS DECIMAL(12, 4)) AS low,
        try_cast({_csv_field("Close")} AS DECIMAL(12, 4)) AS close,
        try_cast(trunc(try_cast({_csv_field("Volume")} AS DOUBLE)) AS INTEGER) AS volume
    FROM lines WHERE line_no > 1 AND len(fields) = len(labels)
)
SELECT {BAR_COLUMNS_SQL}
FROM (SELECT * FROM bars WHERE COLUMNS(*) IS NOT NULL) ANTI JOIN bronze_ohlcv USING (ticker, dt)
QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY file_id, line_no) = 1
"""

BARS_UPSERT_LATEST = f"""
WITH {LANDED_BARS},
changes AS (SELECT {BAR_COLUMNS_SQL} FROM last_bars EXCEPT SELECT {BAR_COLUMNS_SQL} FROM bronze_ohlcv)
SELECT {BAR_COLUMNS_SQL}, 'kept' AS outcome FROM bronze_ohlcv ANTI JOIN changes USING (ticker, dt)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN bronze_ohlcv USING (ticker, dt)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN bronze_ohlcv USING (ticker, dt)
"""

TICKER_HISTORY_REBUILD = f"""
WITH {LANDED_BARS},
stored AS (SELECT ticker, min(dt) AS first_dt, max(dt) AS last_dt FROM bronze_ohlcv GROUP BY ALL),
chosen AS (
    SELECT ticker, fetch_id FROM valid_bars JOIN stored USING (ticker)
    GROUP BY ticker, fetch_id HAVING bool_or(dt <= first_dt) AND bool_or(dt >= last_dt)
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ticker)
)
SELECT {BAR_COLUMNS_SQL}, false AS rebuilt FROM bronze_ohlcv ANTI JOIN chosen USING (ticker)
UNION ALL
SELECT {BAR_COLUMNS_SQL}, true FROM valid_bars SEMI JOIN chosen USING (ticker, fetch_id)
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY ticker, dt)
"""

FEATURES_REFRESH = f"""
WITH {LANDED_BARS}, usable AS (SELECT * FROM all_loaded WHERE {IS_USABLE})
{features_sql("usable")}
"""

FEATURES_AFTER_CORRECTIONS = f"""
WITH usable AS (SELECT * FROM ({BARS_UPSERT_LATEST}) WHERE {IS_USABLE})
{features_sql("usable")}
"""

BARS_RESCALE = f"""
WITH factors AS (
    SELECT b.*, count(ratio)::INTEGER AS action_count,
        round(coalesce(product(ratio ORDER BY ex_dt), 1), 8) AS factor
    FROM bronze_ohlcv b LEFT JOIN ({CORPORATE_ACTIONS}) a
        ON a.ticker = b.ticker AND ex_dt > dt AND ex_dt > coalesce(loaded_at::DATE, dt)
    GROUP BY ALL
),
scaled AS (
    SELECT *, [{", ".join(BAR_PRICES)}] AS stored,
        [round(price::DECIMAL(20, 4) * factor::DECIMAL(18, 8), 4) FOR price IN stored] AS wanted,
        if(list_max([abs(price) FOR price IN wanted]) < 1e8, wanted, stored) AS prices
    FROM factors
)
SELECT ticker, dt,
    {", ".join(f"prices[{i}]::DECIMAL(12, 4) AS {col_name}" for i, col_name in enumerate(BAR_PRICES, 1))},
    volume, action_count, factor, prices != stored AS rescaled
FROM scaled
"""
