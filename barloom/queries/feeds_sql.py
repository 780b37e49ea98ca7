"""DuckDB SQL equivalents of the queries in `barloom.queries.feeds`."""

from barloom.queries.layers_sql import (
    BAR_COLUMNS_SQL,
    TICKER_WINDOW,
    IN_RANGE,
    LANDED_BARS,
    LANDED_QUOTES,
    IN_WATCHLIST,
    typed_bars_sql,
)

QUOTES_INGEST = f"WITH {LANDED_QUOTES} SELECT * FROM valid_quotes"

QUOTES_CONTRACT = f"""
WITH {LANDED_QUOTES}
SELECT ticker, payload, received_at, reasons FROM quotes WHERE reasons != ''
"""

BARS_RANGE_SCAN = f"""
SELECT * EXCLUDE (dt) FROM (SELECT *, bar_ts::DATE AS dt FROM bar_history)
WHERE {IN_WATCHLIST} AND {IN_RANGE}
"""

BARS_ADJUST = f"WITH {LANDED_BARS} SELECT * EXCLUDE (fetch_id) FROM adjusted"

BRONZE_COERCE = (
    f"SELECT arrival_seq, {BAR_COLUMNS_SQL} FROM ({typed_bars_sql('bar_history')})"
)

BARS_NORMALIZE = f"WITH {LANDED_BARS} SELECT arrival_seq, {BAR_COLUMNS_SQL} FROM landed"

BARS_CONTRACT = f"""
WITH {LANDED_BARS}
SELECT arrival_seq, ticker, reasons FROM landed WHERE reasons != ''
"""

BARS_DEDUP_FIRST = f"WITH {LANDED_BARS} SELECT {BAR_COLUMNS_SQL} FROM first_bars"

BARS_NEW_KEYS = f"WITH {LANDED_BARS} SELECT * FROM new_bars"

BARS_PREVIEW = f"""
WITH {LANDED_BARS}
SELECT {BAR_COLUMNS_SQL}, (row_number() OVER w)::INTEGER AS bar_no
FROM first_bars WHERE {IN_WATCHLIST} AND {IN_RANGE}
{TICKER_WINDOW} QUALIFY bar_no <= 5
"""
