"""DuckDB SQL batch equivalents of the final tables produced by `barloom.queries.streams`."""

from barloom.queries.feeds_sql import QUOTES_INGEST
from barloom.queries.layers_sql import GOLD
from barloom.queries.loads_sql import BARS_INSERT_IF_ABSENT, FEATURES_REFRESH

QUOTES_STREAM_INGEST = QUOTES_INGEST

BARS_STREAM_INGEST = BARS_INSERT_IF_ABSENT

FEATURES_STREAM_REFRESH = FEATURES_REFRESH

SCREENS_STREAM = f"""
WITH {GOLD}
SELECT ticker, dt, 'overbought' AS signal, rsi_14 AS score, close FROM gold WHERE rsi_14 > 70
UNION ALL SELECT ticker, dt, 'volume_anomaly', vol_zscore, close FROM gold WHERE vol_zscore > 2
"""

QUOTES_STREAM_LATEST = """
SELECT ticker, ts, price, volume, source, count(*) OVER own AS quote_count
FROM bronze_quotes WHERE price > 0 WINDOW own AS (PARTITION BY ticker)
QUALIFY row_number() OVER (own ORDER BY ts, price, volume, source) = quote_count
"""

QUOTES_STREAM_CANDLES = """
SELECT ticker, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start,
    first(price ORDER BY ts, price) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, price) AS close, count(*) AS quote_count
FROM bronze_quotes WHERE price > 0 GROUP BY ALL
"""

QUOTES_STREAM_SESSIONS = """
WITH marked AS (
    SELECT *, if(ts <= lag(ts) OVER w + INTERVAL 30 MINUTES, NULL, ts) AS opening
    FROM bronze_quotes WINDOW w AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, first_ts, max(ts) AS last_ts, count(*) AS quote_count,
    count(*) >= 10 AND count(DISTINCT price) = 1 AS frozen
FROM (SELECT *, max(opening) OVER (PARTITION BY ticker ORDER BY ts) AS first_ts FROM marked)
GROUP BY ticker, first_ts
"""

QUOTES_STREAM_MOVE_ALERTS = f"""
WITH {GOLD}
SELECT q.ticker, ts::DATE AS dt, min(ts) AS first_ts, first(price ORDER BY ts, price) AS price,
    close AS basis_close, count(*) AS breach_count
FROM bronze_quotes q ASOF JOIN gold g ON g.ticker = q.ticker AND g.dt < q.ts::DATE
WHERE q.price > 0 AND vol_20d > 0 AND abs(q.price - close) > 3 * vol_20d::DECIMAL(24, 6) * close
GROUP BY q.ticker, ts::DATE, close
"""
