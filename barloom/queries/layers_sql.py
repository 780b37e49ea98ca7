"""DuckDB CTEs that define the medallion layers, shared by the other ``*_sql`` modules.

DuckDB divides decimals as doubles, which misrounds ties, so mean prices use integer arithmetic.
"""

from barloom.operators.quote_feed import QUOTE_SOURCE
from barloom.queries.defaults import LOAD_END, LOAD_START

BAR_COLUMNS_SQL = "ticker, dt, open, high, low, close, volume"
IS_USABLE = "open > 0 AND close > 0 AND volume >= 0"
IN_WATCHLIST = "ticker IN (SELECT ticker FROM watchlists)"
IN_RANGE = f"dt >= DATE '{LOAD_START}' AND dt < DATE '{LOAD_END}'"
TICKER_WINDOW = "WINDOW w AS (PARTITION BY ticker ORDER BY dt)"


def to_ticks(price: str) -> str:
    """Return SQL that converts a price to integer ticks of 0.0001."""
    return f"(({price})::DECIMAL(33, 4) * 10000)::HUGEINT"


def change(new_price: str, old_price: str) -> str:
    """Return SQL for the simple return from ``old_price`` to ``new_price``."""
    return f"({to_ticks(new_price)} - {to_ticks(old_price)})::DOUBLE / {to_ticks(old_price)}::DOUBLE"


def exact_ratio(new_price: str, old_price: str) -> str:
    """Return SQL for an integer sort key that orders price ratios exactly."""
    return f"({to_ticks(new_price)} * {10**25} // {to_ticks(old_price)})"


def mean_price(total: str, weight: str) -> str:
    """Return SQL for ``total / weight``, rounded half away from zero to four decimal places."""
    abs_ticks = f"(2 * abs({to_ticks(total)}) + {weight}) // nullif(2 * {weight}, 0)"
    return f"((sign({total}) * ({abs_ticks}))::BIGINT * 0.0001)::DECIMAL(13, 4)"


def last(n: int) -> str:
    """Return an ``OVER`` clause for the trailing ``n`` rows of window ``w``."""
    return f"OVER (w ROWS {n - 1} PRECEDING)"


def feature_formulas(n: int) -> dict[str, str]:
    """Return SQL for the six ``n``-period features, using ``close``, ``volume`` and return ``r``."""
    gains = f"sum(r) FILTER (r > 0) {last(n)}"
    losses = f"sum(-r) FILTER (r < 0) {last(n)}"
    turnover = f"sum(close::DECIMAL(28, 4) * volume) {last(n)}"
    return {
        "ret": change("close", f"lag(close, {n}) OVER w"),
        "volatility": f"stddev_samp(r) {last(n)}",
        "ma": mean_price(f"sum(close) {last(n)}", f"count(*) {last(n)}"),
        "vwap": mean_price(turnover, f"sum(volume) {last(n)}"),
        "vol_zscore": f"CASE WHEN min(volume) {last(n)} < max(volume) {last(n)}"
        f" THEN (volume - avg(volume) {last(n)}) / stddev_samp(volume) {last(n)} END",
        "rsi": f"100 * {gains} / ({gains} + {losses})",
    }


def features_sql(bars_table: str, partition_keys: str = "ticker") -> str:
    """Return SQL that computes gold features from usable bars, per ``partition_keys``."""
    window = f"WINDOW w AS (PARTITION BY {partition_keys} ORDER BY dt)"
    return f"""
    SELECT {partition_keys}, dt, close, volume, r AS ret_1d,
        {feature_formulas(5)["ret"]} AS ret_5d,
        {feature_formulas(20)["ret"]} AS ret_20d,
        round({feature_formulas(20)["volatility"]}, 6) AS vol_20d,
        {feature_formulas(50)["ma"]} AS ma_50,
        {feature_formulas(200)["ma"]} AS ma_200,
        {feature_formulas(10)["vwap"]} AS vwap_10,
        round({feature_formulas(20)["vol_zscore"]}, 4) + 0.0 AS vol_zscore,
        round({feature_formulas(14)["rsi"]}, 2) AS rsi_14
    FROM (SELECT *, {feature_formulas(1)["ret"]} AS r FROM {bars_table} {window})
    {window}"""


def _adjusted_price_sql(price_col: str) -> str:
    return f"if(adj_close IS NULL, {price_col}, {price_col} * (adj_close / nullif(close, 0))) AS {price_col}"


def typed_bars_sql(history_table: str) -> str:
    """Return SQL that casts bars to bronze types, rounding prices from their shortest decimal form."""
    price_exprs = (
        f"try_cast({col_name}::VARCHAR AS DECIMAL(12, 4)) AS {col_name}"
        for col_name in ("open", "high", "low", "close")
    )
    return f"""
    SELECT arrival_seq, fetch_id, ticker, bar_ts::DATE AS dt, {", ".join(price_exprs)},
        try_cast(trunc(volume) AS INTEGER) AS volume
    FROM {history_table}"""


SILVER = f"silver AS (SELECT * FROM bronze_ohlcv WHERE {IS_USABLE})"

GOLD = f"{SILVER}, gold AS ({features_sql('silver')})"

RETURNS = f"""{SILVER},
returns AS (
    SELECT *, {feature_formulas(1)["ret"]} AS r, lag(close) OVER w AS prev_close
    FROM silver {TICKER_WINDOW}
    QUALIFY r IS NOT NULL
)"""

LANDED_BARS = f"""
adjusted AS (
    SELECT arrival_seq, fetch_id, ticker, bar_ts,
        {_adjusted_price_sql("open")}, {_adjusted_price_sql("high")}, {_adjusted_price_sql("low")},
        coalesce(adj_close, close) AS close, volume
    FROM bar_history
),
landed AS (
    SELECT *, concat_ws(',',
        if(length(ticker) <= 10, NULL, 'ticker'),
        if(open IS NULL, 'open', NULL), if(high IS NULL, 'high', NULL),
        if(low IS NULL, 'low', NULL), if(close IS NULL, 'close', NULL),
        if(volume IS NULL, 'volume', NULL), if(dt IS NULL, 'dt', NULL)) AS reasons
    FROM ({typed_bars_sql("adjusted")})
),
valid_bars AS (SELECT DISTINCT * FROM landed WHERE reasons = ''),
first_bars AS (
    SELECT * FROM valid_bars QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY ticker, dt)
),
last_bars AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, dt) AS deliveries
    FROM valid_bars QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY ticker, dt)
),
new_bars AS (SELECT {BAR_COLUMNS_SQL} FROM first_bars ANTI JOIN bronze_ohlcv USING (ticker, dt)),
all_loaded AS (SELECT {BAR_COLUMNS_SQL} FROM bronze_ohlcv UNION ALL SELECT * FROM new_bars),
listed_loaded AS (
    SELECT {BAR_COLUMNS_SQL} FROM bronze_ohlcv UNION ALL SELECT * FROM new_bars WHERE {IN_WATCHLIST} AND {IN_RANGE}
)"""

LANDED_QUOTES = f"""
replies AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
        THEN list_zip(json_keys(payload), json_extract(payload, '$.*')::VARCHAR[]) END AS members
    FROM quote_payloads
),
reply_fields AS (
    SELECT *, list_filter(members, lambda member: member[1] = 'c')[-1][2] AS c,
        coalesce(list_filter(members, lambda member: member[1] = 'v')[-1][2], '0') AS v
    FROM replies
),
quotes AS (
    SELECT ticker, payload, received_at,
        try_cast(c AS DECIMAL(12, 4)) AS price,
        if(regexp_full_match(v, '-?[0-9]+'), try_cast(v AS INTEGER), NULL) AS volume,
        concat_ws(',',
            if(length(ticker) <= 10, NULL, 'ticker'),
            if(members IS NULL, 'payload', NULL),
            if(members IS NOT NULL AND price IS NULL, 'price', NULL),
            if(members IS NOT NULL AND volume IS NULL, 'volume', NULL)) AS reasons
    FROM reply_fields
),
valid_quotes AS (
    SELECT ticker, price, volume, received_at AS ts, '{QUOTE_SOURCE}' AS source
    FROM quotes WHERE reasons = ''
)"""
