"""Parse, validate and deduplicate bars from raw history feed downloads."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bit_or,
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    regexp_extract,
    row_number,
    size,
    split,
    struct,
    try_divide,
    when,
)

from barloom.operators.contracts import (
    BAR_CONTRACT,
    Checked,
    with_pushdown_barrier,
    parse_price,
)
from barloom.operators.features import ticker_window
from barloom.schemas import BAR_COLUMNS, BAR_KEY, BAR_PRICES, BAR_VALUES

# Maps bronze column names to the feed's CSV header labels.
CSV_LABELS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_LEADING_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"
# Matches blank lines and the second and third lines of a two-level header.
_NON_DATA_LINE_PATTERN = r"\A(\s*|Ticker,.*|Date,*)\z"
_LINES_PER_FILE = 10**10


def adjust_prices(history: DataFrame) -> DataFrame:
    """Adjust prices for splits and dividends by ``adj_close / close``, leaving volume unchanged.

    Rows with a null ``adj_close`` are already adjusted.
    """
    adj_close = col("adj_close")
    factor = when(adj_close.isNull(), 1.0).otherwise(
        try_divide(adj_close, col("close"))
    )
    scaled = {name: col(name) * factor for name in ("open", "high", "low")}
    return history.withColumns({**scaled, "close": coalesce(adj_close, "close")}).drop(
        "adj_close"
    )


def to_bronze_types(history: DataFrame) -> DataFrame:
    """Rename and cast raw bar columns to the bronze schema. Failed casts become null."""
    return BAR_CONTRACT.coerce(history.withColumnRenamed("bar_ts", "dt"))


def normalize_bars(history: DataFrame) -> DataFrame:
    """Adjust raw bars and cast them to bronze types without dropping any rows."""
    return to_bronze_types(adjust_prices(history))


def check_bars(history: DataFrame) -> Checked:
    """Normalise raw bars and validate them against the bar contract."""
    bars = normalize_bars(history.withColumn("raw", struct(*history.columns)))
    metadata_checks = {name: col(name).isNull() for name in ("arrival_seq", "fetch_id")}
    failures = {**BAR_CONTRACT.failures(), **metadata_checks}
    return Checked.of(
        "bars",
        with_pushdown_barrier(bars, BAR_PRICES),
        [*metadata_checks, *BAR_COLUMNS],
        failures,
    )


def _explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode each file into one row per data line, or a single row if it is unreadable.

    ``labels`` holds the file's header labels, excluding the date column.
    """
    lines = col("lines")
    labels = col("labels")
    is_readable = col("readable")
    header = split(lines[0], ",")
    missing_labels = array_except(lit(list(CSV_LABELS.values())), labels)
    # Rebalance: the text compresses into few input splits, and parsing costs far more than a shuffle.
    return (
        files.hint("rebalance")
        .withColumn("lines", split(coalesce("body", lit("")), r"\r?\n"))
        .withColumn("labels", F.slice(header, 2, size(header)))
        .withColumn("readable", size(missing_labels) == 0)
        .select(
            "file_id",
            "ticker",
            "fetched_at",
            "readable",
            when(is_readable, labels).alias("labels"),
            posexplode_outer(when(is_readable, lines).otherwise(array("body"))),
        )
        .withColumnsRenamed({"pos": "line_no", "col": "line"})
        .filter(
            ~is_readable
            | ((col("line_no") > 0) & ~col("line").rlike(_NON_DATA_LINE_PATTERN))
        )
        .withColumn("line_no", when(is_readable, col("line_no") + 1))
    )


def validate_history_files(files: DataFrame) -> Checked:
    """Parse saved CSV downloads using each file's header and validate the lines as bars.

    The first field is the date, regardless of its label. A file missing any of the other five
    labels is rejected entirely with reason ``header``. A line with the wrong field count is
    rejected with reason ``fields``. Arrival order is by ``file_id``, then line number.
    """
    fields = col("fields")
    labels = col("labels")
    is_readable = col("readable")

    def extract_numeric_field(label: str) -> Column:
        text = get(fields, array_position(labels, label).cast("int"))
        return when(text.rlike(_NUMBER_PATTERN), text)

    parsed = (
        _explode_file_lines(files)
        .withColumn("fields", when(is_readable, split("line", ",")))
        .select(
            "ticker",
            "readable",
            (size(fields) == size(labels) + 1).alias("aligned"),
            (
                col("file_id").cast("decimal(19,0)") * _LINES_PER_FILE + col("line_no")
            ).alias("arrival_seq"),
            regexp_extract("line", _LEADING_DATE_PATTERN, 1).alias("dt"),
            *(
                extract_numeric_field(label).alias(name)
                for name, label in CSV_LABELS.items()
            ),
            struct("file_id", "ticker", "fetched_at", "line_no", "line").alias("raw"),
        )
        .withColumn("volume", col("volume").try_cast("double"))
        .withColumns({name: parse_price(col(name)) for name in BAR_PRICES})
    )
    is_parsed = is_readable & col("aligned")
    failures = {
        "header": ~is_readable,
        "fields": is_readable & ~col("aligned"),
        **{
            name: is_parsed & failed for name, failed in BAR_CONTRACT.failures().items()
        },
        "file_id": is_parsed & col("arrival_seq").isNull(),
    }
    bars = with_pushdown_barrier(
        BAR_CONTRACT.coerce(parsed), ["aligned", "dt", *BAR_VALUES]
    )
    return Checked.of("history_files", bars, ["arrival_seq", *BAR_COLUMNS], failures)


def _deduplicate_by_key(
    bars: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[str, str], Column],
    *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by aggregating instead of sorting, so duplicates are combined before the shuffle.

    Rows with the same ``arrival_seq`` are identical, so all columns come from the same row.
    """
    columns = [name for name in bars.columns if name not in (*keys, "arrival_seq")]
    return bars.groupBy(*keys).agg(
        *(agg_fn(c, "arrival_seq").alias(c) for c in columns), *extra_aggs
    )


def deduplicate_keep_first(
    bars: DataFrame, keys: Sequence[str] = tuple(BAR_KEY)
) -> DataFrame:
    """Return the earliest record for each key by arrival order."""
    return _deduplicate_by_key(bars, keys, min_by)


def deduplicate_keep_last(bars: DataFrame) -> DataFrame:
    """Return the latest record for each ticker and date, with a count of its ``deliveries``."""
    delivery_count = count_distinct("arrival_seq").alias("deliveries")
    return _deduplicate_by_key(bars, BAR_KEY, max_by, delivery_count)


def unseen_bars(bars: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the bars whose keys are not yet in bronze.

    ``bars`` must be unique by key. Unusable bars in bronze still count as existing keys.

    Stored dates are first packed into one bitmap per ticker and 64-day period. This needs no
    shuffle on a bucketed table and greatly reduces the number of rows to join.
    """
    period = expr("shiftright(unix_date(dt), 6)")
    day_bit = expr("shiftleft(1L, unix_date(dt) & 63)")
    bitmaps = bronze.groupBy("ticker", period.alias("period")).agg(
        bit_or(day_bit).alias("days")
    )
    return (
        bars.withColumn("period", period)
        .join(bitmaps, ["ticker", "period"], "left")
        .filter(col("days").isNull() | (col("days").bitwiseAND(day_bit) == 0))
        .select(*bars.columns)
    )


def preview_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """Return each ticker's ``n`` earliest bars from validated input, numbered by ``bar_no``."""
    numbered = deduplicate_keep_first(bars).withColumn(
        "bar_no", row_number().over(ticker_window())
    )
    return numbered.filter(col("bar_no") <= n).select(*BAR_COLUMNS, "bar_no")
