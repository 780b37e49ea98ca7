"""Analytics over the quote log.

Unlike bars, quotes per ticker are unbounded, and one ticker may account for a third of the log.
To handle this skew, every operator pre-aggregates, salts its joins or splits hot tickers by time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    dense_rank,
    explode,
    expr,
    last,
    lead,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from barloom.functions import indicators
from barloom.functions.skew import find_skewed_keys, salted_join, with_merge_bucket
from barloom.functions.windows import (
    compute_filtered_indicators,
    lookback,
    with_indicators,
)
from barloom.operators.features import GOLD_INDICATORS, GOLD_INPUTS, ticker_window
from barloom.schemas import BAR_KEY
from barloom.sources.scratch import materialize

QUOTES_PER_CHUNK = 100_000
_CELL_KEY = ["ticker", "minute", "tenth"]

QUOTE_INDICATORS = {
    "ret_1": indicators.simple_return(1),
    "vol_20": indicators.volatility(20),
    "ma_50": indicators.moving_average(50),
}

# 2^14 hashes per sketch: exact up to that many tickers, and a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def quote_day() -> Column:
    """Return the quote's date, aliased as ``dt``."""
    return col("ts").cast("date").alias("dt")


def time_bucket(ts_col: str, minutes: int) -> Column:
    """Floor ``ts_col`` to the start of its hour-aligned bucket, regardless of session time zone."""
    if 60 % minutes:
        raise ValueError(f"{minutes} minutes do not divide an hour")
    return expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}),"
        f" minute({ts_col}) - minute({ts_col}) % {minutes}, 0)"
    )


def daily_counts(quotes: DataFrame) -> DataFrame:
    """Return the quote ``count`` per ticker and day, materialized to avoid repeated scans."""
    return materialize(quotes.groupBy("ticker", quote_day()).count(), "daily-counts")


def reconcile_with_bars(quotes: DataFrame, silver: DataFrame) -> DataFrame:
    """Roll quotes up into daily prices and compare them with the bar of the same day."""
    valid_quotes = quotes.filter("price > 0").select(
        "ticker", quote_day(), "ts", "price"
    )
    counts = daily_counts(valid_quotes)
    # This broadcast has at most one row per date and filters out most bars before the join.
    quote_dates = broadcast(counts.select("dt").distinct())
    bars = silver.join(quote_dates, "dt", "left_semi").select(
        *BAR_KEY, "high", "low", "close"
    )
    is_out_of_range = ~col("price").between(col("low"), col("high"))
    last_price = F.max(struct("ts", "price"))["price"]
    return (
        salted_join(valid_quotes, bars, BAR_KEY, "left", counts=counts)
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("quote_count"),
            F.min(struct("ts", "price"))["price"].alias("first_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            last_price.alias("last_price"),
            F.max("close").alias("bar_close"),
            (last_price - F.max("close")).alias("close_gap"),
            F.sum(is_out_of_range.cast("long")).alias("outside_count"),
        )
    )


def features_with_validity(
    silver: DataFrame, features: Sequence[str], since: Column | None = None
) -> DataFrame:
    """Compute gold features, each row valid through ``next_dt``, its ticker's next bar date.

    If ``since`` is given, only rows still valid on or after that date are computed.
    """
    selected = {name: GOLD_INDICATORS[name] for name in features}
    bars = silver.select(
        *GOLD_INPUTS, lead("dt").over(ticker_window()).alias("next_dt")
    )
    if since is None:
        return with_indicators(bars, selected)
    return compute_filtered_indicators(bars, selected, is_current_on_or_after(since))


def is_current_on_or_after(day: Column) -> Column:
    """Check whether a `features_with_validity` row is still valid on or after ``day``."""
    return col("next_dt").isNull() | (col("next_dt") >= day)


def join_previous_day(
    quotes: DataFrame, daily: DataFrame, columns: Sequence[str], counts: DataFrame
) -> DataFrame:
    """As-of join each quote to the latest ``daily`` row strictly before its date.

    Adds ``feature_dt`` and ``columns``. The lookup runs once per `daily_counts` row, not per quote.
    """
    dated_quotes = quotes.withColumn("dt", quote_day())
    feature_rows = daily.select(
        *BAR_KEY, struct(col("dt").alias("feature_dt"), *columns).alias("row")
    )
    quotes_first_window = Window.partitionBy("ticker").orderBy(
        "dt", col("row").isNotNull()
    )
    asof_window = quotes_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matches = (
        counts.select(*BAR_KEY)
        .unionByName(feature_rows, allowMissingColumns=True)
        .withColumn("match", last("row", ignorenulls=True).over(asof_window))
        .filter("row IS NULL AND match IS NOT NULL")
        .select(*BAR_KEY, "match.*")
    )
    return salted_join(dated_quotes, matches, BAR_KEY, "left", counts=counts)


def quotes_with_features(
    quotes: DataFrame,
    silver: DataFrame,
    features: Sequence[str] = ("ma_50", "vwap_10", "vol_20d", "rsi_14"),
) -> DataFrame:
    """Enrich each quote with the close and features of the last completed trading day before it."""
    counts = daily_counts(quotes)
    daily = features_with_validity(
        silver, features, since=counts.agg(F.min("dt")).scalar()
    )
    joined = join_previous_day(quotes, daily, ["close", *features], counts)
    return joined.select(
        "ticker", "ts", "price", "source", "feature_dt", "close", *features
    )


def rolling_quote_features(
    quotes: DataFrame, chunk_size: int = QUOTES_PER_CHUNK
) -> DataFrame:
    """Compute the per-quote return, volatility and moving average over each ticker's full history.

    Quotes are deduplicated by ticker and timestamp, keeping the highest price. Hot tickers are split
    into chunks that overlap by the lookback, so windows run in parallel and results stay exact.
    """
    valid_quotes = quotes.filter("price > 0")
    prices = valid_quotes.groupBy("ticker", "ts").agg(F.max("price").alias("close"))
    hot_tickers = find_skewed_keys(valid_quotes, ["ticker"], chunk_size)
    if hot_tickers.isEmpty():
        chunks = prices.withColumns({"chunk": lit(0), "is_own": lit(True)})
    else:
        chunks = _assign_overlapping_chunks(
            prices, valid_quotes, hot_tickers, chunk_size
        )
    return (
        with_indicators(chunks, QUOTE_INDICATORS, keys=["ticker", "chunk"], order="ts")
        .filter("is_own")
        .select("ticker", "ts", col("close").alias("price"), *QUOTE_INDICATORS)
    )


def _assign_overlapping_chunks(
    prices: DataFrame, quotes: DataFrame, hot_tickers: DataFrame, chunk_size: int
) -> DataFrame:
    """Assign each row to a ``chunk`` and replicate it to later chunks whose lookback includes it.

    Chunks consist of consecutive time cells. A cell is one minute, or a tenth of a second in skewed
    minutes, which caps it at 100,000 rows at microsecond resolution.
    """
    minute = time_bucket("ts", 1)
    hot_ticker_quotes = quotes.join(hot_tickers, "ticker", "left_semi").withColumn(
        "minute", minute
    )
    hot_minutes = find_skewed_keys(hot_ticker_quotes, ["ticker", "minute"], chunk_size)
    cells = (
        prices.withColumn("minute", minute)
        .join(hot_minutes, ["ticker", "minute"], "left")
        .withColumn(
            "tenth", expr("IF(_parts IS NULL, 0, int(extract(SECOND FROM ts) * 10))")
        )
    )
    plan = _plan_chunks(cells.join(hot_tickers, "ticker", "left_semi"), chunk_size)
    # Materialize the plan so Spark knows its size and shuffles the prices only if necessary.
    return (
        cells.join(materialize(plan, "chunk-plan"), _CELL_KEY, "left")
        .fillna(0, ["own_chunk", "last_chunk"])
        .withColumn("chunk", explode(sequence("own_chunk", "last_chunk")))
        .withColumn("is_own", col("chunk") == col("own_chunk"))
    )


def _plan_chunks(cells: DataFrame, chunk_size: int) -> DataFrame:
    """Compute each cell's ``own_chunk`` and the ``last_chunk`` whose lookback overlaps the cell."""
    by_ticker = Window.partitionBy("ticker")
    offset_window = by_ticker.orderBy("start")
    start_offset = F.sum("count").over(by_ticker.orderBy("minute", "tenth")) - col(
        "count"
    )
    own_chunk = dense_rank().over(by_ticker.orderBy(expr(f"start div {chunk_size}")))
    max_chunk = F.max("own_chunk").over(
        offset_window.rangeBetween(0, lookback(QUOTE_INDICATORS) - 1)
    )
    return (
        cells.groupBy(*_CELL_KEY)
        .count()
        .withColumn("start", start_offset)
        .withColumn("own_chunk", own_chunk)
        .withColumn("reach", max_chunk)
        .withColumn(
            "last_chunk", coalesce(lead("reach").over(offset_window), "own_chunk")
        )
        .select(*_CELL_KEY, "own_chunk", "last_chunk")
    )


def estimate_distinct_tickers(quotes: DataFrame) -> DataFrame:
    """Estimate the distinct tickers quoted per day and per trailing week, in one pass.

    A Theta sketch retains the smallest hashes, so duplicates and row order do not affect the
    estimate. Weekly sketches are unions of daily ones. Tickers are hashed first because the sketch
    ignores empty strings.
    """
    partial_sketches = (
        with_merge_bucket(quotes.filter("price > 0"))
        .groupBy(quote_day(), "merger")
        .agg(
            count("*").alias("quotes"),
            theta_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = col("days_later") == 0

    def estimate_cardinality(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, _SKETCH_BITS))

    return (
        partial_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("dt", "days_later").alias("dt"))
        .agg(
            F.sum(when(is_same_day, col("quotes"))).alias("quote_count"),
            estimate_cardinality(when(is_same_day, col("sketch"))).alias("tickers_day"),
            estimate_cardinality(col("sketch")).alias("tickers_7d"),
        )
        .filter("quote_count > 0")
    )


def find_heavy_hitters(payloads: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the tickers that account for at least ``min_percent`` of the feed's calls.

    Each task shuffles only one count per ticker, which is cheap enough to make ``estimate`` exact.
    """
    call_counts = payloads.filter("ticker IS NOT NULL").groupBy("ticker").count()
    return (
        call_counts.withColumn("total_rows", call_counts.agg(F.sum("count")).scalar())
        .filter(col("count") * 100 >= col("total_rows") * min_percent)
        .withColumnRenamed("count", "estimate")
    )
