"""Data quality reports for the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    lit,
    row_number,
    stddev_samp,
    struct,
    trunc,
    when,
    year,
)

from barloom.functions.exact import to_ticks
from barloom.functions.skew import with_merge_bucket
from barloom.operators.features import (
    GOLD_INDICATORS,
    SCALE_FREE_FEATURES,
    USABLE_BAR,
    ticker_window,
)


def layer_quality_report(bronze: DataFrame) -> DataFrame:
    """Count, per ticker, bars rejected from silver by reason and inconsistent bars that pass."""
    is_usable = expr(USABLE_BAR)
    has_invalid_range = expr(
        "low <= 0 OR low > least(open, close) OR high < greatest(open, close)"
    )
    return bronze.groupBy("ticker").agg(
        count("*").alias("bronze_rows"),
        count_if(is_usable).alias("silver_rows"),
        count_if(col("open") <= 0).alias("bad_open"),
        count_if(col("close") <= 0).alias("bad_close"),
        count_if(col("volume") < 0).alias("bad_volume"),
        count_if(is_usable & (col("volume") == 0)).alias("zero_volume"),
        count_if(is_usable & has_invalid_range).alias("range_faults"),
        F.min(when(is_usable, col("dt"))).alias("first_dt"),
        F.max(when(is_usable, col("dt"))).alias("last_dt"),
    )


def bar_gaps(bronze: DataFrame) -> DataFrame:
    """Find gaps of missing trading days between each ticker's usable bars.

    A trading day is a date on which any ticker has a bar. ``blocked_days`` counts the days with a
    stored but unusable bar, which a backfill would not overwrite.
    """
    # One row per date, so the calendar bounds both the unpartitioned window and the broadcast.
    days = bronze.select("dt").distinct()
    calendar = days.withColumn("day_no", row_number().over(Window.orderBy("dt")))

    def count_skipped(sequence_col: str):
        return col(sequence_col) - lag(sequence_col).over(ticker_window()) - 1

    return (
        bronze.select("ticker", "dt", expr(USABLE_BAR).alias("usable"))
        .join(broadcast(calendar), "dt")
        .withColumn("bar_no", row_number().over(ticker_window()))
        .filter("usable")
        .select(
            "ticker",
            lag("dt").over(ticker_window()).alias("prev_dt"),
            col("dt").alias("next_dt"),
            count_skipped("day_no").alias("missing_days"),
            count_skipped("bar_no").alias("blocked_days"),
        )
        .filter("missing_days > 0")
    )


def price_scale_breaks(bronze: DataFrame, min_ratio: float = 1.5) -> DataFrame:
    """Detect likely stock splits from price jumps between consecutive bars of different loads.

    Prices are adjusted as of load time and never restated, so such a jump is a spurious return.
    """
    jump_condition = (
        f"greatest(close, prev_close) >= {min_ratio:f}BD * least(close, prev_close)"
    )
    return (
        bronze.filter(USABLE_BAR)
        .withColumns(
            {
                "prev_dt": lag("dt").over(ticker_window()),
                "prev_close": lag("close").over(ticker_window()),
                "prev_load": lag("loaded_at").over(ticker_window()),
                "bars_before": row_number().over(ticker_window()).cast("long") - 1,
            }
        )
        .filter(f"loaded_at != prev_load AND {jump_condition}")
        .withColumn("ratio", expr(f"{to_ticks('close')} / {to_ticks('prev_close')}"))
        .select(
            "ticker", "dt", "prev_dt", "close", "prev_close", "ratio", "bars_before"
        )
    )


def watchlist_freshness(
    watchlists: DataFrame, silver: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Report bar and quote freshness for each watchlist ticker, including those with no data."""
    watchlist_tickers = (
        watchlists.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(count_distinct("list_id").alias("list_count"))
    )
    last_bars = silver.groupBy("ticker").agg(F.max("dt").alias("last_bar_dt"))
    last_quotes = quotes.groupBy("ticker").agg(
        F.max("ts").alias("last_quote_ts"), count("*").alias("quote_rows")
    )
    latest_dt = silver.agg(F.max("dt")).scalar()
    return (
        watchlist_tickers.join(last_bars, "ticker", "left")
        .join(last_quotes, "ticker", "left")
        .select(
            "ticker",
            "list_count",
            "last_bar_dt",
            datediff(latest_dt, "last_bar_dt").alias("days_behind"),
            "last_quote_ts",
            coalesce("quote_rows", lit(0)).alias("quote_rows"),
        )
    )


def feature_profile(gold: DataFrame) -> DataFrame:
    """Compute monthly null counts and summary statistics for every feature."""

    def build_profile(name: str):
        value = col(name)
        return struct(
            lit(name).alias("feature"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )

    return (
        gold.withColumns({name: col(name).cast("double") for name in GOLD_INDICATORS})
        .groupBy(trunc("dt", "month").alias("month_start"))
        .agg(array(*map(build_profile, GOLD_INDICATORS)).alias("profiles"))
        .select("month_start", inline("profiles"))
    )


def feature_quantiles(
    gold: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    sketch_size: int = 16384,
) -> DataFrame:
    """Estimate yearly feature quantiles across all tickers from KLL sketches merged in two stages.

    At the default sketch size, the rank error is within 0.02% with 99% confidence.
    """
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("values"),
            kll_sketch_agg_double(name, sketch_size).alias("sketch"),
        )
        for name in SCALE_FREE_FEATURES
    ]
    merged = kll_merge_agg_double("sketch", sketch_size)
    estimates = kll_sketch_get_quantile_double(
        merged, lit([pct / 100 for pct in percentiles])
    )
    return (
        with_merge_bucket(gold)
        .groupBy(year("dt").alias("dt_year"), "merger")
        .agg(array(*sketches).alias("sketches"))
        .select("dt_year", inline("sketches"))
        .filter(col("values") > 0)
        .groupBy("dt_year", "feature")
        .agg(F.sum("values").alias("value_count"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select(
            "dt_year", "feature", "value_count", inline(arrays_zip("pct", "estimate"))
        )
        .select("dt_year", "feature", "pct", "value_count", "estimate")
    )
