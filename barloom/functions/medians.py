"""Exact medians of a few very large groups.

Spark's built-in ``median`` collects all values of a group in one task. Here each pass only builds
a histogram, and the next pass subdivides the bin that contains the median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    when,
    width_bucket,
)

from barloom.functions.skew import MAX_BROADCAST_ROWS, salted_join
from barloom.sources.scratch import materialize


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_bins: int = 20_000,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Compute the exact ``median`` of a column of finite doubles for each group.

    ``df`` is usually scanned two to four times, so it should be cheap to read. It must not contain
    nulls.
    """
    group_cols = list(group_cols)
    value = col(value_col)
    # The value range is not known yet; atan maps it to a bounded interval and preserves order.
    first_bin = width_bucket(atan(value), lit(-2), lit(2), num_bins)
    initial_state = {"_count": lit(None).cast("long"), "_below": lit(0)}
    median_bins = _find_median_bins(
        df.withColumns(initial_state), group_cols, value, first_bin
    )
    while True:
        median_bins = materialize(median_bins, "median-brackets")
        num_groups, num_resolved = median_bins.agg(count("*"), count("median")).first()
        if num_resolved == num_groups:
            return median_bins.select(*group_cols, "median")
        unresolved = median_bins.filter("median IS NULL")
        if num_groups - num_resolved <= max_broadcast_rows:
            joined = df.join(broadcast(unresolved), group_cols)
        else:
            joined = salted_join(df, unresolved, group_cols)
        candidates = joined.filter(value.between(col("_low"), col("_high")))
        next_bin = when(col("_size") <= num_bins, value).otherwise(
            width_bucket(value, "_low", "_high", num_bins)
        )
        refined_bins = _find_median_bins(candidates, group_cols, value, next_bin)
        median_bins = median_bins.filter("median IS NOT NULL").unionByName(refined_bins)


def _find_median_bins(
    df: DataFrame, group_cols: list[str], value: Column, bin_expr: Column
) -> DataFrame:
    """Find the bin that contains each group's median, and the median itself if resolved.

    ``_count`` is the total group size and ``_below`` is the number of values below the bin.
    The median is resolved when the bin has one distinct value or the median falls between two bins.
    """
    bin_window = Window.partitionBy(*group_cols).orderBy("_low")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*group_cols, "_count", "_below", bin_expr.alias("_bin")).agg(
        count("*").alias("_size"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    median_bins = histogram.withColumns(
        {
            "_count": coalesce("_count", F.sum("_size").over(group_window)),
            "_below": col("_below") + F.sum("_size").over(bin_window) - col("_size"),
        }
    ).filter("_count BETWEEN 2 * _below AND 2 * (_below + _size)")
    lower, upper = F.min("_high"), F.max("_low")
    return median_bins.groupBy(*group_cols).agg(
        *(
            F.min(name).alias(name)
            for name in ("_count", "_below", "_size", "_low", "_high")
        ),
        when(lower <= upper, (lower + upper) / 2).alias("median"),
    )
