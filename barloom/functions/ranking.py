"""Exact ranks within groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from barloom.functions.skew import ROWS_PER_TASK, salted_join
from barloom.sources.scratch import materialize

MAX_BROADCAST_VALUES = 4_000_000


def with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreak_col: str,
    slices: int = 1,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each row's zero-based rank (``below``), tie count (``tied``) and group size (``peers``).

    Rows are ordered by the double ``value_col``, then by ``tiebreak_col``; neither may be null.
    ``aggregates`` are additional per-group aggregates. If ``slices`` > 1, each group is split at
    its quantiles and sorted by that many tasks, and ``df`` is scanned three times.
    """
    aggregates = {"peers": count("*"), **(aggregates or {})}
    if slices > 1:
        return _rank_by_slices(
            df, list(group_cols), value_col, tiebreak_col, slices, aggregates
        )
    rank_window = Window.partitionBy(*group_cols).orderBy(value_col, tiebreak_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank, tie_count = _rank_and_tie_counts(rank_window)
    return df.withColumns(
        {
            "below": rank,
            "tied": tie_count,
            **{name: agg.over(group_window) for name, agg in aggregates.items()},
        }
    )


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the group size (``peers``).

    ``order_cols`` must be unique within a group. Rows are materialized in range partitions of about
    ``rows_per_task`` rows, so numbering a large group is distributed across multiple tasks.
    """
    df = materialize(df, "unsorted")
    partitioned = df.repartitionByRange(
        df.count() // rows_per_task + 1, *group_cols, *order_cols
    )
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "sorted-ranges"
    )
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(group_window.orderBy("_range")) - col("count")
    range_keys = [*group_cols, "_range"]
    stat_cols = {"position": offset, "peers": F.sum("count").over(group_window)}
    range_stats = (
        partitioned.groupBy(*range_keys).count().withColumns(stat_cols).drop("count")
    )
    local_position = (
        row_number().over(Window.partitionBy(*range_keys).orderBy(*order_cols)) - 1
    )
    numbered = partitioned.join(range_stats, range_keys).withColumn(
        "position", col("position") + local_position
    )
    return numbered.select(*df.columns, "position", "peers")


def _rank_and_tie_counts(window: WindowSpec) -> tuple[Column, Column]:
    rank = F.rank().over(window).cast("long") - 1
    return rank, count("*").over(window) - rank


def _join_summary(
    df: DataFrame, summary: DataFrame, join_keys: list[str], values_per_row: int
) -> DataFrame:
    """Join ``summary`` with a broadcast join if it is small, otherwise with a salted join."""
    if summary.count() * values_per_row <= MAX_BROADCAST_VALUES:
        return df.join(broadcast(summary), join_keys)
    return salted_join(df, summary, join_keys)


def _rank_by_slices(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    tiebreak_col: str,
    slices: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Rank rows within quantile buckets, then offset by the row count of the preceding buckets.

    A value frequent enough to overflow a bucket is always a bucket boundary. Rows on a boundary are
    ranked from the counts alone, so they can be salted across any number of tasks.
    """
    quantiles = expr(f"array({', '.join(f'{i / slices}D' for i in range(1, slices))})")
    boundaries = df.groupBy(*group_cols).agg(
        array_distinct(percentile_approx(value_col, quantiles, 4 * slices)).alias(
            "_cuts"
        ),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    # Materialize the boundaries first, because approximate quantiles can change when recomputed.
    boundaries = materialize(boundaries, "rank-cuts")
    bucketed = _join_summary(df, boundaries, group_cols, slices).withColumn(
        "_slice", lit(0)
    )
    for power in reversed(range(slices.bit_length())):
        candidate = col("_slice") + 2**power
        above_boundary = get("_cuts", candidate - 1) < col(value_col)
        bucketed = bucketed.withColumn(
            "_slice", when(above_boundary, candidate).otherwise(col("_slice"))
        )
    on_boundary = get("_cuts", "_slice").eqNullSafe(col(value_col))
    bucket = struct(
        "_slice",
        on_boundary.alias("on_cut"),
        when(on_boundary, col(tiebreak_col)).alias("tie"),
    )
    bucketed = bucketed.withColumn("_cell", bucket).drop("_cuts", "_slice")

    offset = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_cell")
    ) - col("_size")
    bucket_stats = bucketed.groupBy(*group_cols, "_cell").agg(count("*").alias("_size"))
    bucket_stats = materialize(
        bucket_stats.withColumn("_earlier", offset), "rank-cells"
    )

    on_boundary = col("_cell.on_cut")
    salt = when(on_boundary, spark_partition_id()).otherwise(0)
    rank, tie_count = _rank_and_tie_counts(
        Window.partitionBy(*group_cols, "_cell", "_scatter").orderBy(
            value_col, tiebreak_col
        )
    )
    bucketed = bucketed.withColumn("_scatter", salt)
    return _join_summary(
        bucketed, bucket_stats, [*group_cols, "_cell"], len(bucket_stats.columns)
    ).select(
        *df.columns,
        (col("_earlier") + when(on_boundary, 0).otherwise(rank)).alias("below"),
        when(on_boundary, col("_size")).otherwise(tie_count).alias("tied"),
        *aggregates,
    )
