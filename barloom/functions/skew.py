"""Joins and aggregations that handle data skew, where one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from barloom.sources.scratch import materialize, create_empty_dataframe

ROWS_PER_TASK = 500_000
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame, adding a broadcast hint if it fits in ``max_rows``."""
    spark = df.sparkSession
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(df, "too-many-to-broadcast")
    if not head.num_rows:
        return create_empty_dataframe(spark, df.schema)
    return broadcast(spark.createDataFrame(head, df.schema))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Return keys with more than ``rows_per_part`` rows, and the number of ``_parts`` each needs."""
    return _skewed_keys_from_counts(df.groupBy(*keys).count(), keys, rows_per_part)


def _skewed_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], rows_per_part: int
) -> DataFrame:
    num_parts = ceil(col("count") / rows_per_part).cast("int").alias("_parts")
    return broadcast_if_small(
        counts.filter(col("count") > rows_per_part).select(*keys, num_parts)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    counts: DataFrame | None = None,
    by_hash: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with one row per key, salting skewed keys across tasks.

    Only lookup rows for skewed keys are replicated. Facts are salted by source partition ID, which
    separates even identical rows and is deterministic across task retries. ``counts`` can supply a
    precomputed ``count`` per key to avoid an extra scan of ``facts``. ``by_hash`` requests a shuffle
    hash join, with the lookup as the build side, instead of a sort-merge join. ``tasks`` sets the
    number of partitions and keeps skewed keys distributed even if one side is broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    counts = facts.groupBy(*join_keys).count() if counts is None else counts
    skewed_keys = _skewed_keys_from_counts(counts, join_keys, rows_per_task)
    num_salts = coalesce("_parts", lit(1))
    left = facts.join(skewed_keys, list(join_keys), "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    right = lookup.join(skewed_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if tasks:
        left, right = (
            side.repartition(tasks, *join_keys, "_salt") for side in (left, right)
        )
    right = right.hint("shuffle_hash") if by_hash else right
    return (
        left.drop("_parts")
        .join(right.drop("_parts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_merge_bucket(df: DataFrame, num_buckets: int = 256) -> DataFrame:
    """Add a ``merger`` key for two-stage aggregation, so no single task merges all sketches."""
    return df.withColumn("merger", spark_partition_id() % num_buckets)


def split_into_parts(
    df: DataFrame, group_cols: Sequence[str], hash_col: str, part_size: int
) -> DataFrame:
    """Hash each row to a ``part``, one of its group's ``_parts`` of about ``part_size`` rows."""
    return (
        df.join(find_skewed_keys(df, group_cols, part_size), list(group_cols), "left")
        .withColumn("_parts", coalesce("_parts", lit(1)))
        .withColumn("part", pmod(xxhash64(hash_col), "_parts").cast("int"))
    )


def split_into_tiles(
    df: DataFrame, group_cols: Sequence[str], hash_col: str, part_size: int
) -> DataFrame:
    """Split groups into tiles of up to two parts each for pairwise comparison.

    A large group is hashed into parts of about ``part_size`` rows, and each row is replicated to
    every tile that includes its ``part``. A pair of rows belongs to the tile whose ``low_part``
    and ``high_part`` match their two parts. A small group forms a single tile.
    """
    return (
        split_into_parts(df, group_cols, hash_col, part_size)
        .withColumn("_other", explode(sequence(lit(0), col("_parts") - 1)))
        .withColumns(
            {
                "low_part": least("part", "_other"),
                "high_part": greatest("part", "_other"),
            }
        )
        .drop("_parts", "_other")
    )
