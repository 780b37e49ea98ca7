"""Replay historical data through a stream to backfill its output or test a change."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from barloom.sources.landing import Landing
from barloom.sources.scratch import make_scratch_folder

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[Landing, str], StreamingQuery],
    file_format: str = "parquet",
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write ``df`` unchanged to a landing directory, in batches ordered by ``arrival_column``.

    After each batch, ``start_query(landing, checkpoint)`` must start a query that processes the
    available data and stops. Each later batch therefore resumes from the checkpoint.
    """
    scratch_dir = make_scratch_folder(df.sparkSession, "replay")
    landing = Landing(f"{scratch_dir}/landing", df.schema, file_format)
    for batch_filter in _build_batch_filters(df, arrival_column, num_batches):
        landing.land(df.filter(batch_filter))
        start_query(landing, f"{scratch_dir}/checkpoint").awaitTermination()


def _build_batch_filters(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[Column]:
    """Build filters that split ``arrival_column`` into equal-width ranges. Nulls go in the first.

    If all arrival values are equal, any order is valid, so rows are split by hash instead.
    """
    split_key, data_type = col(arrival_column), df.schema[arrival_column].dataType
    lower, upper = df.agg(F.min(split_key), F.max(split_key)).first()
    if lower == upper:
        split_key, data_type, lower, upper = F.hash(*df.columns), "int", -(2**31), 2**31
    boundaries = (
        lower + (upper - lower) * i // num_batches for i in range(1, num_batches)
    )
    above_boundary = [
        split_key.isNotNull() & (split_key > lit(str(boundary)).cast(data_type))
        for boundary in boundaries
    ]
    return [
        above_start & ~above_end
        for above_start, above_end in pairwise([lit(True), *above_boundary, lit(False)])
    ]
