"""Helpers for adding columns to documents, either with Arrow UDFs or by joining on a row key."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process text in chunks of this size to bound memory use and stay within the CPU cache.
CHUNK_BYTES = 1 << 20

ROW_KEY = ["row_id", "row_hash"]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced."""
    return make_valid_utf8(col("text").cast("string"))


def row_id() -> Column:
    """Return ``doc_id`` as ``row_id``, replacing null with the minimum long value."""
    return coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("row_id")


def row_key_columns() -> list[Column]:
    """Return a non-null join key that is shared only by rows with the same id and text."""
    return [row_id(), xxhash64("text").alias("row_hash")]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_sample(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key_columns``, which is added as ``draw``.

    Most rows are filtered out map-side, so the final top-k does not grow with the partition count.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    hashed = df.withColumn("draw", shiftrightunsigned(xxhash64(*key_columns), 2))
    return (
        hashed.where(col("draw") < int(fraction * 2**62))
        .orderBy("draw")
        .limit(max_rows)
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of whole texts. Only a slice's last text can push it over ``chunk_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func(texts, *inputs)`` on each chunk.

    Only the text and ``inputs`` are serialized to Python workers, and no shuffle is needed.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        batches = (
            _record_batch(func(*(column[chunk] for column in columns)), arrow_schema)
            for chunk in chunk_slices(columns[0], chunk_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result = arrow_udf(compute_batch, spark_schema)(text(), *inputs)
    passthrough_columns = docs.drop(*spark_schema.names).columns
    # Wrap the UDF in a generator so Catalyst does not re-evaluate it for each filter on its result.
    return docs.select(*map(_quoted_column, passthrough_columns), inline(array(result)))


def flat_map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Chunk ``df`` by ``text`` size and map each chunk to zero or more rows of ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], chunk_bytes):
                yield _record_batch(func(batch[chunk]), arrow_schema)

    return df.mapInArrow(compute_batches, spark_schema)


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique by `ROW_KEY`. Unmatched documents get nulls."""
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    keyed = docs.drop(*result_columns).select(
        *row_key_columns(), struct("*").alias("row")
    )
    return keyed.join(results, ROW_KEY, "left").select("row.*", *result_columns)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Text batches are copied several times off-heap, so Spark's default size only wastes memory.
    The setting is read at execution time, so it is left on the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
