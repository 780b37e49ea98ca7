"""Increase parallelism for scans with too few input splits."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from barloom.sources import files

# The amount of compressed text whose parsing cost justifies a separate task.
_BYTES_PER_TASK = 512 << 10
# Above the typical row group size, Spark can split the files without a shuffle.
_MAX_BYTES = 128 << 20


def repartition_small_scan(
    df: DataFrame, bytes_per_task: int = _BYTES_PER_TASK
) -> DataFrame:
    """Repartition a Parquet scan across more tasks if it reads only a few small files.

    A single task reads each row group, however expensive its rows are to process. Only the
    partitioning changes: predicate pushdown still applies, and large tables are never shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(paths) >= parallelism:
        return df
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    num_partitions = min(total_bytes // bytes_per_task, parallelism)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * len(paths) and total_bytes < _MAX_BYTES
        else df
    )
