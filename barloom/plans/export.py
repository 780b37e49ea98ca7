"""Export the feature table as files sorted by ticker and date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from barloom.operators.features import GOLD_INPUTS, gold_features
from barloom.schemas import BAR_KEY, GOLD_FEATURES

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
MAX_FILES = 100_000


def export_features(
    silver: DataFrame, path: str, file_count: int | None = None
) -> None:
    """Write all gold rows to a new folder, globally sorted when read in file name order.

    Range partitioning by ticker serves both the windows and the sort, so there is one shuffle.
    """
    shuffle_partitions = int(
        silver.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    file_count = file_count or min(shuffle_partitions, MAX_FILES)
    if file_count > MAX_FILES:
        raise ValueError(f"more than {MAX_FILES} files would not sort by name")
    partitioned = silver.select(*GOLD_INPUTS).repartitionByRange(file_count, "ticker")
    sorted_features = gold_features(partitioned).sortWithinPartitions(*BAR_KEY)
    sorted_features.write.option("maxRecordsPerFile", 0).parquet(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and add a 1-based global ``row_no``, without shuffling the rows."""
    df = spark.read.schema(GOLD_FEATURES).parquet(path)
    df = df.select("*", "_metadata.file_name", "_metadata.row_index")
    # One row per file, so MAX_FILES bounds both the unpartitioned window and the broadcast.
    offset = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    file_offsets = (
        df.groupBy("file_name").count().select("file_name", offset.alias("rows_before"))
    )
    row_no = col("rows_before") + col("row_index") + 1
    return df.join(broadcast(file_offsets), "file_name").select(
        row_no.alias("row_no"), *GOLD_FEATURES.names
    )
