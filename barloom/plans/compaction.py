"""Compact the small files that repeated loads create in the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from barloom.concurrency import run_concurrently
from barloom.sources.warehouse import Warehouse


def compact_bronze(warehouse: Warehouse, num_buckets: int | None = None) -> DataFrame:
    """Compact both bronze tables and return per-ticker totals with each table's file counts.

    Each table switches to its new files atomically, and only after the new rows are validated
    against the old ones. The old files are left for a retention job to remove.
    """

    def read_tables() -> dict[str, DataFrame]:
        bars = warehouse.bar_table.read_files().withColumnRenamed("close", "price")
        return {"bronze.quotes": warehouse.quotes(), "bronze.ohlcv": bars}

    files_before = {name: len(df.inputFiles()) for name, df in read_tables().items()}
    run_concurrently(
        warehouse.spark,
        warehouse.compact_quotes,
        lambda: warehouse.bar_table.compact(num_buckets),
    )
    quotes, bars = (
        _totals_by_ticker(name, df, files_before[name])
        for name, df in read_tables().items()
    )
    return quotes.unionByName(bars)


def _totals_by_ticker(table_name: str, df: DataFrame, files_before: int) -> DataFrame:
    return df.groupBy(lit(table_name).alias("table_name"), "ticker").agg(
        count("*").alias("row_count"),
        F.sum("price").alias("price_sum"),
        F.sum("volume").alias("volume_sum"),
        count_if(isnull("loaded_at")).alias("unstamped_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
        lit(files_before).cast("long").alias("files_before"),
        lit(len(df.inputFiles())).cast("long").alias("files_after"),
    )
