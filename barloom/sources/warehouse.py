"""The medallion warehouse: catalog namespaces, bronze tables, materialized results and quarantine."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from barloom.concurrency import run_concurrently
from barloom.functions.periods import PERIOD_DAYS
from barloom.schemas import BAR_KEY, BRONZE_QUOTES, GOLD_FEATURES, LOADED_FILES
from barloom.sources import files
from barloom.sources.bar_table import BarTable
from barloom.sources.commits import CommitLog
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.scratch import create_empty_dataframe, make_scratch_folder
from barloom.sources.tables import (
    register_external_table,
    quote_sql_string,
    require_matching_checksums,
)

LAYERS = ("bronze", "silver", "gold")

_FILE_BYTES = 256 << 20


class Warehouse:
    """Tables under one ``root`` folder, known to the catalog as ``bronze.ohlcv`` and so on.

    ``prefix`` goes before each namespace, so that several warehouses can share a catalog. No stored
    file is ever changed or removed. Each table must have one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if prefix and not (prefix.isidentifier() and prefix.isascii()):
            raise ValueError(f"{prefix!r} cannot start the name of a namespace")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.namespaces = [f"{prefix}{layer}" for layer in LAYERS]
        self.quotes_table = f"{prefix}bronze.quotes"
        self.silver_view = f"{prefix}silver.ohlcv"
        self.gold_view = f"{prefix}gold.features"
        self.stored_features_view = f"{prefix}gold.features_stored"
        self.clean_quotes_table = f"{prefix}silver.quotes"
        self._quote_copies = CommitLog(spark, f"{self.root}/bronze/quotes")
        self._declared_quotes: str | None = None
        self.bar_table = BarTable(
            spark, f"{self.root}/bronze/ohlcv", f"{prefix}bronze.ohlcv"
        )
        self.stored_features = KeyedTable(
            spark,
            f"{self.root}/gold/features_stored",
            GOLD_FEATURES,
            BAR_KEY,
            PERIOD_DAYS,
        )
        self.loaded_files = KeyedTable(
            spark, f"{self.root}/loaded_files", LOADED_FILES, LOADED_FILES.names
        )

    def create(self, buckets: int | None = None) -> "Warehouse":
        """Create missing namespaces and tables, and register data written by earlier sessions.

        ``buckets`` applies only to a new bars table, and defaults to the number of cores.
        """
        for namespace in self.namespaces:
            # Dropping a namespace deletes its directory, so table data is stored outside it.
            location = quote_sql_string(f"{self.root}/namespaces/{namespace}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {location}"
            )
        if not self._quote_copies.latest():
            self._quote_copies.seal(self._quote_copies.begin(), {})
        self._declared_quotes = None
        self._follow_quotes()
        self.bar_table.create(buckets)
        return self

    @property
    def quotes_folder(self) -> str:
        """The current directory of the quote log. `compact_quotes` switches to a new one."""
        return f"{self._quote_copies.folder(self.quotes_generation())}/rows"

    def quotes_generation(self) -> int:
        """Return the quote log's generation number, which increases with each rewrite."""
        commit = self._quote_copies.latest()
        if not commit:
            raise FileNotFoundError(f"no warehouse has been created at {self.root}")
        return commit["number"]

    def quotes(self) -> DataFrame:
        """Read the current bronze quote log."""
        self._follow_quotes()
        return self.spark.table(self.quotes_table)

    def bars(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current bronze bars, optionally limited to ``periods``."""
        return self.bar_table.read(periods)

    def append_quotes(self, quotes: DataFrame) -> None:
        """Append quotes that have a load timestamp. The log has no key, so duplicates are kept."""
        self._follow_quotes()
        quotes.select(*BRONZE_QUOTES.names).write.insertInto(self.quotes_table)
        self.spark.catalog.refreshTable(self.quotes_table)

    def compact_quotes(self) -> None:
        """Compact the log, range-partitioned by time, if it has more files than its size requires."""
        self.settle("quotes")
        quotes = self.quotes()
        target_file_count = (
            files.size(self.spark, self.quotes_folder) // _FILE_BYTES + 1
        )
        if len(quotes.inputFiles()) <= target_file_count:
            return
        generation = self._quote_copies.begin()
        output_path = f"{self._quote_copies.folder(generation)}/rows"
        # File name and row index break ties even between duplicate rows, preventing partition skew.
        range_columns = ["ts", "_metadata.file_name", "_metadata.row_index"]
        keyed_df = quotes.select("*", struct(*range_columns).alias("place"))
        partitioned_df = keyed_df.repartitionByRange(target_file_count, "place").drop(
            "place"
        )
        partitioned_df.sortWithinPartitions("ticker", "ts").write.parquet(output_path)
        require_matching_checksums(
            quotes, self.spark.read.schema(BRONZE_QUOTES).parquet(output_path)
        )
        self._quote_copies.seal(generation, {})
        self._follow_quotes()

    def append_bars(self, bars: DataFrame) -> None:
        """Append bars that have a load timestamp. The caller must ensure keys are unique and new."""
        self.bar_table.append(bars)

    def take_over(
        self, quotes: DataFrame | None = None, bars: DataFrame | None = None
    ) -> None:
        """Import rows unchanged from another bronze layer, skipping those already stored."""
        imports = [(self._take_over_quotes, quotes), (self._take_over_bars, bars)]
        run_concurrently(
            self.spark,
            *(partial(import_fn, df) for import_fn, df in imports if df is not None),
        )

    def settle(self, feed: str) -> None:
        """Recover from any interrupted append for the feed. Call this before loading more rows."""
        if feed == "quotes":
            files.settle(self.spark, self.quotes_folder)
        else:
            self.bar_table.settle()
        files.settle(self.spark, self._quarantine_folder(feed))

    def quarantine(self, feed: str, rejected_df: DataFrame) -> None:
        """Append rejected rows to the feed's quarantine."""
        rejected_df.write.mode("append").parquet(self._quarantine_folder(feed))

    def quarantined(self, feed: str, schema: StructType | None = None) -> DataFrame:
        """Read a feed's rejected rows. If ``schema`` is given, a missing quarantine reads as empty."""
        path = self._quarantine_folder(feed)
        if schema and not files.exists(self.spark, path):
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.load(path, "parquet", schema, mergeSchema=True)

    def _follow_quotes(self) -> None:
        """Point the catalog at the latest generation, which another session may have written."""
        path = self.quotes_folder
        base_path = self._quote_copies.path
        if path != self._declared_quotes:
            register_external_table(
                self.spark, self.quotes_table, BRONZE_QUOTES.toDDL(), path, base_path
            )
            self._declared_quotes = path
        self.spark.catalog.refreshTable(self.quotes_table)

    def _take_over_quotes(self, quotes: DataFrame) -> None:
        if files.size(self.spark, self.quotes_folder):
            self.settle("quotes")
            quotes = quotes.select(*BRONZE_QUOTES.names).exceptAll(self.quotes())
        self.append_quotes(quotes)

    def _take_over_bars(self, bars: DataFrame) -> None:
        self.bar_table.settle()
        if self.bar_table.folders():
            self.append_bars(bars.join(self.bars(), BAR_KEY, "left_anti"))
        else:
            self.bar_table.replace(bars)

    def _quarantine_folder(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"


@contextmanager
def trial_warehouse(
    spark: SparkSession, quotes: DataFrame | None = None, bars: DataFrame | None = None
) -> Iterator[Warehouse]:
    """Yield a temporary warehouse seeded with copies of the given bronze rows.

    Its namespaces have a unique prefix and are dropped on exit, which invalidates anything that
    reads the bars through the catalog. Its files remain until the application exits.
    """
    warehouse = Warehouse(
        spark, make_scratch_folder(spark, "trial"), f"trial_{uuid4().hex[:12]}_"
    )
    try:
        warehouse.create()
        warehouse.take_over(quotes, bars)
        yield warehouse
    finally:
        for namespace in warehouse.namespaces:
            spark.sql(f"DROP SCHEMA IF EXISTS {namespace} CASCADE")
