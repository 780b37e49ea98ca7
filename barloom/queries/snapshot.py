"""Reader for a snapshot folder with one Parquet table per landed feed and bronze table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.operators.features import daily_returns, gold_features, silver_bars


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to ``<folder>/<table>.parquet`` with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def quote_payloads(self) -> DataFrame:
        """Read the raw quote feed responses awaiting ingestion."""
        return self._read("quote_payloads", schemas.QUOTE_PAYLOADS)

    def bar_history(self) -> DataFrame:
        """Read the downloaded daily bars awaiting ingestion."""
        return self._read("bar_history", schemas.BAR_HISTORY)

    def history_files(self) -> DataFrame:
        """Read the downloads saved as CSV text, one row per file."""
        return self._read("history_files", schemas.HISTORY_FILES)

    def watchlists(self) -> DataFrame:
        """Read the manually maintained watchlist entries."""
        return self._read("watchlists", schemas.WATCHLISTS)

    def quotes(self) -> DataFrame:
        """Read the bronze quote log."""
        return self._read("bronze_quotes", schemas.BRONZE_QUOTES)

    def bars(self) -> DataFrame:
        """Read the bronze bars, which are unique by ticker and date."""
        return self._read("bronze_ohlcv", schemas.BRONZE_BARS)

    def silver(self) -> DataFrame:
        """Return the bronze bars that pass the silver quality filter."""
        return silver_bars(self.bars())

    def gold(self) -> DataFrame:
        """Compute the features of each silver bar."""
        return gold_features(self.silver())

    def returns(self) -> DataFrame:
        """Compute each silver bar's return relative to the ticker's previous bar."""
        return daily_returns(self.silver())
