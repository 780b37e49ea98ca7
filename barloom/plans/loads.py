"""Load valid rows into the bronze tables and quarantine the rejected rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, unix_date, width_bucket

from barloom.functions.periods import period_of
from barloom.functions.skew import salted_join
from barloom.operators.bar_feed import deduplicate_keep_first, unseen_bars
from barloom.operators.contracts import Checked
from barloom.operators.selection import day_bounds
from barloom.sources.scratch import cached, materialize
from barloom.sources.warehouse import Warehouse

ProgressCallback = Callable[[int, int], None]

# Exceeds any time zone difference or clock skew between a job and its file system.
_CLOCK_SKEW_TOLERANCE = timedelta(days=2)


@dataclass(frozen=True)
class Load:
    """A single load, identified by the timestamp ``stamp`` written to each row's ``loaded_at``.

    A ``resumed`` load retries an attempt that may have written some or all of its rows.
    """

    stamp: datetime
    resumed: bool = False

    @classmethod
    def now(cls, spark: SparkSession) -> "Load":
        """Create a load with the current timestamp in the session time zone."""
        return cls(spark.sql("VALUES (localtimestamp())").first()[0])

    @property
    def tag(self) -> str:
        """The load timestamp, formatted for use in file names."""
        return self.stamp.strftime("%Y%m%dT%H%M%S.%f")

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add this load's timestamp to ``df`` as ``loaded_at``."""
        return df.withColumn("loaded_at", self._literal())

    def wrote_row(self) -> Column:
        """Return a predicate matching the rows written by this load."""
        return col("loaded_at").eqNullSafe(self._literal())

    def still_missing(self, stamped_df: DataFrame, table: DataFrame) -> DataFrame:
        """Return the rows no earlier attempt wrote to ``table``, respecting duplicate counts."""
        return stamped_df.exceptAll(
            table.filter(self.wrote_row()).select(*stamped_df.columns)
        )

    def in_files_since(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to files modified recently enough to have come from this load."""
        cutoff = (self._literal() - lit(_CLOCK_SKEW_TOLERANCE)).cast("timestamp")
        return table.filter(col("_metadata.file_modification_time") >= cutoff)

    def _literal(self) -> Column:
        return lit(self.stamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class LoadSummary:
    """A load's landed and rejected row counts, and the date range and periods of its valid rows."""

    load: Load
    landed: int
    rejected: int
    first_day: int | None
    last_day: int | None
    periods: list[int]

    def stored_bars(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored bars that could share a key with the load, pruning other periods."""
        date_range = day_bounds(self.first_day, self.last_day)
        return warehouse.bars(self.periods).filter(col("dt").between(*date_range))

    def inserted_bars(self, warehouse: Warehouse) -> DataFrame:
        """Read back the bars inserted by this load."""
        return self.stored_bars(warehouse).filter(self.load.wrote_row())

    def append_bars(self, warehouse: Warehouse, bars: DataFrame) -> None:
        """Add the load timestamp to a batch of bars and append it to the bar table."""
        loaded_at = self.load.stamp.isoformat()
        warehouse.bar_table.append(self.load.stamped(bars), self.periods, loaded_at)


def begin_load(
    warehouse: Warehouse,
    checked: Checked,
    load: Load | None = None,
    strict: bool = False,
) -> LoadSummary:
    """Begin a load: count its rows and quarantine the invalid ones, or fail if ``strict``."""
    if strict:
        checked.require_valid()
    warehouse.settle(checked.feed)
    load = load or Load.now(warehouse.spark)
    time_col = "dt" if "dt" in checked.rows.columns else "ts"
    dates = checked.rows.selectExpr(
        "reasons", f"IF(reasons IS NULL, date({time_col}), NULL) AS dt"
    )
    date_aggs = F.min(unix_date("dt")), F.max(unix_date("dt")), collect_set(period_of())
    stats = dates.agg(count("*"), count("reasons"), *date_aggs)
    summary = LoadSummary(load, *stats.first())
    if summary.rejected:
        rejected = load.stamped(checked.rejected)
        if load.resumed:
            quarantined = warehouse.quarantined(checked.feed, rejected.schema)
            rejected = load.still_missing(rejected, quarantined)
        warehouse.quarantine(checked.feed, rejected)
    return summary


def load_quotes(
    warehouse: Warehouse,
    quotes: Checked,
    load: Load | None = None,
    strict: bool = False,
) -> LoadSummary:
    """Append the valid quotes to the log. Reloading the same quotes creates duplicates."""
    with cached(quotes.rows):
        summary = begin_load(warehouse, quotes, load, strict)
        if summary.landed > summary.rejected:
            valid_quotes = summary.load.stamped(quotes.valid)
            if summary.load.resumed:
                recent_quotes = summary.load.in_files_since(warehouse.quotes())
                valid_quotes = summary.load.still_missing(valid_quotes, recent_quotes)
            warehouse.append_quotes(valid_quotes)
    return summary


def load_bars(
    warehouse: Warehouse,
    bars: Checked,
    load: Load | None = None,
    strict: bool = False,
    commits: int = 1,
    progress: ProgressCallback | None = None,
) -> LoadSummary:
    """Insert the first valid bar received for each ticker and date not already in the table.

    The load is insert-only, so reloading the same rows adds no bars. Tickers are split into
    ``commits`` batches, and ``progress`` is called after each with the completed and total counts.
    """
    with cached(bars.rows):
        summary = begin_load(warehouse, bars, load, strict)
        for batch_number, batch in enumerate(
            _split_by_ticker(bars.valid, commits), start=1
        ):
            if summary.landed > summary.rejected:
                new_bars = unseen_bars(
                    deduplicate_keep_first(batch), summary.stored_bars(warehouse)
                )
                summary.append_bars(warehouse, new_bars)
            if progress:
                progress(batch_number, commits)
    return summary


def _split_by_ticker(bars: DataFrame, batch_count: int) -> list[DataFrame]:
    if batch_count == 1:
        return [bars]
    bucket = width_bucket(F.hash("ticker"), lit(-(2**31)), lit(2**31), batch_count)
    return [
        bars.filter(bucket == batch_number)
        for batch_number in range(1, batch_count + 1)
    ]


def load_whole_downloads(
    warehouse: Warehouse, bars: Checked, load: Load | None = None
) -> DataFrame:
    """Load each download only if all its rows are valid; report the outcome per ``fetch_id``."""
    with cached(bars.rows):
        summary = begin_load(warehouse, bars, load)
        downloads = materialize(
            bars.rows.select("fetch_id", "arrival_seq", "reasons")
            .filter("fetch_id IS NOT NULL")
            .distinct()
            .groupBy("fetch_id")
            .agg(count("*").alias("bar_rows"), count("reasons").alias("invalid_rows"))
            .withColumn("committed", col("invalid_rows") == 0),
            "downloads",
        )
        failed_fetch_ids = downloads.filter("NOT committed").select("fetch_id")
        accepted = salted_join(bars.valid, failed_fetch_ids, ["fetch_id"], "left_anti")
        new_bars = unseen_bars(
            deduplicate_keep_first(accepted), summary.stored_bars(warehouse)
        )
        new_bars = materialize(new_bars, "unseen-bars")
    summary.append_bars(warehouse, new_bars)
    inserted_counts = new_bars.groupBy("fetch_id").agg(
        count("*").alias("inserted_rows")
    )
    return downloads.join(inserted_counts, "fetch_id", "left").fillna(
        0, ["inserted_rows"]
    )


def write_checked(
    checked: Checked, valid_path: str, rejected_path: str, strict: bool = False
) -> None:
    """Write valid and rejected rows to two new folders to inspect a delivery without loading it."""
    with cached(checked.rows):
        if strict:
            checked.require_valid()
        checked.valid.write.parquet(valid_path)
        checked.rejected.write.parquet(rejected_path)
