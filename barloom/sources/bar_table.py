"""Bronze bars, stored as a catalog table partitioned by period and bucketed by ticker.

Loads append to the partitions. A correction rewrites the affected periods to a new folder and
updates their partition locations. Every write is recorded in a commit log, which downstream tables
use to determine what to recompute.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from barloom.functions.periods import period_filter, period_of, collect_periods
from barloom.schemas import BAR_KEY, BRONZE_BARS
from barloom.sources import files
from barloom.sources.commits import CommitLog
from barloom.sources.tables import (
    compute_checksum,
    register_external_table,
    quote_sql_string,
    require_matching_checksums,
)

# About 1 GB of Parquet, which a single task sorts when computing a bucket's features.
BARS_PER_BUCKET = 50_000_000
_MIN_BARS_PER_BUCKET = 25_000

_NO_CHANGE = {"kind": "layout", "periods": []}


class BarChanges(NamedTuple):
    """The ``keys`` and ``periods`` of appended bars, plus updated or deleted ones if ``revised``."""

    keys: DataFrame
    periods: list[int]
    revised: bool = False


class BarTable:
    """The bars table stored at ``path``. ``view`` exposes it without the partition column.

    Commit metadata records the ``base`` commit that holds the partitions, the partitions ``moved``
    to later commits, the number of ``buckets``, and the ``change`` that was made.
    """

    def __init__(self, spark: SparkSession, path: str, view: str) -> None:
        self.spark = spark
        self.view = view
        self.name = f"{view}_by_period"
        self.commits = CommitLog(spark, path)
        self._declared: dict | None = None

    def create(self, buckets: int | None = None) -> None:
        """Create an empty table, or register the existing one in the catalog."""
        view_exists = self.spark.catalog.tableExists(self.view)
        self._declared = self._declared if view_exists else None
        if not self.commits.latest():
            base = self.commits.begin()
            self._switch(
                base, buckets or self.spark.sparkContext.defaultParallelism, _NO_CHANGE
            )
        self._follow()
        if not view_exists:
            columns = ", ".join(BRONZE_BARS.names)
            self.spark.sql(
                f"CREATE VIEW {self.view} AS SELECT {columns} FROM {self.name}"
            )

    def version(self) -> int:
        """Return the latest commit number, which increases whenever the bars change."""
        return self._note()["number"]

    def buckets(self) -> int:
        """Return the bucket count, which is the parallelism of shuffle-free feature computation."""
        return self._note()["buckets"]

    def buckets_for(self, bars: int) -> int:
        """Return the bucket count for ``bars`` rows, using as many cores as the volume justifies."""
        usable_cores = min(
            self.spark.sparkContext.defaultParallelism, bars // _MIN_BARS_PER_BUCKET
        )
        return max(ceil(bars / BARS_PER_BUCKET), usable_cores, 1)

    def folders(self) -> dict[int, str]:
        """Return the partition folder of each stored period."""
        return self._folders(self._note())

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current bars, pruning partitions to ``periods`` if given."""
        self._follow()
        return self._scan(periods)

    def read_files(self) -> DataFrame:
        """Read the current data files. Unlike `read`, this bypasses the catalog and bucketing."""
        return self.spark.read.schema(BRONZE_BARS).parquet(*self.folders().values())

    def changes_since(self, version: int) -> BarChanges | None:
        """Return the changes made after a `version`, or None if the whole table was replaced."""
        log_entries = filter(
            None, map(self.commits.note, range(version + 1, self.commits.count()))
        )
        changes = {entry["number"]: entry["change"] for entry in log_entries}
        if any(change["kind"] == "replace" for change in changes.values()):
            return None
        # An append's post-write commit lists its files and supersedes the pre-write commit.
        changes = {
            n: x for n, x in changes.items() if "files" not in changes.get(n + 1, {})
        }
        for change in changes.values():
            # An append interrupted before recording its periods may have written to any of them.
            if change["periods"] is None:
                change["periods"] = list(self.folders())
        appends = [change for change in changes.values() if change["kind"] == "append"]
        keys = self.read({period for change in appends for period in change["periods"]})
        # Spark can prune files by name but not by load timestamp. File names are only reliable
        # if no append was interrupted and no bars were rewritten.
        if all("files" in change for change in changes.values()):
            keys = keys.filter(
                _file_name_filter(
                    [name for change in appends for name in change["files"]]
                )
            )
        if None not in (load_timestamps := {change["stamp"] for change in appends}):
            timestamp_literals = [
                lit(ts).cast("timestamp_ntz") for ts in sorted(load_timestamps)
            ]
            keys = keys.filter(col("loaded_at").isin(timestamp_literals))
        keys = keys.select(*BAR_KEY)
        if revisions := [
            n for n, change in changes.items() if change["kind"] == "revise"
        ]:
            keys = keys.union(self._revised_keys(*revisions)).distinct()
        periods = {
            period for change in changes.values() for period in change["periods"]
        }
        return BarChanges(keys, sorted(periods), bool(revisions))

    def append(
        self,
        bars: DataFrame,
        periods: Collection[int] | None = None,
        stamp: str | None = None,
    ) -> None:
        """Append bars that include ``loaded_at``. The caller must ensure keys are unique and new.

        If omitted, ``periods`` is inferred from the new files. Downstream tables identify the new
        bars by file name, then by the shared load timestamp ``stamp``, and otherwise fall back to
        recomputing the affected periods in full.
        """
        periods = None if periods is None else sorted(periods)
        self._follow()
        existing_files = self._file_names(periods)
        with self._noted(
            {"kind": "append", "periods": periods, "stamp": stamp}
        ) as metadata:
            _insert(bars, self.name, metadata["buckets"])
            new_files = sorted(self._file_names(periods) - existing_files)
            if periods is None:
                periods = collect_periods(
                    self._scan().filter(_file_name_filter(new_files))
                )
            metadata["change"].update(periods=periods, files=new_files)
        self._declared = self._note()

    def settle(self) -> None:
        """Commit any pending output of an interrupted append."""
        metadata = self._note()
        folder = self._rows_folder(metadata["base"])
        if files.has_pending_append(self.spark, folder):
            change = {
                key: value
                for key, value in metadata["change"].items()
                if key != "files"
            }
            with self._noted(
                change if change["kind"] == "append" else {"kind": "replace"}
            ):
                files.settle(self.spark, folder)

    def revise(self, updates: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Upsert ``updates``, which must include ``loaded_at``, and delete ``deleted_keys``.

        Only the affected partitions are rewritten, and they are committed atomically.
        """
        metadata = self._note()
        number = self.commits.begin()
        keys = updates.select(*BAR_KEY)
        keys = (
            keys if deleted_keys is None else keys.union(deleted_keys.select(*BAR_KEY))
        )
        keys.write.parquet(f"{self.commits.folder(number)}/keys")
        keys = self._revised_keys(number)
        periods = collect_periods(keys)
        # Join on ticker alone to use bucketing. Each set is bounded at one entry per calendar day.
        revised_dates = keys.groupBy("ticker").agg(collect_set("dt").alias("revised"))
        unchanged_bars = self.read(periods).join(revised_dates, "ticker", "left")
        unchanged_bars = unchanged_bars.filter(
            "revised IS NULL OR NOT array_contains(revised, dt)"
        )
        self._write(number, metadata["buckets"], unchanged_bars, updates)
        for period in periods:
            files.make_folder(
                self.spark, f"{self._rows_folder(number)}/period={period}"
            )
        moved_partitions = list(
            (dict(metadata["moved"]) | dict.fromkeys(periods, number)).items()
        )
        change = {"kind": "revise", "periods": periods}
        self.commits.seal(
            number, {**metadata, "moved": moved_partitions, "change": change}
        )
        self._follow()

    def replace(self, bars: DataFrame) -> None:
        """Overwrite the table with ``bars`` (including ``loaded_at``), adding buckets if needed."""
        base = self.commits.begin()
        buckets = max(self.buckets(), self.buckets_for(bars.count()))
        self._write(base, buckets, bars)
        self._switch(base, buckets, {"kind": "replace"})

    def compact(self, buckets: int | None = None) -> None:
        """Compact to one file per period and bucket, sizing ``buckets`` by row count if omitted."""
        self.settle()
        bars = self.read()
        checksum = compute_checksum(bars).first()
        base = self.commits.begin()
        buckets = buckets or self.buckets_for(checksum.rows)
        self._write(base, buckets, bars)
        compacted_bars = self.spark.read.schema(BRONZE_BARS).parquet(
            self._rows_folder(base)
        )
        require_matching_checksums(bars, compacted_bars, checksum)
        self._switch(base, buckets, _NO_CHANGE)

    def _note(self) -> dict:
        metadata = self.commits.latest()
        if not metadata:
            raise FileNotFoundError(f"no table has been created at {self.commits.path}")
        return metadata

    def _rows_folder(self, number: int) -> str:
        return f"{self.commits.folder(number)}/rows"

    def _folders(self, metadata: dict) -> dict[int, str]:
        names = files.list_names(self.spark, self._rows_folder(metadata["base"]))
        commit_by_period = {
            int(name.removeprefix("period=")): metadata["base"] for name in names
        }
        commit_by_period.update(metadata["moved"])
        return {
            period: f"{self._rows_folder(n)}/period={period}"
            for period, n in commit_by_period.items()
        }

    def _scan(self, periods: Collection[int] | None = None) -> DataFrame:
        bars = self.spark.table(self.name)
        return (bars if periods is None else bars.filter(period_filter(periods))).drop(
            "period"
        )

    def _file_names(self, periods: Collection[int] | None) -> set[str]:
        """List data file names, refreshing first because streams write from a separate session."""
        self.spark.catalog.refreshTable(self.name)
        return {path.rpartition("/")[2] for path in self._scan(periods).inputFiles()}

    def _revised_keys(self, *commit_numbers: int) -> DataFrame:
        folders = (f"{self.commits.folder(number)}/keys" for number in commit_numbers)
        return self.spark.read.schema("ticker string, dt date").parquet(*folders)

    @contextmanager
    def _noted(self, change: dict) -> Iterator[dict]:
        """Log an in-place change before and after the write so readers can't miss part of it."""
        metadata = {**self._follow(), "change": change}
        self.commits.seal(self.commits.begin(), metadata)
        yield metadata
        self.commits.seal(self.commits.begin(), metadata)
        self.spark.catalog.refreshTable(self.name)

    def _switch(self, base: int, buckets: int, change: dict) -> None:
        self.commits.seal(
            base, {"base": base, "moved": [], "buckets": buckets, "change": change}
        )
        self._follow()

    def _write(self, number: int, buckets: int, *dfs: DataFrame) -> None:
        """Write DataFrames to a commit's folder. Those read from this table need no shuffle."""
        staging_table = f"{self.name}_{uuid4().hex}"
        self._declare(staging_table, number, buckets)
        try:
            for bars in dfs:
                _insert(bars, staging_table, buckets)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _declare(self, name: str, base: int, buckets: int) -> None:
        schema_ddl = f"{BRONZE_BARS.toDDL()}, period INT"
        layout = (
            "PARTITIONED BY (period)"
            f" CLUSTERED BY (ticker) SORTED BY (ticker, dt) INTO {buckets} BUCKETS"
        )
        register_external_table(
            self.spark,
            name,
            schema_ddl,
            self._rows_folder(base),
            self.commits.path,
            layout,
        )

    def _follow(self) -> dict:
        """Sync the catalog with the latest commit, which another session may have written."""
        metadata = self._note()
        registered = self._declared
        if metadata == registered:
            return metadata
        if not registered or registered["base"] != metadata["base"]:
            self._declare(self.name, metadata["base"], metadata["buckets"])
            registered = {"moved": []}
        alter_table = f"ALTER TABLE {self.name}"
        folders = self._folders(metadata)
        partition_specs = [
            f"PARTITION (period = {n}) LOCATION {quote_sql_string(path)}"
            for n, path in folders.items()
        ]
        if partition_specs:
            self.spark.sql(
                f"{alter_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        for n, _ in dict(metadata["moved"]).items() - dict(registered["moved"]).items():
            self.spark.sql(
                f"{alter_table} PARTITION (period = {n}) SET LOCATION {quote_sql_string(folders[n])}"
            )
        self.spark.catalog.refreshTable(self.name)
        self._declared = metadata
        return metadata


def _file_name_filter(file_names: list[str]) -> Column:
    return col("_metadata.file_name").isin(file_names)


def _insert(bars: DataFrame, table: str, buckets: int) -> None:
    bucketed_bars = bars.select(*BRONZE_BARS.names).repartition(buckets, "ticker")
    bucketed_bars.select("*", period_of()).write.insertInto(table)
