"""A Parquet table that supports upserts and deletes by key."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, struct
from pyspark.sql.types import StructType

from barloom.functions.periods import period_filter, period_of
from barloom.sources import files
from barloom.sources.commits import CommitLog
from barloom.sources.scratch import create_empty_dataframe

Tag = str | int

_UNTAGGED = "untagged"
_EMPTY_MANIFEST = {"tag": None, "periods": [], "changes": []}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one base partition per period, plus folders of later changes.

    An update's cost scales with the rows it changes. After ``compact_after`` updates, compaction
    rewrites only the affected partitions. A period spans ``period_days`` days of the key column
    ``dt``, or the whole table if unset. Files are never overwritten, so a failed job leaves the
    table unchanged and concurrent readers are unaffected. Only one writer is allowed at a time. A
    ``tag`` identifies a write so that a retry can check whether it was already committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    period_days: int | None = None
    compact_after: int = 20

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.last_tag() is not None

    def last_tag(self) -> Tag | None:
        """Return the tag of the latest write."""
        return self._state()["tag"]

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, pruning partitions to ``periods`` if given."""
        manifest = self._state()
        base_df = self._scan(
            self._period_folders(manifest, periods), self.schema.toDDL()
        )
        if not manifest["changes"]:
            return base_df
        changes = self._changes(manifest)
        keys = list(self.keys)
        if periods is not None:
            changes = changes.filter(period_filter(periods))
        unchanged_df = base_df.join(changes, keys, "left_anti")
        if len(manifest["changes"]) > 1:
            changes = changes.withColumn("recency", expr(self._recency())).filter(
                "recency = 1"
            )
        return (
            changes.filter("NOT deleted")
            .select(*self.schema.names)
            .unionByName(unchanged_df)
        )

    def as_query(self) -> str:
        """Return the SQL equivalent of `read` for a view, pinned to the current table version."""
        manifest = self._state()
        columns = ", ".join(self.schema.names)

        def build_scan_sql(folders: list[str]) -> str:
            relative_paths = ",".join(
                folder.removeprefix(f"{self.path}/") for folder in folders
            )
            return (
                "parquet.`"
                + f"{self.path}/{{{relative_paths}}}".replace("`", "``")
                + "`"
            )

        null_columns = (
            f"CAST(NULL AS {x.dataType.simpleString()}) AS {x.name}"
            for x in self.schema
        )
        folders = self._period_folders(manifest)
        base_sql = (
            build_scan_sql(folders)
            if folders
            else f"(SELECT {', '.join(null_columns)} WHERE false)"
        )
        if not manifest["changes"]:
            return f"SELECT {columns} FROM {base_sql}"
        changes_sql = build_scan_sql(
            [self._rows_folder(number) for number in manifest["changes"]]
        )
        return (
            f"SELECT {columns} FROM {base_sql} ANTI JOIN {changes_sql} USING ({', '.join(self.keys)})"
            f" UNION ALL SELECT {columns} FROM (SELECT *, {self._recency()} AS recency"
            f" FROM {changes_sql}) WHERE recency = 1 AND NOT deleted"
        )

    def replace_all(self, df: DataFrame, tag: Tag = _UNTAGGED) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._write_periods(self._with_period(df), [], tag)

    def upsert(
        self, df: DataFrame, tag: Tag = _UNTAGGED, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete ``deleted_keys``.

        Keys in ``df`` must be unique and must not appear in ``deleted_keys``.
        """
        changes = df.withColumn("deleted", lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(*self.keys, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._change(changes, tag)

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, tag: Tag = _UNTAGGED
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the difference."""
        keys = list(self.keys)
        values = struct(*(name for name in self.schema.names if name not in keys))
        changes = (
            old_df.select(*keys, values.alias("_old"))
            .join(new_df.select(*keys, values.alias("_new")), keys, "full")
            .filter("_old IS DISTINCT FROM _new")
            .select(*keys, "_new.*", col("_new").isNull().alias("deleted"))
        )
        self._change(changes, tag)

    def compact(self) -> None:
        """Merge all changes into the affected base partitions so that reads need no join."""
        manifest = self._state()
        if manifest["changes"]:
            affected_periods = set(
                self._changes(manifest).agg(collect_set("period")).first()[0]
            )
            df = self._with_period(self.read(affected_periods)).hint(
                "rebalance", "period"
            )
            unchanged_partitions = [
                entry
                for entry in manifest["periods"]
                if entry[0] not in affected_periods
            ]
            self._write_periods(df, unchanged_partitions, manifest["tag"])

    def obsolete_folders(self) -> list[str]:
        """Return the unreferenced data folders, which a retention job may delete."""
        manifest = self._state()
        active_commits = {
            *manifest["changes"],
            *(number for _, number in manifest["periods"]),
        }
        folders = (
            self._rows_folder(n)
            for n in range(manifest.get("number", 0))
            if n not in active_commits
        )
        return [folder for folder in folders if files.exists(self.spark, folder)]

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _state(self) -> dict:
        """Return the manifest: the last ``tag`` and the commits for ``periods`` and ``changes``."""
        return self._commits.latest() or _EMPTY_MANIFEST

    def _rows_folder(self, number: int) -> str:
        return f"{self._commits.folder(number)}/rows"

    def _period_folders(
        self, manifest: dict, periods: Collection[int] | None = None
    ) -> list[str]:
        return [
            f"{self._rows_folder(number)}/period={period}"
            for period, number in manifest["periods"]
            if periods is None or period in periods
        ]

    def _scan(self, folders: list[str], schema_ddl: str) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, StructType.fromDDL(schema_ddl))
        return self.spark.read.schema(schema_ddl).parquet(*folders)

    def _changes(self, manifest: dict) -> DataFrame:
        schema_ddl = f"{self.schema.toDDL()}, deleted boolean, period int, commit int"
        return self._scan(
            [self._rows_folder(number) for number in manifest["changes"]], schema_ddl
        )

    def _recency(self) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY `commit` DESC)"

    def _with_period(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        period = (
            period_of("dt", self.period_days)
            if self.period_days
            else lit(0).alias("period")
        )
        return df.select(*self.schema.names, *extra_columns, period)

    def _change(self, changes: DataFrame, tag: Tag) -> None:
        if len(self._state()["changes"]) >= self.compact_after:
            self.compact()
        manifest = self._state()
        number = self._commits.begin()
        df = self._with_period(changes, "deleted").withColumn("commit", lit(number))
        df.sortWithinPartitions("period", *self.keys).write.parquet(
            self._rows_folder(number)
        )
        self._commits.seal(
            number, {**manifest, "tag": tag, "changes": [*manifest["changes"], number]}
        )

    def _write_periods(
        self, df: DataFrame, unchanged_partitions: list, tag: Tag
    ) -> None:
        number = self._commits.begin()
        folder = self._rows_folder(number)
        df.sortWithinPartitions("period", *self.keys).write.parquet(
            folder, partitionBy="period"
        )
        names = files.list_names(self.spark, folder)
        new_partitions = [[int(name.removeprefix("period=")), number] for name in names]
        self._commits.seal(
            number,
            {
                "tag": tag,
                "periods": unchanged_partitions + new_partitions,
                "changes": [],
            },
        )
