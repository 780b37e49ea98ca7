"""Read and write the landing zone, the directories where feed clients deliver raw files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    pmod,
    replace,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from barloom.schemas import (
    BAR_HISTORY,
    CORRUPT_RECORD_COLUMN,
    HISTORY_FILES,
    QUOTE_PAYLOADS,
    TEXT,
)
from barloom.sources.splits import repartition_small_scan

# By default, text formats truncate timestamps to milliseconds and conflate empty strings with null.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": r"\N",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {**_CSV_OPTIONS, "enforceSchema": "false"},
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}
_MAX_FILE_AGE = "36500d"
_GLOB_METACHARACTERS = re.compile(r"[\\{}\[\]*?]")

FILE_FORMATS = tuple(_READ_OPTIONS)


@dataclass(frozen=True)
class Landing:
    """The landing directory of one feed. The schema is always explicit, never inferred.

    A malformed CSV or JSON record fails the job. With ``lenient``, which the quote and bar feeds
    use, it becomes a row of nulls with the raw text in ``damaged_line`` and is quarantined on load.
    """

    path: str
    schema: StructType
    file_format: str = "parquet"
    lenient: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"{self.file_format!r} is not one of {', '.join(FILE_FORMATS)}"
            )

    @classmethod
    def quotes(cls, path: str, file_format: str = "json") -> "Landing":
        """Return a source of quote feed responses, with the requested ticker and receipt time."""
        return cls(path, QUOTE_PAYLOADS, file_format, lenient=True)

    @classmethod
    def history(cls, path: str, file_format: str = "parquet") -> "Landing":
        """Return a source of daily bars from the history feed."""
        return cls(path, BAR_HISTORY, file_format, lenient=True)

    @classmethod
    def history_files(cls, path: str, file_format: str = "parquet") -> "Landing":
        """Return a source of raw CSV downloads from the history feed, one file per row."""
        return cls(path, HISTORY_FILES, file_format)

    def files(self, spark: SparkSession) -> DataFrame:
        """Return the ``path`` of every file in the landing directory."""
        return spark.read.load(self.path, "binaryFile").select("path")

    def read(
        self, spark: SparkSession, file_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all landed files, or only ``file_paths`` if given."""
        paths = (
            self.path
            if file_paths is None
            else [_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in file_paths]
        )
        reader = spark.read.options(**self._read_options())
        df = reader.load(paths, self.file_format, self._read_schema())
        return (
            repartition_small_scan(df)
            if self.file_format == "parquet"
            else self._blanked(df)
        )

    def stream(
        self, spark: SparkSession, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the files as a stream, oldest first. No file is skipped because of its age."""
        reader = spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, **self._read_options()
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return self._blanked(
            reader.load(self.path, self.file_format, self._read_schema())
        )

    def land(self, df: DataFrame) -> None:
        """Append ``df`` to the landing directory as new files."""
        options = _WRITE_OPTIONS[self.file_format]
        df.select(*self.schema.names).write.save(
            self.path, self.file_format, "append", **options
        )

    def _read_options(self) -> dict[str, str]:
        mode = "PERMISSIVE" if self.lenient else "FAILFAST"
        options = {"mode": mode, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
        return {**_READ_OPTIONS[self.file_format], **options}

    def _read_schema(self) -> StructType:
        if self.lenient and self.file_format != "parquet":
            return StructType([*self.schema, StructField(CORRUPT_RECORD_COLUMN, TEXT)])
        return self.schema

    def _blanked(self, df: DataFrame) -> DataFrame:
        """Null out the data columns of corrupt records, as partially parsed values are unreliable."""
        if CORRUPT_RECORD_COLUMN not in df.columns:
            return df
        is_well_formed = col(CORRUPT_RECORD_COLUMN).isNull()
        return df.withColumns(
            {name: when(is_well_formed, col(name)) for name in self.schema.names}
        )


def read_saved_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``<ticker>.csv`` files, one per row, using modification time as arrival order.

    Spark skips empty files and names that start with a dot or an underscore, and cannot read
    names containing a colon. Use `Landing.history_files` to ingest downloads for those tickers.
    """
    reader = spark.read.options(
        pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    files_df = reader.text(folder, wholetext=True)
    # The file name is URL-encoded, except that plus signs are literal.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    modified_at = col("_metadata.file_modification_time")
    tiebreaker = pmod(xxhash64("_metadata.file_path"), lit(10**6))
    return files_df.select(
        (unix_millis(modified_at) * 10**6 + tiebreaker).alias("file_id"),
        left(file_name, length(file_name) - len(".csv")).alias("ticker"),
        modified_at.cast("timestamp_ntz").alias("fetched_at"),
        col("value").alias("body"),
    )
