"""Write pages to indexed WARC archives and read selected records through the index.

An archive folder contains ``records/*.warc.gz`` and a Parquet ``index`` with the file, offset,
length, URL and digest of every record. Each task attempt writes uniquely named files, and only
attempts that Spark commits appear in the index, so task failures and retries are safe.
Use `index_warc` to build the same index for external archives.
"""

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    make_valid_utf8,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.functions.skew import salted_join
from barloom.llm.warc_format import (
    Record,
    decode_record,
    encode_record,
    gzip_members,
    parse_record,
)
from barloom.sources import files
from barloom.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 4 << 20

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS + _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

RecordLocation = tuple[str, int, int]


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page ID is written as a
    response and the others as revisits. Rows tied for that ID are all responses, and null IDs sort
    last. A null ``html`` becomes an empty payload, and a null ``url`` round-trips as null. Other
    columns are ignored, and empty input produces an empty index. ``folder`` must not already
    contain an archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    files.make_folder(spark, f"{folder}/records")
    write_partition = partial(_write_files, f"{folder}/records", date, max_file_bytes)
    records = _as_records(pages, min_revisit_bytes)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which can be filtered and passed to `read_records`."""
    folder = files.qualify_path(spark, folder)
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    return index.withColumn("file", concat(lit(f"{folder}/records/"), "file"))


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all ``*.warc.gz`` files under a folder once, and return an index for `read_records`.

    Each file is streamed record by record in a single task, and payloads never leave that task. All
    record types are indexed; records not written by `write_warc` have null page IDs. Declared
    digests are not verified until the record is read. A file that is corrupt or not compressed per
    record fails the job with an error naming the file. The index is empty if there are no files.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    paths = spark.read.load(folder, "binaryFile", **options).select("path")
    return materialize(
        paths.mapInArrow(_index_files, from_arrow_schema(_INDEX_SCHEMA)), "warc-index"
    )


def read_records(
    index: DataFrame,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Read the record for each row of ``index`` and verify its digest.

    Only record locations are shuffled, partitioned by file and byte range. After sorting, records
    up to ``max_gap_bytes`` apart are coalesced into one read. Revisits have a null payload.
    """
    offset_bucket = expr(f"offset DIV {max_read_bytes}")
    parallelism = max(
        index.sparkSession.sparkContext.defaultParallelism, len(index.inputFiles())
    )
    locations = index.select("file", "offset", "length").repartition(
        4 * parallelism, "file", offset_bucket
    )
    read_partition = partial(_read_locations, max_gap_bytes, max_read_bytes)
    return locations.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, responses: DataFrame, *columns: str
) -> DataFrame:
    """Populate ``columns`` for each revisit in ``records`` from a response with the same digest.

    The columns should depend only on the payload, since any matching response may be used. They are
    null if no response matches.
    """
    originals = responses.where("record_type = 'response'").groupBy("payload_digest")
    originals = originals.agg(*(first(name).alias(name) for name in columns))
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    resolved = salted_join(revisits, originals, ["payload_digest"], "left")
    return records.where("record_type != 'revisit'").unionByName(resolved)


def coalesce_reads(
    locations: Iterable[RecordLocation], max_gap: int, max_size: int
) -> Iterator[list[RecordLocation]]:
    """Group sorted locations into range reads. Only single-record reads may exceed ``max_size``."""
    group: list[RecordLocation] = []
    for file, offset, length in locations:
        if group:
            (_, first_offset, _), (last_file, last_offset, last_length) = (
                group[0],
                group[-1],
            )
            within_gap = (
                file == last_file and offset - last_offset - last_length <= max_gap
            )
            if not within_gap or offset + length - first_offset > max_size:
                yield group
                group = []
        group.append((file, offset, length))
    if group:
        yield group


def _as_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Convert pages to records, deduplicating on digests to avoid skew from identical payloads."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sha2(payload, 256).alias("payload_digest"),
        F.length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
    )
    candidates = captures.where(col("payload_bytes") >= min_revisit_bytes)
    digests = materialize(
        candidates.select("page_id", "payload_digest").distinct(), "payload-digests"
    )
    duplicates = digests.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("count")
    )
    duplicates = materialize(duplicates.where("count > 1"), "shared-payloads")
    revisits = salted_join(digests, duplicates, ["payload_digest"], counts=duplicates)
    revisits = revisits.where("page_id IS DISTINCT FROM refers_to")
    revisits = revisits.selectExpr(
        "page_id AS id", "payload_digest AS digest", "refers_to"
    )
    is_revisit = col("refers_to").isNotNull()
    return (
        captures.join(
            revisits, expr("page_id <=> id AND payload_digest = digest"), "left"
        )
        .withColumn("record_type", when(is_revisit, "revisit").otherwise("response"))
        .withColumn("payload", when(~is_revisit, col("payload")))
        .select(*Record._fields)
    )


def _write_files(
    folder: str, date: str, max_file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_and_index(records: Iterator[Record]) -> Iterator[tuple]:
        filesystem, path = _resolve_filesystem(folder)
        record = next(records, None)
        while record:
            name, offset = f"{uuid4().hex}.warc.gz", 0
            with filesystem.open_output_stream(
                f"{path}/{name}", None, buffer_size=1 << 20
            ) as file:
                while record and offset < max_file_bytes:
                    length = file.write(encode_record(record, date))
                    yield *record[:-1], name, offset, length
                    record, offset = next(records, None), offset + length

    for chunk in batched(
        write_and_index(map(Record._make, _iter_rows(batches))), 10_000
    ):
        yield _to_record_batch(chunk, _INDEX_SCHEMA)


def _index_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (uri,) in _iter_rows(batches):
        name = unquote(uri)
        filesystem, path = _resolve_filesystem(name)
        with filesystem.open_input_stream(
            path, None, buffer_size=MAX_READ_BYTES
        ) as file:
            entries = (
                (*parse_record(data, verify=False)[:-1], name, offset, length)
                for offset, length, data in gzip_members(file)
            )
            try:
                yield from (
                    _to_record_batch(chunk, _INDEX_SCHEMA)
                    for chunk in batched(entries, 10_000)
                )
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(f"cannot index {name}: {error}") from error


def _read_locations(
    max_gap: int, max_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for locations in coalesce_reads(_iter_rows(batches), max_gap, max_size):
        (name, first_offset, _), (_, last_offset, last_length) = (
            locations[0],
            locations[-1],
        )
        filesystem, path = _resolve_filesystem(name)
        with filesystem.open_input_file(path) as file:
            data = memoryview(
                file.read_at(last_offset + last_length - first_offset, first_offset)
            )
        for chunk in batched(locations, 1_000):
            members = (
                data[offset - first_offset :][:length] for _, offset, length in chunk
            )
            yield _to_record_batch(map(decode_record, members), _RECORD_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path, which is not percent-encoded."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    authority, _, path = path.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
