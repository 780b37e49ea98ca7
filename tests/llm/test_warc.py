"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from base64 import b32encode
from io import BytesIO
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barloom.llm.warc import (
    coalesce_reads,
    resolve_revisits,
    index_warc,
    read_records,
    write_warc,
)
from barloom.llm.warc_format import (
    Record,
    decode_record,
    encode_record,
    gzip_members,
    parse_record,
)
from tests.llm.corpus import assert_rows

DUPLICATE_TEXT = "é" * 50

# (page_id, url, html, expected record_type, expected refers_to)
PAGES = [
    (5, "http://a.test/5", DUPLICATE_TEXT, "revisit", 2),
    (2, "http://a.test/2", DUPLICATE_TEXT, "response", None),
    (2, "http://a.test/2", DUPLICATE_TEXT, "response", None),
    (None, "http://a.test/ü", DUPLICATE_TEXT, "revisit", 2),
    (6, "http://a.test/6", "x" * 99, "response", None),
    (7, "http://a.test/7", "x" * 99, "response", None),
    (7, "", "\r\n\r\nWARC/1.1\r\n\x00", "response", None),
    (8, None, None, "response", None),
    (None, "http://a.test/9", "", "response", None),
    (10, "http://a.test/10", "<p>long</p>" * 500_000, "response", None),
    *((n, f"http://b.test/{n}", DUPLICATE_TEXT, "revisit", 2) for n in range(100, 300)),
]


def pages(spark, rows):
    schema = "page_id long, url string, html string"
    df = spark.createDataFrame([row[:3] for row in rows], schema)
    return df.withColumns({name: lit("mine") for name in ("payload", "offset", "id")})


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive 100%"
    return archive_dir, write_warc(
        pages(spark, PAGES), str(archive_dir), max_file_bytes=5_000
    )


def test_all_pages_round_trip(archive):
    records_df = read_records(archive[1])
    records_df = resolve_revisits(records_df, records_df, "payload")
    expected = [
        (page_id, url, (html or "").encode(), *rest)
        for page_id, url, html, *rest in PAGES
    ]
    assert_rows(
        records_df.select("page_id", "url", "payload", "record_type", "refers_to"),
        expected,
    )


def test_files_are_standard_gzipped_warc_and_fully_indexed(archive):
    archive_dir, index_df = archive
    sizes = index_df.groupBy("file").agg(F.sum("length")).collect()
    files = {path.name: path.read_bytes() for path in archive_dir.glob("records/*")}
    assert {Path(name).name: size for name, size in sizes} == {
        k: len(v) for k, v in files.items()
    }
    text = gzip.decompress(b"".join(files.values())).decode()
    assert text.startswith("WARC/1.1\r\n") and text.count("\r\nWARC-Type: ") == len(
        PAGES
    )
    (referenced_id,) = set(re.findall(r"WARC-Refers-To: (\S+)", text))
    assert f"WARC-Type: response\r\nWARC-Record-ID: {referenced_id}" in text


def test_reads_only_selected_records(archive):
    selected_df = archive[1].filter("url IN ('http://a.test/6', 'http://b.test/200')")
    assert_rows(
        read_records(selected_df).select("page_id", "payload_bytes"),
        [(6, 99), (200, 100)],
    )


def test_coalesces_adjacent_reads_within_gap_and_size_limits():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 95),
        ("b", 136, 1),
    ]
    assert list(map(len, coalesce_reads(byte_ranges, max_gap=5, max_size=100))) == [
        2,
        1,
        1,
        1,
    ]


def test_prevents_url_header_injection_and_detects_digest_mismatch():
    digest = hashlib.sha256(b"right").hexdigest()
    record = Record(
        1, "http://a.test/\r\nWARC-Type: x", "response", None, digest, 5, b"right"
    )
    decoded = decode_record(encode_record(record, "2024-01-01T00:00:00Z"))
    assert decoded == record._replace(url="http://a.test/%0D%0AWARC-Type:%20x")
    with pytest.raises(ValueError, match="digest"):
        decode_record(
            encode_record(record._replace(payload=b"wrong"), "2024-01-01T00:00:00Z")
        )


def test_rebuilt_index_matches_written_index(spark, archive):
    archive_dir, index_df = archive
    assert_rows(index_warc(spark, str(archive_dir)), map(tuple, index_df.collect()))


def make_warc_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    body = b"\xff\n\n<p>page</p>"
    content_type_header = "Content-Type: application/http; msgtype=response"
    sha1 = hashlib.sha1(body)
    uri_header = "WARC-Target-URI: <http://a.test/>"
    digest_header = f"WARC-Payload-Digest: sha1:{b32encode(sha1.digest()).decode()}"
    records = [
        make_warc_record("warcinfo", b"software: none"),
        make_warc_record(
            "response",
            b"HTTP/1.0 200 OK\nServer: caf\xe9\n\n" + body,
            content_type_header,
            uri_header,
            digest_header,
        ),
        make_warc_record(
            "revisit", b"", content_type_header, uri_header, digest_header
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_records(index_warc(spark, str(tmp_path)))
    records_df = resolve_revisits(records_df, records_df, "payload")
    assert_rows(
        records_df.select("record_type", "url", "payload_digest", "payload"),
        [
            (
                "warcinfo",
                None,
                hashlib.sha256(b"software: none").hexdigest(),
                b"software: none",
            ),
            ("response", "http://a.test/", sha1.hexdigest(), body),
            ("revisit", "http://a.test/", sha1.hexdigest(), body),
        ],
    )


@pytest.mark.parametrize("step", [1, 7, 23, 1000])
def test_finds_gzip_members_across_chunk_boundaries(step):
    first = gzip.compress(b"one")
    second = gzip.compress(b"other" * 99)
    members = list(gzip_members(BytesIO(first + second), step))
    assert members == [
        (0, len(first), b"one"),
        (len(first), len(second), b"other" * 99),
    ]


def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path):
    record = make_warc_record("resource", b"text")
    with pytest.raises(ValueError, match="exactly one whole record"):
        parse_record(record * 2)
    (tmp_path / "short.warc.gz").write_bytes((gzip.compress(record) * 2)[:-3])
    with pytest.raises(
        PythonException, match="short.warc.gz: the record at byte .* is cut off"
    ):
        index_warc(spark, str(tmp_path))


def test_empty_directory_produces_empty_index(spark, tmp_path):
    assert index_warc(spark, str(tmp_path)).isEmpty()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert read_records(write_warc(pages(spark, []), str(tmp_path))).isEmpty()
