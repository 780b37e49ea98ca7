"""Predefined reports that each run one operator over a full table and summarize its output.

``folder`` holds ``documents``, ``pages``, ``benchmark`` and ``labels``, each as ``<name>.parquet``.
Texts and token ids are reported as checksums, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from barloom.llm import (
    decontamination,
    lines,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    toxicity,
    warc,
)
from barloom.sources.scratch import materialize, make_scratch_folder
from barloom.sources.splits import repartition_small_scan


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder, repartitioning small scans to avoid idle cores."""
    return repartition_small_scan(spark.read.parquet(f"{folder}/{name}.parquet"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    pieces = packing.tokenize_and_split(read_table(spark, folder, "documents"))
    columns = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return packing.place_pieces(
        pieces, max_padding=packing.MAX_PADDING, columns=columns
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main quality signals and whether it passes the weighted rule vote."""
    scored = quality.score_quality(read_table(spark, folder, "documents"))
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *signals, "base_failed", "kept", "p_good")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and checksum the rest."""
    cleaned = substrings.remove_repeated_substrings(
        read_table(spark, folder, "documents")
    )
    kept_text = trim(
        regexp_replace("clean_text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(kept_text).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to scratch WARC files, read them back and report payload metadata."""
    index = warc.write_warc(
        read_table(spark, folder, "pages"), make_scratch_folder(spark, "warc")
    )
    payload_stats = {
        "size": length("payload").cast("long"),
        "sha256": sha2("payload", 256),
    }
    records = warc.read_records(index).withColumns(payload_stats).drop("payload", "url")
    records = materialize(records, "archived-pages")
    return warc.resolve_revisits(records, records, *payload_stats).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "sha256 AS payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pii_report(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Report PII pattern counts by kind, and all spans using a tagger trained on ``examples``."""

    def format_spans(column: str) -> Column:
        return expr(
            f"array_join(transform({column}, s -> s.kind||':'||s.start||':'||s.end), ',')"
        )

    counts = (
        expr(f"bigint(size(filter(base_spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    )
    return pii.detect_pii(docs, pii.train_tagger(examples)).select(
        "doc_id",
        *counts,
        _sha256(format_spans("base_spans")).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_chain(spark: SparkSession, folder: str) -> toxicity.ClassifierChain:
    """Train a classifier chain on the folder's labels: ``spam`` (low quality), then ``toxic``."""
    labels = read_table(spark, folder, "labels").withColumn("spam", 1 - col("quality"))
    return toxicity.train_chain(
        read_table(spark, folder, "documents"), labels, ["spam", "toxic"]
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's predicted probabilities and whether it is rejected as toxic."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity_chain(spark, folder), reject=["toxic"]
    )
    return scored.select("doc_id", "toxic", "p_toxic", "p_spam")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines removed from each document, and checksum the rest."""
    cleaned = lines.remove_common_lines(read_table(spark, folder, "documents"))
    checksum = _sha256(col("clean_text")).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", checksum)


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
