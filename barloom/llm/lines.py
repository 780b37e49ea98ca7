"""Remove boilerplate by deduplicating long lines that appear in many documents.

Document frequencies are stored in a sharded index. In each shard, a minimal perfect hash maps line
hashes into arrays of fingerprints, counts and keepers (the ID of the document that retains the
line). Documents probe those arrays, so lines are never joined and line text is never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    sequence,
)

from barloom.functions.skew import find_skewed_keys
from barloom.llm.perfect_hash import PerfectHash
from barloom.llm.rows import (
    ROW_KEY,
    annotate,
    join_on_row_key,
    flat_map_chunks,
    row_id,
    row_key_columns,
    text,
)
from barloom.llm.texts import list_array
from barloom.sources.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
MAX_BROADCAST_BYTES = 64 << 20

_RESULT_SCHEMA = "n_lines long, n_dropped long, clean_text string"
_PROBES_PER_TASK = 1_000_000
_MIN_SHARDS = 16


class LineShard:
    """For each line hash of one shard, its number of documents and the largest id among them."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, keeper_ids: np.ndarray
    ) -> None:
        self.hash = PerfectHash(keys)
        slot_order = np.argsort(self.hash.slots(keys))
        self.fingerprints = keys[slot_order, 1]
        self.counts = counts[slot_order].astype(np.min_scalar_type(counts.max()))
        self.keepers = keeper_ids[slot_order]

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each key's document count and keeper ID. Missing keys have a count of 0."""
        slots = self.hash.slots(keys)
        found = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return self.counts[slots] * found, self.keepers[slots]

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop: common lines outside their keeper document."""
        counts, keeper_ids = self.probe(keys)
        return (counts >= min_documents) & (keeper_ids != doc_ids)


class LineIndex(NamedTuple):
    """A table of serialized `LineShard` objects, with the shard count and total size in bytes."""

    table: DataFrame
    shards: int
    nbytes: int


def remove_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the lines that ``min_documents`` share, except in the one with the largest id.

    Adds ``n_lines``, ``n_dropped`` and ``clean_text``. Lines are compared without white space at
    their ends and with A to Z lower-cased, and stay if they then have under ``min_chars`` code
    points. A null or empty text is one empty line and stays as it is. Rows with the same id count
    as one document, as do all with a null id, which is the smallest. No rows give no rows.

    An index of up to ``max_broadcast_bytes`` goes to the documents, which are not shuffled at all.
    Beyond that the probes go to the shards. The result is the same.
    """
    index = build_line_index(docs, min_chars, min_count=min(min_documents, 2))
    if index.nbytes <= max_broadcast_bytes:
        shards = {
            shard_id: cloudpickle.loads(data)
            for shard_id, data in index.table.collect()
        }
        probe = partial(_probe_and_drop, shards, index.shards, min_chars, min_documents)
        cleaned_df = annotate(
            docs, probe, _RESULT_SCHEMA, row_id(), chunk_bytes=16 << 20
        )
    else:
        dropped_df = _probe_shards(_line_hashes(docs, min_chars), index, min_documents)
        cleaned_df = annotate(
            join_on_row_key(docs, dropped_df),
            _drop_lines,
            _RESULT_SCHEMA,
            col("n_dropped"),
        )
    return cleaned_df.withColumn("clean_text", coalesce("clean_text", "text"))


def build_line_index(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_count: int = 1,
    shard_size: int = 1_000_000,
) -> LineIndex:
    """Count documents per distinct line and index lines with a count of at least ``min_count``.

    A ``min_count`` of 2 is lossless: a line missing from its shard occurs in exactly one document.
    """
    counts = (
        _line_hashes(docs, min_chars)
        .groupBy("high", "low")
        .agg(count_distinct("row_id").alias("count"), F.max("row_id").alias("keeper"))
    )
    counts = materialize(counts.filter(col("count") >= min_count), "line-counts")
    shard_count = max(counts.count() // shard_size + 1, _MIN_SHARDS)

    def build_shard(lines: pa.Table) -> pa.Table:
        shard = LineShard(
            _hash_keys(lines), lines["count"].to_numpy(), lines["keeper"].to_numpy()
        )
        return pa.table(
            {"shard": lines["shard"][:1], "data": [cloudpickle.dumps(shard)]}
        )

    grouped = _with_shard(counts, shard_count).groupBy("shard")
    table = materialize(
        grouped.applyInArrow(build_shard, "shard long, data binary"), "line-index"
    )
    return LineIndex(
        table, shard_count, table.agg(F.sum(length("data"))).first()[0] or 0
    )


def _probe_shards(lines: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Return the line numbers to drop per row key. Skewed shards are salted and replicated."""
    probes_df = materialize(_with_shard(lines, index.shards), "line-probes")
    skewed_df = find_skewed_keys(probes_df, ["shard"], _PROBES_PER_TASK)
    replica_count = coalesce("_parts", lit(1))
    probes_df = probes_df.join(skewed_df, "shard", "left")
    probes_df = probes_df.withColumn(
        "copy", pmod(F.hash(*ROW_KEY, "line"), replica_count)
    )
    shards_df = index.table.join(skewed_df, "shard", "left")
    shards_df = shards_df.withColumn(
        "copy", explode(sequence(lit(0), replica_count - 1))
    )

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        if len(probes) and len(shard_table):
            shard = cloudpickle.loads(shard_table["data"][0].as_py())
            drop_mask = shard.drops(
                _hash_keys(probes), probes["row_id"].to_numpy(), min_documents
            )
        return probes.select([*ROW_KEY, "line"]).filter(drop_mask)

    dropped_df = (
        probes_df.drop("_parts")
        .groupBy("shard", "copy")
        .cogroup(shards_df.drop("_parts").groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "row_id long, row_hash long, line int")
    )
    return dropped_df.groupBy(*ROW_KEY).agg(collect_set("line").alias("n_dropped"))


def _probe_and_drop(
    shards: dict[int, LineShard],
    shard_count: int,
    min_chars: int,
    min_documents: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> list:
    doc_idx, line_idx, keys = _hash_long_lines(texts, min_chars)
    shard_ids = keys[:, 0].view(np.int64) % shard_count
    line_doc_ids = doc_ids.to_numpy()[doc_idx]
    drop_mask = np.zeros(len(doc_idx), bool)
    for shard_id, shard in shards.items():
        in_shard = np.flatnonzero(shard_ids == shard_id)
        drop_mask[in_shard] = shard.drops(
            keys[in_shard], line_doc_ids[in_shard], min_documents
        )
    return _drop_lines(
        texts, list_array(line_idx[drop_mask], doc_idx[drop_mask], len(texts))
    )


def _drop_lines(texts: pa.Array, numbers: pa.Array) -> list:
    results = []
    for lines, dropped in zip(_split_lines(texts), numbers.to_pylist()):
        dropped = set(dropped or ())
        clean_lines = (
            line for line_idx, line in enumerate(lines) if line_idx not in dropped
        )
        results.append(
            (len(lines), len(dropped), b"\n".join(clean_lines) if dropped else None)
        )
    return list(zip(*results))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batch: pa.RecordBatch) -> list:
        doc_idx, line_idx, keys = _hash_long_lines(batch["text"], min_chars)
        return [
            *(batch[name].take(doc_idx) for name in ROW_KEY),
            line_idx,
            *keys.view(np.int64).T,
        ]

    schema = "row_id long, row_hash long, line int, high long, low long"
    return flat_map_chunks(
        docs.select(*row_key_columns(), text().alias("text")), hash_lines, schema
    )


def _hash_long_lines(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, line number and 128-bit hash of lines meeting ``min_chars``."""
    doc_indices, line_indices, hashes = [], [], []
    for doc_idx, lines in enumerate(_split_lines(texts)):
        for line_idx, line in enumerate(lines):
            normalized = line.strip().lower()
            if (
                len(normalized) >= 4 * min_chars
                or len(normalized.decode()) >= min_chars
            ):
                doc_indices.append(doc_idx)
                line_indices.append(line_idx)
                hashes.append(xxhash.xxh3_128_digest(normalized))
    keys = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)
    return np.array(doc_indices, np.int64), np.array(line_indices, np.int32), keys


def _split_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    return (
        (data or b"").split(b"\n") for data in texts.cast(pa.large_binary()).to_pylist()
    )


def _hash_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _with_shard(lines: DataFrame, shards: int) -> DataFrame:
    return lines.withColumn("shard", pmod("high", lit(shards)))
