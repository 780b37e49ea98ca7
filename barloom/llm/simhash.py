"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are joined by `barloom.llm.hamming_trie`. To distribute the join, the 64 bits
are split into more blocks than the maximum Hamming distance, so any two fingerprints within that
distance match on some combination of blocks. Each combination is the prefix of a trie whose
subtries are joined independently. There are no false negatives.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from barloom.functions.components import connected_components
from barloom.functions.skew import salted_join, split_into_tiles
from barloom.llm.arrays import enumerate_segments, split_ranges, sizes_to_offsets
from barloom.llm.hamming_trie import link_fingerprints
from barloom.llm.hashing import hash_ranges
from barloom.llm.rows import ROW_KEY, annotate, row_key_columns, shuffle_partitions
from barloom.llm.texts import Words
from barloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_ROWS_PER_JOIN = 250_000
_SUBTRIE_SIZE = 512
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the XXH64 hashes of a document's shingles.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text shorter than
    ``shingle_words`` is one shingle. Null texts and texts without words get fingerprint 0, and
    tied bits are 0.
    """
    return annotate(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components of fingerprints linked within Hamming distance
    ``max_distance``, so all texts without words form one group. Duplicate rows are preserved. Rows
    with a null id are linked normally, but ``component_id`` is null only if all ids in the group
    are. Other columns are ignored, and empty input gives empty output.
    """
    members, representatives = _group_fingerprints(docs, shingle_words, max_distance)
    grouped = salted_join(members, representatives, ["fingerprint"])
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to the single row with the smallest id.

    Ties are broken by a hash of the text. All columns are preserved.
    """
    _, representatives = _group_fingerprints(docs, shingle_words, max_distance)
    kept_keys = (
        representatives.filter("fingerprint = leader.fingerprint")
        .select("leader.*")
        .select(*ROW_KEY)
    )
    rows = docs.select(*row_key_columns(), struct("*").alias("row")).join(
        kept_keys, ROW_KEY, "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_id"))
    return rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    rows_per_join: int = _ROWS_PER_JOIN,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    Each edge links two distinct fingerprints. Near-duplicates can make a subtrie too large for one
    task, in which case it is split into parts that are joined pairwise.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    count = fingerprints.count()
    masks = trie_prefix_masks(max_distance, count)
    n_batches = max(
        count * len(masks) // rows_per_join, 4 * shuffle_partitions(fingerprints)
    )
    part_size = min(max(4 * count * len(masks) // n_batches, 1000), rows_per_join)
    prefixes = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = fingerprints.select(
        "fingerprint", posexplode(prefixes).alias("trie", "top")
    )
    tiles = split_into_tiles(entries, ["trie", "top"], "fingerprint", part_size)
    subtrie_id = xxhash64("trie", "top", "low_part", "high_part")

    def join_subtries(batch: pa.Table) -> pa.Table:
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        src, dst = link_fingerprints(batch["subtrie"].to_numpy(), values, max_distance)
        return pa.table({"one": src.view(np.int64), "other": dst.view(np.int64)})

    return (
        tiles.select("fingerprint", subtrie_id.alias("subtrie"))
        .withColumn("batch", pmod("subtrie", lit(n_batches)))
        .groupBy("batch")
        .applyInArrow(join_subtries, "one long, other long")
    )


def trie_prefix_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bitmasks such that any pair within ``max_distance`` matches on at least one.

    Larger inputs get more and longer masks to keep the subtries small.
    """
    for n_matching in (1, 2, 3):
        n_blocks = max_distance + n_matching
        if n_fingerprints >> (64 * n_matching // n_blocks) < _SUBTRIE_SIZE:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each fingerprint's group representative (``leader``)."""
    members = with_fingerprints(
        docs.select("doc_id", "text", *row_key_columns()), shingle_words
    )
    members = materialize(members.drop("text"), "fingerprints")
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY, "fingerprint"
    )
    distinct = members.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    distinct = materialize(distinct, "distinct-fingerprints")
    components = connected_components(
        hamming_links(distinct.select("fingerprint"), max_distance)
    )
    labeled = distinct.join(components, col("fingerprint") == col("node"), "left")
    labeled = labeled.select(
        "fingerprint", "leader", coalesce("root", "fingerprint").alias("root")
    )
    labeled = materialize(labeled, "fingerprint-roots")
    representatives = labeled.groupBy("root").agg(F.min("leader").alias("leader"))
    return members, salted_join(labeled.drop("leader"), representatives, ["root"]).drop(
        "root"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list:
    words = Words.of(texts).single_spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices, positions = enumerate_segments(shingle_counts)
    first_word = words.bounds[doc_indices] + positions
    last_word = (
        np.minimum(first_word + shingle_words, words.bounds[doc_indices + 1]) - 1
    )
    hashes = hash_ranges(
        words.data.lower(), words.starts[first_word], words.ends[last_word], SEED
    )
    majority = (
        2 * _bit_counts(hashes, sizes_to_offsets(shingle_counts))
        > shingle_counts[:, None]
    )
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _bit_counts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per segment, packing eight one-byte counters into a sum."""
    doc_indices, starts, _ = split_ranges(bounds[:-1], bounds[1:], 255)
    sums = [
        np.add.reduceat(hashes >> bit & _LOWEST_BIT_OF_EACH_BYTE, starts)
        for bit in range(8)
    ]
    partial_counts = np.stack(
        [total.astype("<u8").view(np.uint8) for total in sums], axis=1
    )
    counts = np.zeros((len(bounds) - 1, 64), np.int64)
    np.add.at(counts, doc_indices, partial_counts.reshape(-1, 64).astype(np.int64))
    return counts
