"""Exact substring deduplication: remove long word sequences that repeat anywhere in the corpus.

Each shard builds an FM-index of its text and queries it with that same text, reporting matches that
occur at least twice and meet the length threshold. Querying every shard for every document would be
quadratic, so text is partitioned by content to co-locate identical windows:

1. A window's *anchor* is its minimizer (the minimum hash of its shorter n-grams), which depends
   only on the window itself. Consecutive windows with the same anchor form a *passage*, which is
   assigned to that anchor's shard.
2. A passage whose anchor occurs only once cannot contain a repeat and is not indexed.
3. Identical passages are indexed once and counted twice, so many duplicates cost no more than two.
4. If too many distinct passages share an anchor (a hot key, referred to as ``crowded``), their
   windows are partitioned by their own hashes instead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
)

from barloom.functions.skew import salted_join
from barloom.llm.arrays import ranges_to_mask, split_ranges, find_runs
from barloom.llm.fm_index import FmIndex
from barloom.llm.hashing import uint64_windows, hash_ranges, mix64
from barloom.llm.rows import (
    ROW_KEY,
    annotate,
    join_on_row_key,
    flat_map_chunks,
    row_key_columns,
    text,
)
from barloom.llm.texts import SPANS_TYPE, Words, list_array
from barloom.sources.scratch import materialize

WINDOW_WORDS = 35

_PASSAGE_KEY = ["anchor", "digest"]
# Hot anchors are hashed into this many buckets to bound the size of their broadcast.
_ANCHOR_CLASSES = 1 << 22


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    anchor_words: int = 10,
    shard_size: int = 16_000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that repeats within or across documents.

    Adds ``n_words``, ``n_removed``, the removed ``spans`` as word positions, and ``clean_text``.
    Words are split on ASCII whitespace and compared exactly. All occurrences are removed with no
    tie-breaking, including those in duplicate rows, regardless of id. Null, empty and short texts
    are unchanged, and empty input gives empty output.

    ``anchor_words`` and ``shard_size`` (in passages) affect only how the work is partitioned.
    """
    spans = find_repeated_spans(docs, window, anchor_words, shard_size)
    schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, clean_text string"
    cleaned = annotate(
        join_on_row_key(docs, spans), _remove_spans, schema, col("spans")
    )
    return cleaned.withColumn("clean_text", coalesce("clean_text", "text"))


def find_repeated_spans(
    docs: DataFrame, window: int, anchor_words: int, shard_size: int
) -> DataFrame:
    """Return the word ``spans`` covered by repeated windows per row key. Spans may overlap."""
    if min(window, anchor_words, shard_size) < 1:
        raise ValueError("window, anchor_words and shard_size must be positive")
    passages = _find_candidate_passages(
        docs, window, min(anchor_words, window), shard_size // 4 + 1
    )
    location = F.min(struct(*ROW_KEY, "start", "size")).alias("place")
    distinct = passages.groupBy(*_PASSAGE_KEY).agg(
        location, (count("*") > 1).alias("doubled")
    )
    distinct = materialize(
        distinct.select(*_PASSAGE_KEY, "doubled", "place.*"), "distinct-passages"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(distinct.count() // shard_size + 1, parallelism)

    passage_refs = collect_list(
        struct(*_PASSAGE_KEY, "doubled", "start", "size")
    ).alias("wanted")
    sources = join_on_row_key(docs, distinct.groupBy(*ROW_KEY).agg(passage_refs))
    schema = "anchor long, digest long, doubled boolean, words binary"
    # Select the same columns as the final join so Spark reuses the document shuffle.
    texts = flat_map_chunks(
        sources.select("doc_id", text().alias("text"), "wanted"),
        _fetch_passages,
        schema,
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    matches = (
        texts.withColumn("shard", pmod("anchor", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(search, f"anchor long, digest long, matches {SPANS_TYPE}")
    )
    matched = salted_join(passages, matches, _PASSAGE_KEY).withColumn(
        "match", explode("matches")
    )
    span = expr("named_struct('start', start + match.start, 'end', start + match.end)")
    return matched.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))


def _find_candidate_passages(
    docs: DataFrame, window: int, anchor_words: int, max_per_anchor: int
) -> DataFrame:
    """Find passages that may contain a repeat, with at most ``max_per_anchor`` distinct ones."""
    keyed = docs.select(*row_key_columns(), text().alias("text"))
    schema = "row_id long, row_hash long, anchor long, digest long, start int, size int, hits int"

    def extract_candidates(crowded: np.ndarray | None) -> DataFrame:
        extracted = flat_map_chunks(
            keyed, partial(_extract_passages, window, anchor_words, crowded), schema
        )
        extracted = materialize(extracted, "passages")
        shared = (
            extracted.groupBy("anchor")
            .agg(F.sum("hits").alias("count"))
            .filter("count > 1")
        )
        shared = materialize(shared, "shared-anchors")
        candidates = salted_join(
            extracted.drop("hits"), shared, ["anchor"], "left_semi", counts=shared
        )
        return materialize(candidates, "candidate-passages")

    passages = extract_candidates(None)
    anchor_bucket = pmod("anchor", lit(_ANCHOR_CLASSES))
    anchor_counts = passages.select(*_PASSAGE_KEY).distinct().groupBy("anchor").count()
    hot_buckets = anchor_counts.filter(col("count") > max_per_anchor).select(
        anchor_bucket.alias("crowded")
    )
    hot_buckets = hot_buckets.distinct().toArrow()
    if not hot_buckets.num_rows:
        return passages
    hot_buckets_df = broadcast(docs.sparkSession.createDataFrame(hot_buckets))
    non_skewed = passages.join(
        hot_buckets_df, anchor_bucket == col("crowded"), "left_anti"
    )
    return non_skewed.unionByName(extract_candidates(hot_buckets["crowded"].to_numpy()))


def _extract_passages(
    window: int, anchor_words: int, crowded: np.ndarray | None, docs: pa.RecordBatch
) -> list:
    """Extract all passages or, if ``crowded`` is given, each window in those hot anchor buckets.

    ``hits`` is 2 if the anchor may occur twice in the passage, which can then repeat internally.
    """
    words = Words.of(docs["text"]).single_spaced()
    ngrams_per_window = window - anchor_words + 1
    ngram_hashes = _phrase_hashes(words, anchor_words)
    minimizers = _sliding_minimum(ngram_hashes, ngrams_per_window)
    in_bounds = np.arange(window, len(words) + window) <= np.repeat(
        words.bounds[1:], words.counts
    )
    if crowded is None:
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        _, starts, ends = split_ranges(
            *find_runs(in_bounds, change_points), ngrams_per_window
        )
    else:
        buckets = (mix64(minimizers) % _ANCHOR_CLASSES).view(np.int64)
        starts = np.flatnonzero(in_bounds & np.isin(buckets, crowded))
        ends = starts + 1
    sizes = ends - starts + window - 1
    digests = hash_ranges(
        words.data, words.starts[starts], words.ends[starts + sizes - 1]
    )
    anchors = digests
    hits = np.ones(len(starts), np.int32)
    if crowded is None:
        lookahead = ngram_hashes.take(
            starts[:, None] + np.arange(2 * ngrams_per_window - 1), mode="clip"
        )
        anchors = mix64(minimizers[starts])
        hits = (lookahead == minimizers[starts, None]).sum(axis=1).clip(max=2)
    doc_indices = words.text_of(starts)
    keys = [docs[name].take(doc_indices) for name in ROW_KEY]
    hashes = [anchors.view(np.int64), digests.view(np.int64)]
    return [*keys, *hashes, starts - words.bounds[doc_indices], sizes, hits]


def _phrase_hashes(words: Words, ngram_size: int) -> np.ndarray:
    """Compute a fast hash of the n-gram at each word. Collisions affect only performance."""
    lengths = (words.ends - words.starts).view(np.uint64)
    prefixes = uint64_windows(words.data)[words.starts] << (
        64 - 8 * np.minimum(lengths, 8)
    )
    word_hashes = mix64(prefixes + lengths)
    ngram_hashes = word_hashes.copy()
    for step in range(1, ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes[:-step] += word_hashes[step:]
    return ngram_hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    minima, covered = values.copy(), 1
    while step := min(covered, window_size - covered):
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _fetch_passages(docs: pa.RecordBatch) -> list:
    docs = docs.filter(docs["wanted"].is_valid())
    words = Words.of(docs["text"]).single_spaced()
    anchor, digest, is_duplicated, start, size = docs["wanted"].flatten().flatten()
    first_word = (
        words.bounds[pc.list_parent_indices(docs["wanted"]).to_numpy()]
        + start.to_numpy()
    )
    ranges = zip(
        words.starts[first_word].tolist(),
        words.ends[first_word + size.to_numpy() - 1].tolist(),
    )
    return [
        anchor,
        digest,
        is_duplicated,
        [words.data[start:end] for start, end in ranges],
    ]


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's passages and return their repeated spans of at least ``window`` words."""
    words = Words.of(shard["words"].combine_chunks())
    symbols = words.values().dictionary_encode().indices.to_numpy()
    index = FmIndex(symbols, words.bounds, shard["doubled"].to_numpy())
    lengths = index.matching_statistics(symbols, words.bounds, min_count=2)
    hits = np.flatnonzero(lengths >= window)
    starts, ends = find_runs(
        ranges_to_mask(hits, hits + lengths[hits], len(words)), words.bounds
    )
    passage_indices = words.text_of(starts)
    first_word = words.bounds[passage_indices]
    spans = pa.StructArray.from_arrays(
        [starts - first_word, ends - first_word], ["start", "end"]
    )
    matches = list_array(spans, passage_indices, len(shard))
    return (
        shard.select(_PASSAGE_KEY)
        .append_column("matches", matches)
        .take(np.unique(passage_indices))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = Words.of(texts)
    return [words.counts, *words.cut(words.flags(spans))]
