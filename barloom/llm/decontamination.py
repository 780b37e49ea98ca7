"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton and broadcast, so documents are never shuffled.
Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, struct

from barloom.llm.arrays import ranges_to_mask
from barloom.llm.automaton import WindowMatcher
from barloom.llm.rows import annotate, text
from barloom.llm.texts import LETTER_OR_DIGIT, SPANS_TYPE, Words
from barloom.sources.scratch import materialize

WINDOW_WORDS = 10

# Limits the size of each shard that is built and broadcast. Larger benchmarks take several passes.
MAX_PART_CHARS = 4_000_000

_RESULT_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, clean_text string, item_ids array<string>"


class BenchmarkShard:
    """A subset of benchmark items, indexed for matching."""

    def __init__(self, items: list[Row], window: int, coverage: float) -> None:
        words = Words.of(
            pa.array([item.text for item in items], pa.string()), LETTER_OR_DIGIT
        )
        encoded = words.values(lower=True).dictionary_encode()
        sizes = np.ceil(coverage * words.counts).astype(np.int64).clip(1, window)
        self.item_ids = [item.item_id for item in items]
        self.vocabulary = encoded.dictionary
        self.matcher = (
            WindowMatcher(encoded.indices.to_numpy(), words.bounds, sizes)
            if len(words)
            else None
        )

    def scan(
        self, texts: pa.Array, previous_spans: pa.Array, previous_item_ids: pa.Array
    ) -> list:
        """Return the result columns for ``texts``, merged with matches from previous shards."""
        words = Words.of(texts, LETTER_OR_DIGIT)
        hit_mask = words.flags(previous_spans)
        matches = [set(items or ()) for items in previous_item_ids.to_pylist()]
        word_ids = words.numbered(self.vocabulary, lower=True)
        for last, windows in (
            self.matcher.find(word_ids, words.bounds) if self.matcher else ()
        ):
            hit_mask |= ranges_to_mask(
                last + 1 - self.matcher.sizes[windows], last + 1, len(words)
            )
            for doc, window in set(zip(words.text_of(last).tolist(), windows.tolist())):
                matches[doc].update(
                    self.item_ids[item] for item in self.matcher.items[window]
                )
        return [
            words.counts,
            *words.cut(hit_mask),
            [sorted(items - {None}) for items in matches],
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage: float = 1.0,
    max_shard_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Flag spans that match at least ``window`` words or a ``coverage`` fraction of an item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Adds ``n_words``, ``n_hit``, the ``spans``
    of matched words, ``clean_text`` with those spans removed, and the distinct ``item_ids`` as
    sorted strings.

    Null and empty texts in either input have no words. All items that share a match are listed; an
    item with a null ID still matches but is not listed. Rows are processed independently, including
    duplicates, and either DataFrame may be empty.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("window must be positive, and coverage above 0 and at most 1")
    previous = [lit(None).cast(SPANS_TYPE), lit(None).cast("array<string>")]
    for shard_idx, items in enumerate(_parts(benchmark, max_shard_chars)):
        if shard_idx:
            docs = materialize(docs, "contamination")
            previous = [col("spans"), col("item_ids")]
        docs = annotate(
            docs,
            BenchmarkShard(items, window, coverage).scan,
            _RESULT_SCHEMA,
            *previous,
        )
    return docs.withColumn("clean_text", coalesce("clean_text", "text"))


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove the spans flagged by `find_contamination` from each document's ``text``.

    Matches are computed on the original text; the cleaned text is not rescanned. A document is
    dropped if its fraction of matched words exceeds ``max_hit_ratio``. Documents without a match
    are returned unchanged.
    """
    packed_df = docs.select("text", struct("*").alias("row"))
    annotated_df = find_contamination(packed_df, benchmark, window, coverage)
    filtered_df = annotated_df.filter(col("n_hit") <= max_hit_ratio * col("n_words"))
    cleaned_row = col("row").withField("text", col("clean_text"))
    return filtered_df.select(cleaned_row.alias("row")).select("row.*")


def _parts(benchmark: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    """Yield one or more batches of items. Only a single-item batch can exceed ``max_chars``."""
    items_df = benchmark.select(col("item_id").cast("string"), text().alias("text"))
    batch, batch_chars = [], 0
    for item in items_df.filter(col("text") != "").toLocalIterator():
        if batch and batch_chars + len(item.text) > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(item)
        batch_chars += len(item.text)
    yield batch
