"""Test the FM-index and substring deduplication against brute force."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.arrays import sizes_to_offsets
from barloom.llm.fm_index import FmIndex, WaveletTree
from barloom.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_rows,
    documents,
    generate_text,
    split_words,
)


def flatten_with_offsets(sequences):
    return np.array(sum(sequences, []), np.int64), sizes_to_offsets(
        np.array(list(map(len, sequences)))
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.booleans()), min_size=1
    ),
    st.lists(st.lists(st.integers(0, 4)), min_size=1, max_size=4),
    st.integers(1, 3),
)
def test_matching_statistics_equal_brute_force(indexed_docs, queries, min_count):
    def count_occurrences(pattern):
        return sum(
            1 + is_duplicated
            for text, is_duplicated in indexed_docs
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        )

    texts, is_duplicated = zip(*indexed_docs)
    queries = [*queries, texts[0]]
    expected = [
        sum(
            count_occurrences(text[start:end]) >= min_count
            for end in range(start + 1, len(text) + 1)
        )
        for text in queries
        for start in range(len(text))
    ]
    index = FmIndex(*flatten_with_offsets(texts), np.array(is_duplicated))
    assert (
        index.matching_statistics(*flatten_with_offsets(queries), min_count).tolist()
        == expected
    )


def test_wavelet_tree_size_is_close_to_sequence_entropy():
    sequence = np.unique_inverse(
        np.random.default_rng(0).zipf(1.3, 100_000)
    ).inverse_indices
    probabilities = np.bincount(sequence) / len(sequence)
    entropy = -probabilities @ np.log2(probabilities)
    assert (
        WaveletTree(sequence).first_bit[-1] / len(sequence)
        < entropy + 1
        < np.log2(len(probabilities))
    )


def deduplicate_substrings_brute_force(docs, window):
    words_per_doc = [split_words(text) for _, text in docs]
    ngrams_per_doc = [
        list(zip(*(words[i:] for i in range(window)))) for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(docs, words_per_doc, ngrams_per_doc):
        removed_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def assert_equals_brute_force(spark, docs, window, **options):
    docs_df = documents(spark, docs, ["wanted"])
    rows = remove_repeated_substrings(docs_df, window, **options).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.clean_text)) for r in rows
    ]
    assert_rows(actual, deduplicate_substrings_brute_force(docs, window))
    assert all(r.clean_text == r.text for r in rows if not r.n_removed)
    assert all(r.n_removed == sum(end - start for start, end in r.spans) for r in rows)
    assert {(r.row_id, r["a.b"], r.wanted) for r in rows} == {("mine",) * 3}


def test_removes_long_repeats_and_keeps_short_repeats(spark):
    rng = Random(0)
    passages = [generate_text(rng, size) for size in (34, 35, 36, 120)]
    docs = [
        (
            n,
            f"{generate_text(rng, n)}\n{passages[n % 4].replace(' ', ' ' * (1 + n % 3))} u{n}",
        )
        for n in range(40)
    ]
    repeated_text = generate_text(rng, 35)
    docs += [
        (40, f"{repeated_text} {generate_text(rng, 40_000)} {repeated_text}"),
        (41, "on " * 35),
        (42, "so " * 36),
    ]
    docs += [
        (43, "a b c " * 3_000),
        *[(44, generate_text(rng, 50))] * 30,
        *EDGE_CASE_DOCS,
    ]
    assert_equals_brute_force(spark, docs, 35)


@pytest.mark.parametrize("shard_size", [10_000, 200], ids=["roomy", "crowded"])
def test_result_is_independent_of_shard_size(spark, shard_size):
    rng = Random(1)
    docs = [
        (n, generate_text(rng, rng.randrange(80), vocabulary=4)) for n in range(150)
    ]
    assert_equals_brute_force(
        spark, docs + EDGE_CASE_DOCS, 8, anchor_words=2, shard_size=shard_size
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
