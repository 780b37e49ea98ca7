"""Test the suffix automaton and decontamination against brute force, using synthetic benchmarks."""

import math
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.arrays import sizes_to_offsets
from barloom.llm.automaton import SuffixAutomaton
from barloom.llm.decontamination import find_contamination, remove_contamination
from tests.llm.corpus import EDGE_CASE_DOCS, assert_rows, documents, generate_text


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("012", max_size=20), max_size=6),
    st.text("012", min_size=1, max_size=40),
)
def test_longest_matches_equal_brute_force(items, query):
    items = [*items, "0", "1", "2"]
    item_words, query_words = (
        np.array(list(map(int, text))) for text in ("".join(items), query)
    )
    automaton = SuffixAutomaton(
        item_words, sizes_to_offsets(np.array(list(map(len, items))))
    )
    _, lengths = automaton.longest_matches(
        query_words, np.array([0]), np.array([len(query)]), 40
    )
    expected = [
        sum(query[start:end] in " ".join(items) for start in range(end))
        for end in range(1, len(query) + 1)
    ]
    assert lengths.tolist() == expected
    assert len(automaton.links) <= 2 * len(item_words)


def compute_expected_overlaps(docs, items, window, coverage):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        size = min(window, math.ceil(coverage * len(words)))
        for ngram in zip(*(words[i:] for i in range(size))):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(zip(*(words[i:] for i in range(size)))):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize(
    ("coverage", "part_chars"), [(1.0, 10**6), (0.7, 10**6), (1.0, 1_500)]
)
def test_find_contamination_matches_brute_force(spark, coverage, part_chars):
    rng = Random(0)
    items = [
        (n, generate_text(rng, rng.randrange(4, 16), vocabulary=4)) for n in range(30)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (32, "ONE"),
        (None, "any-id"),
        (33, items[0][1]),
        items[1],
    ]
    items += [(34, generate_text(rng, 600, vocabulary=4))]
    docs = [
        (n, generate_text(rng, rng.randrange(60), vocabulary=5).title())
        for n in range(300)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (300, generate_text(rng, 30_000, vocabulary=4)),
        (301, items[-1][1]),
    ]
    docs_df = documents(spark, docs, ["item_ids"])
    overlaps_df = find_contamination(
        docs_df, benchmark(spark, items), 7, coverage, part_chars
    )
    columns = ["doc_id", "n_words", "n_hit", "item_ids"]
    assert_rows(
        overlaps_df.select(*columns),
        compute_expected_overlaps(docs, items, 7, coverage),
    )


def test_removes_spans_and_drops_heavily_contaminated_documents(spark):
    benchmark_df = benchmark(
        spark, [(1, "What is two plus two?"), (2, "red green blue")]
    )
    docs = [
        (1, "Só we asked them:\nWHAT is two, plus two? And nobody knew."),
        (2, "What is two plus two? Four."),
        (3, "red green blue is just half"),
    ]
    cleaned_df = remove_contamination(
        documents(spark, docs + EDGE_CASE_DOCS), benchmark_df
    )
    expected = [
        (1, "Só we asked them:\n? And nobody knew."),
        (3, " is just half"),
        *EDGE_CASE_DOCS,
    ]
    assert_rows(
        cleaned_df.select("doc_id", "text", "spans"),
        [(*doc, "mine") for doc in expected],
    )


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    overlaps_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_rows(
        overlaps_df.select("n_words", "n_hit", "item_ids"), [(2, 0, [])] * len(docs)
    )
