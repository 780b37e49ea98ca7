"""Test tokenization, layout planning and sequence packing with exact round trips."""

import os
from collections import Counter
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm.optimize import nonnegative_least_squares
from barloom.llm.packing import assemble_sequences, pack_documents, place_pieces
from barloom.llm.packing_plan import (
    integer_partitions,
    plan_splits,
    plan_layouts,
    solve_layouts,
)
from barloom.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCS, assert_rows, documents, generate_text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer_path = os.path.join(os.path.dirname(default_tokenizer_file()), name)
    rng = Random(0)
    fragments = [
        *"   \n\t\x1c\x85\u00a0\u2003\u3000'sé😀<1.",
        "the",
        " of",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    texts += [None, generate_text(rng, 5000)]
    encoder = Encoder(tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for batch in (texts[::2], texts, texts[:9], [None]):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_least_squares_satisfies_optimality_conditions():
    columns = np.array(list(integer_partitions(30, 3, 30)))
    target = np.random.default_rng(0).integers(0, 1000, 30)
    matrix = np.stack(
        [np.bincount(column, minlength=31)[1:] for column in columns], axis=1
    )
    weights = nonnegative_least_squares(columns, target)
    neg_gradient = matrix.T @ (target - matrix @ weights)
    assert (columns.sum(axis=1) == 30).all() and len(columns) == 91
    assert (
        weights.min() >= 0
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient @ weights) < 1e-3
    )


def test_least_squares_finds_perfect_packing_missed_by_greedy():
    remaining = Counter({4: 10**12, 3: 2 * 10**12})
    assert solve_layouts(remaining, 10, 3) == [(((4, 1), (3, 2)), 10**12)]
    assert not +remaining


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.dictionaries(st.integers(1, 37), st.integers(1, 10**9), max_size=12),
    st.booleans(),
)
def test_plan_places_each_piece_exactly_once(histogram, use_large_window):
    window = 259 if use_large_window else 37
    placed_counts = Counter()
    for layout in plan_layouts(histogram, window):
        assert 0 < layout.tokens <= window and layout.repeats > 0
        for length, count in layout.parts:
            placed_counts[length] += count * layout.repeats
    assert placed_counts == histogram


def test_packs_each_token_exactly_once(spark):
    rng, window = Random(1), 512
    docs = [(n, generate_text(rng, rng.randrange(200))) for n in range(600)]
    docs += [
        *EDGE_CASE_DOCS,
        (600, generate_text(rng, 60_000)),
        *[(601, "a hot length")] * 300,
    ]
    packed_df = pack_documents(
        documents(spark, docs, ["length", "offset"]), window=window
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window, 7).collect()
    }

    tokenizer, expected = Tokenizer.from_file(default_tokenizer_file()), []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = range(0, len(ids), window)
        expected += [
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for start in starts
        ]
    actual, sequence_lengths = [], Counter()
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids))
    assert_rows(actual, expected)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, row in sequences.items():
        assert row.ids[4 * sequence_lengths[sequence_id] :] == b"\7\0\0\0" * (
            window - row.n_tokens
        )
    n_over_half_window = sum(len(ids) > 2 * window for *_, ids in expected)
    assert len(sequences) <= 1.01 * max(
        sequence_lengths.total() / window, n_over_half_window
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.dictionaries(st.integers(1, 37), st.integers(1, 10**9), max_size=6),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_splits_preserve_tokens_and_respect_max_padding(histogram, max_padding):
    piece_counts = Counter(histogram)
    n_tokens = sum(length * n for length, n in histogram.items())
    while splits := plan_splits(
        layouts := plan_layouts(+piece_counts, 37), 37, max_padding
    ):
        for sizes, count in splits:
            assert (
                len(sizes) > 1
                and min(sizes) > 0
                and 0 < count <= piece_counts[sum(sizes)]
            )
            piece_counts[sum(sizes)] -= count
            for size in sizes:
                piece_counts[size] += count
    assert sum(layout.tokens * layout.repeats for layout in layouts) == n_tokens
    assert sum(layout.repeats for layout in layouts) <= ceil(
        n_tokens / 37 / (1 - max_padding)
    )


def test_does_not_split_pieces_that_already_fit():
    assert plan_splits(plan_layouts({7: 1000, 3: 1000, 2: 1}, 10), 10, 0.01) == []


def test_splits_duplicate_documents_just_over_half_the_window(spark):
    window, duplicate_text = 64, " the" * 35
    docs = [
        *((n, duplicate_text) for n in range(900)),
        *[(900, duplicate_text)] * 50,
        *EDGE_CASE_DOCS,
    ]
    packed_df = pack_documents(documents(spark, docs), window=window, max_padding=0.02)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual = Counter()
    sequence_lengths = Counter()
    n_unsplit = 0
    for piece in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.length == len(ids)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        sequence_lengths[piece.sequence_id] += piece.length
        n_unsplit += piece.length == piece.doc_tokens
    assert actual == expected and max(sequence_lengths.values()) <= window
    assert (
        len(sequence_lengths) <= ceil(expected.total() / window / 0.98)
        and n_unsplit > len(docs) / 2
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_rejects_pieces_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        place_pieces(spark.range(1, 100).toDF("length"), window=4)
