"""Test quality signals against a Python reference, and the label model against known accuracies."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from barloom.llm.quality import (
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_text_signals,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_rows,
    documents,
    generate_text,
    split_words,
)

SIGNAL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    word_chars = len("".join(words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "A ", "é😀", "\n", "\n", "\r", "\t", "#", "<|"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(500)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        (500, generate_text(rng, 200_000, 100)),
        (501, "same " * 50_000),
    ]
    docs += [(502, "x" * 500_000)]
    signals_df = compute_text_signals(
        documents(spark, docs, ["words", "lines", "repeats"])
    )
    assert_rows(
        signals_df.select(*SIGNAL_COLUMNS),
        [compute_expected_signals(*doc) for doc in docs],
    )


def test_signals_plan_tokenizes_once_without_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        compute_text_signals(spark.range(5).selectExpr("id doc_id", "string(id) text"))
    )
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.5])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = spark.createDataFrame(pa.table({"votes": list(votes.astype(np.int32))}))
    model = fit_label_model(votes_df, 5)
    np.testing.assert_allclose(
        [model.prior, *model.accuracies()], [0.7, *accuracies], atol=0.025
    )


def test_rejects_low_quality_documents_but_tolerates_one_negative_vote(spark):
    rng = Random(1)

    def make_clean_text():
        return f"the {generate_text(rng, 40)} of and to in {generate_text(rng, 40)}."

    docs = [(n, make_clean_text()) for n in range(200)]
    docs += [(200 + n, make_clean_text().replace(" ", "### ")) for n in range(15)]
    docs += [
        (220 + n, make_clean_text().upper().replace(" ", "!! ")) for n in range(15)
    ]
    docs += [
        (300, make_clean_text() + "\nyes\nyes"),
        (301, f"{make_clean_text()} " * 2),
        *EDGE_CASE_DOCS,
    ]
    rows = score_quality(documents(spark, docs, ["votes", "kept"])).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs)
    assert {row.doc_id for row in rows if row.kept} == {*range(200), 300}
    assert -1 in rows_by_id[300].votes
    assert [rows_by_id[n].base_failed for n in (200, 220, 301, -1)] == [
        False,
        False,
        True,
        True,
    ]


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, [])).isEmpty()


def test_filter_preserves_columns_and_distinguishes_texts_with_same_id(spark):
    clean_text = f"the of and to {generate_text(Random(3), 200)}"
    clean_docs = [(1, clean_text), (1, clean_text), (None, clean_text)]
    docs_df = documents(
        spark, [*clean_docs, (1, "buy now " * 100), *EDGE_CASE_DOCS], ["kept", "votes"]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in clean_docs],
    )
