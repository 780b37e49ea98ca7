"""Tests for the classifier chain on held-out documents. Insults and threats are made-up words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.toxicity import (
    ClassifierChain,
    Link,
    Terms,
    predict_out_of_fold,
    score_toxicity,
    train_chain,
)
from tests.llm.corpus import EDGE_CASE_DOCS, assert_rows, documents, generate_text

CATEGORIES = ["insult", "threat", "severe"]


def generate_labelled_docs(rng, doc_ids):
    """Generate documents and labels. A document with both an insult and a threat is severe."""
    docs, labels = [], []
    for doc_id in doc_ids:
        insult = rng.random() < 0.2
        threat = rng.random() < 0.2
        parts = [generate_text(rng, rng.randrange(5, 200))]
        parts += [f"Grümph{generate_text(rng, 1)}!"] * insult
        parts += [rng.choice(["zonk", "BLAT"])] * threat
        docs.append((doc_id, " ".join(parts)))
        labels.append((doc_id, int(insult), int(threat), int(insult and threat)))
    return docs, labels


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, insult int, threat int, severe int"
    )


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = generate_labelled_docs(Random(0), range(1_500))
    labels += [
        labels[0],
        (-1, None, 0, None),
        (-6, 0, 0, 0),
        (None, 1, 1, 1),
        (9_999, 1, 1, 1),
    ]
    docs_df = documents(spark, docs + EDGE_CASE_DOCS, ["marks", "terms"])
    return train_chain(
        docs_df, make_labels_df(spark, labels), CATEGORIES, max_terms=140_000
    )


def test_classifies_held_out_documents_accurately(spark, chain):
    docs, labels = generate_labelled_docs(Random(1), range(1_000))
    scored_df = score_toxicity(documents(spark, docs), chain).orderBy("doc_id")
    predicted = (
        np.array(scored_df.select(*(f"p_{name}" for name in CATEGORIES)).collect())
        > 0.5
    )
    assert ((predicted == np.array(labels)[:, 1:]).mean(axis=0) > 0.99).all()


def test_detects_toxic_word_at_end_of_long_text(spark, chain):
    long_text = "some harmless filler " * 100_000
    docs = [*EDGE_CASE_DOCS, (1, long_text), (2, long_text + "zonk")]
    scored_df = score_toxicity(documents(spark, docs, ["toxic", "p_insult"]), chain)
    assert_rows(
        scored_df.select("doc_id", "toxic"),
        [(doc_id, doc_id == 2) for doc_id, _ in docs],
    )


def test_later_classifiers_use_earlier_probabilities(chain):
    assert [len(link.earlier_weights) for link in chain.links] == [0, 1, 2]
    assert (chain.links[2].earlier_weights > 0).all()


def test_out_of_fold_predictions_prevent_label_leakage():
    group_ids = np.arange(1_000) // 10
    terms = Terms.of(pa.array([f"g{group_id}" for group_id in group_ids]))
    empty_probs = np.zeros((1_000, 0))
    labels = (group_ids < 20).astype(float)
    assert (
        Link.fit(terms, empty_probs, labels)
        .predict(terms, empty_probs)[labels == 1]
        .min()
        > 0.5
    )
    assert predict_out_of_fold(terms, empty_probs, labels, group_ids % 4).max() < 0.5
    chain = ClassifierChain.fit(
        terms, {"first": labels, "second": labels}, group_ids % 4
    )
    assert abs(chain.links[1].earlier_weights[0]) < 0.1


@pytest.mark.parametrize("docs", [[], [(1, "zonk")]])
def test_chain_trained_without_labels_predicts_non_toxic(spark, docs):
    docs_df = documents(spark, docs)
    scored_df = score_toxicity(
        docs_df, train_chain(docs_df, make_labels_df(spark, []), CATEGORIES)
    )
    assert_rows(scored_df.select("toxic"), [(False,)] * len(docs))
