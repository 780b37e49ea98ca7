"""Test PII patterns, the CRF and the tagger. All names, addresses, numbers and keys are fake."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex

from barloom.llm.crf import Crf
from barloom.llm.pii import PII_SPANS_TYPE, detect_pii, train_tagger
from barloom.llm.pii_patterns import PATTERNS, find_pattern_spans
from barloom.llm.queries import pii_report
from tests.llm.corpus import EDGE_CASE_DOCS, assert_rows, documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
}


@pytest.mark.parametrize("kind", REFERENCE_PATTERNS)
def test_backtracking_guards_preserve_matches(kind):
    text = "".join(Random(0).choices([*"a1.@- +", "1.", "a.b", "22"], k=200_000))
    expected = [match.span() for match in re.finditer(REFERENCE_PATTERNS[kind], text)]
    assert (
        expected
        and [match.span() for match in regex.finditer(PATTERNS[kind], text)] == expected
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 a.b@mail.test.", [("email", 2, 15)]),
        ("0255.0.0.1 and 256.1.1.1.1", [("ip", 0, 10)]),
        ("4111 1111-1111 1111, 4111111111111112", [("card", 0, 19)]),
        ("4111111111111111 0000", []),
        ("+1 (555) 010-0000. +12345678", [("phone", 0, 17)]),
        ("1.2.3.4@mail.test", [("email", 0, 17), ("ip", 0, 7)]),
        pytest.param(
            "9" * 300_000 + ".1.1.1 " + "a" * 300_000 + "@", [], id="long-runs"
        ),
    ],
)
def test_pattern_matches_are_validated(text, spans):
    assert find_pattern_spans(text) == spans


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(6, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(0, 6, (2, 19))
    offsets = np.array([0, 1, 6, 6, 9, 16, 19])

    def find_best_path(sequence):
        scores = crf.weights[sequence].sum(axis=0)
        return max(
            product(range(3), repeat=len(scores)),
            key=lambda path: sum(map(np.take, scores, path))
            + sum(crf.transitions[transition] for transition in zip(path, path[1:])),
        )

    expected = [
        label
        for sequence in np.split(features, offsets[1:-1], 1)
        for label in find_best_path(sequence)
    ]
    assert crf.decode(features, offsets).tolist() == expected


def test_crf_learns_transitions_when_features_are_uninformative():
    labels = np.tile([0, 1, 2], 60)
    features = (np.arange(180) % 6 == 0)[None].astype(int)
    offsets = np.arange(0, 181, 6)
    assert (
        Crf.fit(features, labels, offsets, (2, 3)).decode(features, offsets) == labels
    ).all()


def generate_labelled_docs(rng, count):
    for _ in range(count):
        kind, cue, value = rng.choice(
            [
                ("name", "Dr. ", generate_text(rng, 2).title()),
                ("secret", "key=", rng.randbytes(10).hex()),
                (
                    "phone",
                    "",
                    f"({rng.randrange(100, 999)}) 555-0{rng.randrange(100, 199)}",
                ),
                (None, "", generate_text(rng, 2).title()),
                (None, "", str(rng.randrange(10**6))),
            ]
        )
        prefix = f"é {generate_text(rng, rng.randrange(6))} {cue}"
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        yield f"{prefix}{value}. {generate_text(rng, 3)}", spans


def examples(spark, rows):
    return spark.createDataFrame(rows, f"text string, spans {PII_SPANS_TYPE}").coalesce(
        1
    )


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("plain words", [None, (None, 0, 5), ("name", 50, 60)]),
    ]
    return train_tagger(
        examples(spark, [*generate_labelled_docs(Random(1), 600), *edge_cases])
    )


def test_tagger_exact_match_accuracy_on_held_out_data(tagger):
    texts, expected = zip(*generate_labelled_docs(Random(2), 1_000))
    assert (
        np.mean([a == b for a, b in zip(tagger.tag(pa.array(texts)), expected)]) > 0.98
    )


def test_tagger_supplements_patterns_and_preserves_clean_text(spark, tagger):
    text = "é wad a@b.test wib\nwok Dr. Wae Wii. wub +1 (212) 555-0123. wom"
    clean_docs = [*EDGE_CASE_DOCS, (2, generate_text(Random(3), 50_000))]
    pii_df = detect_pii(documents(spark, [(1, text), *clean_docs]), tagger)
    redacted = "é wad [EMAIL] wib\nwok Dr. [NAME]. wub [PHONE]. wom"
    assert_rows(
        pii_df.select("doc_id", "redacted_text", "base_spans.start", "spans.start"),
        [(1, redacted, [6, 40], [6, 27, 40]), *((*doc, [], []) for doc in clean_docs)],
    )


@pytest.mark.parametrize("count", [0, 2])
def test_patterns_work_without_training_examples(spark, count):
    report_df = pii_report(
        documents(spark, [(1, "1.2.3.4")] * count), examples(spark, [])
    )
    assert_rows(report_df.drop("base_sha256"), [(1, 0, 1, 0, 0, "ip:0:7")] * count)
