"""Test perfect hashing and line deduplication against brute force."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from barloom.llm.lines import LineShard, remove_common_lines
from barloom.llm.perfect_hash import PerfectHash
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCS, assert_rows, documents, generate_text


def generate_random_keys(count):
    return np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = generate_random_keys(count)
    keys[:2, 0] = 7
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes <= count + 32


def test_fingerprints_reject_unknown_keys():
    keys = generate_random_keys(1_000)
    counts = np.arange(1, 1_001)
    shard = LineShard(keys, counts, -counts)
    np.testing.assert_array_equal(shard.probe(keys), [counts, -counts])
    assert not shard.probe(generate_random_keys(100_000))[0].any()


def deduplicate_lines_brute_force(docs):
    def normalize(line):
        return line.encode().strip().lower().decode()

    def rank(doc_id):
        return -np.inf if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(rank(doc_id))
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        clean_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), rank(doc_id)) == rank(doc_id)
        ]
        yield doc_id, len(lines), len(lines) - len(clean_lines), text and "\n".join(
            clean_lines
        ), "mine"


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "routed"]
)
def test_line_deduplication_matches_brute_force(spark, max_broadcast_bytes):
    rng = Random(0)
    line_pool = [generate_text(rng, 12) for _ in range(150)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "x" * 40,
    ] * 5
    formatters = [str, str.upper, " {}\r".format, "\x0b{}\t".format]
    docs = [
        (
            n,
            "\n".join(
                rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n % 8)
            ),
        )
        for n in range(200)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        *[(200, "r" * 50)] * 6,
        (None, "x" * 40),
        (201, f"{'x' * 40}\n" * 3),
    ]
    docs += [(-7, "\n".join(rng.choices(line_pool, k=30_000))), (-8, "y" * 2_000_000)]
    docs_df = documents(spark, docs, ["n_dropped", "line"])
    cleaned_df = remove_common_lines(docs_df, max_broadcast_bytes=max_broadcast_bytes)
    columns = ["doc_id", "n_lines", "n_dropped", "clean_text", "row_id"]
    assert_rows(cleaned_df.select(*columns), deduplicate_lines_brute_force(docs))
    assert ("Join" in get_physical_plan(cleaned_df)) == (not max_broadcast_bytes)


def test_empty_input_returns_no_rows(spark):
    assert remove_common_lines(documents(spark, [])).isEmpty()
