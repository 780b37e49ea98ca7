"""Test SimHash fingerprints, the trie join and near-duplicate groups against brute force."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from barloom.llm.hamming_trie import link_fingerprints
from barloom.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
    trie_prefix_masks,
)
from tests.llm.corpus import EDGE_CASE_DOCS, assert_rows, documents, generate_text


def compute_expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                [component_by_node[src], component_by_node[dst]], key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(members) for node, members in component_by_node.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    return (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )


def generate_clustered_fingerprints(rng, count, bits):
    """Generate chains and clusters by flipping a few of an earlier value's lowest ``bits`` bits."""
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(bits), rng.randrange(8))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
@pytest.mark.parametrize("bits", [20, 64])
def test_trie_join_components_match_brute_force(budget, bits):
    fingerprints = generate_clustered_fingerprints(Random(budget), 600, bits)
    src, dst = link_fingerprints(
        np.zeros(600), np.array(fingerprints, np.uint64), budget
    )
    edges = zip(src.tolist(), dst.tolist())
    assert components(fingerprints, edges) == components(
        fingerprints, find_pairs_within_distance(fingerprints, budget)
    )


def test_dense_cluster_produces_one_edge_per_fingerprint():
    src, dst = link_fingerprints(
        np.zeros(200_000), np.arange(200_000, dtype=np.uint64), 4
    )
    assert len(src) == 199_999 and not dst.any()


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_fingerprints_at_hamming_distance_four_share_a_trie_prefix(count):
    rng = Random(0)
    masks = trie_prefix_masks(4, count)
    for _ in range(5_000):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert not all(diff_mask & mask for mask in masks)


def test_splitting_subtries_preserves_connected_components(spark):
    fingerprints = sorted(
        {value >> 1 for value in generate_clustered_fingerprints(Random(1), 500, 40)}
    )
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = hamming_links(fingerprints_df, rows_per_join=8).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return test documents and their expected fingerprints and group IDs."""
    rng, docs = Random(2), list(EDGE_CASE_DOCS)
    for cluster in range(10):
        words = generate_text(rng, 700).split()
        for revision in range(8):
            words[rng.randrange(700)] = "Edited"
            docs.append((100 * revision + cluster, " \n"[revision % 2].join(words)))
    docs += [(1000, generate_text(rng, 100_000)), (1001, "ONE"), (1002, "a b c d e")]
    docs += [(2000 + n, "many exact copies of it") for n in range(200)]
    fingerprints = [compute_expected_fingerprint(text) for _, text in docs]
    groups = components(fingerprints, find_pairs_within_distance(set(fingerprints), 4))
    rows = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(docs, fingerprints)
    ]
    group_doc_pairs = [
        (groups[fingerprint], doc_id)
        for doc_id, fingerprint in rows
        if doc_id is not None
    ]
    min_id_by_group = dict(sorted(group_doc_pairs, reverse=True))
    return docs, [
        (doc_id, fingerprint, min_id_by_group.get(groups[fingerprint]))
        for doc_id, fingerprint in rows
    ]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    docs, expected = corpus
    rows = near_duplicate_groups(
        documents(spark, docs, ["fingerprint", "leader"])
    ).collect()
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in rows
        ],
        expected,
    )
    assert (
        len({row.component_id for row in rows})
        < len({row.fingerprint for row in rows}) - 20
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    docs, expected = corpus
    deduplicated_df = drop_near_duplicates(documents(spark, docs)).select(
        "doc_id", "copy", "row"
    )
    # Two different texts share doc_id -6, so that ID labels two groups.
    expected_ids = [*{group_id for _, _, group_id in expected}, -6]
    assert_rows(deduplicated_df, [(doc_id, "mine", "mine") for doc_id in expected_ids])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
