"""Self-join 64-bit fingerprints within a maximum Hamming distance, using binary tries."""

from typing import NamedTuple

import numpy as np

from barloom.llm.arrays import sizes_to_offsets

_PAIRS_PER_STEP = 1 << 15


class Tries(NamedTuple):
    """Path-compressed binary tries over sorted fingerprints.

    A node covers ``size`` fingerprints starting at index ``first``. ``ones`` and ``zeros`` mask the
    bits that are set and clear in all of them, including the node's prefix. The children of an
    inner node are at ``child`` and ``child + 1``.
    """

    first: np.ndarray
    size: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray
    child: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, sizes: np.ndarray) -> "Tries":
        """Build one trie per segment of ``sizes`` distinct fingerprints in ascending order."""
        levels = []
        n_nodes = 0
        first = sizes_to_offsets(sizes)[:-1]
        while len(sizes):
            starts = sizes_to_offsets(sizes)[:-1]
            ones = np.bitwise_and.reduceat(fingerprints, starts)
            zeros = ~np.bitwise_or.reduceat(fingerprints, starts)
            inner, n_nodes = sizes > 1, n_nodes + len(sizes)
            levels.append(
                (first, sizes, ones, zeros, n_nodes + 2 * np.cumsum(inner) - 2)
            )
            branch_bit = np.repeat(_highest_bit(~(ones | zeros)), sizes)
            left_sizes = np.add.reduceat(
                fingerprints & branch_bit == 0, starts, dtype=np.int64
            )
            fingerprints = fingerprints[np.repeat(inner, sizes)]
            first = np.column_stack([first, first + left_sizes])[inner].ravel()
            sizes = np.column_stack([left_sizes, sizes - left_sizes])[inner].ravel()
        return cls(*map(np.concatenate, zip(*levels)))


def link_fingerprints(
    groups: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that span the connected components of similar fingerprints in each group.

    Fingerprints are similar if their Hamming distance is at most ``max_distance``. Trie nodes are
    traversed in pairs, and a pair is pruned once its distance lower bound exceeds ``max_distance``
    or both subtrees are already in one component. This avoids comparing all pairs in a dense
    cluster. Each fingerprint emits at most one edge per group.
    """
    order = np.lexsort([fingerprints, groups])
    groups = groups[order]
    fingerprints = fingerprints[order]
    distinct = np.append(
        True, (groups[1:] != groups[:-1]) | (fingerprints[1:] != fingerprints[:-1])
    )
    fingerprints = fingerprints[distinct]
    tries = Tries.of(fingerprints, np.unique_counts(groups[distinct]).counts)
    roots = np.arange(len(fingerprints))
    connected = tries.size == 1
    left_children = tries.child[tries.size > 1]
    stack = [(left_children, left_children + 1)]
    batch_size = max(_PAIRS_PER_STEP, len(roots))
    while stack:
        left, right = stack.pop()
        if len(left) > batch_size:
            stack.append((left[:-batch_size], right[:-batch_size]))
            left = left[-batch_size:]
            right = right[-batch_size:]
        diff_bits = (
            tries.ones[left] & tries.zeros[right]
            | tries.zeros[left] & tries.ones[right]
        )
        candidates = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
        left, right = left[candidates], right[candidates]
        a, b = tries.first[left], tries.first[right]
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        if (is_match := is_match & (roots[a] != roots[b])).any():
            roots = _union_sets(roots, a[is_match], b[is_match])
            run_ids = sizes_to_offsets(roots[1:] != roots[:-1])
            connected = run_ids[tries.first] == run_ids[tries.first + tries.size - 1]
        unresolved = ~(connected[left] & connected[right] & (roots[a] == roots[b]))
        if unresolved.any():
            left, right = left[unresolved], right[unresolved]
            larger = np.where(tries.size[left] >= tries.size[right], left, right)
            children = (tries.child[larger, None] + [0, 1]).ravel()
            stack.append((children, np.repeat(left + right - larger, 2)))
    non_root = roots != np.arange(len(roots))
    return fingerprints[non_root], fingerprints[roots[non_root]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets. ``roots`` maps elements to their set's smallest member."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left, right = left[unmerged], right[unmerged]
    return roots


def _highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return values ^ values >> 1
