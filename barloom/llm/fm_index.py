"""A compressed FM-index over sequences of word IDs, with batched pattern search.

Matching statistics follow Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal
Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from barloom.llm.arrays import BitVector, sizes_to_offsets


class WaveletTree:
    """A wavelet tree that stores a sequence in space close to its entropy.

    The sequence must contain at least two distinct symbols. Splits are balanced by frequency, so
    common words are near the root. All nodes share one bit vector.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.smaller = sizes_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits = []
        sizes = []
        pivots = []
        children = []
        n_nodes = 1
        while len(low):
            size = self.smaller[high] - self.smaller[low]
            midpoint = self.smaller[low] + size // 2
            pivot = np.clip(np.searchsorted(self.smaller, midpoint), low + 1, high - 1)
            is_right = sequence >= np.repeat(pivot.astype(sequence.dtype), size)
            low = np.append(low, pivot)
            high = np.append(pivot, high)
            inner = high - low > 1
            sequence = np.append(
                sequence.compress(~is_right), sequence.compress(is_right)
            )
            sequence = sequence[
                np.repeat(inner, self.smaller[high] - self.smaller[low])
            ]
            bits.append(is_right)
            sizes.append(size)
            pivots.append(pivot)
            children.append(
                np.where(inner, n_nodes + np.cumsum(inner) - 1, -1).reshape(2, -1).T
            )
            low = low[inner]
            high = high[inner]
            n_nodes = n_nodes + inner.sum()
        self.bits = BitVector(np.concatenate(bits))
        self.first_bit = sizes_to_offsets(np.concatenate(sizes))
        self.ones_before = self.bits.rank(self.first_bit)
        self.pivots = np.concatenate(pivots)
        self.children = np.concatenate(children).ravel()

    def last_to_first(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the symbol's rank at each row.

        ``rows`` has one column per entry in ``symbols``, such as the two endpoints of an interval.
        """
        result = np.empty_like(rows)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            is_right = symbols >= self.pivots[node]
            ones = self.bits.rank(self.first_bit[node] + rows) - self.ones_before[node]
            rows = np.where(is_right, ones, rows - ones)
            node = self.children[2 * node + is_right]
            if len(done := np.flatnonzero(node < 0)):
                result[:, query_ids[done]] = self.smaller[symbols[done]] + rows.take(
                    done, axis=1
                )
                active = np.flatnonzero(node >= 0)
                query_ids = query_ids[active]
                node = node[active]
                symbols = symbols[active]
                rows = rows.take(active, axis=1)
        return result


class FmIndex:
    """An FM-index of the sequences in ``symbols``, which are delimited by ``bounds``.

    Sequences must be non-empty, and symbols are non-negative integers. A sequence flagged in
    ``is_duplicated`` is stored once and counted twice.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, is_duplicated: np.ndarray
    ) -> None:
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], 0)
        suffix_array, lcp = _sort_suffixes(text)
        self.size = len(text)
        self.alphabet = int(text.max())
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.doubled = BitVector(
            np.repeat(is_duplicated, np.diff(bounds) + 1)[suffix_array]
        )
        self.shared = _RangeMinimumTree(lcp)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query sequences.

        A match must occur at least ``min_count`` times in the index. Uses backward search: each
        step either extends the match one symbol to the left or truncates it on the right.
        """
        result = np.zeros(len(symbols), np.int64)
        pos, start = bounds[1:] - 1, bounds[:-1]
        rows = np.tile([[0], [self.size]], len(pos))
        length = np.zeros(len(pos), np.int64)
        while len(idx := np.flatnonzero(pos >= start)):
            pos = pos[idx]
            start = start[idx]
            length = length[idx]
            rows = rows.take(idx, axis=1)
            in_alphabet = symbols[pos] < self.alphabet
            extended = self.preceding.last_to_first(
                (symbols[pos] + 1) * in_alphabet, rows
            )
            cumulative_counts = extended + self.doubled.rank(extended)
            found = in_alphabet & (
                cumulative_counts[1] - cumulative_counts[0] >= min_count
            )
            must_shorten = ~found & (length > 0)
            rows = np.where(found, extended, rows)
            length = length + found
            rows[:, must_shorten], length[must_shorten] = self._shortened(
                rows[:, must_shorten]
            )
            result[pos] = length
            pos = pos - ~must_shorten
        return result

    def _shortened(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and the length of its common prefix."""
        length = self.shared.get(rows).max(axis=0)
        parent = np.tile([[0], [self.size]], len(length))
        non_root = length > 0
        parent[0, non_root] = self.shared.nearest_below(
            rows[0, non_root], length[non_root], -1
        )
        parent[1, non_root] = self.shared.nearest_below(
            rows[1, non_root], length[non_root], 1
        )
        return parent, length


class _RangeMinimumTree:
    """A range-minimum segment tree over small integers. The first and last values must be zero."""

    def __init__(self, values: np.ndarray) -> None:
        self.leaves = 1 << len(values).bit_length()
        self.nodes = np.zeros(2 * self.leaves, np.min_scalar_type(values.max()))
        self.nodes[self.leaves : self.leaves + len(values)] = values
        for width in self.leaves >> np.arange(1, self.leaves.bit_length()):
            children = self.nodes[2 * width : 4 * width]
            self.nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self.nodes[self.leaves + positions]

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the nearest value below each limit.

        Each search starts at its position (inclusive) and moves in the direction of ``step``.
        """
        result = np.empty_like(positions)
        query_ids = np.arange(len(positions))
        node = positions + self.leaves
        near_child = int(step < 0)
        while len(query_ids):
            is_below = self.nodes[node] < limits
            result[query_ids] = node - self.leaves
            active = ~is_below | (node < self.leaves)
            adj = node + step
            node = np.where(
                is_below, 2 * node + near_child, adj >> (adj & 1 == near_child)
            )
            query_ids = query_ids[active]
            node = node[active]
            limits = limits[active]
        return result


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 is treated as a unique sequence terminator, so matches never cross sequence boundaries.
    """
    ends = np.flatnonzero(text == 0)
    rank = text + np.int32(len(ends))
    rank[ends] = np.arange(len(ends))
    ranks = []
    while not ranks or rank.max() < len(text) - 1:
        prefix_length = 1 << len(ranks)
        ranks.append(rank)
        keys = rank.astype(np.int64) << 32
        keys[:-prefix_length] |= rank[prefix_length:]
        order = np.argsort(keys)
        keys = keys[order]
        rank = np.zeros(len(text), np.int32)
        rank[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[order[:-1] + lcp] == rank[order[1:] + lcp]) * (1 << level)
    return order, np.pad(lcp, 1)
