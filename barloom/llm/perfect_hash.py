"""A minimal perfect hash function over 128-bit keys, each a row of two unsigned integers.

Implements Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(2017): each level hashes keys into a bit array, and colliding keys move on to the next level.
"""

import numpy as np

from barloom.llm.arrays import BitVector, sizes_to_offsets
from barloom.llm.hashing import mix64


class PerfectHash:
    """Maps ``n`` distinct keys to unique slots 0 to ``n - 1``, using about seven bits per key."""

    def __init__(self, keys: np.ndarray) -> None:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys must be distinct")
        levels = []
        while len(keys) or not levels:
            size = 2 * len(keys) + 1
            positions = _hash_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        self.level_starts = sizes_to_offsets(np.array([len(level) for level in levels]))
        self.bits = BitVector(np.concatenate(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, size in enumerate(np.diff(self.level_starts)):
            positions = self.level_starts[level] + _hash_slots(
                keys[unresolved], level, size
            )
            is_set = self.bits.get(positions)
            slots[unresolved[is_set]] = self.bits.rank(positions[is_set])
            unresolved = unresolved[~is_set]
        return slots


def _hash_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(size)
    ).view(np.int64)
