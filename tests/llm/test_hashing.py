"""Test vectorized XXH64 against the xxhash library."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from barloom.llm.hashing import hash_ranges


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 700])
def test_hash_ranges_matches_xxhash_for_all_lengths(seed, size):
    data, (starts, ends) = Random(0).randbytes(size), np.triu_indices(size + 1)
    expected = [
        xxh64_intdigest(data[start:end], seed) for start, end in zip(starts, ends)
    ]
    assert hash_ranges(data, starts, ends, seed).tolist() == expected
