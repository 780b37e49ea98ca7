"""Vectorised hashing of short values."""

import numpy as np
from xxhash import xxh64_intdigest

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32
# Number of values per block, small enough to stay in the CPU cache through all hashing steps.
_BLOCK = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each offset from 0 through ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each byte range.

    Most words and shingles are shorter than one stripe. These are hashed in batches with NumPy,
    because calling xxhash once per value would be several times slower.
    """
    hashes = np.empty(len(starts), np.uint64)
    windows = uint64_windows(data)
    sizes = ends - starts
    short = np.flatnonzero(sizes < _STRIPE_BYTES)
    long = np.flatnonzero(sizes >= _STRIPE_BYTES)
    for block in np.split(short, range(_BLOCK, len(short), _BLOCK)):
        hashes[block] = _hash_short(windows, starts[block], sizes[block], seed)
    ranges = zip(memoryview(starts[long]), memoryview(ends[long]))
    hashes[long] = np.fromiter(
        (xxh64_intdigest(data[a:b], seed) for a, b in ranges), np.uint64
    )
    return hashes


def _hash_short(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    acc = sizes.astype(np.uint64) + _P5 + np.uint64(seed)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(sizes >= offset + 8)
        lane = _rotate_left(windows[starts[rows] + offset] * _P2, 31) * _P1
        acc[rows] = _rotate_left(acc[rows] ^ lane, 27) * _P1 + _P4
    tail = windows[starts + (sizes & ~7)]
    rows = np.flatnonzero(sizes & 4 > 0)
    acc[rows] = (
        _rotate_left(acc[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(sizes & 3 > offset)
        acc[rows] = (
            _rotate_left(acc[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * _P5, 11) * _P1
        )
    acc = (acc ^ acc >> 33) * _P2
    acc = (acc ^ acc >> 29) * _P3
    return acc ^ acc >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
