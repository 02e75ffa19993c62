"""64-bit hashing of words and n-grams, and lookups in sorted hash arrays."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_digest

# 2**64 divided by the golden ratio: odd, with well-mixed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a platform-independent unsigned hash for each word."""
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Extend each sequence hash in `left` with the corresponding word hash in `right`."""
    mixed = left * _MULTIPLIER
    return (mixed ^ (mixed >> 32)) + right


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default=0
) -> np.ndarray:
    """Look up each query in the sorted `keys`, returning its value or `default` if missing."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)
