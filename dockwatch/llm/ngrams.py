"""64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per n-gram of `width` words, or an empty array if there are too few words."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + n_ngrams]
    return combined


def sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
