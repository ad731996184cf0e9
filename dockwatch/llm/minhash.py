"""MinHash signatures of word shingles, and their sequential Bayesian comparison.

The comparison follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012): signatures are compared a
batch of values at a time, and a pair is pruned as soon as it is very unlikely to be similar.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from xxhash import xxh3_128_digest

from dockwatch.llm.ngrams import (
    HASH_MULTIPLIER,
    ngram_hashes,
    sorted_distinct,
    word_hashes,
)

# Signatures store one byte per MinHash value. Six values per band make random collisions rare.
BAND_VALUES = 6
BATCH_VALUES = 32
SHINGLE_CHUNK_SIZE = 512


class MinHashScheme:
    """MinHash LSH with enough hash functions to bound false negatives by `miss_probability`.

    The bound applies to a pair exactly at `threshold`; the miss rate falls steeply above it. The
    error budget is split evenly between LSH banding and Bayesian pruning.
    """

    def __init__(
        self, threshold: float, shingle_words: int, miss_probability: float
    ) -> None:
        if not (
            0.5 <= threshold < 1 and 0 < miss_probability < 1 and shingle_words > 0
        ):
            raise ValueError(
                "need 0.5 <= threshold < 1, 0 < miss_probability < 1 and a word"
            )
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        log_band_miss_prob = math.log1p(-(threshold**BAND_VALUES))
        self.bands = math.ceil(math.log(miss_probability / 2) / log_band_miss_prob)
        n_batches = math.ceil(self.bands * BAND_VALUES / BATCH_VALUES)
        random_ints = np.random.default_rng(0).integers(
            1 << 32, size=n_batches * BATCH_VALUES
        )
        self.multipliers = (random_ints | 1).astype(np.uint32)

        # Account for random collisions between one-byte values.
        match_prob = threshold + (1 - threshold) / 256
        # Per batch, a pair at the threshold is pruned with probability <= epsilon / (1 - match_prob).
        epsilon = miss_probability / 2 / n_batches * (1 - match_prob)
        self.least_matches = [
            _min_required_matches((batch + 1) * BATCH_VALUES, match_prob, epsilon)
            for batch in range(n_batches)
        ]

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word shingles. A text shorter than a shingle counts as one."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct hashes of the text's shingles."""
        hashes = word_hashes(text.lower().split())
        return sorted_distinct(
            ngram_hashes(hashes, min(self.shingle_words, len(hashes)))
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the shingle count, a digest of the shingle set, and the MinHash signature."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        # The hashes are already random, so each odd multiplier acts as another random permutation.
        values = hashes.astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(self.multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), SHINGLE_CHUNK_SIZE):
            permuted = (
                values[start : start + SHINGLE_CHUNK_SIZE, None] * self.multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        signature = (
            (min_hashes.astype(np.uint64) * HASH_MULTIPLIER) >> np.uint64(56)
        ).astype(np.uint8)
        return len(hashes), xxh3_128_digest(hashes.tobytes()), signature.tobytes()

    def plausible_pairs(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row index `pairs` that share a band and pass pruning, most matches first."""
        bands = signatures[:, : self.bands * BAND_VALUES].reshape(
            -1, self.bands, BAND_VALUES
        )
        band_keys = bands @ (256 ** np.arange(BAND_VALUES))
        pairs = pairs[(band_keys[pairs[:, 0]] == band_keys[pairs[:, 1]]).any(axis=1)]
        matches = np.zeros(len(pairs), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            values = signatures[:, batch * BATCH_VALUES : (batch + 1) * BATCH_VALUES]
            matches += (values[pairs[:, 0]] == values[pairs[:, 1]]).sum(axis=1)
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs[np.argsort(-matches, kind="stable")]

    def similar(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _min_required_matches(n_compared: int, match_prob: float, epsilon: float) -> int:
    """Return the smallest match count for which P(true match rate >= `match_prob`) > `epsilon`.

    With a uniform prior the posterior after m matches is Beta(m + 1, n_compared - m + 1), whose
    upper tail equals the lower tail of a binomial distribution with one more trial.
    """
    trials, tail_prob = n_compared + 1, 0.0
    for matches in range(trials):
        misses = trials - matches
        log_binom_coeff = (
            math.lgamma(trials + 1) - math.lgamma(matches + 1) - math.lgamma(misses + 1)
        )
        tail_prob += math.exp(
            log_binom_coeff
            + matches * math.log(match_prob)
            + misses * math.log1p(-match_prob)
        )
        if tail_prob > epsilon:
            return matches
    return n_compared
