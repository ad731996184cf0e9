"""Language-independent statistics on text structure."""

from __future__ import annotations

import math
import string
from typing import NamedTuple

import numpy as np

from dockwatch.llm.ngrams import ngram_hashes, sorted_distinct, word_hashes

SENTENCE_ENDS = (b".", b"!", b"?", b'"')
PAUSES = ".,;:"
EXCLAMATIONS = "!?"
SYMBOLS = "".join(
    sorted(set(string.punctuation) - set(PAUSES + EXCLAMATIONS + "'\"()-"))
)
BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            PAUSES,
            EXCLAMATIONS,
            SYMBOLS,
        )
    ],
    float,
)


class DocumentStatistics(NamedTuple):
    """Per-document features. All but the first three are fractions of bytes, words or lines."""

    log_words: float
    log_word_bytes: float
    byte_entropy: float
    capitals: float
    digits: float
    pauses: float
    exclamations: float
    symbols: float
    distinct_words: float
    most_frequent_word: float
    stuttered_words: float
    repeated_trigrams: float
    repeated_lines: float
    finished_lines: float


def compute_statistics(text: bytes) -> DocumentStatistics | None:
    """Compute statistics over an entire UTF-8 text, or return None if it has no words."""
    words = text.split()
    if not words:
        return None
    hashes = word_hashes(words)
    word_counts = np.unique(hashes, return_counts=True)[1]
    trigrams = ngram_hashes(hashes, 3)
    byte_probs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_probs = byte_probs[byte_probs > 0]
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    return DocumentStatistics(
        math.log(len(words)),
        math.log((len(text) + 1) / len(words)),
        -float(nonzero_probs @ np.log2(nonzero_probs)),
        *(BYTE_CLASSES @ byte_probs).tolist(),
        len(word_counts) / len(words),
        (int(word_counts.max()) - 1) / len(words),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        (len(trigrams) - len(sorted_distinct(trigrams))) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / len(lines),
    )
