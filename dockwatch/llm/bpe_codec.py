"""Byte-level BPE for one text at a time: a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes, so the encoder does not need to replay the merges. It greedily takes the
longest token compatible with the previous one, and backtracks when there is none (van Antwerpen
and Neubeck, "So many tokens, so little time", 2024).
"""

from __future__ import annotations

import json
import re
import struct
import sys
import unicodedata
from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

# Byte-level pre-tokenization pattern, with placeholders for letters, numbers and whitespace.
PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Fast path: most pieces are words below U+10000, for which `re` can skip a long list of ranges.
COMMON_PIECE_PATTERN = " ?[{L}]+(?![{L}\U00010000-\U0010ffff])"

NO_TOKEN = -1
# Sentinel ranks for single bytes, which precede all merges, and for tokens no merge can produce.
SINGLE_BYTE, NEVER = -1, (1 << 31) - 1

MAX_REMEMBERED = 1 << 18
MAX_CACHED_PIECE_LENGTH = 64


class OffsetTable:
    """The concatenated bytes of all tokens, with the start offset of each token id."""

    def __init__(self, bytes_by_id: Sequence[bytes]) -> None:
        self.offsets = np.cumsum([0, *map(len, bytes_by_id)])
        self.data = np.frombuffer(b"".join(bytes_by_id), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)]
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return (
            self.data[shifts + np.arange(len(shifts))]
            .tobytes()
            .decode(errors="replace")
        )


class MergeHistory:
    """Each token's merge rank and left and right halves, in flat arrays indexed by token id."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self.width = max(vocabulary.values()) + 1
        self.ranks = array("i", [NEVER]) * self.width
        self.left_halves = array("i", [NO_TOKEN]) * self.width
        self.right_halves = array("i", [NO_TOKEN]) * self.width
        self.merge_ranks: dict[int, int] = {}  # Keyed by `left * width + right`.
        for byte in range(256):
            self.ranks[vocabulary[bytes([byte])]] = SINGLE_BYTE
        for rank, (left, right) in enumerate(merges):
            self._add(
                rank, vocabulary[left], vocabulary[right], vocabulary[left + right]
            )

    def usable_tokens(self) -> list[int]:
        return [token for token, rank in enumerate(self.ranks) if rank != NEVER]

    def stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge would cross the boundary between two tokens.

        The merges that formed them are undone in reverse order. At each step, the two parts at
        the boundary must not have a merge that precedes the one just undone.
        """
        ranks = self.ranks
        width = self.width
        merge_ranks = self.merge_ranks
        rank_limit = NEVER
        while merge_ranks.get(left * width + right, rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self.right_halves[left]
            elif ranks[right] != SINGLE_BYTE:
                # Rank ties go to the leftmost merge, which is the one crossing the boundary.
                rank_limit = ranks[right] + 1
                right = self.left_halves[right]
            else:
                return True
        return False

    def _add(self, rank: int, left: int, right: int, merged: int) -> None:
        """Record a merge if it is reachable, meaning earlier merges leave its halves adjacent."""
        if NEVER not in (self.ranks[left], self.ranks[right]) and self.stay_apart(
            left, right
        ):
            self.ranks[merged] = self.merge_ranks[left * self.width + right] = rank
            self.left_halves[merged], self.right_halves[merged] = left, right


class BacktrackingEncoder:
    """Encodes one pre-tokenized piece using longest matches and a cache of pair compatibility."""

    def __init__(self, bytes_by_id: Sequence[bytes], history: MergeHistory) -> None:
        self.history = history
        self.lengths = [len(token_bytes) for token_bytes in bytes_by_id]
        usable_vocab = {
            bytes_by_id[token].decode("latin-1"): token
            for token in history.usable_tokens()
        }
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.next_shorter = array("i", [NO_TOKEN]) * len(bytes_by_id)
        for token_text, token in usable_vocab.items():
            self.automaton.add_word(token_text, token)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self.next_shorter[token] = next(
                (usable_vocab[p] for p in prefixes if p in usable_vocab), NO_TOKEN
            )
        self.automaton.make_automaton()

    def encode(self, piece: str) -> bytes:
        """Encode a piece in linear time: a prefix has one encoding, so no position is revisited."""
        data = piece.encode().decode("latin-1")
        lengths = self.lengths
        next_shorter = self.next_shorter
        compatible = self._compatible
        size, width = len(data), len(lengths)
        longest_matches = [NO_TOKEN] * (size + 1)
        for end, token in self.automaton.iter(data):
            longest_matches[end + 1 - lengths[token]] = token

        tokens = []
        position = 0
        token = longest_matches[0]
        while position < size:
            if token == NO_TOKEN:
                token = tokens.pop()
                position -= lengths[token]
                token = next_shorter[token]
            elif not tokens or compatible[tokens[-1] * width + token]:
                tokens.append(token)
                position += lengths[token]
                token = longest_matches[position]
            else:
                token = next_shorter[token]
        return _pack_tokens(tokens)

    @cached_property
    def _compatible(self) -> _BoundedCache:
        """Cache of whether two tokens can be adjacent, keyed by `left * number of ids + right`."""
        history, width = self.history, len(self.lengths)
        return _BoundedCache(
            lambda pair_key: history.stay_apart(*divmod(pair_key, width))
        )


class ByteBpe:
    """A byte-level BPE tokenizer: a vocabulary, merges in priority order, and special tokens."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int] | None = None,
    ) -> None:
        self.special = dict(special_tokens or {})
        inverse_vocab = {
            token: token_bytes for token_bytes, token in vocabulary.items()
        }
        inverse_vocab |= {token: text.encode() for text, token in self.special.items()}
        bytes_by_id = [
            inverse_vocab.get(token, b"") for token in range(max(inverse_vocab) + 1)
        ]
        self.offset_table = OffsetTable(bytes_by_id)
        self.backtracker = BacktrackingEncoder(
            bytes_by_id, MergeHistory(vocabulary, merges)
        )

        self.pieces = _build_pretokenize_pattern()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_strings = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @classmethod
    def from_json(cls, config_json: str) -> ByteBpe:
        """Load a plain byte-level BPE from the JSON format of the `tokenizers` library."""
        config = json.loads(config_json)
        _check_supported(config)
        alphabet = _byte_alphabet()
        model = config["model"]

        def to_bytes(token: str) -> bytes:
            return bytes(alphabet[symbol] for symbol in token)

        special_tokens = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        vocabulary = {
            to_bytes(text): id_
            for text, id_ in model["vocab"].items()
            if text not in special_tokens
        }
        return cls(
            vocabulary,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_tokens,
        )

    def encode(self, text: str) -> bytes:
        """Encode `text` to token ids, packed as little-endian unsigned 32-bit integers."""
        chunks = []
        for index, part in enumerate(self.special_strings.split(text)):
            if index % 2:
                chunks.append(_pack_tokens([self.special[part]]))
            else:
                chunks += map(
                    self._encoded_pieces.__getitem__, self.pieces.findall(part)
                )
        return b"".join(chunks)

    @cached_property
    def _encoded_pieces(self) -> _BoundedCache:
        return _BoundedCache(
            self.backtracker.encode, lambda piece: len(piece) <= MAX_CACHED_PIECE_LENGTH
        )


class _BoundedCache(dict):
    """A size-limited cache that computes values on first access.

    When full, it evicts the newer half of its entries, because frequent keys tend to appear early.

    `compute` must not reference the cache's owner. Python workers outlive jobs and rarely collect
    reference cycles, so they would leak the caches of every earlier job.
    """

    def __init__(self, compute: Callable, should_cache: Callable | None = None) -> None:
        self.compute = compute
        self.worth_keeping = should_cache

    def __missing__(self, key: object) -> object:
        value = self.compute(key)
        if len(self) >= MAX_REMEMBERED:
            for _ in range(MAX_REMEMBERED // 2):
                self.popitem()
        if not self.worth_keeping or self.worth_keeping(key):
            self[key] = value
        return value


def _pack_tokens(tokens: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, and the rest from U+0100 up."""
    visible = {byte for byte in range(0x21, 0x100) if chr(byte).isprintable()}
    remapped = [byte for byte in range(0x100) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + n): b for n, b in enumerate(remapped)
    }


def _build_pretokenize_pattern() -> re.Pattern:
    """Build the split pattern with the same letter and number classes as the `tokenizers` library.

    Regex engines follow different Unicode versions, so each character too recent for Python's
    Unicode database is checked against the library.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def build_ranges(category: str, sample_char: str) -> str:
        code_points = [
            ord(char)
            for char in regex.findall(category, all_chars)
            if unicodedata.category(char) != "Cn"
            or len(pretokenize(sample_char + char)) == 1
        ]
        ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ranges)

    letters = build_ranges(r"\p{L}", "a")
    numbers = build_ranges(r"\p{N}", "1")
    spaces = build_ranges(r"\s", " ")
    common_pattern = COMMON_PIECE_PATTERN.format(
        L=build_ranges(r"(?=[\x00-\uffff])\p{L}", "a")
    )
    return re.compile(
        f"{common_pattern}|{PRETOKENIZE_PATTERN.format(L=letters, N=numbers, S=spaces)}"
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            added[option]
            for added in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or extra options is supported"
        )
