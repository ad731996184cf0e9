from __future__ import annotations

import os
import random
import struct
import weakref
from itertools import pairwise
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockwatch.llm import bpe, bpe_codec
from dockwatch.llm.bpe_codec import ByteBpe
from dockwatch.llm.reports import bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, get_physical_plan, rows_of

FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "aa",
    "00",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))
    )


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None, database=None)
@given(text=st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS)).map("".join))
def test_arbitrary_text_matches_reference_and_round_trips(tokenizer, library, text):
    ids = encode_token_ids(library, text)
    assert tokenizer.encode(text) == pack_token_ids(ids)
    assert tokenizer.offset_table.decode(np.array(ids, int)) == text


def test_recent_unicode_letters_and_numbers_match_reference(tokenizer, library):
    code_points = [*range(0x3000), *range(0xA700, 0xAC00), *range(0x10000, 0x12000)]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points
    )
    assert tokenizer.encode(text) == pack_token_ids(encode_token_ids(library, text))


@pytest.mark.parametrize("unit", ["a", " ", "ab", "=", "語", "0"])
def test_long_pretoken_matches_reference(tokenizer, library, unit):
    assert tokenizer.encode(unit * 30_001) == pack_token_ids(
        encode_token_ids(library, unit * 30_001)
    )


@pytest.mark.parametrize("seed", range(30))
def test_random_merges_match_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    all_tokens = [bytes([byte]) for byte in range(256)] + tokens[2:]
    vocabulary = {token: token_id for token_id, token in enumerate(all_tokens)}
    codec = ByteBpe(vocabulary, merges)
    for _ in range(30):
        text = "".join(rng.choices("ab", k=30))
        parts = [letter.encode() for letter in text]
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(parts))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        assert codec.encode(text) == pack_token_ids(
            [vocabulary[part] for part in parts]
        )


def test_used_tokenizer_is_freed_without_cyclic_gc():
    codec = ByteBpe({bytes([byte]): byte for byte in range(256)}, [])
    codec.encode("fills both tables")
    weak_refs = list(
        map(weakref.ref, [codec, codec.backtracker, codec.backtracker.history])
    )
    del codec
    assert [ref() for ref in weak_refs] == [None] * 3


def test_full_caches_stay_bounded_and_preserve_early_entries_and_token_ids(library):
    codec = bpe.load_tokenizer()
    text = "First " + generate_text(random.Random(1), 3000)
    with mock.patch.object(bpe_codec, "MAX_REMEMBERED", 16):
        assert codec.encode(text) == pack_token_ids(encode_token_ids(library, text))
    assert max(len(codec._encoded_pieces), len(codec.backtracker._compatible)) <= 16
    assert "First" in codec._encoded_pieces


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_report_matches_reference(spark, sample_dir, library):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encode_token_ids(library, doc["text"])
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc["doc_id"], len(ids), sha256(pack_token_ids(ids)), sha256(decoded))
        )
    report_df = bpe_round_trip(spark, sample_dir)
    assert rows_of(report_df) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(report_df)


def test_edge_cases_round_trip_with_array_and_packed_ids(spark, tokenizer, library):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "twice<|endoftext|>")] * 2
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_tokens", "decoded", "_0"
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    expected = [
        (text or "", encode_token_ids(library, text), "mine") for _, text in rows
    ]
    assert rows_of(decoded_df.select("decoded", "token_ids", "_0")) == sort_rows(
        expected
    )
    decoded_packed_df = bpe.decode(
        bpe.encode(docs_df, tokenizer, packed=True), tokenizer
    )
    assert rows_of(decoded_packed_df) == rows_of(bpe.round_trip(docs_df, tokenizer))
    assert rows_of(bpe.encode(docs_df.limit(0), tokenizer)) == []


def test_decode_handles_invalid_token_ids(spark, tokenizer, library):
    invalid_ids = encode_token_ids(library, "語")[:1] + [13, 99_999]
    tokens_df = create_df(
        spark, [(None,), ([None, -1],), (invalid_ids,)], "token_ids array<int>"
    )
    decoded = rows_of(bpe.decode(tokens_df, tokenizer).select("decoded"))
    assert decoded == [("",), ("",), (library.decode(invalid_ids),)]
