"""Tokenize a corpus and decode token ids back into text. Neither step requires a shuffle.

The operators preserve all rows, including duplicates, and all columns, overwriting any that share
a name with an output column. Null text or ids are treated as empty, and runtime is linear in the
length of the text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from dockwatch.llm.bpe_codec import ByteBpe
from dockwatch.llm.workers import add_columns, share, to_valid_utf8

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_tokenizer(path: str | None = None) -> ByteBpe:
    """Read a tokenizer file, by default `byte_bpe_50k.json` in the folder `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    file_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return ByteBpe.from_json(file_path.read_text(encoding="utf-8"))


def encode(
    df: DataFrame,
    tokenizer: ByteBpe,
    packed: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize the full `text`, adding `token_ids` and `n_tokens` columns.

    The ids are an array or, if `packed` is set, a buffer of little-endian unsigned 32-bit integers
    that a training data loader can map directly. Special token strings in the text are encoded as
    those tokens. `keep` lists the input columns to return, and defaults to all of them.
    """
    shared_tokenizer = share(df.sparkSession, tokenizer)

    def encode_text(text: str) -> tuple:
        ids = shared_tokenizer.value.encode(text)
        return ids if packed else np.frombuffer(ids, "<i4"), len(ids) // 4

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return add_columns(df, to_valid_utf8("text"), encode_text, output_schema, keep)


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode packed or array `token_ids` into a `decoded` column, skipping null and unknown ids."""
    shared_table = share(df.sparkSession, tokenizer.offset_table)
    packed = dict(df.dtypes)["token_ids"] == "binary"

    def decode_ids(ids: bytes | list[int] | None) -> tuple:
        ids = (
            np.frombuffer(ids or b"", "<u4")
            if packed
            else np.array(ids or [], np.int64)
        )
        return (shared_table.value.decode(ids),)

    ids_col = col("token_ids") if packed else array_compact("token_ids")
    return add_columns(df, ids_col, decode_ids, "decoded string")


def round_trip(
    df: DataFrame, tokenizer: ByteBpe, keep: Sequence[str] | None = None
) -> DataFrame:
    """Apply a packed `encode` and then `decode`, in one Python process per task instead of two."""
    shared_tokenizer = share(df.sparkSession, tokenizer)

    def encode_and_decode(text: str) -> tuple:
        ids = shared_tokenizer.value.encode(text)
        return (
            ids,
            len(ids) // 4,
            shared_tokenizer.value.offset_table.decode(np.frombuffer(ids, "<u4")),
        )

    output_schema = "token_ids binary, n_tokens long, decoded string"
    return add_columns(
        df, to_valid_utf8("text"), encode_and_decode, output_schema, keep
    )
