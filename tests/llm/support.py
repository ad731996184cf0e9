"""Synthetic text and edge-case rows for testing the corpus operators."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "\n\n",
    "x",
    "Ünïcödé \U0001d400\u00a0\u2003 \x00 \x85 end\r",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs escaping."""
    return df.select("*", *[lit("mine").alias(name) for name in (*names, "odd.`name")])


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = ["ka", "lo", "mi", "nu", "re", "sto", "ve", "zan", "é"]

    def generate_word() -> str:
        punctuation = rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0]
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + punctuation

    return (
        " ".join(generate_word() for _ in range(num_words))
        .replace("\n ", "\n")
        .strip()
        .capitalize()
    )


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assert_no_python_udfs_or_cross_joins(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", get_physical_plan(df)
    )
