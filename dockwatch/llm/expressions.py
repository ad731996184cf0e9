"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, sha2, transform, translate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression inside an array function for every element, which is quadratic
    on long texts. Binding it to a lambda variable reduces each use to a lookup.
    """
    return transform(array(value), lambda x: body(x))[0]


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256_hex(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the UTF-8 text, treating null as empty."""
    return sha2(or_empty(text), 256)
