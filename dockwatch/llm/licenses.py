"""Detect licenses by the digest of their canonical text.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers,
copyright lines and spelling variants are ignored. Everything else must match exactly, so a license
with one word changed or one clause added is intentionally not detected.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from dockwatch.llm.frames import broadcast_if_small
from dockwatch.llm.license_catalog import known_licenses
from dockwatch.llm.workers import add_columns, to_valid_utf8
from dockwatch.operators.joins import lookup_join

# Maps spelling variants found in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

RIGHTS_RESERVED_TEXT = b"allrightsreserved"
# Optional comment markers, then a copyright statement (up to "all rights reserved") or a list marker.
LINE_PREFIX_PATTERN = re.compile(
    r"[ \t#/*;%>-]*(?:"
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*(?:copyright|\d{4}))"
    r".*?(?=all rights reserved|$)"
    r"|\(?(?:\d{1,2}|[a-z])[.)][ \t])"
)
ASCII_SEPARATORS = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and byte != 10
)
OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]+")

WHOLE_TEXT_POSITION = 0


def canonicalize_lines(text: str) -> list[bytes]:
    """Normalize case and spelling, and reduce each line to its letters and digits."""
    lines = unicodedata.normalize("NFKC", text).casefold().split("\n")
    prefix_matches = map(LINE_PREFIX_PATTERN.match, lines)
    text = "\n".join(
        line[match.end() :] if match else line
        for line, match in zip(lines, prefix_matches)
    )
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, replacement)
    return (
        OTHER_SEPARATORS.sub("", text)
        .encode()
        .translate(None, ASCII_SEPARATORS)
        .split(b"\n")
    )


def canonical_digest(lines: list[bytes]) -> str | None:
    """Return the SHA-256 of the canonical text, ignoring line wrapping, or None if it is empty.

    "All rights reserved" is dropped as part of the copyright line, unless it is the only content.
    """
    return _digest(
        b"".join(line for line in lines if line != RIGHTS_RESERVED_TEXT) or max(lines)
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Match each document's full text and individual lines against a license catalog.

    `catalog` has `license`, `category` and `text`, with one row per known text variant or notice.
    An optional `digest` column can be used in place of the text. Defaults to `known_licenses`.

    Returns `doc_id`, `canonical_sha256`, `scope`, the sorted `licenses` and their `categories`,
    and `notice_lines` (1-based). `scope` is `text` for a full-text match, `line` if only
    individual lines match, and null otherwise.

    Texts that are null or have no letters or digits get no digest and no licenses. Texts are never
    truncated. The output has one row per distinct `doc_id` and canonical text, including null ids.
    A text listed under two licenses in the catalog matches both. Other columns are
    ignored.
    """
    catalog_digests = _known_digests(
        known_licenses(docs.sparkSession) if catalog is None else catalog
    )
    hashed_df = add_columns(
        docs,
        to_valid_utf8("text"),
        _compute_digests,
        "digests array<string>",
        ["doc_id"],
    )
    exploded_df = hashed_df.select(
        "doc_id",
        col("digests")[WHOLE_TEXT_POSITION].alias("canonical_sha256"),
        "digests",
    ).select(
        "doc_id",
        "canonical_sha256",
        posexplode_outer("digests").alias("line", "digest"),
    )

    is_match = col("license").isNotNull()
    is_whole_text = col("line") == WHOLE_TEXT_POSITION
    match = struct("line", "license", "category")
    text_matches, line_matches = (
        collect_set(when(is_match & in_scope, match))
        for in_scope in (is_whole_text, ~is_whole_text)
    )
    scope = when(size(text_matches) > 0, "text").when(size(line_matches) > 0, "line")
    matches = when(size(text_matches) > 0, text_matches).otherwise(line_matches)

    def get_distinct_values(field: str) -> Column:
        return sort_array(array_distinct(array_compact(col("matches")[field])))

    return (
        lookup_join(exploded_df, broadcast_if_small(catalog_digests), ["digest"])
        .filter(is_match | is_whole_text)
        .groupBy("doc_id", "canonical_sha256")
        .agg(scope.alias("scope"), matches.alias("matches"))
        .select(
            *["doc_id", "canonical_sha256", "scope"],
            get_distinct_values("license").alias("licenses"),
            get_distinct_values("category").alias("categories"),
            array_remove(get_distinct_values("line"), WHOLE_TEXT_POSITION).alias(
                "notice_lines"
            ),
        )
    )


def _known_digests(catalog: DataFrame) -> DataFrame:
    provided_digest = (
        col("digest") if "digest" in catalog.columns else lit(None).cast("string")
    )
    hashed_df = add_columns(
        catalog,
        to_valid_utf8("text"),
        lambda text: (canonical_digest(canonicalize_lines(text)),),
        "digest string",
        keep=["license", "category", provided_digest.alias("stated")],
    )
    return (
        hashed_df.withColumn("digest", coalesce("digest", "stated"))
        .drop("stated")
        .distinct()
    )


def _compute_digests(text: str) -> tuple[list[str | None]]:
    """Return the full-text digest followed by one digest per line."""
    lines = canonicalize_lines(text)
    return ([canonical_digest(lines), *map(_digest, lines)],)


def _digest(canonical: bytes) -> str | None:
    return hashlib.sha256(canonical).hexdigest() if canonical else None
