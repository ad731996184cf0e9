"""Detect text overlap between training documents and benchmark items.

Both sides are fingerprinted by winnowing, which selects the minimum hash in each window of
consecutive k-grams (Schleimer, Wilkerson and Aiken, 2003). The window size equals the number of
k-grams in a span, so texts that share a span select the same k-gram and no match is missed. The
selected k-grams are joined, and each match is extended in both directions by comparing words.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_set,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from dockwatch.checkpoints import checkpoint, checkpoint_and_measure
from dockwatch.llm.frames import broadcast_if_small, join_document_results, text_key
from dockwatch.llm.ngrams import ngram_hashes, word_hashes
from dockwatch.llm.workers import map_rows, share, to_utf8_bytes
from dockwatch.operators.joins import lookup_join

SPAN_WORDS = 10
GRAM_WORDS = 6

# Size of the bitmap (16 MB) that prefilters document fingerprints by their low bits.
BITMAP_BITS = 1 << 27

# Words consist of ASCII letters, digits and any non-ASCII bytes.
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte in WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()

FINGERPRINT_SCHEMA = (
    "span int, fingerprint long, position int, before binary, gram binary, after binary"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the words in each document that fall within a span shared with a benchmark item.

    `docs` has `doc_id` and `text`, and `items` has `item_id` and `text`; other columns are
    ignored. A span is `span_words` consecutive words of an item, or the whole item if shorter.
    Matching ignores ASCII case and punctuation. `gram_words` only affects performance.

    Returns `doc_id`, `text_key`, `n_words`, `n_hit`, the sorted `item_ids`, and `spans`: the
    maximal runs of matched words, as 0-based word offsets `start` and `end` (exclusive).

    Null and empty texts have no words and never match, and an empty `items` yields no matches.
    The output has one row per distinct `doc_id` and text, including null ids. `item_ids` is
    deduplicated; items with a null id still match but are not listed. Text length is unlimited.
    """
    if not 0 < gram_words <= span_words:
        raise ValueError("gram_words must be between 1 and span_words")
    item_fingerprints, metrics = checkpoint_and_measure(
        _item_fingerprints(items, span_words, gram_words), spans=collect_set("span")
    )
    doc_fingerprints = checkpoint(
        _document_fingerprints(
            docs, metrics["spans"], gram_words, _build_bitmap_filter(item_fingerprints)
        )
    )

    word_counts = doc_fingerprints.filter(col("span").isNull()).select(
        "doc_id", "text_key", "n_words"
    )
    matches = _find_and_extend_matches(
        doc_fingerprints.filter(col("span").isNotNull()), item_fingerprints, gram_words
    )
    hit_ranges = transform(
        collect_set("hit"), lambda hit: sequence(hit.start, hit.end - 1)
    )
    hit_positions = col("hit_words")
    next_positions = transform("hit_words", lambda position: position + 1)
    starts = array_except(hit_positions, next_positions)
    ends = array_except(next_positions, hit_positions)
    return (
        word_counts.unionByName(matches, allowMissingColumns=True)
        .groupBy("doc_id", "text_key")
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(array_distinct(flatten(hit_ranges))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select(
            "doc_id",
            "text_key",
            "n_words",
            size(hit_positions).cast("long").alias("n_hit"),
            "item_ids",
            arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, span_words: int = SPAN_WORDS
) -> DataFrame:
    """Drop documents that share a span with any benchmark item, preserving all columns."""
    results = find_contamination(docs, items, span_words, min(GRAM_WORDS, span_words))
    contaminated = broadcast_if_small(
        results.filter("n_hit > 0").select("doc_id", "text_key")
    )
    return join_document_results(docs, contaminated, "left_anti")


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, leftmost on ties."""
    if len(hashes) < window_size:
        return np.empty(0, np.intp)
    offsets = sliding_window_view(hashes, window_size).argmin(axis=1)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[offsets + np.arange(len(offsets))] = True
    return np.flatnonzero(is_selected)


def _compute_fingerprints(
    words: list[bytes],
    span_lengths: Sequence[int],
    gram_words: int,
    bitmap: np.ndarray | None = None,
) -> list[tuple]:
    """Return the winnowed k-grams for each span length, with enough context to cover a span."""
    hashes, fingerprints = word_hashes(words), []
    for span_length in span_lengths:
        gram_size = min(gram_words, span_length)
        context_size = span_length - gram_size
        gram_hashes = ngram_hashes(hashes, gram_size).view(np.int64)
        positions = winnow(gram_hashes, context_size + 1)
        if bitmap is not None:
            bit_indices = gram_hashes[positions] & (BITMAP_BITS - 1)
            positions = positions[
                (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
        for start, fingerprint in zip(
            positions.tolist(), gram_hashes[positions].tolist()
        ):
            end = start + gram_size
            before = words[max(start - context_size, 0) : start][::-1]
            context = map(
                b" ".join, (before, words[start:end], words[end : end + context_size])
            )
            fingerprints.append((span_length, fingerprint, start, *context))
    return fingerprints


def _item_fingerprints(items: DataFrame, span_words: int, gram_words: int) -> DataFrame:
    def generate_fingerprints(rows):
        for item_id, text in rows:
            if words := text.translate(WORD_NORMALIZATION_TABLE).split():
                for fingerprint in _compute_fingerprints(
                    words, [min(span_words, len(words))], gram_words
                ):
                    yield item_id, *fingerprint

    schema = f"item_id {dict(items.dtypes)['item_id']}, {FINGERPRINT_SCHEMA}"
    fingerprints = map_rows(
        items.select("item_id", to_utf8_bytes("text").alias("text")),
        generate_fingerprints,
        schema,
    )
    return fingerprints.drop("position").distinct()


def _document_fingerprints(
    docs: DataFrame, span_lengths: Sequence[int], gram_words: int, bitmap: np.ndarray
) -> DataFrame:
    """Return one `n_words` row per document, plus one row per candidate fingerprint."""
    shared_bitmap = share(docs.sparkSession, bitmap)
    null_fingerprint = [None] * len(FINGERPRINT_SCHEMA.split(","))

    def generate_fingerprints(rows):
        for doc_id, key, text in rows:
            words = text.translate(WORD_NORMALIZATION_TABLE).split()
            for fingerprint in [
                null_fingerprint,
                *_compute_fingerprints(
                    words, span_lengths, gram_words, shared_bitmap.value
                ),
            ]:
                yield doc_id, key, len(words), *fingerprint

    texts = docs.select("doc_id", text_key(), to_utf8_bytes("text").alias("text"))
    return map_rows(
        texts,
        generate_fingerprints,
        f"doc_id long, text_key long, n_words long, {FINGERPRINT_SCHEMA}",
    )


def _build_bitmap_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a fixed-size join prefilter. More items add false positives, never false negatives."""
    bit_index = col("fingerprint").bitwiseAND(BITMAP_BITS - 1).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap_words = (
        item_fingerprints.groupBy(shiftright(bit_index, 6))
        .agg(bit_or(bit_mask))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[bitmap_words.column(0).to_numpy()] = bitmap_words.column(1).to_numpy()
    return bitmap


def _find_and_extend_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, gram_words: int
) -> DataFrame:
    lookup_df = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    start = col("position") - _common_prefix_length("before", "item_before")
    gram_end = col("position") + least("span", lit(gram_words))
    end = gram_end + _common_prefix_length("after", "item_after")
    return (
        lookup_join(
            doc_fingerprints, lookup_df, ["span", "fingerprint", "gram"], "inner"
        )
        .withColumn("hit", struct(start.alias("start"), end.alias("end")))
        .filter(col("hit.end") - col("hit.start") >= col("span"))
        .select("doc_id", "text_key", "item_id", "hit")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Count the leading words shared by two columns of space-separated words."""
    word_matches = zip_with(
        split(left_col, " "),
        split(right_col, " "),
        lambda a, b: a.eqNullSafe(b) & (a != ""),
    )
    return (array_position(array_append(word_matches, False), False) - 1).cast("int")
