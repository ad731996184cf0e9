"""Assess document quality with count-based heuristics and similarity to trusted text.

Similarity is the log-likelihood ratio between two multinomials over hashed unigrams and bigrams,
one fitted on trusted documents and one on the whole corpus (Xie et al., "Data selection for
language models via importance resampling", 2023). The ratio is normalised by the n-gram count and
compared with a fixed threshold, with no random sampling. Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dockwatch.llm.expressions import let, or_empty
from dockwatch.llm.frames import columns_except, text_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Tokenize punctuation separately, so "!!" is the same token regardless of the preceding word.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Log ratios are stored as fixed-point integers (millionths), so their sum is order-independent.
LOG_RATIO_SCALE = 1_000_000


def with_base_counts(docs: DataFrame) -> DataFrame:
    """Add counts computed over the full `text`, replacing existing columns of the same name.

    - `n_words` and `word_chars`: words delimited by ASCII whitespace, and their total code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    - `base_failed`: true if there are fewer than 50 words or more than half are repeated.

    A null or empty text gets zero counts and fails. Runs in O(n log n) in the number of words.
    """
    text = or_empty("text")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: array(
            size(words), length(array_join(words, "")), _count_repeat_words(words)
        ).cast("array<long>"),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    n_dup_lines = let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    return (
        docs.withColumn("n_words", counts)
        .withColumns(
            {
                "n_words": n_words[0],
                "word_chars": n_words[1],
                "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
                "n_dup_lines": n_dup_lines.cast("long"),
                "n_repeat_words": n_words[2],
            }
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        )
    )


def fit_log_ratios(
    docs: DataFrame, trusted: Column, buckets: int = 1 << 14, smoothing: float = 5.0
) -> list[int]:
    """Compute log(trusted frequency / corpus frequency) per hash bucket, in millionths.

    Makes a single pass over `docs`. `trusted` flags the rows of the target distribution; null is
    treated as false. To use trusted text from another source, add it to `docs`.

    `smoothing` is added to both a bucket's trusted count and its expected count under the corpus
    distribution. This shrinks sparse buckets towards 0. With no trusted text, all values are 0.
    """
    counts = (
        _explode_ngram_buckets(docs.select(trusted.alias("trusted"), "text"), buckets)
        .groupBy("bucket")
        .agg(count_if("trusted").alias("target"), count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * buckets
    for bucket, trusted_count, corpus_count in counts:
        ratio = (trusted_count + smoothing) / (
            trusted_fraction * corpus_count + smoothing
        )
        log_ratios[bucket] = round(LOG_RATIO_SCALE * math.log(ratio))
    return log_ratios


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[int], min_log_ratio: float = -0.3
) -> DataFrame:
    """Add the base counts, `log_ratio` (the mean per n-gram) and `kept`.

    `kept` is true if a document passes the base rules and `log_ratio` is at least `min_log_ratio`.
    Text typical of the corpus scores about 0, as does text without tokens. The default threshold
    rejects text whose n-grams are on average 25% less frequent in trusted text. All rows and all
    other columns are preserved, and identical texts get identical results.

    N-grams are aggregated map-side. The `text` column is shuffled only if the caller selects it.
    """
    lookup_table = from_json(lit(json.dumps(list(log_ratios))), "array<bigint>")
    mean_ratios = (
        _explode_ngram_buckets(
            docs.select("doc_id", text_key(), "text"), len(log_ratios)
        )
        .groupBy(col("doc_id").alias("scored_id"), "text_key")
        .agg(
            (F.sum(lookup_table[col("bucket")]) / count("*") / LOG_RATIO_SCALE).alias(
                "mean"
            )
        )
    )
    # Store the join key in `log_ratio`, which is overwritten anyway, to avoid a name collision.
    with_counts = with_base_counts(docs).withColumn("log_ratio", text_key())
    join_condition = [
        with_counts["doc_id"].eqNullSafe(mean_ratios["scored_id"]),
        with_counts["log_ratio"] == mean_ratios["text_key"],
    ]
    log_ratio = coalesce(mean_ratios["mean"], lit(0.0))
    return with_counts.join(mean_ratios, join_condition, "left").select(
        *columns_except(with_counts, "log_ratio", "kept"),
        log_ratio.alias("log_ratio"),
        (~with_counts["base_failed"] & (log_ratio >= min_log_ratio)).alias("kept"),
    )


def _explode_ngram_buckets(df: DataFrame, buckets: int) -> DataFrame:
    """Explode `text` into one row per unigram and bigram, replacing it with the hash `bucket`.

    Exploding is cheaper than higher-order array functions here, because it uses Spark's codegen.
    """
    other_columns = df.drop("text").columns
    tokens = regexp_extract_all(or_empty("text"), lit(TOKEN_PATTERN), 0)
    next_tokens = F.slice("token", 2, size("token")).alias("following")
    bigram = when(col("following").isNotNull(), F.hash("token", "following"))
    return (
        df.select(*other_columns, tokens.alias("token"))
        .select(*other_columns, inline(arrays_zip("token", next_tokens)))
        .select(*other_columns, explode(array(F.hash("token"), bigram)).alias("ngram"))
        .filter(col("ngram").isNotNull())
        .select(*other_columns, pmod("ngram", lit(buckets)).alias("bucket"))
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are first sorted as packed integers, with the hash in the high bits and the position
    in the low bits. Only the few that share a hash are then sorted by text, which is much slower.
    """

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        text = array_join(F.slice(words, start + 1, 3), " ")
        return struct(text.alias("text"), start.alias("start"))

    def get_word_positions(pair: Column) -> Column:
        return array(
            *[pair[side]["start"] + offset for side in "ab" for offset in range(3)]
        )

    n_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*[F.slice(words, start, n_trigrams) for start in (1, 2, 3)])
    packed = transform(
        trigrams, lambda trigram, start: shiftleft(xxhash64(trigram), 32) + start
    )
    hash_matches = _matching_adjacent_pairs(
        packed, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    candidates = let(hash_matches, lambda pairs: array_union(pairs["a"], pairs["b"]))
    exact_matches = _matching_adjacent_pairs(
        transform(candidates, unpack_trigram), lambda a, b: a.text == b.text
    )
    return size(array_distinct(flatten(transform(exact_matches, get_word_positions))))


def _matching_adjacent_pairs(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Sort `values` and return the adjacent pairs (`a`, `b`) that satisfy `predicate`."""

    def zip_adjacent(ordered: Column) -> Column:
        return arrays_zip(
            ordered.alias("a"), F.slice(ordered, 2, size(ordered)).alias("b")
        )

    return F.filter(
        let(sort_array(values), zip_adjacent),
        lambda pair: predicate(pair["a"], pair["b"]),
    )
