"""Reports that run each operator on a corpus directory and return one row per document or page.

A corpus directory contains `<name>.parquet` for the tables `documents`, `labels`, `benchmark`,
`pages` and `conversations`. Texts and token ids are reported as digests, so two runs can be
compared without transferring the corpus. Call the operators directly to get the full texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from dockwatch.folders import get_state_folder
from dockwatch.llm import bpe
from dockwatch.llm.chat import format_conversations, extract_span_texts
from dockwatch.llm.chat_template import ChatTemplate
from dockwatch.llm.decontamination import find_contamination
from dockwatch.llm.expressions import sha256_hex
from dockwatch.llm.frames import broadcast_if_small, read_table
from dockwatch.llm.licenses import scan_licenses
from dockwatch.llm.line_dedup import dedup_lines
from dockwatch.llm.near_dedup import near_duplicate_classes
from dockwatch.llm.quality_classifier import MIN_SCORE, fit_quality_model, is_held_out
from dockwatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from dockwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_template_tree,
    classify_urls,
    label_by_content,
)
from dockwatch.llm.warc_reader import index_captures, read_warc
from dockwatch.llm.warc_writer import WarcOptions, write_warc

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; report line counts and the remaining text's digest."""
    deduped = dedup_lines(read_table(spark, corpus_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha256_hex("text").alias("kept_sha256")
    )


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(tokenizer_path)
    docs = read_table(spark, corpus_dir, "documents")
    return bpe.round_trip(docs, tokenizer, keep=["doc_id"]).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha256_hex("decoded").alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, corpus_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL using `rules`, falling back to the content of similar paths."""
    pages = read_table(spark, corpus_dir, "pages")
    tree = fit_template_tree(label_by_content(pages))
    classified = classify_urls(pages.select("page_id", "url"), tree, rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words in each document overlap with passages from benchmark items."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, items).select(
        *["doc_id", "n_words", "n_hit"],
        size("item_ids").cast("long").alias("n_items"),
        sha256_hex(array_join(sorted_item_ids, ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether deduplication would keep it."""
    clusters = near_duplicate_classes(
        read_table(spark, corpus_dir, "documents"), threshold
    )
    return clusters.withColumn("kept", col("doc_id") == col("component_id"))


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and report digests of the turns and loss span text.

    Each sample is parsed independently. SHA-256 digests cannot be merged, so the samples of a
    split conversation have to be collected into a single row in the final step.
    """
    formatted = col("formatted")
    spans = col("loss_spans")
    rendered_turns = _render_and_concat(
        col("turns"), lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    samples = (
        format_conversations(turns, template=template)
        .withColumn("turns", template.parse(formatted))
        .select(
            *["conv_id", "sample", "is_split"],
            size("turns").cast("long").alias("n_turns"),
            length(formatted).cast("long").alias("formatted_chars"),
            rendered_turns.alias("listing"),
            _render_and_concat(
                extract_span_texts(formatted, spans), template.unescape
            ).alias("trained"),
        )
    )
    sorted_samples = sort_array(collect_list(struct("sample", "listing", "trained")))
    reassembled = (
        samples.filter("is_split")
        .groupBy("conv_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")],
            *[
                array_join(sorted_samples[name], "").alias(name)
                for name in ("listing", "trained")
            ],
        )
    )
    unsplit = samples.filter(~col("is_split")).select(*reassembled.columns)
    return unsplit.union(reassembled).select(
        *["conv_id", "n_turns"],
        sha256_hex("listing").alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha256_hex("trained").alias("loss_sha256"),
        "formatted_chars",
    )


def warc_round_trip(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC, read them back, and return the capture index.

    `archive_dir` defaults to the shared state folder. Bodies use chunked transfer encoding, and
    records are split into 32 KiB segments.
    """
    path = get_state_folder(spark, archive_dir).path
    options = WarcOptions(segment_bytes=32 << 10, chunk_bytes=8 << 10)
    write_warc(read_table(spark, corpus_dir, "pages"), path, options)
    return index_captures(read_warc(spark, path))


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the known licences that match each document's full text or are named on a line."""
    return scan_licenses(read_table(spark, corpus_dir, "documents"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's probability of high quality, excluding holdout labels from training."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter(~is_held_out()))
    return model.score(docs, keep=["doc_id"]).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's counts and rule results, using positive labels as the trusted set."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    positive_labels = (
        labels.filter(col("quality") == 1).select("doc_id", "quality").distinct()
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(positive_labels), "doc_id", "left"
    )
    log_ratios = fit_log_ratios(labelled, trusted=col("quality") == 1)
    return apply_quality_rules(docs, log_ratios).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "log_ratio"],
    )


def _render_and_concat(values: Column, render: Callable[[Column], Column]) -> Column:
    return array_join(transform(values, lambda value: render(value)), "")
