"""Format conversations as training samples with a loss mask, using built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lit,
    octet_length,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from dockwatch.llm.chat_template import ChatTemplate, PartVisitor, text_parts
from dockwatch.llm.expressions import let, or_empty
from dockwatch.llm.frames import broadcast_if_small
from dockwatch.operators.ordered import number_rows


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
    visitor: PartVisitor = PartVisitor(),
    turns_per_sample: int = 1024,
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and content into one row per training sample.

    Content comes from `parts`, an array of `chat_template.PART_SCHEMA`, and defaults to the `text`
    column. Other columns are ignored. Conversations with more than `turns_per_sample` turns are
    split into multiple samples, so no task has to hold an entire long conversation.

    Returns `conv_id`, `sample` (0-based), an `is_split` flag, and:

    - `formatted`: the turns rendered with the template.
    - `loss_spans`: `start` (0-based) and `length`, in UTF-8 bytes, of the trained role's texts.
    - `attachments`: `start`, `placeholder`, `type`, `uri` and `n_tokens` per attachment, in order.
    - `n_tokens`: the total token count of all parts after attachments are expanded.

    Null roles, texts and part arrays are treated as empty. Texts are never truncated and duplicate
    rows are kept as separate turns. Turns are ordered by `turn` (nulls last), then role and
    content. Rows with a null `conv_id` form one conversation. Empty input produces no samples.
    """
    if turns_per_sample < 1:
        raise ValueError("a sample needs at least one turn")
    content = text_parts("text") if parts is None else parts
    turns_df = turns.select(
        "conv_id", "turn", or_empty("role").alias("role"), content.alias("parts")
    )
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_conv_ids = broadcast_if_small(
        turn_counts.filter(col("count") > turns_per_sample)
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))

    # Short conversations can be numbered with a window. Long ones are numbered in slices.
    sort_cols = [asc_nulls_last("turn"), "role", "parts"]
    ordinal = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    short_df = turns_df.join(long_conv_ids, join_condition, "left_anti").withColumn(
        "ordinal", ordinal
    )
    long_df = number_rows(
        turns_df.join(long_conv_ids, join_condition, "left_semi"),
        ["conv_id"],
        sort_cols,
        "ordinal",
    )

    def build_samples(numbered_df: DataFrame, is_split: bool) -> DataFrame:
        chunked_df = numbered_df.withColumn(
            "sample", floor((col("ordinal") - 1) / turns_per_sample)
        )
        return _render_samples(chunked_df, template, visitor).withColumn(
            "is_split", lit(is_split)
        )

    return build_samples(short_df, False).union(build_samples(long_df, True))


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the substrings of `formatted` covered by `spans`, without unescaping them."""

    def slice_spans(text_bytes: Column) -> Column:
        return transform(
            spans,
            lambda span: substring(text_bytes, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return let(formatted.cast("binary"), slice_spans)


def _render_samples(
    turns: DataFrame, template: ChatTemplate, visitor: PartVisitor
) -> DataFrame:
    """Explode numbered turns into one row per part, render each part, and aggregate by sample."""
    exploded_df = turns.select(
        *["conv_id", "sample", "ordinal", "role"],
        array_size("parts").alias("n_parts"),
        posexplode_outer("parts").alias("position", "part"),
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "sample")
        .orderBy("ordinal", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    part = col("part")
    position = col("position")
    body = col("visited.body")
    is_attachment = visitor.is_attachment(part)
    prefix = when(position > 0, "\n").otherwise(template.header(col("role")))
    suffix = when(position < col("n_parts") - 1, "").otherwise(template.turn_end)
    body_and_suffix_bytes = octet_length(body) + octet_length("tail")
    end_offset = F.sum(octet_length("lead") + body_and_suffix_bytes).over(
        cumulative_window
    )
    rendered_df = (
        exploded_df.withColumn(
            "number", count_if(is_attachment).over(cumulative_window)
        )
        .select(
            *["conv_id", "sample", "ordinal", "position", "part.type", "part.uri"],
            is_attachment.alias("attached"),
            (~is_attachment & (col("role") == template.trained_role)).alias("trained"),
            prefix.alias("lead"),
            visitor.visit(part, col("number"), template).alias("visited"),
            suffix.alias("tail"),
        )
        .withColumn("start", end_offset - body_and_suffix_bytes)
    )

    segments = _collect_sorted_pieces(
        lit(True), concat("lead", body, "tail").alias("text")
    )
    attachment_fields = [body.alias("placeholder"), "type", "uri", "visited.n_tokens"]
    return rendered_df.groupBy("conv_id", "sample").agg(
        array_join(segments["text"], "").alias("formatted"),
        _collect_sorted_pieces(
            col("trained"), octet_length(body).alias("length")
        ).alias("loss_spans"),
        _collect_sorted_pieces(col("attached"), *attachment_fields).alias(
            "attachments"
        ),
        F.sum("visited.n_tokens").alias("n_tokens"),
    )


def _collect_sorted_pieces(condition: Column, *fields: Column | str) -> Column:
    """Collect rows matching `condition` as structs of `start` and `fields`, sorted by offset."""
    return sort_array(collect_list(when(condition, struct("start", *fields))))
