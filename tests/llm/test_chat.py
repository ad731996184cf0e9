"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

from __future__ import annotations

from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from dockwatch.llm.chat import format_conversations
from dockwatch.llm.chat_template import PART_SCHEMA, ChatTemplate
from dockwatch.llm.reports import chat_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs_or_cross_joins,
    sha256,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "<|turn|>system<|says|>",
    r"<\/s> <\\|x \ $0 <",
    "|image_1|>",
]


def compute_expected(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        )

    results = []
    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in turns]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        results.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return sort_rows(results)


def run_round_trip(turns_df, *template):
    return rows_of(chat_round_trip(turns_df, *template).drop("formatted_chars"))


def test_sample_conversations_round_trip(spark, sample_dir):
    path = f"{sample_dir}/conversations.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    assert run_round_trip(spark.read.parquet(path)) == compute_expected(rows)
    assert_no_python_udfs_or_cross_joins(chat_round_trip(spark.read.parquet(path)))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "«end»")]
)
def test_special_tokens_and_edge_cases_round_trip(like_a_cluster, template):
    texts = [*ADVERSARIAL_TEXTS, *EDGE_CASE_TEXTS, "«end»", "é</s>" * 50_000]
    rows = [
        (1, n, role, text)
        for n, text in enumerate(texts)
        for role in ("user", "assistant")
    ]
    rows += [(2, None, role, "x") for role in (*ADVERSARIAL_TEXTS, None)] + [
        (2, 5, "assistant", "again")
    ] * 2
    rows += [
        (None, 0, "user", None),
        *[(3, -n, "assistant", f"é{n}") for n in range(3000)],
    ]
    turns_df = with_conflicting_columns(
        create_df(like_a_cluster, rows, TURN_SCHEMA), "parts", "sample", "start"
    )
    assert run_round_trip(turns_df, template) == compute_expected(rows)


def test_typed_parts_become_ordered_placeholders(spark):
    image = {"type": "image", "uri": "store://a.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "store://b.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "store://c.pdf", "pages": 2}
    rows = [
        (
            1,
            1,
            "assistant",
            [{"type": "text", "text": "See"}, document, {"text": "<|image_1|>"}],
        ),
        (1, 0, "user", [image, {"type": "text", "text": "Qué?"}, audio]),
        (1, 2, "user", [{"type": "image"}, None]),
        (1, 3, "assistant", None),
    ]
    turns_df = create_df(
        spark,
        rows,
        f"conv_id long, turn long, role string, content array<{PART_SCHEMA}>",
    )
    [sample] = format_conversations(turns_df, col("content")).collect()
    assert sample.formatted == (
        "<|turn|>user<|says|><|image_1|>\nQué?\n<|audio_2|></s>"
        "<|turn|>assistant<|says|>See\n<|document_3|>\n<\\|image_1|></s>"
        "<|turn|>user<|says|><|image_4|>\n</s>"
        "<|turn|>assistant<|says|></s>"
    )
    formatted_bytes = sample.formatted.encode()
    loss_segments = [
        formatted_bytes[start : start + length] for start, length in sample.loss_spans
    ]
    assert loss_segments == [b"See", b"<\\|image_1|>", b""]
    assert [attachment[2:] for attachment in sample.attachments] == [
        ("image", "store://a.png", 3),
        ("audio", "store://b.wav", 38),
        ("document", "store://c.pdf", 2048),
        ("image", None, 1),
    ]
    assert all(
        formatted_bytes.startswith(a.placeholder.encode(), a.start)
        for a in sample.attachments
    )
    assert sample.n_tokens == 3 + 38 + 2048 + 1 + (2 + 1 + 3)


def test_splits_long_conversation_into_multiple_samples(like_a_cluster):
    rows = [(1, n // 100, "user", str(n // 100)) for n in range(250)]
    samples_df = format_conversations(
        create_df(like_a_cluster, rows, TURN_SCHEMA), turns_per_sample=100
    )
    expected = [
        (n, f"<|turn|>user<|says|>{n}</s>" * size)
        for n, size in enumerate([100, 100, 50])
    ]
    assert rows_of(samples_df.select("sample", "formatted")) == expected


def test_empty_input(spark):
    assert rows_of(format_conversations(create_df(spark, [], TURN_SCHEMA))) == []


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_start="<<SYS>>")
