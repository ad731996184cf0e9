"""Column expressions that render chat turns and their typed parts as text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    concat,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from dockwatch.llm.expressions import or_empty

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
PLACEHOLDER_OPEN, PLACEHOLDER_CLOSE = "<|", "|>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `turn_start`, the role, `role_end`, newline-separated parts, `turn_end`.

    Markers and `reserved` strings inside a role or text are escaped by inserting a backslash after
    their first character, even if backslashes are already there. Escaping is reversible and leaves
    all other text unchanged.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._control_strings()
        forbidden_chars = {control[:1] for control in controls} | {"\\", "\n"}
        for control in controls:
            if (
                len(control) < 2
                or control[0] in "\\\n"
                or forbidden_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} is too short or could overlap a control string"
                )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"\\(?<={self._openings(re.escape(chr(92)))})", "")

    def header(self, role: Column) -> Column:
        return concat(
            lit(self.turn_start), self.escape(or_empty(role)), lit(self.role_end)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped `role` and `text`."""

        def parse_turn(rendered_turn: Column) -> Column:
            role_and_text = substr(rendered_turn, lit(len(self.turn_start) + 1))
            fields = split(role_and_text, re.escape(self.role_end), 2)
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _control_strings(self) -> list[str]:
        return [
            self.turn_start,
            self.role_end,
            self.turn_end,
            PLACEHOLDER_OPEN,
            *self.reserved,
        ]

    def _openings(self, suffix: str) -> str:
        """Build a regex for the first character of any control string, followed by `suffix`."""
        return "|".join(
            rf"{re.escape(control[0])}{suffix}(?=\\*+{re.escape(control[1:])})"
            for control in self._control_strings()
        )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type as text and computes its token count.

    Each `visit_` method returns a struct of `body` and `n_tokens`. Attachments become numbered
    placeholders such as `<|image_1|>`; an unknown size defaults to the minimum for that type.
    Text is not tokenized here, so its count is an estimate. Subclass this for other models.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    bytes_per_token: float = 4.0

    ATTACHMENT_TYPES = ("image", "audio", "document")

    def is_attachment(self, part: Column) -> Column:
        return or_empty(part["type"]).isin(*self.ATTACHMENT_TYPES)

    def visit(self, part: Column, number: Column, template: ChatTemplate) -> Column:
        """Dispatch on the part type, treating null parts and unknown types as text."""
        return (
            when(part["type"] == "image", self.visit_image(part, number))
            .when(part["type"] == "audio", self.visit_audio(part, number))
            .when(part["type"] == "document", self.visit_document(part, number))
            .otherwise(self.visit_text(part, template))
        )

    def visit_text(self, part: Column, template: ChatTemplate) -> Column:
        text = or_empty(part["text"])
        return _rendered_part(
            template.escape(text), ceil(octet_length(text) / self.bytes_per_token)
        )

    def visit_image(self, part: Column, number: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _rendered_part(_placeholder("image", number), patch_cols * patch_rows)

    def visit_audio(self, part: Column, number: Column) -> Column:
        frames = _ceil_or_one(part["seconds"] * self.tokens_per_second)
        return _rendered_part(_placeholder("audio", number), frames)

    def visit_document(self, part: Column, number: Column) -> Column:
        pages = _ceil_or_one(part["pages"])
        return _rendered_part(
            _placeholder("document", number), pages * self.tokens_per_page
        )


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a text-only turn."""
    null_fields = [lit(None)] * 5
    return array(struct(lit("text"), text, *null_fields).cast(PART_SCHEMA))


def _rendered_part(body: Column, n_tokens: Column) -> Column:
    return struct(body.alias("body"), n_tokens.cast("long").alias("n_tokens"))


def _placeholder(part_type: str, number: Column) -> Column:
    prefix = lit(f"{PLACEHOLDER_OPEN}{part_type}_")
    suffix = lit(PLACEHOLDER_CLOSE)
    return concat(prefix, number.cast("string"), suffix)


def _ceil_or_one(size: Column) -> Column:
    """Round `size` up, or return 1 if it is null, non-positive or at least 2**31."""
    return when((size > 0) & (size < 1 << 31), ceil(size)).otherwise(1)
