"""Format conversations as training text with a loss mask, and parse the formatted text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from tollbook.llm.chat_layouts import LAYOUTS, Layout, canonical_turns

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and a newline.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash is inserted
    after the first character of each control string. To unescape, drop each backslash and keep the next character.
    """

    opening: str = "### "
    after_role: str = ":\n"
    closing: str = "</turn>"

    def __post_init__(self):
        controls = (self.opening, self.after_role, self.closing)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        if any(
            control.startswith(control[i:])
            for control in controls[1:]
            for i in range(1, len(control))
        ):
            raise ValueError(
                "A control string that ends a role or a text must not overlap itself."
            )

    def head(self, role: Column) -> Column:
        """Return the turn prefix, including the escaped role."""
        escaped = _escape(role, self.opening, self.after_role, self.closing)
        return concat(lit(self.opening), escaped, lit(self.after_role))

    def body(self, text: Column) -> Column:
        """Return the escaped text of a turn."""
        return _escape(text, self.opening, self.closing)

    @property
    def tail(self) -> str:
        """The suffix that terminates a turn."""
        return f"{self.closing}\n"

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into unescaped ``(role, text)`` pairs."""
        turns, position = [], 0
        while position < len(formatted):
            role_end = formatted.index(self.after_role, position + len(self.opening))
            text_end = formatted.index(self.closing, role_end + len(self.after_role))
            role = formatted[position + len(self.opening) : role_end]
            turns.append(
                (
                    unescape(role),
                    unescape(formatted[role_end + len(self.after_role) : text_end]),
                )
            )
            position = text_end + len(self.tail)
        return turns


def unescape(text: str) -> str:
    """Reverse the escaping applied to a role or text during formatting."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Apply :func:`canonical_turns`, then add or replace the ``formatted`` and ``loss_mask`` columns.

    ``loss_mask`` has a ``[start, end)`` code point span in ``formatted`` for the text of each assistant turn,
    including empty ones. Both columns are null if no layout matches. Keeps every row and requires no shuffle.
    """

    def render_turn(turn: Column) -> Column:
        head = template.head(turn["role"])
        body = template.body(turn["text"])
        return struct(
            head.alias("head"),
            body.alias("body"),
            (turn["role"] == "assistant").alias("learned"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(turn["learned"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((end + len(template.tail)).alias("length"), spans.alias("spans"))

    rendered_df = canonical_turns(records, layouts).withColumn(
        "formatted", transform("turns", render_turn)
    )
    turn_texts = transform(
        "formatted", lambda turn: concat(turn["head"], turn["body"], lit(template.tail))
    )
    initial_state = struct(
        lit(0).cast("bigint").alias("length"), array().cast(_SPANS_TYPE).alias("spans")
    )
    masked_df = rendered_df.withColumn(
        "loss_mask", aggregate("formatted", initial_state, accumulate_spans)["spans"]
    )
    return masked_df.withColumn("formatted", array_join(turn_texts, ""))


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute per-conversation digests of the training data in ``(conv_id, part, formatted, loss_mask)``.

    ``turns_sha256`` hashes the newline-terminated role and text of each turn parsed from the formatted text.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the mask spans. Compare them with the source to
    verify that formatting is lossless. Parts are hashed incrementally, so conversations can be of any length.
    """
    parts_df = chats.select(
        col("conv_id").cast("bigint"), "part", "formatted", "loss_mask"
    )
    sorted_df = (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    schema = ", ".join(
        f"{field.name} {'string' if field.type == pa.string() else 'bigint'}"
        for field in _DIGEST_SCHEMA
    )
    return sorted_df.mapInArrow(partial(_digest_batches, template), schema)


def _escape(text: Column, *controls: str) -> Column:
    def regex_escape(chars: str) -> str:
        return "".join(f"\\x{{{ord(char):x}}}" for char in chars)

    first_char_pattern = "|".join(
        f"{regex_escape(control[0])}(?={regex_escape(control[1:])})"
        for control in controls
    )
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), first_char_pattern, r"$0\\"
    )


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(template, conv_id, parts)
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, 10_000)):
        yield pa.record_batch(list(zip(*chunk)), schema=_DIGEST_SCHEMA)


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"] or ""
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_mask"] or []:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
