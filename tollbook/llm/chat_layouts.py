"""Normalize chat records in different layouts to a canonical list of turns using schema fingerprints.

A record's fingerprint is a hash of its field paths, such as ``messages[].role``. Each fingerprint is
matched once against declarative layouts, and the selected layout is compiled into built-in column expressions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import getitem

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    from_json,
    lit,
    lower,
    nullif,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

TURNS_TYPE = "array<struct<role: string, text: string>>"

# Aliases that datasets use for each canonical role.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human", "prompter"),
    "assistant": ("assistant", "gpt", "bot", "model", "ai"),
    "tool": ("tool", "function", "observation"),
}


@dataclass(frozen=True)
class Turn:
    """A single turn with a fixed role.

    Its text joins the non-empty ``texts`` fields with a blank line. The first field is required unless ``optional``.
    """

    role: str
    texts: tuple[str, ...]
    optional: bool = False

    def paths(self) -> tuple[str, ...]:
        return self.texts

    def required(self) -> tuple[str, ...]:
        return () if self.optional else self.texts[:1]

    def fields(self) -> list[str]:
        return [_path_before_list(path) for path in self.texts]

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_text_at_path(record, path), lit("")) for path in self.texts),
        )
        turn_array = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the list at ``path``; ``role`` and ``text`` are paths relative to an element.

    Roles are normalized to their canonical names unless ``verbatim`` is set. Unknown roles are left unchanged.
    """

    path: str
    role: str
    text: str
    verbatim: bool = False

    def paths(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def required(self) -> tuple[str, ...]:
        return self.paths()

    def fields(self) -> list[str]:
        return [
            f"{self.path}[].{_path_before_list(path)}"
            for path in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text_at_path(message, self.role)
            return _turn_struct(
                role if self.verbatim else _canonical_role(role),
                _text_at_path(message, self.text),
            )

        return transform(reduce(getitem, self.path.split("."), record), to_turn)


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by its parts in turn order."""

    name: str
    parts: tuple[Turn | TurnList, ...]

    def fit(self, paths: frozenset[str]) -> int:
        """Count the record's field paths that this layout reads, or return 0 if a required path is missing."""
        if not all(path in paths for part in self.parts for path in part.required()):
            return 0
        return sum(path in paths for part in self.parts for path in part.paths())

    def turns(self, record: Column) -> Column:
        """Parse a JSON string in this layout into an array of turns."""
        parsed = from_json(
            record,
            _schema_from_paths(
                [path.split(".") for part in self.parts for path in part.fields()]
            ),
        )
        # Wrap the record in a single-element array so it is parsed once for all parts.
        return flatten(
            transform(
                array(parsed), lambda row: concat(*(p.turns(row) for p in self.parts))
            )
        )


_SYSTEM_TURN = Turn("system", ("system", "system_prompt"), optional=True)


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (_SYSTEM_TURN, Turn("user", prompt_paths), Turn("assistant", (response_path,))),
    )


LAYOUTS = (
    Layout("turns", (TurnList("turns", "role", "text", verbatim=True),)),
    Layout(
        "message_parts", (_SYSTEM_TURN, TurnList("messages", "role", "content[].text"))
    ),
    Layout("messages", (_SYSTEM_TURN, TurnList("messages", "role", "content"))),
    Layout(
        "content_parts", (_SYSTEM_TURN, TurnList("contents", "role", "parts[].text"))
    ),
    Layout("from_value", (_SYSTEM_TURN, TurnList("conversations", "from", "value"))),
    Layout("dialogue", (_SYSTEM_TURN, TurnList("dialogue", "speaker", "utterance"))),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("prompt_chosen", ("prompt",), "chosen"),
    _prompt_response_layout("question_answer", ("question", "context"), "answer"),
    _prompt_response_layout("question_response", ("question", "context"), "response"),
)


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, column: str = "record"
) -> DataFrame:
    """Replace a JSON string column with ``fingerprint``, ``layout`` and ``turns``, an array of ``(role, text)``.

    Among the layouts whose required fields are present, the one that reads the most fields is selected; ties go
    to the first. Null roles and texts become empty strings. Unmatched records get a null layout and null turns,
    but keep their fingerprint so they can be counted by schema. Null or malformed records also get a null
    fingerprint. Rows are converted independently, and existing columns with the output names are overwritten.
    """
    detect_layout_udf = arrow_udf(
        _make_layout_detector(layouts), "fingerprint string, layout string"
    )
    detected_df = records.drop("fingerprint", "turns").withColumn(
        "layout", detect_layout_udf(column)
    )
    layout_name = col("layout.layout")
    layout_exprs = [
        when(layout_name == layout.name, layout.turns(col(column)))
        for layout in layouts
    ]
    turns = coalesce(*layout_exprs, lit(None).cast(TURNS_TYPE))
    output_columns = {
        "layout": layout_name,
        "fingerprint": col("layout.fingerprint"),
        "turns": turns,
    }
    return detected_df.withColumns(output_columns).drop(column)


def records_from_rows(turns_df: DataFrame, max_turns: int = 512) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into JSON records, returning ``(conv_id, part, record)``.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept, and rows with a null
    ``conv_id`` form one conversation. To keep long conversations from overloading a task, a new record starts at
    every multiple of ``max_turns``, by turn number or row count. Sort by ``part`` to restore the order.
    """
    blocked_df = turns_df.select(
        "conv_id",
        coalesce(expr(f"turn div {max_turns:d}"), lit(2**63 - 1)).alias("block"),
        "turn",
        _turn_struct(col("role"), col("text")).alias("said"),
    )
    position = (
        row_number().over(
            Window.partitionBy("conv_id", "block").orderBy(
                asc_nulls_last("turn"), "said"
            )
        )
        - 1
    )
    ranked_df = blocked_df.withColumn("place", position).withColumn(
        "piece", floor(col("place") / max_turns)
    )
    sorted_turns = sort_array(collect_list(struct("place", "said")))["said"]
    parts_df = ranked_df.groupBy("conv_id", "block", "piece").agg(
        sorted_turns.alias("turns")
    )
    return parts_df.select(
        "conv_id",
        struct("block", "piece").alias("part"),
        to_json(struct("turns")).alias("record"),
    )


def field_paths(value: object) -> frozenset[str]:
    """Return the leaf field paths of a parsed JSON value, using ``[]`` for list elements."""
    paths, stack = set(), [("", value)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        else:
            paths.add(path)
    return frozenset(paths)


def _make_layout_detector(
    layouts: Sequence[Layout],
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def detect_layouts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=4096)
        def match_layout(paths: frozenset[str]) -> tuple[str, str | None]:
            best = max(layouts, key=lambda layout: layout.fit(paths), default=None)
            fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))
            return fingerprint, best.name if best and best.fit(paths) else None

        def classify_record(record: str | None) -> tuple[str | None, str | None]:
            try:
                return match_layout(field_paths(json.loads(record or "")))
            except (ValueError, RecursionError):
                return None, None

        result_type = pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        for records in batches:
            yield pa.array(
                [classify_record(record) for record in records.to_pylist()], result_type
            )

    return detect_layouts


def _schema_from_paths(paths: list[list[str]]) -> DataType:
    """Build a nested schema with a string leaf for each path."""
    if not any(paths):
        return StringType()
    fields = []
    for name in dict.fromkeys(path[0] for path in paths):
        child_type = _schema_from_paths([path[1:] for path in paths if path[0] == name])
        fields.append(
            StructField(
                name.removesuffix("[]"),
                ArrayType(child_type) if name.endswith("[]") else child_type,
            )
        )
    return StructType(fields)


def _path_before_list(path: str) -> str:
    return path.partition("[]")[0]


def _text_at_path(value: Column, path: str) -> Column:
    """Extract the string at ``path``, concatenating across lists. A plain string is accepted in place of a list."""
    outer_path, list_marker, inner_path = path.partition("[].")
    text = reduce(getitem, outer_path.split("."), value)
    if not list_marker:
        return text
    elements = from_json(
        when(text.startswith("["), text),
        ArrayType(_schema_from_paths([_path_before_list(inner_path).split(".")])),
    )
    strings = array_compact(
        transform(elements, lambda element: _text_at_path(element, inner_path))
    )
    return when(size(strings) > 0, array_join(strings, "")).otherwise(text)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _canonical_role(role: Column) -> Column:
    return coalesce(
        *(
            when(lower(role).isin(*aliases), name)
            for name, aliases in ROLE_ALIASES.items()
        ),
        role,
    )
