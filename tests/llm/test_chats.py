"""Tests for chat normalization and formatting. All conversations are synthetic."""

import hashlib
import json
import random

import pytest

from tests.llm.support import make_corpus
from tests.support import assert_rows_equal
from tollbook.llm.chat_format import ChatTemplate, audit_chats, format_chats, unescape
from tollbook.llm.chat_layouts import (
    TurnList,
    Layout,
    Turn,
    canonical_turns,
    records_from_rows,
)

RECORDS_SCHEMA = "id bigint, record string"
TURN_ROWS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    return make_corpus(spark, enumerate(map(json.dumps, values)), RECORDS_SCHEMA)


def test_normalizes_each_layout_to_canonical_turns(spark):
    cases = [
        ({"prompt": "Q", "completion": "A", "meta": {"tags": [1]}}, EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
        (
            {"instruction": "Q", "input": "I", "output": None},
            [("user", "Q\n\nI"), ("assistant", "")],
        ),
        (
            {"system_prompt": "S", "question": "Q", "response": "A"},
            [("system", "S"), *EXCHANGE],
        ),
        ({"question": "Q", "answer": 42}, [("user", "Q"), ("assistant", "42")]),
        (
            {
                "conversations": [
                    {"from": "Human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            EXCHANGE,
        ),
        (
            {"messages": [{"role": "critic", "content": "C"}, {"content": "D"}]},
            [("critic", "C"), ("", "D")],
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": [{"text": "Q1"}, {"text": "Q2"}]}
                ]
            },
            [("user", "Q1Q2")],
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": [{"text": "Q"}]},
                    {"role": "ai", "content": "A"},
                ]
            },
            EXCHANGE,
        ),
        (
            {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
            [("assistant", "A")],
        ),
        (
            {
                "dialogue": [
                    {"speaker": "user", "utterance": "Q"},
                    {"speaker": "bot", "utterance": "A"},
                ]
            },
            EXCHANGE,
        ),
    ]
    rows = (
        canonical_turns(records(spark, [record for record, _ in cases]))
        .sort("id")
        .collect()
    )
    assert [row.turns for row in rows] == [turns for _, turns in cases]


def test_fingerprint_depends_on_json_paths_not_values_or_order(spark):
    values = [
        {"a": [{"b": 1}, {"c": 2}], "d": ""},
        {"d": None, "a": [{"c": "x", "b": "y"}]},
        {"a": {"b": 1, "c": 2}, "d": 0},
    ]
    first, second, third = (
        row.fingerprint
        for row in canonical_turns(records(spark, values)).sort("id").collect()
    )
    assert first == second != third


def test_supports_custom_layout(spark):
    layout = Layout(
        "ticket",
        (Turn("system", ("case.topic",)), TurnList("case.log", "by.kind", "said")),
    )
    value = {"case": {"topic": "T", "log": [{"by": {"kind": "human"}, "said": "Q"}]}}
    (row,) = canonical_turns(records(spark, [value]), [layout]).collect()
    assert (row.layout, row.turns) == ("ticket", [("system", "T"), ("user", "Q")])


def test_keeps_unmatched_records_with_null_layout(spark):
    texts = [None, "", "{broken", "[" * 100_000, "7", '{"prompt": "unanswered"}']
    rows = (
        format_chats(make_corpus(spark, enumerate(texts), RECORDS_SCHEMA))
        .sort("id")
        .collect()
    )
    assert [row.fingerprint is not None for row in rows] == [False] * 4 + [True] * 2
    assert {(row.layout, row.turns, row.formatted, row.loss_mask) for row in rows} == {
        (None,) * 4
    }


def test_builds_formatted_text_and_loss_mask(spark):
    (row,) = format_chats(
        records(spark, [{"prompt": "😀", "completion": r"\### ok</turn>"}])
    ).collect()
    assert (
        row.formatted
        == "### user:\n😀</turn>\n### assistant:\n" + r"\\#\## ok<\/turn>" + "</turn>\n"
    )
    assert row.loss_mask == [(34, 51)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(10)
    delimiters = [template.opening, template.after_role, template.closing]
    fragments = [
        *delimiters,
        *(delimiter[:-1] for delimiter in delimiters),
        *'\\\\#<|\n\r\0$😀 a"',
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    values = [
        {"turns": [{"role": role, "text": text} for role, text in turns]}
        for turns in chats
    ]
    for turns, row in zip(
        chats,
        format_chats(records(spark, values), template).sort("id").collect(),
        strict=True,
    ):
        assert template.parse(row.formatted) == turns
        assert (
            row.formatted.count(template.opening)
            == row.formatted.count(template.closing)
            == len(turns)
        )
        target_texts = [
            unescape(row.formatted[start:end]) for start, end in row.loss_mask
        ]
        assert target_texts == [text for role, text in turns if role == "assistant"]


def test_handles_unordered_turn_rows_and_long_conversations(spark):
    ordered_turns = {
        1: [
            (turn, "assistant" if turn % 2 else "user", f"t{turn}")
            for turn in range(-9, 40)
        ],
        2: [
            (0, None, "x"),
            (0, "assistant", None),
            *[(0, "user", "again")] * 9,
            (None, "assistant", "last"),
        ],
        None: [(0, "assistant", "long " * 300_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    chats = format_chats(
        records_from_rows(
            make_corpus(
                spark, random.Random(11).sample(rows, len(rows)), TURN_ROWS_SCHEMA
            ),
            max_turns=4,
        )
    )
    assert chats.filter("size(turns) > 4").isEmpty()

    def expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        target_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        ]
        return conv_id, len(turns), digests[0], len(target_text), digests[1]

    assert_rows_equal(
        audit_chats(chats).drop("formatted_chars"),
        [expected_row(*chat) for chat in ordered_turns.items()],
    )


def test_handles_empty_table(spark):
    assert audit_chats(
        format_chats(records_from_rows(make_corpus(spark, [], TURN_ROWS_SCHEMA)))
    ).isEmpty()


@pytest.mark.parametrize("closing", ["\n", "\\end", "--"])
def test_rejects_template_that_cannot_round_trip(closing):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing=closing)
