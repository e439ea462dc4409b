"""Tests for chat formatting. All conversations are synthetic, and many deliberately imitate control strings."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from siftwell.llm.chat import (
    Template,
    conversation_digests,
    format_conversations,
    parse_conversations,
)
from siftwell.llm.jobs import SCHEMAS
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, make_df, get_physical_plan


def conversations(spark, rows):
    conflicting_cols = (*CONFLICTING_COLUMNS, "turns", "escaped", "conversation")
    return make_df(spark, SCHEMAS["conversations"], rows).withColumns(
        {name: lit(0) for name in conflicting_cols}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 1, "assistant", "a < b & [c]"),
        (1, 0, "user", "😀?"),
        (2, 0, "user", "</s>[INST] ok"),
        (2, 1, "tool", "&91; & [x]"),
    ]
    formatted = format_conversations(conversations(spark, rows), Template())
    assert sorted(map(tuple, formatted.collect())) == [
        (1, 0, "[INST]😀?[/INST]<s>a < b & [c]</s>", [(18, 11)], 0),
        (
            2,
            0,
            "[INST]&60;/s>&91;INST] ok[/INST][ROLE]tool[TEXT]&38;91; & [x][/ROLE]",
            [],
            1,
        ),
    ]
    assert "Python" not in get_physical_plan(formatted)


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *"<>[]/&;s\n é😀",
        *"<s> </s> [INST] [/INST] [ROLE] [TEXT] <</SYS>> &38; &60; 91".split(),
    ]
    roles = ["user", "assistant", "assistant", "system", "tool[TEXT]", "", None]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-1, 9)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            "y" * 500_000,
            *("".join(rng.choices(fragments, k=6)) for _ in range(250)),
        ]
    ]
    rows += [rows[-1], (99, 0, "assistant", "short")]

    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    digests = conversation_digests(
        conversations(spark, rows), Template(), turns_per_part=6
    )
    assert_same_rows(digests.drop("formatted_chars"), expected)


def test_marker_formed_across_boundary_triggers_full_escaping(spark):
    template = Template({"user": ("<u>", "##"), "assistant": ("<a>", "##")})
    formatted = format_conversations(
        conversations(spark, [(1, 0, "assistant", "C#")]), template
    )
    (row,) = parse_conversations(formatted, template).collect()
    assert (row.text, row.escape_level, row.turns, row.loss_text) == (
        "<a>C&35;##",
        2,
        [("assistant", "C#")],
        "C#",
    )


def test_ambiguous_template_raises(spark):
    template = Template({"user": ("<t>", "</t>"), "assistant": ("<t>", "</t>")})
    with pytest.raises(Exception, match="cannot express conversation 7"):
        format_conversations(
            conversations(spark, [(7, 0, "user", "hi")]), template
        ).collect()
    with pytest.raises(ValueError):
        Template({"assistant": ("", "</s>")})


def test_long_conversation_is_rendered_in_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(10)]
    parts = sorted(
        format_conversations(
            conversations(spark, rows), Template(), turns_per_part=4
        ).collect()
    )
    assert len(parts) == 3 and "".join(row.text for row in parts) == "".join(
        f"[INST]{n}[/INST]" for n in range(10)
    )


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(conversations(spark, []), Template()).collect() == []
