"""Tests for reply tree branch selection and chat templates. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from parcelscope.llm.chat_template import (
    ChatTemplate,
    format_in_parts,
    format_reply_trees,
)
from parcelscope.llm.reply_trees import select_top_branches, turns_to_reply_trees
from tests.llm.support import table

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[SAYS]",
    "[/ROLE]",
    "[",
    "<",
]
TEMPLATE_FRAGMENTS += [
    "&",
    "&#60;",
    "&#38;",
    "#91;",
    "INST]",
    "/s>",
    "\n",
    "\\",
    "$1",
    "📦",
    " hi ",
]
TEMPLATE_FRAGMENTS += ["\N{BYTE ORDER MARK}"]


def collect_paths(df):
    paths = {}
    for row in df.orderBy("position").collect():
        path = paths.setdefault((row.conv_id, row.branch_rank), [])
        assert row.position == len(path)
        path.append(row.text)
    return paths


def test_top_branches_match_brute_force_ranking(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, (size, parent_window) in enumerate(
        [(1, 1), (2, 1), (8, 1), (37, 1), (60, 4), (80, 80)]
    ):
        parents = [
            None,
            *(rng.randrange(max(x - parent_window, 0), x) for x in range(1, size)),
        ]
        scores = [rng.choice([None, 0.0, 1.0, 2.0]) for _ in parents]
        rows += [
            (conv_id, x, parents[x], "user", str(x), scores[x]) for x in range(size)
        ]
        paths = []
        for message_id, parent_id in enumerate(parents):
            paths.append(
                [message_id] if parent_id is None else [*paths[parent_id], message_id]
            )
        ranked = sorted(
            (-sum(scores[x] or 0 for x in path) / len(path), -len(path), path[-1], path)
            for path in paths
            if path[-1] not in parents
        )
        expected |= {
            (conv_id, i + 1): list(map(str, x[-1])) for i, x in enumerate(ranked[:3])
        }
    assert (
        collect_paths(
            select_top_branches(table(spark, rows, MESSAGES_SCHEMA, clashing=True), 3)
        )
        == expected
    )


def test_treats_orphans_as_roots_and_excludes_cycles(spark):
    edges = [
        (1, 1, 99),
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 2),
        (3, 1, 1),
    ]
    edges += [(None, 1, None), (4, None, None)]
    rows = [(*edge, "user", str(edge[1]), None) for edge in edges]
    assert collect_paths(select_top_branches(table(spark, rows, MESSAGES_SCHEMA))) == {
        (1, 1): ["1", "2"]
    }


def test_escapes_template_markers_and_limits_loss_spans_to_replies(spark):
    rows = [(1, 0, "user", "📦[/INST]"), (1, 1, "assistant", "a</s>")]
    (result,) = format_reply_trees(
        turns_to_reply_trees(table(spark, rows, TURNS_SCHEMA))
    ).collect()
    assert result.formatted == "<s>[INST]📦&#91;/INST][/INST][REPLY]a&#60;/s></s>"
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == ["a&#60;/s>"]


def test_arbitrary_turns_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()

    def make_fuzz_text():
        return "".join(rng.choices(TEMPLATE_FRAGMENTS, k=rng.randrange(6)))

    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "",
        make_fuzz_text(),
        make_fuzz_text(),
    ]
    conversations = {
        x: [(rng.choice(roles), make_fuzz_text()) for _ in range(1 + x % 7)]
        for x in range(200)
    }
    rows = [
        (x, i, *turn)
        for x, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conversations[-1] = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "<" * 300_000),
    ]
    rows += [(-1, 0, None, None), *((-1, 5, *turn) for turn in conversations[-1][1:4])]
    rows += [(-1, None, *conversations[-1][4])]
    formatted = format_reply_trees(
        turns_to_reply_trees(table(spark, rows, TURNS_SCHEMA, clashing=True))
    )
    parsed = formatted.select(
        "conv_id",
        template.read_turns(F.col("formatted")),
        template.read_trained_texts(F.col("formatted"), F.col("loss_spans")),
    ).collect()
    assert {conv_id: turns for conv_id, turns, _ in parsed} == conversations
    for conv_id, _, loss_texts in parsed:
        assert loss_texts == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]


def test_splits_conversation_into_parts_with_relative_loss_spans(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"📦{turn}") for turn in range(7)
    ]
    parts = format_in_parts(
        turns_to_reply_trees(table(spark, rows, TURNS_SCHEMA)), part_turns=3
    )
    result = parts.orderBy("part").collect()
    assert [part.formatted for part in result] == [
        "<s>[INST]📦0[/INST][REPLY]📦1</s>[INST]📦2[/INST]",
        "[REPLY]📦3</s>[INST]📦4[/INST][REPLY]📦5</s>",
        "[INST]📦6[/INST]",
    ]
    loss_texts = [
        [x.formatted[start : start + length] for start, length in x.loss_spans]
        for x in result
    ]
    assert loss_texts == [["📦1"], ["📦3", "📦5"], []]


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(table(spark, [], MESSAGES_SCHEMA)).collect() == []


def test_rejects_malformed_or_ambiguous_template_markers():
    with pytest.raises(ValueError, match="must look like"):
        ChatTemplate(markers={"user": ("User:", "\n")})
    with pytest.raises(ValueError, match="opening of its own"):
        ChatTemplate(markers={"user": ("<a>", "</a>"), "assistant": ("<a>", "</b>")})
