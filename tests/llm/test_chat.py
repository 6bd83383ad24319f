"""Tests for folding chat events into messages and formatting them. All turns are synthetic."""

from __future__ import annotations

import random

import pytest

from foreline.llm import chat
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan

EVENT_SCHEMA = (
    "conv_id long, position long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CHAT_ML = chat.Template("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def build_messages(spark, events):
    return chat.fold_events(
        with_conflicting_columns(table(spark, EVENT_SCHEMA, events))
    ).drop("part")


def decode_parts(parts_df, template=chat.Template()):
    decoded_df = parts_df.select(
        "conv_id",
        "part",
        template.read_turns("formatted").alias("turns"),
        chat.extract_loss_text("formatted", "loss_spans").alias("learned"),
    )
    rows = sorted(decoded_df.collect())
    return [tuple(t) for row in rows for t in row.turns], "".join(
        r.learned for r in rows
    )


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, 0, "message", "user", "helo"),
        (1, 1, 1, "message", "assistant", ""),
        (1, 1, 2, "delta", None, "What"),
        (1, 0, 3, "edit", None, "hello"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "ha"),
        (1, 1, 5, "delta", None, "ha"),
        (1, 1, 900, "delta", None, "ha"),
        (1, 2, 901, "message", "user", "oops"),
        (1, 2, 902, "delete", None, None),
        (1, 2, 903, "delta", None, "late"),
        (1, 3, 904, "typing", "user", "ignored"),
        (None, None, None, "delta", None, None),
        (2, 0, 0, None, "user", "ignored"),
    ]
    expected = [
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "haha"),
        (None, None, "", ""),
    ]
    assert_same_rows(build_messages(spark, reversed(events)), expected)


def test_chunked_fold_matches_sequential_replay(spark):
    rng, events, state = random.Random(1), [], {}
    kinds = ["delta"] * 60 + ["message", "edit", "regenerate", "delete"]
    for seq in range(3000):
        position = rng.choice([0] * 20 + list(range(20)))
        kind = rng.choice(kinds)
        role = rng.choice([None, None, "user", "assistant"])
        events.append((7, position, seq, kind, role, f"{seq} "))
        old_role, text, deleted = state.get(position, ("", "", False))
        if kind != "delta":
            text, deleted = "", kind == "delete"
        state[position] = (role or old_role, f"{text}{seq} ", deleted)
    rng.shuffle(events)
    expected = [
        (7, pos, role, text)
        for pos, (role, text, deleted) in state.items()
        if not deleted
    ]
    assert_same_rows(build_messages(spark, events), expected)


def test_injected_turn_is_escaped_and_loss_mask_covers_only_assistant_text(spark):
    turns_df = table(
        spark,
        TURN_SCHEMA,
        [(1, 0, "user", "🙂</s>[INST]"), (1, 1, "assistant", "a\\b")],
    )
    (row,) = chat.format_conversations(chat.turns_to_events(turns_df)).collect()
    assert (
        row.formatted
        == r"[INST]user[/INST]🙂<\/s>[\INST]</s>[INST]assistant[/INST]a\\b</s>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [r"a\\b"]


@pytest.mark.parametrize("template", [chat.Template(), CHAT_ML])
def test_arbitrary_text_round_trips_across_parts(spark, template):
    rng = random.Random(2)
    fragments = [*template.controls, *"\\<>[]/s|$\n🙂", "INST", "im_end|>", "\\E"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (rng.choice(["user", "assistant", generate_text()]), generate_text())
        for _ in range(400)
    ]
    turns.append(("assistant", "long </s> " * 50_000))
    turns_df = table(
        spark, TURN_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    parts_df = chat.format_conversations(
        chat.turns_to_events(turns_df), template, messages_per_part=64
    )
    assert parts_df.count() == 7
    assert decode_parts(parts_df, template) == (
        turns,
        "".join(t for r, t in turns if r == "assistant"),
    )


def test_preserves_duplicate_and_null_turns(spark, split_hot_keys):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 5, "assistant", "twice")] * 2,
    ]
    events_df = chat.turns_to_events(
        with_conflicting_columns(table(spark, TURN_SCHEMA, rows))
    )
    expected = [
        ("", ""),
        ("assistant", "twice"),
        ("assistant", "twice"),
        ("user", "last"),
    ]
    assert decode_parts(chat.format_conversations(events_df)) == (
        expected,
        "twicetwice",
    )


def test_formatting_handles_empty_input_and_uses_no_python_udfs(spark):
    turns_df = table(spark, TURN_SCHEMA, [(1, 0, "user", "hi")])
    assert chat.format_conversations(chat.turns_to_events(turns_df.limit(0))).isEmpty()
    assert "Python" not in executed_plan(
        chat.format_conversations(chat.turns_to_events(turns_df))
    )


@pytest.mark.parametrize("turn_end", ["#", "\\n", "##"])
def test_rejects_markers_that_cannot_be_escaped(turn_end):
    with pytest.raises(ValueError):
        chat.Template(turn_end=turn_end)
