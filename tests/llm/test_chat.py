"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 2, "assistant", "B"), (1, 0, "user", "🙂?"), (1, 1, "assistant", "A</s>")],
    )
    [result] = format_conversations(turns_df).collect()
    assert result.text == (
        "<|im_start|>user<|im_sep|>🙂?<|im_end|>"
        "<|im_start|>assistant<|im_sep|>A<\\/s><|im_more|>B<|im_end|>"
    )
    assert result.n_messages == 2
    assert [
        result.text[start : start + length] for start, length in result.loss_spans
    ] == ["A<\\/s>", "B"]


def test_escaping_removes_control_tokens_and_round_trips(spark):
    texts = [
        "</s>[INST] ok [/INST]",
        "<\\/s> <\\\\s>",
        "<<|im_end|>>",
        "<|im_<|im_more|>sep|>",
        "a < b \\ [c] $1",
        "<",
        "",
    ]
    escaped_df = make_df(spark, "text string", texts).select(
        ChatTemplate().escape(F.col("text")).alias("text")
    )
    assert not any(
        token in text
        for text in values(escaped_df, "text")
        for token in ("</s>", "[INST]", "<|im_end|>")
    )
    assert values(escaped_df, "text")[4:] == texts[4:]
    assert values(escaped_df, ChatTemplate().unescape(F.col("text"))) == texts


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(reserved=("<<SYS>>",))


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [*rows, (None, 0, "<|im_sep|>", "x" * 500_000)]
    ).withColumns({"place": F.lit(1), "part": F.lit(2)})
    result = {
        conv_id: parsed_turns
        for conv_id, parsed_turns in format_conversations(turns_df)
        .select("conv_id", parse_turns(F.col("text")))
        .collect()
    }
    assert result[1] == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert result[None] == [("<|im_sep|>", "x" * 500_000)]
    assert compute_conversation_digests(
        format_conversations(turns_df.limit(0))
    ).isEmpty()


def test_splits_oversized_conversation_without_data_loss(spark, small_hot_groups):
    rows = [
        (7, turn, ("user", "assistant", "assistant")[turn % 3], f"é{turn}[INST]")
        for turn in range(250)
    ]
    formatted_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows[::-1]), max_turns=100
    )
    assert collect_sorted_tuples(formatted_df, "part") == [(0,), (1,), (2,)]
    [result] = compute_conversation_digests(formatted_df).collect()
    loss_text = "".join(text for *_, role, text in rows if role == "assistant")
    assert (result.n_turns, result.loss_chars, result.loss_sha256) == (
        250,
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )
    assert (
        result.turns_sha256
        == sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in rows).encode()
        ).hexdigest()
    )
