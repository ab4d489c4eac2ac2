"""Tests for formatting conversations and parsing the resulting transcripts."""

import random

import pytest
from pyspark.sql.functions import col, lit

from basketlens.llm import queries
from basketlens.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    format_conversation_chunks,
)
from tests.llm.texts import collect_sorted_dicts, sha256, table

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
BRACKET_TEMPLATE = ChatTemplate("[S]", "[B]", "[P]", "[E]", reserved=("$.*",))


def test_turns_are_sorted_merged_and_escaped(spark):
    rows = [
        (1, 2, "assistant", "é<|end|>"),
        (1, 1, "user", "</s>[INST] a<b \\n"),
        (1, 0, "user", "Hi"),
    ]
    [row] = collect_sorted_dicts(
        format_conversations(table(spark, rows, TURNS_SCHEMA)), "conv_id"
    )
    user_message = "<|start|>user<|body|>Hi<|part|><\\/s>[\\INST] a<b \\n<|end|>"
    assert (
        row["transcript"]
        == f"{user_message}<|start|>assistant<|body|>é<\\|end|><|end|>"
    )
    assert [
        row["transcript"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["é<\\|end|>"]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_texts_round_trip_exactly(spark, template):
    rng = random.Random(1)
    fragments = ["\\", "😀", "\n", "$1"]
    fragments += [
        part
        for control in template.controls
        for part in (control, control[0], control[1:])
    ]
    roles = ["user", "assistant", "assistant", "", template.body]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(n_turns)
        ]
        for n_turns in [*range(1, 40), 700]
    ]
    rows = [
        (conv_id, 3 * i - 20, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    transcript = col("transcript")
    df = table(spark, rows, TURNS_SCHEMA)
    parsed_cols = {
        "turns": template.read_turns(transcript),
        "masked": template.read_masked(transcript, col("loss_spans")),
    }
    chunked = collect_sorted_dicts(
        format_conversations(df, template, stretch_turns=16).withColumns(parsed_cols),
        "conv_id",
    )
    for row, chat in zip(chunked, chats, strict=True):
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == chat
        assert row["masked"] == [text for role, text in chat if role == "assistant"]
        text, encoded = row["transcript"], row["transcript"].encode()
        for span in row["loss_spans"]:
            assert (
                text[span["start"] : span["end"]].encode()
                == encoded[span["start_byte"] : span["end_byte"]]
            )
    unchunked = collect_sorted_dicts(
        format_conversations(df, template, stretch_turns=10_000), "conv_id"
    )
    assert [row["transcript"] for row in unchunked] == [
        row["transcript"] for row in chunked
    ]


def test_handles_nulls_ties_duplicate_rows_and_column_collisions(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", None),
        (1, 0, None, "x"),
        *[(1, 1, "assistant", "y")] * 2,
    ]
    df = table(spark, rows, TURNS_SCHEMA).withColumns(
        {name: lit(0) for name in ("stretch", "row", "transcript")}
    )
    [row] = collect_sorted_dicts(queries.compute_transcript_digests(df), "conv_id")
    assert row["turns_sha256"] == sha256(
        f"\nx\nuser\n\nassistant\ny\nassistant\ny\nassistant\n{long_text}\n"
    )
    assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (
        5,
        300_002,
        sha256(f"yy{long_text}"),
    )
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).count() == 0


def test_null_ids_form_one_conversation_across_chunks(spark):
    rows = [(None, turn, "user", str(turn)) for turn in (25, -30, 3, None)] + [
        (1, 40, "user", "late")
    ]
    actual = format_conversations(
        table(spark, rows, TURNS_SCHEMA), BRACKET_TEMPLATE, stretch_turns=10
    ).collect()
    expected = {None: "[S]user[B]-30[P]3[P]25[P]None[E]", 1: "[S]user[B]late[E]"}
    assert (
        len(actual) == 2 and {row.conv_id: row.transcript for row in actual} == expected
    )


@pytest.mark.parametrize(
    "turn", ["CAST(NULL AS BIGINT)", "id * 1000"], ids=["unnumbered", "far apart"]
)
def test_loss_mask_for_large_conversation_with_null_or_sparse_turn_numbers(spark, turn):
    df = spark.range(100_000).selectExpr(
        "1L AS conv_id", f"{turn} AS turn", "'assistant' AS role", "'é' AS text"
    )
    [row] = collect_sorted_dicts(format_conversations(df, BRACKET_TEMPLATE), "conv_id")
    assert row["transcript"] == f"[S]assistant[B]{'[P]'.join('é' * 100_000)}[E]"
    start_offsets = [(span["start"], span["start_byte"]) for span in row["loss_spans"]]
    assert start_offsets == [(15 + 4 * i, 15 + 5 * i) for i in range(100_000)]


def test_long_conversation_can_be_returned_in_chunks(spark):
    df = table(spark, [(None, i, "assistant", str(i)) for i in range(25)], TURNS_SCHEMA)
    chunks = collect_sorted_dicts(
        format_conversation_chunks(df, stretch_turns=10), "stretch"
    )
    assert [(row["conv_id"], len(row["loss_spans"])) for row in chunks] == [
        (None, 10),
        (None, 10),
        (None, 5),
    ]


@pytest.mark.parametrize("reserved", ["<", "a<b", "<|end|>!", "\\x", "x\\y"])
def test_rejects_control_tokens_that_could_overlap(reserved):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(reserved=(reserved,))
