"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from hopstrata.llm.chat import format_conversations, extract_loss_texts, parse_turns
from hopstrata.llm.chat_audit import compute_conversation_digests
from hopstrata.llm.tables import CONVERSATIONS
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, collect_dicts, make_df, collect_tuples

FIELDS = ("conv_id", "turn", "role", "text")


def make_turns_df(spark, rows):
    records = [dict(zip(FIELDS, row, strict=True)) for row in rows]
    return with_clashing_columns(make_df(spark, CONVERSATIONS, records))


def make_edge_case_turns():
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "&#10;",
        "&",
        "é🍺",
        "a\x00",
    ]

    def random_text():
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=k)) for k in (0, 1, 3, 9))]
        )

    rows = [
        (
            rng.choice([None, 1, 1, 1, index]),
            rng.choice([None, *range(-1, 6)]),
            rng.choice(["user", "assistant", "assistant", random_text()]),
            random_text(),
        )
        for index in range(300)
    ]
    return rows + rows[:20] + [(2, 0, "assistant", "é<|" * 300_000)]


def group_turns_by_conversation(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def test_template_delimits_turns_and_loss_spans_cover_only_assistant_text(spark):
    rows = [(7, 1, "assistant", "Olá <|im_end|>"), (7, 0, "user", "é?")]
    (formatted,) = collect_dicts(format_conversations(make_turns_df(spark, rows)))
    assert formatted["text"] == (
        "<|im_start|>user\né?<|im_end|>\n<|im_start|>assistant\nOlá <\\|im_end|><|im_end|>\n"
    )
    (span,) = formatted["loss_spans"]
    assert (
        formatted["text"].encode()[span["start"] :][: span["length"]].decode()
        == "Olá <\\|im_end|>"
    )


def test_edge_case_turns_round_trip_through_size_bounded_parts(spark, any_size):
    rows = make_edge_case_turns()
    text_col = col("text")
    parts_df = format_conversations(make_turns_df(spark, rows), part_bytes=500).orderBy(
        "part"
    )
    parsed_df = parts_df.select(
        "conv_id",
        text_col,
        parse_turns(text_col),
        extract_loss_texts(text_col, col("loss_spans")),
    )
    actual = {}
    for conv_id, formatted, turns, loss_texts in collect_tuples(parsed_df):
        actual.setdefault(conv_id, []).extend(
            (turn["role"], turn["text"]) for turn in turns
        )
        assert loss_texts == [
            turn["text"] for turn in turns if turn["role"] == "assistant"
        ]
        assert formatted.count("<|") == 2 * len(turns) <= 2 * 21
    assert actual == group_turns_by_conversation(rows)


@pytest.mark.parametrize("part_bytes", [500, 2**22])
def test_digests_are_independent_of_part_size(spark, part_bytes):
    rows, expected = make_edge_case_turns(), []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    formatted_df = format_conversations(
        make_turns_df(spark, rows), part_bytes=part_bytes
    )
    assert_same_rows(
        compute_conversation_digests(formatted_df).drop("formatted_chars"), expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_tuples(
            compute_conversation_digests(format_conversations(make_turns_df(spark, [])))
        )
        == []
    )
