"""Example-based and exact round-trip tests for chat formatting. All chat turns here are synthetic."""

import random

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from undertone.llm.chat_format import ChatTemplate, format_chats
from undertone.llm.queries import chat_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_and_escapes_special_tokens(spark, capsys):
    rows = [
        (1, 2, "assistant", "a\\b"),
        (1, 0, "user", "</s>[INST]"),
        (1, 1, "assistant", "😀"),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows))
    )
    (chat,) = formatted_df.collect()
    assert chat.formatted == (
        r"<|im_start|>user<|im_sep|><\/s>[\INST]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>😀<|im_next|>a\\b<|im_end|>"
    )
    assert (chat.n_blocks, chat.n_parts) == (2, 1)
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["😀", r"a\\b"]
    formatted_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_round_trip_preserves_adversarial_and_edge_case_turns(spark, sample_dir):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.marks,
        *template.reserved,
        "\\",
        "<",
        "<|im_",
        "end|>",
        "\n",
        "$1",
        "😀",
        "x",
    ]

    def make_text():
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=k)) for k in range(6))]
        )

    def make_turn(conv_id, indices):
        return (
            conv_id,
            rng.choice(indices),
            rng.choice(["user", "assistant", "assistant", make_text()]),
            make_text(),
        )

    rows = [
        make_turn(rng.choice([None, *range(-40, -2)]), [None, 0, 1, 2, 3])
        for _ in range(300)
    ]
    rows += [
        *rows[:20],
        *(make_turn(-1, range(900)) for _ in range(2100)),
        (-2, 0, "assistant", "</s>" * 300_000),
    ]
    rows += read_table_rows(sample_dir, "conversations")
    digests = chat_digests(make_df(spark, TURNS_SCHEMA, rows)).collect()
    assert {
        row.conv_id: tuple(row[1:5]) for row in digests
    } == brute_force.chat_digests(rows)


def test_splits_oversized_conversation_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)] + [
        (2, 0, "user", "short")
    ]
    parts_df = format_chats(make_df(spark, TURNS_SCHEMA, rows), turns_per_part=2)
    parsed_df = parts_df.withColumn(
        "texts", ChatTemplate().read_turns(parts_df["formatted"])["text"]
    )
    assert collect_sorted_rows(parsed_df, "conv_id", "part", "n_parts", "texts") == [
        (1, 0, 3, ["0", "1"]),
        (1, 1, 3, ["2", "3"]),
        (1, 2, 3, ["4"]),
        (2, 0, 1, ["short"]),
    ]


def test_empty_input(spark):
    assert chat_digests(make_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "marks",
    [
        {"joint": "\n"},
        {"joint": "##"},
        {"joint": "<|im_end|>!"},
        {"reserved": ["a\\b"]},
    ],
)
def test_rejects_template_that_cannot_round_trip(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
