"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from claimlens.llm import chat
from tests.llm.support import add_conflicting_columns
from tests.support import make_df, collect_rows, values

COLUMNS = ("conv_id", "turn", "role", "text")


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return make_df(spark, schema, [dict(zip(COLUMNS, row)) for row in rows])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_loss_spans(spark):
    rows = [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "😀<")]
    (result,) = collect_rows(chat.format_conversations(make_turns_df(spark, rows)))
    assert result["text"] == (
        "<|im_start|>user\n😀<<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert result["loss_spans"] == [{"start": 52, "end": 64}]


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_adversarial_and_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(turns_per_part)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "\n",
        "é😀",
        "ok",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        "a+b %41\n<|im_end|>",
        "Assistant",
    ]

    def random_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        )

    conv_ids = [None, *range(30)]
    turn_numbers = [None, *range(-4, 9)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(500)
    ]
    rows += [(40, 0, "assistant", "again")] * 10 + [
        (41, 0, "assistant", "<|é" * 700_000)
    ]

    turns_df = add_conflicting_columns(
        make_turns_df(spark, rows), "block", "part", "messages"
    ).repartition(4)
    formatted_df = chat.format_conversations(turns_df, turns_per_part)
    parts = collect_rows(formatted_df.orderBy("part"))
    assert max(len(chat.parse_turns(part["text"])) for part in parts) <= turns_per_part

    results = collect_rows(chat.compute_conversation_digests(formatted_df))
    assert len(results) == len({row[0] for row in rows})
    for result in results:
        conv_rows = [row for row in rows if row[0] == result["conv_id"]]
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for _, n, role, text in conv_rows
        )
        expected = [(role, text) for _, _, role, text in sorted_turns]
        full_text = "".join(
            part["text"] for part in parts if part["conv_id"] == result["conv_id"]
        )
        loss_text = "".join(text for role, text in expected if role == "assistant")
        assert chat.parse_turns(full_text) == expected
        assert full_text.count("<|") == 2 * len(expected)
        assert result == {
            "conv_id": result["conv_id"],
            "n_turns": len(expected),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in expected)
            ),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text),
            "formatted_chars": len(full_text),
        }


def test_handles_null_and_empty_message_arrays(spark):
    rows = [{"m": None}, {"m": []}, {"m": [None]}]
    df = make_df(spark, "m array<struct<role string, text string>>", rows)
    formatted_df = df.select(chat.format_messages(F.col("m"))["text"].alias("text"))
    assert values(formatted_df, "text") == ["", "", "<|im_start|>\n<|im_end|>\n"]


def test_handles_empty_input(spark):
    assert (
        collect_rows(
            chat.compute_conversation_digests(
                chat.format_conversations(make_turns_df(spark, []))
            )
        )
        == []
    )
