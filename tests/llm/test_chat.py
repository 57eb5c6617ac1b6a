"""All conversations in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat
from tests.support import frame, records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip(turns, template=chat.ChatTemplate(), **options):
    formatted = chat.format_conversations(turns, template, **options)
    parsed_columns = {
        "turns": chat.parse_turns(F.col("formatted"), template),
        "trained": chat.extract_masked_text(
            F.col("formatted"), F.col("loss_mask"), template
        ),
    }
    return records(formatted.withColumns(parsed_columns))


def test_merges_consecutive_same_role_turns_and_loss_mask_covers_only_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "b😀"),
        (1, 0, "user", "</turn> <b>"),
        (1, 3, "assistant", "c"),
        (1, 1, "user", "é"),
    ]
    [result] = round_trip(frame(spark, TURNS_SCHEMA, rows))
    assert (
        result["formatted"]
        == r"<turn>user<text><\/turn> <b><text>é</turn><turn>assistant<text>b😀<text>c</turn>"
    )
    assert [
        result["formatted"][span["start"] : span["end"]] for span in result["loss_mask"]
    ] == ["b😀", "c"]


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("[|start|]", "[.]", "[|end|]\n")],
)
def test_round_trips_text_containing_control_strings(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.text, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        markers[0][0],
        "\\",
        "\n",
        "$1",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", template.text, ""]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 6)))
            for n in range(size)
        ]
        for size in range(1, 50)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    result = round_trip(
        frame(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    assert len(result) == len(conversations)
    for row in result:
        messages = conversations[row["conv_id"]]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == messages
        assert row["trained"] == "".join(
            text for role, text in messages if role == "assistant"
        )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, None, None),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    turns = frame(spark, TURNS_SCHEMA, rows + rows[-1:]).selectExpr(
        "*", "0 AS turns", "0 AS pieces", "0 AS formatted"
    )
    [result] = round_trip(turns)
    assert (
        result["formatted"]
        == "<turn><text></turn><turn>user<text>a<text>a<text>b<text>last</turn>"
    )
    assert (result["conv_id"], result["loss_mask"], result["trained"]) == (None, [], "")


def test_round_trips_long_conversation_with_and_without_splitting(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"say {turn}")
        for turn in range(30_000)
    ]
    turns = frame(
        spark, TURNS_SCHEMA, [*rows, (1, 30_000, "assistant", "<" + "\\" * 500_000)]
    )
    expected = "".join(row[3] for row in rows[1::2]) + "<" + "\\" * 500_000
    assert [row["trained"] for row in round_trip(turns)] == [expected]
    parts = sorted(round_trip(turns, turns_per_part=1000), key=lambda row: row["part"])
    assert len(parts) == 31 and "".join(row["trained"] for row in parts) == expected


def test_empty_input_returns_no_rows(spark):
    assert round_trip(frame(spark, TURNS_SCHEMA, [])) == []


@pytest.mark.parametrize(
    "markers", ["<a> <a>b <c>", "<a> [b] <c>", "<<a> <b> <c>", "  "]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        chat.ChatTemplate(*markers.split(" "))
