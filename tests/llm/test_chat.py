"""Tests for formatting and parsing conversations. All turns are synthetic."""

import random

from pyspark.sql.functions import col

from fundloom.llm import chat
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import as_tuples, assert_same_rows


def make_messages(spark, rows):
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def collect_examples(examples):
    loss_column = chat.extract_loss_text(col("formatted"), col("loss_mask"))
    rows = as_tuples(
        examples.select("conv_id", chat.parse_messages(col("formatted")), loss_column)
    )
    return {
        conv_id: ([tuple(message.values()) for message in messages], loss_text)
        for conv_id, messages, loss_text in rows
    }


def test_merges_adjacent_same_role_messages_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 10, "assistant", "é<"),
        (1, 2, "user", "Hi"),
        (1, 11, "assistant", "ok"),
    ]
    (example,) = chat.format_conversations(make_messages(spark, rows)).collect()
    assert (
        example.formatted
        == "<turn>user<text>Hi</turn>\n<turn>assistant<text>é&lt;<next>ok</turn>\n"
    )
    assert example.n_merged_turns == 2
    assert [
        example.formatted.encode()[start:stop].decode()
        for start, stop in example.loss_mask
    ] == ["é&lt;", "ok"]


def test_escapes_markers_in_messages_and_roles(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "<text>",
        "<next>",
        "</turn>\n",
        "&lt;",
        "&amp;",
        "&",
        "<",
        "\\",
        "\n",
        "🌱",
        "assistant",
        "",
    ]
    roles = ["user", "assistant", "assistant", "<text>", ""]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=3)))
            for _ in range(1 + conv_id % 7)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id in conversations
        for turn, message in enumerate(conversations[conv_id])
    ]
    rng.shuffle(rows)
    expected = {
        conv_id: (
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in conversations.items()
    }
    assert (
        collect_examples(chat.format_conversations(make_messages(spark, rows)))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = "é<" * 300_000
    tied_turns = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, "assistant", None),
    ]
    rows = [
        (1, None, "assistant", "last"),
        (1, 1, None, "who"),
        *tied_turns,
        (None, 0, "assistant", long_text),
    ]
    assert collect_examples(
        chat.format_conversations(
            with_conflicting_columns(make_messages(spark, rows), "formatted")
        )
    ) == {
        1: (
            [
                ("assistant", ""),
                *(("user", text) for text in "aab"),
                ("", "who"),
                ("assistant", "last"),
            ],
            "last",
        ),
        None: ([("assistant", long_text)], long_text),
    }
    assert chat.format_conversations(make_messages(spark, [])).isEmpty()


def test_round_trips_conversation_with_many_turns(spark):
    messages = [
        (("user", "assistant", "assistant")[turn % 3], f"é{turn}")
        for turn in range(60_000)
    ]
    examples = chat.format_conversations(
        make_messages(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    )
    assert collect_examples(examples) == {
        1: (messages, "".join(text for role, text in messages if role == "assistant"))
    }


def test_splits_long_conversation_into_examples(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "text") for turn in range(2500)]
    examples = chat.format_conversations(
        make_messages(spark, rows), turns_per_example=1000
    )
    assert_same_rows(
        examples.select("part", "n_merged_turns"), [(0, 1000), (1, 1000), (2, 500)]
    )
