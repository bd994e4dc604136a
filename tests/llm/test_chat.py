"""Tests for chat formatting. All turns are synthetic, and some attempt to inject control tokens."""

import random

from pyspark.sql.functions import col, lit

from tests.llm.made_up import EDGE_CASE_TEXTS, runs_python, table
from wardlake.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    parse_turns,
    text_parts,
    extract_trained_texts,
)


def round_trip_turns(turns, **format_options):
    formatted = format_conversations(
        turns.withColumn("parts", text_parts("text")), **format_options
    )
    trained_texts = extract_trained_texts(col("formatted"), col("loss_spans"))
    return formatted.withColumns(
        {"turns": parse_turns("formatted"), "trained": trained_texts}
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "image", "uri": "heron.png", "width": 896, "height": 449},
        {"type": "text", "text": "é <"},
        {"text": "|image|>?"},
        {"type": "audio", "uri": "call.ogg", "seconds": 2.5},
    ]
    answer = [
        {"type": "text", "text": "See"},
        {"type": "document", "uri": "birds.pdf", "pages": -3},
        None,
    ]
    rows = [(7, 1, "assistant", answer), (7, 0, "user", question), (7, 2, "user", None)]
    turns = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts array<{PART_SCHEMA}>"
    )
    (row,) = format_conversations(turns).collect()

    assert row.formatted == (
        "<|im_start|>user<|im_sep|><|image|>\né <\n|image|>?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>See\n<|document|>\n<|im_end|>\n"
        "<|im_start|>user<|im_sep|><|im_end|>\n"
    )
    actual = [
        (attachment.turn, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ]
    assert actual == [
        (0, "heron.png", 4 * 256),
        (0, "call.ogg", 3 * 25),
        (1, "birds.pdf", 256),
    ]
    encoded = row.formatted.encode()
    assert all(
        encoded[part.start :].startswith(f"<|{part.type}|>".encode())
        for part in row.attachments
    )
    assert [encoded[start : start + length] for start, length in row.loss_spans] == [
        b"See",
        b"",
    ]
    assert (row.n_turns, row.n_tokens) == (3, 1024 + 1 + 3 + 75 + 1 + 256)


def test_turns_round_trip_and_loss_spans_cover_only_assistant_text(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "\U0001f600",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 10**6,
        *["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)],
    ]
    rows = [
        (turn % 20, turn, rng.choice(["assistant", "user", None, text]), text)
        for turn, text in enumerate(texts)
    ]
    turns = table(spark, "conversations", rng.sample(rows, len(rows)))
    actual = round_trip_turns(
        turns.withColumns(
            {name: lit("mine") for name in ("segment", "formatted", "start")}
        )
    )

    assert not runs_python(actual)
    for row in actual.collect():
        expected = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert row.turns == expected
        assert row.trained == [text for role, text in expected if role == "assistant"]


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    turns = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "a 1"),
        (None, "assistant", "last"),
    ]
    actual = round_trip_turns(
        table(spark, "conversations", [(None, *turn) for turn in reversed(turns)])
    ).orderBy("segment")
    assert [turn for row in actual.collect() for turn in row.turns] == [
        turn[1:] for turn in turns
    ]


def test_long_conversation_is_split_into_segments(spark):
    turns = table(
        spark,
        "conversations",
        [(1, turn, "assistant", str(turn)) for turn in range(250)],
    )
    segments = round_trip_turns(turns, segment_turns=100).orderBy("segment").collect()
    assert [row.n_turns for row in segments] == [100, 100, 50]
    assert [text for row in segments for text in row.trained] == list(
        map(str, range(250))
    )


def test_empty_input_returns_no_conversations(spark):
    assert round_trip_turns(table(spark, "conversations", [])).isEmpty()
