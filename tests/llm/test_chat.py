"""Tests for conversation formatting and parsing. All turns are synthetic; some inject the template's special tokens."""

from random import Random

from pyspark.sql import functions as F

from pulsemill.llm.chat import (
    PART_TYPE,
    FlatteningVisitor,
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_to_parts,
)
from tests.helpers.tables import records, create_df
from tests.llm.corpus import (
    get_physical_plan,
    uses_python_workers,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|newline|>",
    "<|image_1|>",
    "<",
    "|",
    "\\",
    "<\\",
    "\n",
    "é🙂",
    "$1",
    " ",
]


def collect_formatted_segments(formatted_df):
    columns = {
        "turns": parse_turns("formatted"),
        "trained": extract_loss_text("formatted", "loss_spans"),
    }
    return records(
        formatted_df.withColumns(columns).orderBy(
            "conv_id", F.asc_nulls_last("segment")
        )
    )


def format_texts(spark, rows, **options):
    turns = with_clashing_columns(
        create_df(spark, f"{TURN_SCHEMA}, text string", rows), "parts", "segment", "pos"
    )
    return format_conversations(turns.repartition(3), text_to_parts("text"), **options)


def test_typed_parts_become_ordered_placeholders(spark):
    user_parts = [
        {"type": "text", "text": "Compare <"},
        {"text": "|image_9|> "},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "Sée "},
        {"type": "document", "uri": "a.pdf", "pages": 3},
        {"type": "video"},
    ]
    rows = [
        (1, 1, "assistant", [*assistant_parts, None, {"text": "."}]),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = create_df(spark, f"{TURN_SCHEMA}, parts array<{PART_TYPE}>", rows)
    formatted_df = format_conversations(
        turns, visitor=FlatteningVisitor(tokens_per_page=100)
    )
    assert (
        not uses_python_workers(formatted_df)
        and get_physical_plan(formatted_df).count("Exchange") == 1
    )

    (row,) = collect_formatted_segments(formatted_df)
    text = row["formatted"]
    assert text == (
        "<|im_start|>user\nCompare <\\|image_9|> <|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\nSée <|document_3|><|document_4|>.<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (
            text[attachment["start"] : attachment["end"]],
            attachment["uri"],
            attachment["tokens"],
        )
        for attachment in row["attachments"]
    ] == [
        ("<|image_1|>", "cat.png", 6),
        ("<|audio_2|>", "purr.wav", 38),
        ("<|document_3|>", "a.pdf", 300),
        ("<|document_4|>", None, 100),
    ]
    assert [text[span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Sée ",
        "",
        ".",
    ]
    assert (row["n_turns"], row["attachment_tokens"], row["trained"]) == (
        3,
        444,
        "Sée .",
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(150)
    ]
    conversations.append([("assistant", "long <| " * 200_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    for row, turns in zip(
        collect_formatted_segments(format_texts(spark, rows)),
        conversations,
        strict=True,
    ):
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == turns
        assert row["trained"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row["formatted"].count("<|im_end|>") == row["n_turns"] == len(turns)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    segments = collect_formatted_segments(
        format_texts(
            spark, [*rows, (None, 1, None, None), (None, -1, "assistant", None)]
        )
    )
    turns = [tuple(turn.values()) for segment in segments for turn in segment["turns"]]
    assert turns == [
        ("assistant", ""),
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert collect_formatted_segments(format_texts(spark, [])) == []


def test_long_conversation_segments_concatenate_to_full_text(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(2500)
    ]
    segments = collect_formatted_segments(format_texts(spark, rows))
    (unsegmented,) = collect_formatted_segments(
        format_texts(spark, rows, segment_turns=2500)
    )
    assert [segment["n_turns"] for segment in segments] == [1000, 1000, 500]
    assert (
        "".join(segment["formatted"] for segment in segments)
        == unsegmented["formatted"]
    )
