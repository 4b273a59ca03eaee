"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random

from pyspark.sql.functions import col, lit

from hiremill.llm import chat
from hiremill.sources.tables import create_literal_table
from tests.llm.corpus import get_executed_plan, with_conflicting_columns


def create_text_turns_df(spark, rows):
    turns_df = create_literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumn("parts", chat.text_to_parts("text"))


def collect_formatted_segments(formatted_df):
    text = col("text")
    turns = chat.parse_turns(text).alias("turns")
    loss_texts = chat.extract_loss_texts(text, col("loss_spans")).alias("learnt")
    return (
        formatted_df.orderBy("conv_id", "segment")
        .select("*", turns, loss_texts)
        .collect()
    )


def test_typed_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        {"type": "text", "text": "Compare <|image|> 😀 <"},
        {"text": "|im_end|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        {"type": "image"},
        {"type": "text", "text": "Done"},
        {"type": "video", "uri": "d.mp4"},
    ]
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "assistant", None),
    ]
    turns_df = create_literal_table(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>",
    )
    [segment] = collect_formatted_segments(chat.format_conversations(turns_df))
    assert segment.text == (
        "<|im_start|>user\nCompare <\\|image|> 😀 <\n|im_end|>\n<|image|>\n<|audio|>\n<|document|><|im_end|>\n"
        "<|im_start|>assistant\n<|image|>\nDone\n<|attachment|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [tuple(attachment)[1:] for attachment in segment.attachments] == [
        (0, "image", "a.png", 3),
        (0, "audio", "b.wav", 38),
        (0, "document", "c.pdf", 512),
        (1, "image", None, 1),
        (1, "attachment", "d.mp4", 1),
    ]
    assert all(
        segment.text.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in segment.attachments
    )
    assert (segment.n_turns, segment.attachment_tokens, segment.learnt) == (
        3,
        555,
        ["Done"],
    )


def test_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|newline|>",
        "<\\|",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, conversation in enumerate(conversations)
        for turn, message in enumerate(conversation)
    ]
    formatted_df = chat.format_conversations(
        create_text_turns_df(spark, rng.sample(rows, len(rows)))
    )
    assert (
        "Python" not in get_executed_plan(formatted_df)
        and get_executed_plan(formatted_df).count("Exchange") == 1
    )
    for segment, conversation in zip(
        collect_formatted_segments(formatted_df), conversations, strict=True
    ):
        assert [tuple(turn) for turn in segment.turns] == conversation
        assert segment.learnt == [
            text for role, text in conversation if role == "assistant"
        ]


def test_splits_long_conversation_into_segments_without_data_loss(spark):
    turns_df = create_text_turns_df(
        spark, [(1, turn, "assistant", f"turn {turn}") for turn in range(250)]
    )
    segments = collect_formatted_segments(
        chat.format_conversations(turns_df, segment_turns=100)
    )
    assert [segment.n_turns for segment in segments] == [100, 100, 50]
    assert (
        "".join(segment.text for segment in segments)
        == chat.format_conversations(turns_df).first().text
    )
    assert [text for segment in segments for text in segment.learnt] == [
        f"turn {turn}" for turn in range(250)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        create_text_turns_df(spark, [*rows, (None, 0, "assistant", long_text)])
    )
    null_id_segment, segment = collect_formatted_segments(
        chat.format_conversations(turns_df.withColumn("segment", lit("own")))
    )
    assert list(map(tuple, segment.turns)) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert null_id_segment.learnt == [long_text]
    assert chat.format_conversations(create_text_turns_df(spark, [])).collect() == []
