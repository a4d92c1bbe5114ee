"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from postflow.llm import chat
from tests.llm.support import CONFLICTING_COLUMNS, uses_python_udf
from tests.support import assert_rows_equal

TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART}>"
FRAGMENTS = [
    *"<>|\\[]/s\n 😀",
    "<s>",
    "</s>",
    "<|",
    "|>",
    "[INST]",
    "<\\|",
    chat.TURN,
    chat.CONTENT,
    chat.END,
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def parse_formatted_chats(formatted_df):
    text = F.col("formatted")
    return formatted_df.select(
        "conv_id",
        chat.parse_turns(text).cast("array<struct<r:string,t:string>>"),
        chat.extract_trained_text(text, F.col("loss_spans")),
    )


def test_round_trip_preserves_arbitrary_roles_and_text(spark):
    rng, rows, expected = random.Random(0), [], []

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))

    for conv_id in range(300):
        turns = [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(2000 if conv_id == 0 else rng.randint(1, 5))
        ]
        rows += [
            (conv_id, i, role, [{"text": text}]) for i, (role, text) in enumerate(turns)
        ]
        trained_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, [{"r": role, "t": text} for role, text in turns], trained_text)
        )
    rng.shuffle(rows)
    formatted_df = chat.format_conversations(make_turns_df(spark, rows))
    assert not uses_python_udf(formatted_df)
    assert_rows_equal(parse_formatted_chats(formatted_df), expected)
    for row in formatted_df.collect():
        assert [row.formatted.count(token) for token in ("<s>", "</s>", "[INST]")] == [
            1,
            1,
            0,
        ]


def test_digests_are_computed_per_section(spark):
    turns = [("user", "</s>[INST] é"), ("assistant", "<|😀|>"), ("assistant", "")]
    rows = [(1, i, role, [{"text": text}]) for i, (role, text) in enumerate(turns)]

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            1,
            0,
            2,
            sha256_hex("user\n</s>[INST] é\nassistant\n<|😀|>\n"),
            5,
            sha256_hex("<|😀|>"),
        ),
        (1, 1, 1, sha256_hex("assistant\n\n"), 0, sha256_hex("")),
    ]
    formatted_df = chat.format_conversations(make_turns_df(spark, rows), max_turns=2)
    assert_rows_equal(
        chat.summarize_formatted(formatted_df).drop("formatted_chars"), expected
    )


def test_attachments_become_placeholders_excluded_from_loss_spans(spark):
    question = [
        {"type": "image", "ref": "cat.png", "width": 56, "height": 57},
        {"type": "text", "text": "Is <|image|> this?"},
        {"type": "audio", "ref": "purr.wav", "seconds": 2.0},
    ]
    answer = [
        {"text": "Yes"},
        {"type": "document", "ref": "cats.pdf", "pages": 2},
        None,
        {"type": "smell"},
        {"text": "!"},
    ]
    (row,) = chat.format_conversations(
        make_turns_df(spark, [(1, 1, "assistant", answer), (1, 0, "user", question)])
    ).collect()
    assert row.formatted == (
        "<s><|turn|>user<|content|><|image|>\nIs <\\|image|> this?\n<|audio|><|end|>"
        "<|turn|>assistant<|content|>Yes\n<|document|>\n<|unknown|>\n!<|end|></s>"
    )
    expected = [
        ("image", "cat.png", 6),
        ("audio", "purr.wav", 50),
        ("document", "cats.pdf", 512),
        ("unknown", None, 1),
    ]
    assert [
        attachment[1:] for attachment in row.attachments
    ] == expected and row.attachment_tokens == 569
    assert all(
        row.formatted.startswith(f"<|{attachment.type}|>", attachment.position)
        for attachment in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Yes", "!"]


def test_visitor_subclass_handles_new_part_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.attachment("video", part, part["seconds"] * 100)

    turns_df = make_turns_df(
        spark, [(1, 0, "user", [{"type": "video", "seconds": 3.0}, {"type": "image"}])]
    )
    assert (
        chat.format_conversations(turns_df, VideoPartVisitor())
        .first()
        .attachment_tokens
        == 301
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é" * 200_000
    rows = [
        (None, None, "assistant", [{"text": long_text}]),
        (None, 1, None, None),
        (None, 0, "user", [{}]),
    ]
    rows += [(2, 0, "assistant", [{"text": text}]) for text in "bab"]
    null_id_turns = [
        {"r": "user", "t": ""},
        {"r": "", "t": ""},
        {"r": "assistant", "t": long_text},
    ]
    tied_turns = [{"r": "assistant", "t": text} for text in "abb"]
    assert_rows_equal(
        parse_formatted_chats(chat.format_conversations(make_turns_df(spark, rows))),
        [(None, null_id_turns, long_text), (2, tied_turns, "abb")],
    )
    assert chat.format_conversations(make_turns_df(spark, [])).collect() == []


def test_splits_long_conversation_into_sections_without_dropping_turns(spark):
    all_turns = [
        ("assistant" if turn % 2 else "user", f"</s>{turn}") for turn in range(1000)
    ]
    rows = [
        (1, 7 * turn, role, [{"text": text}])
        for turn, (role, text) in enumerate(all_turns)
    ]
    rows += [(None, None, "assistant", [{"text": "again"}])] * 301 + [
        (2, 0, None, None)
    ]
    random.Random(0).shuffle(rows)
    formatted_df = chat.format_conversations(make_turns_df(spark, rows), max_turns=300)
    assert not uses_python_udf(formatted_df)

    def make_section_row(conv_id, section_index, turns):
        trained_text = "".join(text for role, text in turns if role == "assistant")
        return (
            f"{conv_id}/{section_index}",
            [{"r": role, "t": text} for role, text in turns],
            trained_text,
        )

    expected = [
        make_section_row(1, i, all_turns[300 * i : 300 * (i + 1)]) for i in range(4)
    ]
    expected += [
        make_section_row("-", i, [("assistant", "again")] * n)
        for i, n in enumerate((300, 1))
    ]
    section_key = F.concat_ws(
        "/", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), "section"
    )
    assert_rows_equal(
        parse_formatted_chats(formatted_df.withColumn("conv_id", section_key)),
        [*expected, make_section_row(2, 0, [("", "")])],
    )
    assert (
        chat.format_conversations(make_turns_df(spark, []), max_turns=300).collect()
        == []
    )
