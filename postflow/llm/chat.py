"""Format multimodal conversations as training text with a loss mask.

The chat template renders a conversation as

    <s><|turn|>user<|content|>What is this?
    <|image|><|end|><|turn|>assistant<|content|>A cat.<|end|></s>

Content parts within a turn are separated by newlines. Each attachment is rendered as one
placeholder and recorded with its reference, its position and the number of tokens it will expand to.

Anything resembling a control token in a role or text is escaped with a backslash after its first
character, even if it already has backslashes there, so ``unescape`` restores any text exactly. Only
built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.binding import let
from postflow.llm import spans
from postflow.plans.positions import with_row_numbers

PART = "struct<type:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>"

BEGIN, FINISH = "<s>", "</s>"
TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"
TRAINED_ROLE = "assistant"

# Matches what follows the opening bracket of this template's control tokens and of instruction tags.
_CONTROL_TOKEN_SUFFIX = r"\\*+(?:\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?={_CONTROL_TOKEN_SUFFIX})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL_TOKEN_SUFFIX})", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. To support a new type, subclass and add a ``visit_<type>`` method.

    A missing or non-positive size counts as one patch, one audio token or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the ``rendered`` text and, for attachments, ``type``, ``ref`` and ``n_tokens``.

        A null type defaults to text. Parts of unrecognized types are kept as ``unknown`` attachments.
        """
        part_type = F.coalesce(part["type"], F.lit("text"))
        result = self.attachment("unknown", part, F.lit(1))
        for name in dir(self):
            if name.startswith("visit_"):
                rendered_part = getattr(self, name)(part)
                result = F.when(
                    part_type == name.removeprefix("visit_"), rendered_part
                ).otherwise(result)
        return result

    def visit_text(self, part: Column) -> Column:
        return _build_part_struct(
            escape(F.coalesce(part["text"], F.lit(""))),
            F.lit(None),
            F.lit(None),
            F.lit(None),
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _at_least_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, _at_least_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, _at_least_one(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        return _build_part_struct(
            F.lit(f"<|{part_type}|>"), F.lit(part_type), part["ref"], n_tokens
        )


def _at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


def _build_part_struct(
    rendered: Column, part_type: Column, ref: Column, n_tokens: Column
) -> Column:
    return F.struct(
        rendered.alias("rendered"),
        part_type.cast("string").alias("type"),
        ref.cast("string").alias("ref"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    null_fields = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), text, *null_fields).cast(PART))


def _build_turn_segments(role: Column, parts: Column, visitor: PartVisitor) -> Column:
    """Build a turn's segment array: a header, each ``part`` with its ``lead`` prefix, and the end token."""

    def build_segment(prefix: Column, part: Column, is_trained: Column) -> Column:
        return F.struct(
            prefix.alias("lead"), part.alias("part"), is_trained.alias("trained")
        )

    empty_part = _build_part_struct(F.lit(""), F.lit(None), F.lit(None), F.lit(None))
    body = F.transform(
        F.transform(F.coalesce(F.array_compact(parts), F.array()), visitor.visit),
        lambda part, i: build_segment(
            F.when(i > 0, "\n").otherwise(""),
            part,
            (role == TRAINED_ROLE) & part["type"].isNull(),
        ),
    )
    header = build_segment(
        F.concat(F.lit(TURN), escape(role), F.lit(CONTENT)), empty_part, F.lit(False)
    )
    return F.concat(
        F.array(header),
        body,
        F.array(build_segment(F.lit(END), empty_part, F.lit(False))),
    )


def _assign_sections(turns_df: DataFrame, max_turns: int | None) -> DataFrame:
    """Assign each ``rendered`` turn a ``section`` index within its conversation."""
    if max_turns is None:
        return turns_df.withColumn("section", F.lit(0).cast("long"))
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    # Wrap the key in a struct, which is never null, so turns with a null id form one conversation.
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    numbered_df = with_row_numbers(keyed_df, ["conversation"], ["rendered"], "position")
    return numbered_df.withColumn(
        "section", F.floor((F.col("position") - 1) / max_turns)
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    max_turns: int | None = None,
) -> DataFrame:
    """Apply the chat template to conversations and compute their loss spans.

    Returns ``conv_id``, ``section``, ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART``. Turns are sorted
    by ``turn``, nulls last, with ties broken by role and content; duplicate rows are kept. A null role
    or text is treated as empty, null parts are skipped, and null ids form one conversation. The
    loss spans cover the assistant's text parts, as code point offsets into ``formatted``.

    By default each conversation becomes one row (section 0), so it must fit in a single task. With
    ``max_turns`` it is split into consecutive sections of up to that many turns, each a separate
    training example. No turns are dropped, and conversations of any length are distributed across tasks.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    sortable_turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        role,
        _build_turn_segments(role, F.col("parts"), visitor).alias("segments"),
    )
    sections_df = _assign_sections(
        turns_df.select("conv_id", sortable_turn.alias("rendered")), max_turns
    )
    segments_df = sections_df.groupBy("conv_id", "section").agg(
        F.flatten(F.sort_array(F.collect_list("rendered"))["segments"]).alias(
            "segments"
        )
    )

    def add_offsets(segment: Column, offset: Column) -> Column:
        start = offset + len(BEGIN) + F.length(segment["lead"])
        end = start + F.length(segment["part"]["rendered"])
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            segment["part"].alias("part"),
            segment["trained"].alias("trained"),
        )

    texts = F.transform(
        "segments",
        lambda segment: F.concat(segment["lead"], segment["part"]["rendered"]),
    )
    formatted_df = segments_df.select(
        "conv_id",
        "section",
        F.concat(F.lit(BEGIN), F.array_join(texts, ""), F.lit(FINISH)).alias(
            "formatted"
        ),
        F.zip_with(
            "segments",
            spans.exclusive_scan(F.transform(texts, lambda text: F.length(text))),
            add_offsets,
        ).alias("placed"),
    )
    attachments = F.transform(
        F.filter("placed", lambda segment: segment["part"]["type"].isNotNull()),
        lambda segment: F.struct(
            segment["start"].alias("position"),
            *[
                segment["part"][name].alias(name)
                for name in ("type", "ref", "n_tokens")
            ],
        ),
    )
    loss_segments = F.filter("placed", lambda segment: segment["trained"])
    return formatted_df.select(
        "conv_id",
        "section",
        "formatted",
        F.transform(
            loss_segments,
            lambda segment: F.struct(
                segment["start"].alias("start"), segment["end"].alias("end")
            ),
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(
            attachments["n_tokens"],
            F.lit(0).cast("long"),
            lambda total, count: total + count,
        ).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn from the formatted string."""

    def parse_turn(raw_turn: Column) -> Column:
        role = F.substring_index(raw_turn, CONTENT, 1)
        text = F.substring_index(F.substring_index(raw_turn, CONTENT, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN}\E", -1), lambda _, i: i > 0), parse_turn
    )


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and concatenated in order."""
    return let(
        spans.chunk_text(formatted),
        lambda chunks: F.array_join(
            F.transform(
                loss_spans,
                lambda span: unescape(
                    spans.substring_from_chunks(chunks, span["start"], span["end"])
                ),
            ),
            "",
        ),
    )


def summarize_formatted(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and checksums for validating each ``format_conversations`` row against its source.

    ``turns_sha256`` hashes every turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of all text covered by the loss spans.
    """
    parsed_df = formatted_df.select(
        "conv_id",
        "section",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        "section",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
