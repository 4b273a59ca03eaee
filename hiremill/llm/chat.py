"""Format conversations with typed content parts for training, using only DataFrame operations.

Each turn is rendered as `<|im_start|>role`, a newline, its parts one per line, then `<|im_end|>` and a newline.
Text parts are escaped so that content cannot inject special tokens. Images, audio and documents are replaced
with placeholders, and are listed alongside the text with the number of tokens that each will expand to.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from hiremill.llm.columns import let, total

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SEGMENT_TURNS = 1024

_ROLE_NEWLINE_TOKEN = "<|newline|>"


def escape(text: Column) -> Column:
    """Insert a backslash into every `<|`, and an extra one into sequences that already look escaped."""
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text exactly."""
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a content part's type. A null type is treated as text."""

    def visit(self, part: Column) -> Column:
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_unknown(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a part to a (written, type, uri, tokens) struct. The dataclass fields describe the model's encoders.

    An attachment of unknown size or type counts as a single placeholder token.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return self._piece(
            escape(coalesce(part["text"], lit(""))), "text", part, lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio", part, ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        return self._placeholder("attachment", part, lit(1))

    def _placeholder(self, part_type: str, part: Column, tokens: Column) -> Column:
        return self._piece(
            lit(f"<|{part_type}|>"), part_type, part, greatest(tokens, lit(1))
        )

    @staticmethod
    def _piece(
        rendered: Column, part_type: str, part: Column, tokens: Column
    ) -> Column:
        fields = {
            "written": rendered,
            "type": lit(part_type),
            "uri": part["uri"],
            "tokens": tokens.cast("long"),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))


def text_to_parts(text: Column | str) -> Column:
    """Wrap plain text as the `parts` array of a turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    flattener: PartVisitor = PartFlattener(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, parts) into one row per conv_id and `segment`.

    Each row has `n_turns`, the formatted `text`, the `loss_spans` (start, length) covering the assistant's
    text parts, the `attachments` (start, turn, type, uri, tokens) in placeholder order, and their token
    total `attachment_tokens`. Offsets are zero-based and measured in code points.

    Each segment covers `segment_turns` turn numbers, so a very long conversation never becomes a single
    value. Concatenating the segments in order gives the full conversation.

    Null roles, texts and part lists are treated as empty, null parts are skipped, and rows with a null conv_id
    form one conversation. Rows are not deduplicated: those with the same turn number are ordered by formatted
    text, and those with a null turn number go last in segment 0. Texts are never truncated, other columns are
    ignored regardless of their names, and empty input gives empty output.
    """
    role = replace(
        escape(coalesce("role", lit(""))), lit("\n"), lit(_ROLE_NEWLINE_TOKEN)
    )
    flattened = turns.select(
        "conv_id",
        "turn",
        coalesce(floor(col("turn") / segment_turns), lit(0)).alias("segment"),
        col("role").eqNullSafe("assistant").alias("learnt"),
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        transform(array_compact(coalesce("parts", array())), flattener.visit).alias(
            "pieces"
        ),
    )
    text = concat("header", array_join("pieces.written", "\n"), lit(TURN_END))
    rendered = flattened.withColumns(
        {"text": text, "pieces": _with_offsets(col("pieces"), length("header"))}
    )

    window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "text", "pieces"
    )
    turn_offset = F.sum(length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - length("text")
    with_offsets = rendered.withColumn("before", turn_offset)

    def to_span(piece: Column) -> Column:
        return struct((col("before") + piece["start"]).alias("start"), piece["length"])

    def to_attachment(piece: Column) -> Column:
        start = (col("before") + piece["start"]).alias("start")
        return struct(start, "turn", piece["type"], piece["uri"], piece["tokens"])

    spans = transform(
        F.filter("pieces", lambda piece: col("learnt") & (piece["type"] == "text")),
        to_span,
    )
    attachments = transform(
        F.filter("pieces", lambda piece: piece["type"] != "text"), to_attachment
    )
    turn = struct(
        "before", "text", spans.alias("spans"), attachments.alias("attachments")
    )
    segments = with_offsets.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return segments.select(
        "conv_id",
        "segment",
        size("turns").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        flatten("turns.spans").alias("loss_spans"),
        flatten("turns.attachments").alias("attachments"),
    ).withColumn("attachment_tokens", total(col("attachments.tokens")))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an unescaped (role, text) struct per turn. Placeholders are left unchanged."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = replace(
            substr(header, lit(len(TURN_START) + 1)),
            lit(_ROLE_NEWLINE_TOKEN),
            lit("\n"),
        )
        return struct(
            unescape(role).alias("role"),
            unescape(substr(turn, length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each of the `loss_spans`."""
    return transform(
        spans, lambda span: unescape(substr(text, span["start"] + 1, span["length"]))
    )


def _with_offsets(pieces: Column, header_length: Column) -> Column:
    """Replace each piece's `written` field with its `start` offset in the turn and its `length`."""

    def add_offsets(lengths: Column) -> Column:
        def add_offset(piece: Column, index: Column) -> Column:
            start = header_length + total(F.slice(lengths, 1, index)) + index
            return (
                piece.dropFields("written")
                .withField("start", start)
                .withField("length", lengths[index])
            )

        return transform(pieces, add_offset)

    return let(transform(pieces, lambda piece: length(piece["written"])), add_offsets)
