"""Format conversations with typed content parts as ChatML training text, using only built-in DataFrame functions.

A turn is written as ``<|im_start|>role\\ncontent<|im_end|>\\n``. An attachment becomes a numbered placeholder such as
``<|image_2|>``, which the model's encoder later expands into the recorded number of tokens.

Every special token starts with ``<|``. Text and roles are escaped by inserting a backslash after each ``<`` that is
followed by ``|``, a backslash or the end of the string. This prevents special token injection, even across adjacent
parts. Removing one backslash after each ``<`` restores the original text.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column

PART_TYPE = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Replaces newlines within a role, since a literal newline would terminate the role.
ROLE_SEPARATOR = "<|newline|>"
# Default number of consecutive turn numbers covered by one output row.
TURNS_PER_SEGMENT = 1000


class PartVisitor(ABC):
    """Builds a column expression over a ``PART_TYPE`` struct, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null type is treated as text and an unknown type as a document."""
        return (
            F.when(F.coalesce(part.type, F.lit("text")) == "text", self.text(part))
            .when(part.type == "image", self.image(part))
            .when(part.type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class FlatteningVisitor(PartVisitor):
    """Converts a part to escaped text, or to an attachment with its expanded token count.

    An attachment of unknown size counts as one image patch, one audio token or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return _build_part_struct("text", escape(part.text))

    def image(self, part: Column) -> Column:
        num_patches = _ceil_at_least_one(
            part.width / self.patch_pixels
        ) * _ceil_at_least_one(part.height / self.patch_pixels)
        return _build_part_struct("image", uri=part.uri, tokens=num_patches)

    def audio(self, part: Column) -> Column:
        return _build_part_struct(
            "audio",
            uri=part.uri,
            tokens=_ceil_at_least_one(part.seconds * self.tokens_per_second),
        )

    def document(self, part: Column) -> Column:
        return _build_part_struct(
            "document",
            uri=part.uri,
            tokens=_ceil_at_least_one(part.pages) * self.tokens_per_page,
        )


def text_to_parts(text: ColumnOrName) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return F.array(
        F.struct(F.lit("text"), to_column(text), *[F.lit(None)] * 5).cast(PART_TYPE)
    )


def format_conversations(
    turns: DataFrame,
    parts: ColumnOrName = "parts",
    visitor: PartVisitor = FlatteningVisitor(),
    loss_role: str = "assistant",
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows as ChatML, with one output row per ``conv_id`` and ``segment``.

    A segment covers ``segment_turns`` consecutive turn numbers, so most conversations fit in one row while very long
    ones are distributed across tasks. Concatenating the segments in order, nulls last, gives the full text. In
    addition to ``n_turns`` and ``formatted``, each row has:

    - ``loss_spans``: the offsets of the text parts of ``loss_role``, in code points and in UTF-8 bytes;
    - ``attachments``: each placeholder's number, type, uri, token count and offsets, with the total token count in
      ``attachment_tokens``.

    A null role, text or parts array is treated as empty, and text is never truncated. Rows with a null ``conv_id``
    form one conversation, and null turns sort last. Ties on turn are broken by role, then parts, and duplicate rows
    are kept as separate turns. Empty input produces no rows, and other columns are ignored.
    """
    group_keys = ["conv_id", "segment"]
    segmented_df = turns.select(
        "conv_id",
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(to_column(parts), F.array()).alias("parts"),
    )
    turn_window = Window.partitionBy(*group_keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    numbered_df = segmented_df.withColumn("turn", F.row_number().over(turn_window))

    header = F.concat(
        F.lit(TURN_START),
        F.replace(escape("role"), F.lit("\n"), F.lit(ROLE_SEPARATOR)),
        F.lit("\n"),
    )
    content = F.transform("parts", lambda part: visitor.visit(part))
    turn_parts = F.concat(
        F.array(_build_part_struct("marker", header)),
        content,
        F.array(_build_part_struct("marker", F.lit(TURN_END))),
    )
    parts_df = numbered_df.select(
        *group_keys, "turn", "role", F.posexplode(turn_parts)
    ).select(*group_keys, "turn", "role", "pos", "col.*")

    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("turn", "pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placeholder = F.format_string("<|%s_%d|>", "type", "number")
    rendered_df = parts_df.withColumn("number", F.count("tokens").over(running_window))
    rendered_df = rendered_df.withColumn("text", F.coalesce("text", placeholder))
    offsets_df = rendered_df.withColumns(
        {
            "end": F.sum(F.length("text")).over(running_window),
            "byte_end": F.sum(F.octet_length("text")).over(running_window),
        }
    ).withColumns(
        {
            "start": F.col("end") - F.length("text"),
            "byte_start": F.col("byte_end") - F.octet_length("text"),
        }
    )

    is_loss_span = (F.col("role") == loss_role) & (F.col("type") == "text")
    return offsets_df.groupBy(*group_keys).agg(
        F.max("turn").cast("bigint").alias("n_turns"),
        F.array_join(
            _collect_sorted_structs(F.lit(True), "turn", "pos", "text").text, ""
        ).alias("formatted"),
        _collect_sorted_structs(
            is_loss_span, "start", "end", "byte_start", "byte_end"
        ).alias("loss_spans"),
        _collect_sorted_structs(
            F.isnotnull("tokens"), "number", "type", "uri", "tokens", "start", "end"
        ).alias("attachments"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )


def escape(text: ColumnOrName) -> Column:
    """Escape special tokens in the text, treating null as an empty string."""
    return F.regexp_replace(
        F.coalesce(to_column(text), F.lit("")), r"<(?=[|\\]|\z)", r"<\\"
    )


def unescape(text: ColumnOrName) -> Column:
    """Undo ``escape``."""
    return F.replace(to_column(text), F.lit("<\\"), F.lit("<"))


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse ChatML text into an array of ``(role, text)`` structs, leaving attachment placeholders in place."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(
            turn,
            F.length(role) + 2,
            F.length(turn) - F.length(role) - 1 - len(TURN_END),
        )
        role = unescape(F.replace(role, F.lit(ROLE_SEPARATOR), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    turns = F.split(to_column(formatted), rf"\Q{TURN_START}\E")
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return F.substring(
                text_bytes, span.byte_start + 1, span.byte_end - span.byte_start
            ).cast("string")

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # Wrap the text in an array so it is cast to binary once rather than once per span.
    return unescape(
        F.transform(F.array(to_column(formatted).cast("binary")), concat_spans)[0]
    )


def _build_part_struct(
    part_type: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    fields = F.struct(F.lit(part_type), F.lit(text), F.lit(uri), F.lit(tokens))
    return fields.cast("struct<type string, text string, uri string, tokens bigint>")


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


def _collect_sorted_structs(condition: Column, *fields: str) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))
