"""Conversations of typed content parts as training text, in built-in functions alone.

    <|im_start|>user<|im_sep|>What is this?
    <|image|><|im_end|>
    <|im_start|>assistant<|im_sep|>A heron.<|im_end|>

Control strings all begin with `<|`. In roles and texts, one backslash is added between any `<` and
a `|` that follows it directly or after backslashes. So no text can forge a turn or a placeholder,
and taking one backslash away restores it exactly.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"

# Also keeps the end of one text and the start of the next from forming a control string.
PART_SEPARATOR = "\n"

ATTACHMENT_TYPES = ("image", "audio", "document")

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


class PartVisitor(ABC):
    """Computes one value from a content part, by its type. A part of a null or unknown type is text."""

    def visit(self, part: Column) -> Column:
        value = self.text(part)
        for kind in ATTACHMENT_TYPES:
            value = when(part["type"] == kind, getattr(self, kind)(part)).otherwise(
                value
            )
        return value

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class PlaceholderVisitor(PartVisitor):
    """What stands for a part in the formatted text."""

    def text(self, part: Column) -> Column:
        return escape(part["text"])

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenCountVisitor(PartVisitor):
    """How many tokens a part takes once a model's encoders have expanded it. For text this is an estimate.

    An attachment takes whole tiles, seconds or pages, and one of them if its size is missing or makes no sense.
    """

    bytes_per_token: int = 4
    tile_pixels: int = 448
    per_tile: int = 256
    per_second: int = 25
    per_page: int = 256

    def text(self, part: Column) -> Column:
        return ceil(coalesce(octet_length(part["text"]), lit(0)) / self.bytes_per_token)

    def image(self, part: Column) -> Column:
        return (
            _ceil_units(part["width"] / self.tile_pixels)
            * _ceil_units(part["height"] / self.tile_pixels)
            * self.per_tile
        )

    def audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"]) * self.per_second

    def document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.per_page


def text_parts(text: Column | str) -> Column:
    """The `parts` of a turn that is plain text."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_conversations(
    turns: DataFrame,
    token_counts: TokenCountVisitor = TokenCountVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 1024,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, parts: an array of `PART`) as one row per conv_id and `segment`.

    formatted    the text
    loss_spans   start and length of each text of the trained role
    attachments  turn, type, uri, start and tokens of each placeholder, in order
    n_turns      the rows that went in
    n_tokens     the expanded tokens of all parts

    Starts and lengths are in UTF-8 bytes, from 0. A segment is a range of `segment_turns` turn
    numbers: an ordinary conversation is one row, and an endless one is spread over many tasks. Its
    segments, in order, add up to its whole text.

    Rows go by turn, a null turn last, and then by role and content. Repeated rows all stay. A null
    role, text or list of parts is empty, and a null conv_id is a conversation. Other columns are ignored.
    """
    turn = col("turn").cast("long")
    # The last segment that a number can have, for turns that have none.
    segment = coalesce(floor(turn / segment_turns), lit(2**63 - 1))
    rendered = _render_turns(
        turns.select("conv_id", turn, "role", "parts"), token_counts, trained_role
    )

    by_turn = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "content", "layout"
    )
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    formatted = concat("header", "content", lit(TURN_END))
    length = octet_length(formatted)
    placed = rendered.withColumn("segment", segment).withColumn(
        "start", F.sum(length).over(so_far) - length
    )
    moved = transform(
        "layout", lambda part: part.withField("start", part["start"] + col("start"))
    ).alias("layout")

    in_order = sort_array(
        collect_list(struct("start", formatted.alias("formatted"), moved))
    )
    gathered = placed.groupBy("conv_id", "segment").agg(in_order.alias("turns"))
    layout = flatten("turns.layout")

    def fields(flag: str, *names: str) -> Column:
        chosen = F.filter(layout, lambda part: part[flag])
        return transform(
            chosen, lambda part: struct(*[part[name].alias(name) for name in names])
        )

    return gathered.select(
        "conv_id",
        "segment",
        array_join("turns.formatted", "").alias("formatted"),
        fields("is_trained", "start", "length").alias("loss_spans"),
        fields("is_attachment", "turn", "type", "uri", "start", "tokens").alias(
            "attachments"
        ),
        F.size("turns").cast("long").alias("n_turns"),
        _array_sum(layout["tokens"]).alias("n_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """The `role` and `text` of each turn of a formatted text. Placeholders stay in the text."""

    def parse(turn: Column) -> Column:
        role = substring_index(turn, ROLE_END, 1)
        rest = substring_index(turn, ROLE_END, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(rest, TURN_END, 1)).alias("text"),
        )

    return transform(
        F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda _, index: index > 0),
        parse,
    )


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped and in order."""

    def cut(encoded: Column) -> Column:
        def text(span: Column) -> Column:
            return unescape(
                encoded.substr(
                    (span["start"] + 1).cast("int"), span["length"].cast("int")
                ).cast("string")
            )

        return transform(loss_spans, text)

    # As a lambda's argument, the text is turned into bytes once and not for every span.
    return flatten(transform(array(formatted.cast("binary")), cut))


def _render_turns(
    turns: DataFrame, token_counts: TokenCountVisitor, trained_role: str
) -> DataFrame:
    """Each turn as the texts `header` and `content`, with the `layout` of its parts from the start of the turn."""
    filled = turns.withColumns(
        {"role": coalesce("role", lit("")), "parts": coalesce("parts", array())}
    )
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    pieces = filled.withColumns(
        {"header": header, "pieces": transform("parts", PlaceholderVisitor().visit)}
    )
    lengths = col("lengths")

    def place(part: Column, index: Column) -> Column:
        before = (
            octet_length("header")
            + _array_sum(F.slice(lengths, 1, index))
            + index * len(PART_SEPARATOR)
        )
        is_attachment = coalesce(part["type"].isin(*ATTACHMENT_TYPES), lit(False))
        return struct(
            before.alias("start"),
            lengths[index].cast("long").alias("length"),
            col("turn"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            token_counts.visit(part).alias("tokens"),
            is_attachment.alias("is_attachment"),
            ((col("role") == trained_role) & ~is_attachment).alias("is_trained"),
        )

    measured = pieces.withColumn(
        "lengths", transform("pieces", lambda piece: octet_length(piece))
    )
    content = array_join("pieces", PART_SEPARATOR).alias("content")
    return measured.select(
        "conv_id",
        "turn",
        "role",
        "header",
        content,
        transform("parts", place).alias("layout"),
    )


def _ceil_units(size: Column) -> Column:
    return when(size.between(1, 2**31), ceil(size)).otherwise(1)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)
