"""Format multimodal conversations for training, using only built-in Spark functions.

A turn has `conv_id`, `turn`, `role` and either a plain `text` or an array of `parts`. A visitor
converts each part to a column expression: text is escaped, while an image, audio clip or document
becomes a numbered placeholder and an entry in the conversation's attachments.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shopsignal.llm.spans import extract_span_bytes, span
from shopsignal.llm.steps import text_or_empty

# Schema of a content part. Fields that do not apply to its type may be null or missing.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}
ESCAPE = "␛"


@dataclass(frozen=True)
class Template:
    """Chat template that renders a turn as `turn_start`, role, `content_start`, content, `turn_end`.

    These markers, `placeholder_start` and the `reserved` strings are control strings. When one
    occurs in text, its first character is replaced with `ESCAPE`, its hex code and a semicolon.
    """

    turn_start: str = "<|turn|>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    placeholder_start: str = "<|attachment:"
    placeholder_end: str = "|>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        for control in self.controls:
            if (
                not control
                or control[0].isalnum()
                or control[0] == ";"
                or ESCAPE in control
            ):
                raise ValueError(f"{control!r} cannot be told from escaped text")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which must be escaped when they occur in literal text."""
        markers = (
            self.turn_start,
            self.content_start,
            self.turn_end,
            self.placeholder_start,
        )
        return *markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and any trailing prefix of one that later text could complete."""
        text = replace(text, lit(ESCAPE), lit(_escape_char(ESCAPE)))
        for first_char in self._openers():
            suffixes = [
                control[1:] for control in self.controls if control[0] == first_char
            ]
            partials = sorted(
                {
                    suffix[:length]
                    for suffix in suffixes
                    for length in range(len(suffix))
                }
            )
            lookaheads = [
                *map(re.escape, suffixes),
                *[re.escape(part) + r"\z" for part in partials],
            ]
            pattern = f"{re.escape(first_char)}(?={'|'.join(lookaheads)})"
            text = regexp_replace(text, pattern, _escape_char(first_char))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`. Also works on a concatenation of escaped texts."""
        for character in (*self._openers(), ESCAPE):
            text = replace(text, lit(_escape_char(character)), lit(character))
        return text

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            fields = split(
                turn, f"{re.escape(self.turn_start)}|{re.escape(self.content_start)}"
            )
            role = self.unescape(fields[1])
            text = self.unescape(fields[2])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of the loss spans, concatenated without a separator."""
        return self.unescape(extract_span_bytes(formatted, loss_spans).cast("string"))

    def _openers(self) -> list[str]:
        return sorted({control[0] for control in self.controls})


@dataclass(frozen=True)
class PartVisitor:
    """Visitor that maps each content part to literal `text` or an attachment of a given `kind`.

    `tokens` is the number of model tokens a placeholder expands to, or 1 if the part has no valid
    size. Parts with no type are treated as text, and unknown types as documents.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Pass text through, treating null as empty."""
        return _part_struct(None, text_or_empty(part["text"]), lit(0))

    def visit_image(self, part: Column) -> Column:
        """Build an image attachment with one token per square patch."""
        patches_x, patches_y = (
            _ceil_or_one(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _part_struct("image", lit(""), patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Build an audio attachment with a fixed number of tokens per second."""
        return _part_struct(
            "audio", lit(""), _ceil_or_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Build a document attachment with a fixed number of tokens per page."""
        return _part_struct(
            "document",
            lit(""),
            _ceil_or_one(part["pages"] * float(self.tokens_per_page)),
        )


def format_conversations(
    turns: DataFrame,
    content_col: str = "text",
    template: Template = Template(),
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Apply the chat template and return one row per conversation.

    The output has `conv_id`, `formatted`, `loss_spans`, `attachments` and `attachment_tokens`.
    `content_col` names a column of text or of part arrays. `loss_spans` are the UTF-8 byte spans
    of the trained role's text. Each attachment has its `number` in the conversation, its `kind`,
    `uri` and `tokens`, and the `span` of its placeholder.

    Rows are ordered by `turn`, nulls last, with ties broken by role and content. Duplicate rows
    become repeated turns, a null role or content is treated as empty, and rows with a null
    `conv_id` form one conversation. Other columns are ignored.

    Each output row must fit in memory. For unbounded conversations, set `turns_per_row` to split
    them by turn number before the shuffle. This adds a `section` column to the output.
    """
    keys = {"conv_id": col("conv_id")}
    if turns_per_row is not None:
        keys["section"] = floor(col("turn") / turns_per_row)
    normalized_df = turns.select(
        *keys.values(),
        "turn",
        text_or_empty("role"),
        _normalize_parts(turns, content_col),
    )
    normalized_df = normalized_df.toDF(*keys, "turn", "role", "parts")
    rendered_df = _render_parts(normalized_df, list(keys), template, visitor)

    is_loss_target = (col("role") == trained_role) & (col("text") != "")
    attachment = struct("number", "kind", "uri", "tokens", "span")
    sorted_parts = sort_array(collect_list(struct("position", "index", "piece")))
    return rendered_df.groupBy(*keys).agg(
        array_join(sorted_parts["piece"], "").alias("formatted"),
        sort_array(collect_list(when(is_loss_target, col("span")))).alias("loss_spans"),
        sort_array(collect_list(when(isnotnull("kind"), attachment))).alias(
            "attachments"
        ),
        F.sum("tokens").alias("attachment_tokens"),
    )


def _normalize_parts(turns: DataFrame, content_col: str) -> Column:
    """Normalize the content column to a non-empty array of parts with the `PART_FIELDS` schema."""

    def build_part(fields: dict[str, Column]) -> Column:
        values = [
            fields.get(name, lit(None)).cast(dtype)
            for name, dtype in PART_FIELDS.items()
        ]
        return struct(*[value.alias(name) for name, value in zip(PART_FIELDS, values)])

    data_type = turns.schema[content_col].dataType
    if data_type.typeName() != "array":
        return array(build_part({"text": col(content_col)}))
    names = data_type.elementType.fieldNames()
    parts = transform(
        content_col, lambda part: build_part({name: part[name] for name in names})
    )
    return when(size(content_col) > 0, parts).otherwise(array(build_part({})))


def _render_parts(
    turns: DataFrame, keys: list[str], template: Template, visitor: PartVisitor
) -> DataFrame:
    """Return one row per part, with its rendered `piece` and its content's `span` in the output."""
    conversation_window = Window.partitionBy(*keys)
    turn_window = conversation_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    running_window = conversation_window.orderBy("position", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    parts_df = (
        turns.withColumn("position", row_number().over(turn_window))
        .withColumn("last", size("parts") - 1)
        .select(
            *keys,
            "role",
            "position",
            "last",
            posexplode("parts").alias("index", "part"),
        )
        .withColumn("visited", visitor.visit(col("part")))
        .select(*keys, "role", "position", "last", "index", "part.uri", "visited.*")
        .withColumn("number", count("kind").over(running_window))
    )

    name = concat_ws(":", "kind", "number")
    placeholder = concat(
        lit(template.placeholder_start), name, lit(template.placeholder_end)
    )
    role = template.escape(col("role"))
    header = concat(lit(template.turn_start), role, lit(template.content_start))
    segments = {
        "head": when(col("index") == 0, header).otherwise(""),
        "body": when(isnull("kind"), template.escape(col("text"))).otherwise(
            placeholder
        ),
        "tail": when(col("index") == col("last"), template.turn_end).otherwise(""),
    }
    return (
        parts_df.withColumns(segments)
        .withColumn("piece", concat(*segments))
        .withColumn(
            "end",
            F.sum(octet_length("piece")).over(running_window) - octet_length("tail"),
        )
        .withColumn("span", span(col("end") - octet_length("body"), col("end")))
    )


def _part_struct(kind: str | None, text: Column, tokens: Column) -> Column:
    kind = lit(kind).cast("string")
    return struct(
        kind.alias("kind"), text.alias("text"), tokens.cast("long").alias("tokens")
    )


def _ceil_or_one(value: Column) -> Column:
    """Round up, defaulting to 1 if the value is null, non-positive or implausibly large."""
    return when((value > 0) & (value < 2**31), ceil(value)).otherwise(1)


def _escape_char(character: str) -> str:
    return f"{ESCAPE}{ord(character):x};"
