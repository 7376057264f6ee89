"""Conversations with typed content parts as training text, with built-in functions only.

A turn is written as ``<|turn|>role<|body|>content<|end|>``. In the content, text parts appear
escaped, and every other part as a placeholder such as ``<|image|>``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.llm.columns import null_to_empty
from ambit.operators.joins import lookup_join
from ambit.operators.ranking import with_running_totals
from ambit.scratch import checkpointed

# The fields of a content part. Its type is text, image, audio or document.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "millis": "int",
    "pages": "int",
}
TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>"
# What no text may contain: the start of this template's markers, and the markers that widely used
# tokenizers read as special tokens.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")

_SEGMENT_KEYS = ["conv_id", "segment"]


def escape(text: Column) -> Column:
    """Break every control string with a backslash after its first character.

    One that is cut off by the end of the text is broken too, since the next part could complete it.
    A backslash that already stands in such a place is doubled, which makes the escape reversible.
    """
    cases = []
    for control in CONTROL_STRINGS:
        cut_off = [re.escape(control[1:end]) + r"\z" for end in range(1, len(control))]
        cases.append(
            f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *cut_off, r'\\'])})"
        )
    return F.regexp_replace(text, "|".join(cases), r"$0\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    openers = re.escape("".join(sorted({control[0] for control in CONTROL_STRINGS})))
    return F.regexp_replace(text, rf"([{openers}])\\", "$1")


def text_to_parts(text: Column | str) -> Column:
    """The parts of a turn that is plain text."""
    given = {"type": F.lit("text"), "text": null_to_empty(text)}
    fields = (
        F.lit(given.get(name)).cast(kind).alias(name)
        for name, kind in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


@dataclass(frozen=True)
class PartVisitor:
    """Turns a content part into a piece of the output. Override a method to change one type.

    A placeholder's ``tokens`` are those that the model's encoder expands it to. A measure that is
    missing or not positive counts as the smallest possible. A null part, or one of no known type,
    is visited as text.
    """

    patch_pixels: int = 28
    millis_per_token: int = 40
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return make_fragment("text", escape(null_to_empty(part["text"])))

    def visit_image(self, part: Column) -> Column:
        across, down = (
            _count_units(part[side], self.patch_pixels) for side in ("width", "height")
        )
        return make_fragment("image", F.lit("<|image|>"), part["uri"], across * down)

    def visit_audio(self, part: Column) -> Column:
        return make_fragment(
            "audio",
            F.lit("<|audio|>"),
            part["uri"],
            _count_units(part["millis"], self.millis_per_token),
        )

    def visit_document(self, part: Column) -> Column:
        return make_fragment(
            "document",
            F.lit("<|document|>"),
            part["uri"],
            _count_units(part["pages"], 1) * self.tokens_per_page,
        )


def make_fragment(
    kind: str, text: Column, uri: Column | None = None, tokens: Column | None = None
) -> Column:
    """A stretch of output. It stands for an attachment if it has ``tokens``."""
    uri = F.lit(uri).cast("string")
    tokens = F.lit(tokens).cast("bigint")
    return F.struct(
        F.lit(kind).alias("type"),
        text.alias("text"),
        uri.alias("uri"),
        tokens.alias("tokens"),
    )


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_chars: int = 1 << 17,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``); other columns are ignored.

    ``conv_id``, ``segment``    one row for each; segments rise in the order of the turns
    ``is_whole``                whether the conversation fits ``segment_chars``, and so is this one row
    ``formatted``               the text
    ``loss_spans``              ``start`` and exclusive ``end``, in code points, of ``trained_role``'s text parts
    ``attachments``             each placeholder's ``start``, ``type``, ``uri`` and expanded ``tokens``, in order
    ``attachment_tokens``       the sum of those tokens

    A longer conversation is range-sorted and cut between turns, so no task holds more of it than
    ``segment_chars`` and one turn. A turn of any length stays whole.

    Turns without a number come last, and ties go by role, then content; repeated rows all appear.
    A null role, text or list of parts is empty, and the null ``conv_id`` is one conversation.
    """
    require_at_least(1, segment_chars=segment_chars)
    header = make_fragment(
        "marker", F.concat(F.lit(TURN), escape(null_to_empty("role")), F.lit(BODY))
    )
    content = F.coalesce(
        F.transform("parts", lambda part: visitor.visit(part)), F.array()
    )
    pieces = F.concat(
        F.array(header), content, F.array(make_fragment("marker", F.lit(END)))
    )
    n_chars = F.aggregate(
        "pieces",
        F.lit(0).cast("bigint"),
        lambda total, each: total + F.length(each["text"]),
    )
    rendered = turns.select(
        # Wrapped in a struct, a null id joins with itself.
        F.struct("conv_id").alias("chat"),
        "turn",
        F.col("role").eqNullSafe(trained_role).alias("is_trained"),
        pieces.alias("pieces"),
    ).withColumn("n_chars", n_chars)

    lengths = rendered.groupBy("chat").agg(F.sum("n_chars").alias("n_chars"))
    long_chats = checkpointed(
        lengths.where(F.col("n_chars") > segment_chars).select("chat")
    )
    short = lookup_join(rendered, long_chats, ["chat"], "left_anti").withColumn(
        "segment", F.lit(0).cast("bigint")
    )
    long = _with_segments(
        lookup_join(rendered, long_chats, ["chat"], "left_semi"), segment_chars
    )
    return _assemble_segments(short, is_whole=True).union(
        _assemble_segments(long, is_whole=False)
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted text. Placeholders stay in the text."""

    def read(turn: Column) -> Column:
        role, text = (
            F.split_part(F.replace(turn, F.lit(END)), F.lit(BODY), F.lit(n))
            for n in (1, 2)
        )
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, re.escape(TURN)), ""), read)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under ``spans``, with nothing between them."""
    texts = F.transform(
        spans,
        lambda span: unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return F.array_join(texts, "")


def _count_units(measure: Column, unit: int) -> Column:
    return F.greatest(F.ceil(measure / unit), F.lit(1))


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("pieces")]


def _with_segments(rendered: DataFrame, segment_chars: int) -> DataFrame:
    summed, _ = with_running_totals(
        rendered, ["chat", *_turn_order()], {"running": F.col("n_chars")}
    )
    offset = F.col("running") - F.col("n_chars")
    starts = summed.groupBy("chat").agg(F.min(offset).alias("chat_start"))
    segment = F.floor((offset - F.col("chat_start")) / segment_chars)
    return lookup_join(summed, starts, ["chat"]).withColumn("segment", segment)


def _assemble_segments(rendered: DataFrame, is_whole: bool) -> DataFrame:
    """Join each segment's pieces. Both windows and the aggregation share one shuffle."""
    in_segment = Window.partitionBy(*_SEGMENT_KEYS)
    turns = rendered.select("chat.conv_id", "segment", "turn", "is_trained", "pieces")
    numbered = turns.withColumn(
        "place", F.row_number().over(in_segment.orderBy(*_turn_order()))
    )
    flat = numbered.select(
        *_SEGMENT_KEYS,
        "place",
        "is_trained",
        F.posexplode("pieces").alias("step", "piece"),
    )
    end = (
        F.sum(F.length("piece.text"))
        .over(in_segment.orderBy("place", "step"))
        .cast("int")
    )
    placed = flat.select(*_SEGMENT_KEYS, "is_trained", "piece.*", end.alias("end"))

    def in_order(wanted: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(wanted, F.struct("start", *fields))))

    return (
        placed.withColumn("start", F.col("end") - F.length("text"))
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.lit(is_whole).alias("is_whole"),
            F.array_join(in_order(F.lit(True), "text")["text"], "").alias("formatted"),
            in_order(
                F.expr("is_trained AND type = 'text' AND text != ''"), "end"
            ).alias("loss_spans"),
            in_order(F.col("tokens").isNotNull(), "type", "uri", "tokens").alias(
                "attachments"
            ),
            F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
        )
    )
