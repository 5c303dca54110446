r"""Format conversations as training text with a loss mask, using only built-in Spark expressions.

Adjacent turns with the same role are merged into one block, where each keeps its own start marker::

    <turn>user<text>Hello.<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a text or role is escaped by inserting a backslash after its ``<``, even if it is already escaped:
``</turn>`` becomes ``<\/turn>``, which becomes ``<\\/turn>``. This prevents text from injecting a turn, leaves all
other text unchanged, and is reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from wardlight.llm.corpus import text_or_empty

BLOCK_START = "<turn>"
TEXT_START = "<text>"
BLOCK_END = "</turn>\n"

_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    """Escape the chat template markers in ``text``."""
    return regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<")


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as ``conv_id``, ``part``, ``text`` and ``loss_mask``.

    Conversations are split into a new part every ``turns_per_part`` turn numbers, so very long ones are spread
    across tasks. If duplicate turn numbers push a part above ``turns_per_part`` turns, it overflows into additional
    parts. Sort by ``part`` to restore the order. The mask has one span (``start``, exclusive ``end``, in code
    points) per text from ``trained_role``, excluding markers.

    Every row counts as a turn, including duplicates. A null role or text is treated as empty, null turn numbers sort
    last, and ties are broken by role, then text. Rows with a null ``conv_id`` form one conversation.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turn = struct(
        turn_number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    bucket = call_function("div", turn_number, lit(turns_per_part))
    row_index = (
        row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn")) - 1
    )
    return (
        turns.select("conv_id", bucket.alias("stretch"), turn.alias("turn"))
        .withColumn("overflow", floor(row_index / turns_per_part))
        .groupBy("conv_id", "stretch", "overflow")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn(
            "pieces", _build_segments(_merge_adjacent_turns(col("turns")), trained_role)
        )
        .select(
            "conv_id",
            struct("stretch", "overflow").alias("part"),
            array_join("pieces.text", "").alias("text"),
            _build_loss_mask(col("pieces")).alias("loss_mask"),
        )
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each with a ``role`` and its consecutive ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        is_same_role = last_block.role == turn.role
        previous_blocks = when(
            is_same_role, F.slice(blocks, 1, size(blocks) - 1)
        ).otherwise(blocks)
        texts = when(
            is_same_role, concat(last_block.texts, array(turn.text))
        ).otherwise(array(turn.text))
        return concat(
            previous_blocks,
            array(struct(turn.role.alias("role"), texts.alias("texts"))),
        )

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _build_segments(blocks: Column, trained_role: str) -> Column:
    """Return the markers and escaped texts in output order, each with a ``trained`` flag for the loss mask."""

    def build_marker(*parts: Column) -> Column:
        return struct(concat(*parts).alias("text"), lit(False).alias("trained"))

    def render_block(block: Column) -> Column:
        def render_text(text: Column) -> Column:
            content = struct(
                escape(text).alias("text"),
                (block.role == trained_role).alias("trained"),
            )
            return array(build_marker(lit(TEXT_START)), content)

        header = build_marker(lit(BLOCK_START), escape(block.role))
        footer = build_marker(lit(BLOCK_END))
        return concat(
            array(header), flatten(transform(block.texts, render_text)), array(footer)
        )

    return flatten(transform(blocks, render_block))


def _build_loss_mask(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc.position + length(segment.text)
        new_spans = concat(
            acc.spans, array(struct(acc.position.alias("start"), end.alias("end")))
        )
        return struct(
            end.alias("position"),
            when(segment.trained, new_spans).otherwise(acc.spans).alias("spans"),
        )

    initial = struct(
        lit(0).alias("position"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(segments, initial, accumulate_spans).spans


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_block(fields: Column) -> Column:
        role = unescape(fields[0]).alias("role")
        texts = F.slice(fields, 2, size(fields))
        return transform(
            texts, lambda content: struct(role, unescape(content).alias("text"))
        )

    blocks = array_remove(split(text, BLOCK_END), "")
    fields = transform(
        blocks,
        lambda block: split(substr(block, lit(len(BLOCK_START) + 1)), TEXT_START),
    )
    return flatten(transform(fields, parse_block))


def extract_trained_text(text: Column, loss_mask: Column) -> Column:
    """Unescape the spans covered by the loss mask and concatenate them without a separator."""
    spans = transform(
        loss_mask,
        lambda span: unescape(substr(text, span.start + 1, span.end - span.start)),
    )
    return array_join(spans, "")
