"""Rendering multi-party conversations as chat examples, once from each participant's side.

The participant whose side is taken speaks as the assistant and is the only one trained on. All
others speak as named users, and system turns stay what they are. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    pmod,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfloom.llm.corpus import broadcast_if_small
from shelfloom.sources.scratch import materialize_as_table

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_PART_KEY = ["conversation", "part", "subpart"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its role on a line of its own, its text, ``end`` and a line break."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="

    def defused(self, text: Column) -> Column:
        """``text`` with a space put into each marker, so that it cannot open or close a turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, speaker: Column, perspective: Column) -> Column:
        """What stands before the text of a turn."""
        name = self.defused(translate(speaker, "\r\n", "  "))
        role = (
            when(speaker == SYSTEM, SYSTEM)
            .when(speaker == perspective, self.assistant)
            .otherwise(concat(lit(self.named_user), name))
        )
        return concat(lit(self.start), role, lit("\n"))


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """One example per conversation and participant, from ``conv_id``, ``turn`` and ``text``.

    It has ``conv_id``, the ``perspective``, ``part``, ``subpart``, ``n_turns``, the rendered
    ``text`` and the mask ``loss_spans``: the character ranges, from 0 and without their stop, of
    that participant's texts with their end markers.

    A conversation of more than ``turns_per_part`` rows comes in several examples, cut by turn
    number, which make up the whole dialogue in the order of ``part`` and ``subpart``. Both are 0
    for all other conversations. No turn and no text is ever shortened.

    Turns with the same number are ordered by subpart, speaker and text, and null numbers come last.
    A row that repeats another in all four columns is the same turn and is rendered once. A null
    text is empty, a null speaker is ``unknown``, and null ids form one conversation. One that has
    only system turns has no participant and gives no example, like an empty table. Other columns
    are ignored.
    """
    rows = turns.select(
        # Unlike a bare id, a struct that holds null is equal to itself in a join.
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    placed = _assign_parts(rows, turns_per_part)
    said = sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns")
    participants = rows.filter(col("speaker") != SYSTEM).select(
        "conversation", "speaker"
    )
    views = (
        placed.select(_PART_KEY)
        .distinct()
        .join(participants.distinct(), "conversation")
    )
    examples = placed.groupBy(_PART_KEY).agg(said).join(views, _PART_KEY)
    return _render_examples(
        examples.withColumnRenamed("speaker", "perspective"), template
    )


def _assign_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Cut long conversations into ranges of turn numbers, and ranges crowded by ties further."""
    ranged = rows.withColumn(
        "range", expr(f"turn div {turns_per_part:d}") * turns_per_part
    )
    sizes = ranged.groupBy("conversation", "range").count()
    totals = sizes.groupBy("conversation").agg(F.sum("count").alias("total"))
    long_ones = totals.filter(col("total") > turns_per_part)
    cuts = materialize_as_table(sizes.join(long_ones, "conversation", "left_semi"))

    size = col("count")
    n_subparts = ceil(size / turns_per_part)
    is_crowded = size > 2 * turns_per_part
    part = when(is_crowded, col("turn")).when(size.isNotNull(), col("range"))
    subpart = when(is_crowded, pmod(xxhash64("speaker", "text"), n_subparts))
    sized = ranged.join(
        broadcast_if_small(cuts, cuts.count()), ["conversation", "range"], "left"
    )
    return sized.withColumns(
        {"part": part.otherwise(0), "subpart": subpart.otherwise(0)}
    )


def _render_examples(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    perspective = col("perspective")

    def segment(turn: Column) -> Column:
        return struct(
            template.header(turn["speaker"], perspective).alias("header"),
            concat(template.defused(turn["text"]), lit(template.end)).alias("body"),
            (turn["speaker"] == perspective).alias("is_own"),
        )

    def advance(mask: Column, turn: Column) -> Column:
        start = mask["position"] + length(turn["header"])
        stop = start + length(turn["body"])
        extended = array_append(
            mask["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["is_own"], extended).otherwise(mask["spans"])
        return struct((stop + 1).alias("position"), spans.alias("spans"))

    no_spans = array().cast("array<struct<start: int, stop: int>>")
    blank_mask = struct(lit(0).alias("position"), no_spans.alias("spans"))
    lines = transform(
        "turns", lambda turn: concat(turn["header"], turn["body"], lit("\n"))
    )
    return examples.withColumn("turns", transform("turns", segment)).select(
        col("conversation.id").alias("conv_id"),
        perspective,
        "part",
        "subpart",
        F.size("turns").alias("n_turns"),
        array_join(lines, "").alias("text"),
        aggregate("turns", blank_mask, advance)["spans"].alias("loss_spans"),
    )
