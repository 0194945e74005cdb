"""Chat formatting: every dialogue once from the view of each participant.

Seen from a participant, that speaker is the assistant and the others are named
users; the mask marks the stretches a model should learn, which are the
speaker's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.llm.frames import stored

# Speakers that set the scene and never take part.
CONTEXT_ROLES = ["system"]
TURNS_PER_PART = 512
OPEN, CLOSE = "<|", "|>"
END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that cannot open a marker of its own."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit("< |"))


def _header(speaker: Column, view: Column) -> Column:
    return (
        F.when(speaker.isin(CONTEXT_ROLES), F.concat(F.lit(OPEN), speaker, F.lit(f"{CLOSE}\n")))
        .when(speaker == view, F.lit("<|assistant|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), speaker, F.lit("|>\n")))
    )


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, part and participant: ``conv_id, part, perspective, text, mask, n_turns``.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. Turns
    are ordered by number, then speaker and text; identical repeats of a turn
    count once. A part covers ``turns_per_part`` turn numbers, so no dialogue is
    gathered beyond that however long it is; ordinary ones have part 0 alone.
    Every participant of the conversation has a row for each part, with an empty
    mask where they are silent, and each part begins with the context turns of the
    parts before it, which ``n_turns`` counts too.
    ``mask`` lists the spans (code points, end exclusive) of the participant's own
    words, each with its end marker. A NULL role is the speaker 'unknown', NULL text is empty and
    NULL turn numbers come first. Every turn without a ``conv_id`` is a dialogue of its own,
    so such turns are never gathered; equal ones count once. A conversation without participants has no row,
    since nothing in it can be learned.
    """
    said = F.struct(F.col("turn"), _plain(F.coalesce("role", F.lit("unknown"))).alias("speaker"), _plain(F.col("text")).alias("text"))
    part = F.when(F.col("conv_id").isNotNull(), F.floor(F.col("turn") / turns_per_part))
    alone = F.when(F.col("conv_id").isNull(), F.sha2(F.to_json(said), 256))
    rows = turns.select("conv_id", alone.alias("alone"), F.coalesce(part, F.lit(0)).cast("long").alias("part"), said.alias("said"))
    parts = rows.groupBy("conv_id", "alone", "part").agg(F.sort_array(F.collect_set("said")).alias("own"))
    is_context = F.col("said.speaker").isin(CONTEXT_ROLES)
    context = F.collect_set(F.when(is_context, F.struct("part", "said")))
    whole = rows.groupBy(F.col("conv_id").alias("of_conv"), F.col("alone").alias("of_alone")).agg(
        F.collect_set(F.when(~is_context, F.col("said.speaker"))).alias("speakers"), context.alias("context")
    )
    joined = parts.join(stored(whole, "participants"), F.col("conv_id").eqNullSafe(F.col("of_conv")) & F.col("alone").eqNullSafe(F.col("of_alone")))
    earlier = F.transform(F.filter("context", lambda c: c["part"] < F.col("part")), lambda c: c["said"])
    views = joined.select("conv_id", "part", F.concat(F.sort_array(earlier), "own").alias("said"), F.explode("speakers").alias("perspective"))
    view = F.col("perspective")

    def add(state: Column, turn: Column) -> Column:
        start = state["length"] + F.length(_header(turn["speaker"], view))
        end = start + F.length(turn["text"]) + len(END)
        own = (turn["speaker"] == view)
        span = F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        return F.struct(end.cast("int").alias("length"), F.when(own, F.concat(state["mask"], F.array(span))).otherwise(state["mask"]).alias("mask"))

    empty = F.struct(F.lit(0).alias("length"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("mask"))
    return views.select(
        "conv_id",
        "part",
        "perspective",
        F.array_join(F.transform("said", lambda t: F.concat(_header(t["speaker"], view), t["text"], F.lit(END))), "").alias("text"),
        F.aggregate("said", empty, add, lambda state: state["mask"]).alias("mask"),
        F.size("said").alias("n_turns"),
    )
