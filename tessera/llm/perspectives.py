"""Chat formatting by rotating perspectives.

A conversation of several speakers is rendered once for each of them: that speaker is the assistant, all
others are users called by name, and only the assistant's words count for the training loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbering import global_row_number

#: Turns rendered together. Longer conversations continue in further parts, so no row grows without bound.
PART_TURNS = 256
SYSTEM = "system"


def render_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """One row per conversation, speaker and part: ``conv_id, assistant, part, n_turns, text, masks``.

    A turn reads ``<|assistant|>\\ntext<|end|>\\n``, or ``<|user|>name: text`` for the others, or ``<|system|>`` for
    instructions, which belong to no speaker. ``masks`` lists the (start, stop) of what the loss covers,
    in code points of ``text``: the assistant's words and the end mark. Repeated rows count once; turns of equal
    number follow each other by speaker and text; turns without a number come first. NULL speakers are
    users without a name, NULL texts are empty. A conversation without named speakers has no rows.

    Every 256 turns begin a part, whatever their numbers. Each later part opens with the instructions that
    open the conversation, which ``n_turns`` includes.
    """
    rows = turns.select(
        F.col(f"`{conv_col}`").alias("conv_id"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
        F.col(f"`{speaker_col}`").alias("speaker"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("said")).distinct()
    speakers = rows.where(F.col("speaker").isNotNull() & (F.col("speaker") != SYSTEM)).select(
        F.col("conv_id").alias("of"), F.col("speaker").alias("assistant")).distinct()
    own = F.coalesce(F.col("speaker") == F.col("assistant"), F.lit(False))
    opening = (F.when(own, F.lit("<|assistant|>\n")).when(F.col("speaker") == SYSTEM, F.lit("<|system|>\n"))
               .when(F.col("speaker").isNull(), F.lit("<|user|>\n")).otherwise(F.concat(F.lit("<|user|>\n"), F.col("speaker"), F.lit(": "))))
    line = F.struct("turn", "speaker", "said", opening.alias("opening"), own.alias("own"))
    # A turn's place follows from its number among all turns, so that one long conversation needs no task of its own.
    placed = global_row_number(rows, ["conv_id", "turn", "speaker", "said"], "place")
    system = F.coalesce(F.col("speaker") == SYSTEM, F.lit(False))
    bounds = placed.groupBy(F.col("conv_id").alias("in")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.min(F.when(~system, F.col("place"))).alias("spoken"))
    part = F.floor((F.col("place") - F.col("first")) / PART_TURNS)
    opens = (F.col("place") < F.col("spoken")) & (part == 0)
    later = F.when(opens, F.sequence(F.lit(0).cast("long"), F.floor((F.col("last") - F.col("first")) / PART_TURNS)))
    turns = placed.join(bounds, F.col("conv_id").eqNullSafe(F.col("in"))).select(
        "conv_id", "turn", "speaker", "said", F.explode(F.coalesce(later, F.array(part))).alias("part"))
    parts = (turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).groupBy("conv_id", "assistant", "part")
             .agg(F.sort_array(F.collect_list(line)).alias("lines")))
    ending = "<|end|>"
    # Walk over the turns with the length so far and the spans found.
    walked = F.aggregate(
        "lines", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("masks")),
        lambda state, x: F.struct(
            (state["at"] + F.length(x["opening"]) + F.length(x["said"]) + len(ending) + 1).alias("at"),
            F.when(x["own"], F.array_append(state["masks"], F.struct(
                (state["at"] + F.length(x["opening"])).alias("start"),
                (state["at"] + F.length(x["opening"]) + F.length(x["said"]) + len(ending)).alias("stop"))))
            .otherwise(state["masks"]).alias("masks")))
    text = F.array_join(F.transform("lines", lambda x: F.concat(x["opening"], x["said"], F.lit(ending + "\n"))), "")
    return parts.select("conv_id", "assistant", "part", F.size("lines").alias("n_turns"), text.alias("text"),
                        walked["masks"].alias("masks"))
