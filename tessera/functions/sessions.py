"""Sessions: runs of events of one key without a gap longer than a given length.

Events are first reduced to spans, one per key and time slot of the gap's own length. Two events
in one slot are always closer than the gap, so a span never has to be cut, and the window that joins
spans sees a number of rows bounded by elapsed time, however many events a busy key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(seconds: Column, gap: int) -> Column:
    """Start of the slot of ``gap`` seconds that holds a time in whole seconds."""
    return seconds - F.pmod(seconds, F.lit(gap))


def number_sessions(spans: DataFrame, key: str, gap: Column | int) -> DataFrame:
    """Add ``session``, counting from 1 per ``key``, to spans with their ``first`` and ``last`` time."""
    in_order = Window.partitionBy(key).orderBy("first")
    gap = gap if isinstance(gap, Column) else F.lit(gap)
    cut = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    return (spans.withColumn("_cut", cut.cast("int"))
            .withColumn("session", F.sum("_cut").over(in_order)).drop("_cut"))
