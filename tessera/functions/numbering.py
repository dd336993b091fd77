"""Exact global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows
are range-partitioned and sorted by the whole order key, so one large file or one repeated
leading value still spreads over many tasks. The sorted rows are checkpointed, which fixes
their places; a row's number is its place in its partition plus the rows of the partitions before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: ``monotonically_increasing_id`` keeps the partition above this many bits of row position.
POSITION_BITS = 33


def global_row_number(df: DataFrame, order_by: list[str], name: str = "row_number",
                      ranges: int | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order_by`` order (NULLs first).

    Rows equal in every ``order_by`` column get distinct but arbitrary positions among
    themselves. ``ranges`` sets the number of partitions; by default the session's shuffle
    partitions count, so it grows with the cluster's settings.
    """
    checkpoint_root(df.sparkSession)
    spread = df.repartitionByRange(ranges, *order_by) if ranges else df.repartitionByRange(*order_by)
    placed = (spread.sortWithinPartitions(*order_by).checkpoint()
              .withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_place", POSITION_BITS)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough for one window task and for a broadcast.
    starts = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    position = F.col("_place") - F.shiftleft("_part", POSITION_BITS)
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + position + 1).drop("_part", "_place", "_start"))
