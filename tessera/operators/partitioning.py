"""Range-banded and round-robin partitioned rating datasets: layout, append and lookup.

A layout is a Parquet dataset partitioned by ``bucket`` (the fragment number) and by
``batch`` (the load that wrote the rows: ``base`` for the first write, then one value
per appended batch). Appends overwrite only their own ``batch`` partitions (dynamic
partition overwrite), so existing fragments are never rewritten and re-running an
interrupted append leaves each batch row exactly once. The layout's kind, fragment
count and band bounds are stored beside the data in ``_layout`` (ignored by readers of
the data, as its name starts with ``_``).

Batches leave small files, which :mod:`tessera.operators.compaction` merges into a new batch. ``_merges`` then
names the batches that it stands for, and readers skip those. ``_done`` lists the batches written in full.

Fragments are written by every task in parallel; nothing is repartitioned by bucket,
which with few fragments would funnel each fragment through one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbering import global_row_number
from tessera.sources.tables import path_exists

RANGE_PREFIX = "range_part"
ROUND_ROBIN_PREFIX = "rrobin_part"
ROW_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("userid", T.LongType()),
                           T.StructField("movieid", T.LongType()), T.StructField("rating", T.DoubleType())])
ROW_COLUMNS = ROW_SCHEMA.names

#: Rows stored before each batch of a round-robin layout.
STARTS = "start long, batch string"

#: Which batch was merged into which; merged batches are told by their names.
MERGES = "batch string, merged string"
MERGED_PREFIX = "merged-"


@dataclass(frozen=True)
class Layout:
    """``kind`` is ``range`` (bands of ``lo..hi``) or ``rrobin``; ``n`` fragments."""

    kind: str
    n: int
    lo: float = 0.0
    hi: float = 5.0

    def __post_init__(self):
        if self.n < 1:
            raise ValueError("a layout needs at least one fragment")
        if self.kind not in ("range", "rrobin"):
            raise ValueError(f"unknown layout kind {self.kind!r}")

    def bands(self) -> list[tuple[int, float, float]]:
        """``(i, min, max)`` per band: band 0 is ``[min, max]``, band i is ``(min, max]``; the last ends at ``hi``."""
        step = (self.hi - self.lo) / self.n
        return [(i, self.lo + i * step, self.hi if i == self.n - 1 else self.lo + (i + 1) * step)
                for i in range(self.n)]

    @property
    def prefix(self) -> str:
        return RANGE_PREFIX if self.kind == "range" else ROUND_ROBIN_PREFIX


def range_bucket(value: Column, layout: Layout) -> Column:
    """The band holding ``value``; NULL for NULL or out-of-range values (they belong to no band)."""
    out = F.lit(None).cast("int")
    for i, lo, hi in reversed(layout.bands()):
        inside = value.between(lo, hi) if i == 0 else (value > F.lit(lo)) & (value <= F.lit(hi))
        out = F.when(inside, F.lit(i)).otherwise(out)
    return out


def range_partition(df: DataFrame, layout: Layout, col: str = "rating") -> DataFrame:
    """``df`` plus ``bucket``, its band."""
    return df.withColumn("bucket", range_bucket(F.col(col), layout))


def round_robin_partition(df: DataFrame, layout: Layout, order_by: list[str], start: int = 0) -> DataFrame:
    """``df`` plus ``bucket``: the k-th row in ``order_by`` order (k from 1) goes to ``(start + k - 1) mod n``.

    Row positions are exact and computed without a single-partition window.
    """
    numbered = global_row_number(df, order_by, name="_k")
    return numbered.withColumn("bucket", F.pmod(F.col("_k") - 1 + F.lit(start), F.lit(layout.n)).cast("int")) \
        .drop("_k")


def layout_table(spark: SparkSession, layout: Layout) -> DataFrame:
    """The layout descriptor: ``(kind, n, partitionnum, minrating, maxrating)``; bounds NULL for round-robin."""
    rows = [(layout.kind, layout.n, i, lo if layout.kind == "range" else None,
             hi if layout.kind == "range" else None) for i, lo, hi in layout.bands()]
    schema = "kind string, n int, partitionnum int, minrating double, maxrating double"
    return spark.createDataFrame(rows, schema)


def dataset_schema(df_schema: T.StructType) -> T.StructType:
    return T.StructType(list(df_schema.fields) + [T.StructField("bucket", T.IntegerType(), True),
                                                  T.StructField("batch", T.StringType(), True)])


def write_fragments(df: DataFrame, path: str, batch: str, sort_by: str | None = None) -> None:
    """Write rows with ``bucket`` under ``path``, replacing only this batch's partitions.

    Files sorted by a column have row groups with narrow bounds, so a filter on it skips most of them.
    """
    rows = df.withColumn("batch", F.lit(batch))
    if sort_by:
        rows = rows.sortWithinPartitions("bucket", sort_by)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(path))
    write_batch(df.sparkSession.range(1, numPartitions=1), f"{path}/_done", batch)


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Add rows to a base table partitioned by ``batch``, replacing only this batch's partition."""
    (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def write_layout(df: DataFrame, path: str, layout: Layout, batch: str = "base") -> None:
    """Write a bucketed DataFrame as a new layout dataset and record its descriptor."""
    layout_table(df.sparkSession, layout).write.mode("overwrite").parquet(f"{path}/_layout")
    write_batch(df.sparkSession.createDataFrame([(0,)], "start long"), f"{path}/_starts", batch)
    write_fragments(df, path, batch, sort_by="rating" if "rating" in df.columns else None)


def read_layout(spark: SparkSession, path: str) -> Layout:
    """The descriptor stored with a layout dataset (one row per fragment)."""
    rows = spark.read.parquet(f"{path}/_layout").orderBy("partitionnum").collect()
    kind, n = rows[0]["kind"], rows[0]["n"]
    if kind == "range":
        return Layout(kind, n, rows[0]["minrating"], rows[-1]["maxrating"])
    return Layout(kind, n)


def read_merges(spark: SparkSession, path: str) -> dict[str, str]:
    """The batches of a layout that were merged, each with the batch that now holds its rows."""
    if not path_exists(spark, f"{path}/_merges"):
        return {}
    return {r["batch"]: r["merged"] for r in spark.read.schema(MERGES).parquet(f"{path}/_merges").collect()}


def read_fragments(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """A layout dataset with an explicit schema (an all-NULL or empty bucket still reads as INT).

    The merges are read before the files are listed, so a merge that ends in between changes nothing here. Its
    test is on a partition column: folders of batches that don't count are not scanned.
    """
    merges = read_merges(spark, path)
    current = sorted(set(merges.values()) - set(merges))
    batch = F.col("batch")
    counts = ~batch.startswith(MERGED_PREFIX) & ~batch.isin(sorted(merges)) | batch.isin(current)
    return spark.read.schema(dataset_schema(row_schema)).parquet(path).where(counts)


def range_append(rows: DataFrame, path: str, batch: str, col: str = "rating") -> None:
    """Band a batch with the stored layout and append it as partitions of ``batch``.

    A batch that has been merged with others is stored for good: appending it again does nothing.
    """
    if batch in read_merges(rows.sparkSession, path):
        return
    layout = read_layout(rows.sparkSession, path)
    write_fragments(range_partition(rows, layout, col), path, batch)


def round_robin_append(rows: DataFrame, path: str, batch: str, order_by: list[str]) -> None:
    """Deal a batch after the existing rows: with B rows stored by other batches, the j-th
    batch row in ``order_by`` order becomes row ``B + j`` of the cycle.

    B is recorded with the layout, so a later rerun of the batch deals its rows as the first run did. Appending
    a batch that has been merged with others does nothing.
    """
    spark = rows.sparkSession
    if batch in read_merges(spark, path):
        return
    layout = read_layout(spark, path)
    starts = spark.read.schema(STARTS).parquet(f"{path}/_starts")
    known = starts.where(F.col("batch") == F.lit(batch)).first()
    if known is None:
        before = read_fragments(spark, path, rows.schema).where(F.col("batch") != F.lit(batch)).count()
        write_batch(spark.createDataFrame([(before,)], "start long"), f"{path}/_starts", batch)
    else:
        before = known["start"]
    write_fragments(round_robin_partition(rows, layout, order_by, start=before), path, batch)


def fragment_summary(fragments: DataFrame, layout: Layout) -> DataFrame:
    """Every fragment ``0..n-1`` of a layout, empty ones included:
    ``(layout, partitionnum, minrating, maxrating, n_rows)``."""
    spark = fragments.sparkSession
    counts = (fragments.where(F.col("bucket").isNotNull()).groupBy(F.col("bucket").alias("partitionnum"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    desc = layout_table(spark, layout)
    return (desc.join(counts, "partitionnum", "left")
            .select(F.col("kind").alias("layout"), "partitionnum", "minrating", "maxrating",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def lookup(by_range: DataFrame, range_layout: Layout, by_round_robin: DataFrame, lo: float, hi: float,
           col: str = "rating", columns: tuple[str, ...] = ("userid", "movieid", "rating")) -> DataFrame:
    """Rows with ``lo <= col <= hi`` from both layouts, labelled with their fragment.

    Round-robin fragments are all scanned; range fragments are pruned to the bands
    whose bounds meet ``[lo, hi]``, as a filter on the partition column that the scan
    applies to directories. Each match therefore appears twice, once per layout.
    """
    wanted = F.col(col).between(F.lit(float(lo)), F.lit(float(hi)))
    bands = [i for i, b_lo, b_hi in range_layout.bands() if b_hi >= lo and b_lo <= hi]
    rr = by_round_robin.where(wanted).select(
        F.concat(F.lit(ROUND_ROBIN_PREFIX), F.col("bucket").cast("string")).alias("fragment"), *columns)
    rg = by_range.where(F.col("bucket").isin(bands) & wanted).select(
        F.concat(F.lit(RANGE_PREFIX), F.col("bucket").cast("string")).alias("fragment"), *columns)
    return rr.unionByName(rg)


def export_order() -> list[Column]:
    """Round-robin rows first, then by fragment and row values, for the text export."""
    return [F.col("fragment").startswith(RANGE_PREFIX), F.col("fragment"), F.col("userid"), F.col("movieid"),
            F.col("rating")]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
