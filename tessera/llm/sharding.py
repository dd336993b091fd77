"""Shards by rendezvous hashing.

Each record gives every shard a score from its key and the shard's number, and goes to the shard
with the highest one. A further shard only takes the records for which it scores highest; no
record moves between the old ones. Shards may have weights: a record then lands in a shard with
a probability in proportion to its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import run_dir


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to among ``len(weights)`` weighted shards.

    The score of a shard is ``-weight / ln(u)``, where u in (0, 1) comes from a hash of the key and
    the shard number; equal scores go to the higher number. A NULL key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = []
    for shard, weight in enumerate(weights):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*scores)["shard"] if len(scores) > 1 else F.lit(0)


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document into one of ``shards`` equal shards by its id and give it a slot there.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; NULL has none), ``text_crc32``, ``law``
    (``key``: the id and the number of shards decide), ``shard``, ``slot`` (0, 1, 2, ... within the
    shard) and ``grown_shard`` (the shard once there is one more). Repeated ids share a shard and get
    slots of their own. Slots are numbered within each input partition and then shifted by the
    counts of the partitions before it, so no shard is ever sorted as a whole.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    key = F.col(f"`{id_col}`").cast("long")
    placed = docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"), F.spark_partition_id().alias("part"))
    path = run_dir(spark, "sharding")
    placed.write.parquet(path)  # fixes which partition a row came from
    placed = spark.read.schema(placed.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))
