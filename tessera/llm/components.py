"""Connected components of a graph given as a table of edges, without collecting it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir


def _contract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the edges of one partition into stars around the smallest node of each piece."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    stars = [(x, root(x)) for x in list(parent)]
    yield pd.DataFrame([s for s in stars if s[0] != s[1]], columns=["a", "b"], dtype="int64")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the smallest node around it."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges  # a > b: the neighbours below each node
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(least, "a")
    if larger:
        linked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: root is the smallest node it is connected with.

    Alternates the two star steps until the edges no longer change; each result is written to the
    shared folder. Self-links and edges with a NULL end are ignored, so their nodes may be missing.
    """
    spark = edges.sparkSession
    root = run_dir(spark, "components")
    clean = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    step, seen = clean.where("a is not null and b is not null").mapInPandas(_contract, "a long, b long").distinct(), None
    turn = 0
    while True:
        step.write.parquet(f"{root}/{turn}")
        stars = spark.read.schema("a long, b long").parquet(f"{root}/{turn}")
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 30)))).first()
        if state == seen or state[0] == 0:
            break
        seen, turn = state, turn + 1
        step = _star(_star(stars, larger=True), larger=False)
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
