"""Merkle trees over a table: one digest vouches for every row, and a short proof ties a row to it.

Rows become leaf digests, in order and one tree per group; every eight consecutive nodes are hashed into
their parent until one is left, and the groups' last nodes are hashed up to the root of the table in the
same way. Rows are numbered first, so a node's slot in its run of eight and the length of that run follow
from its number. Windows then read the siblings at fixed distances: the node ``i`` slots away at level
``l`` lies on the row ``i * 8**l`` rows away.

A pass climbs three levels inside blocks of 512 rows and hands one node per block to the next pass, so no
window holds a whole group and each pass has a 512th of the rows of the one before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbering import global_row_number
from tessera.session import run_dir

#: Children of a node, levels climbed in one pass, and rows in a block of such a pass.
FAN, LEVELS = 8, 3
BLOCK = FAN ** LEVELS
#: Up to so many groups, what concerns a whole group is broadcast (about 50 MB).
MOST_BROADCAST = 100_000
_PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for NULL."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*[framed(f) for f in fields])


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path of siblings lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_text(path: Column) -> Column:
    """All sibling digests of a path in one text, from the leaf's level up, each level from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _climb(nodes: DataFrame) -> DataFrame:
    """Three levels over ``nodes(tree, place, total, node)``: adds ``block``, ``path`` and ``top``, the block's last node.

    ``top`` is only there on the first row of a block. Levels at which a tree has one node left add nothing.
    """
    # Dealt by block even where the rows already lie by tree: one tree may hold most rows.
    df = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).repartition("tree", "block")
    rows = Window.partitionBy("tree", "block").orderBy("place")
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(LEVELS):
        step = FAN ** level
        index, count = F.expr(f"place div {step}"), F.ceil(F.col("total") / step)
        slot, length = index % FAN, F.least(F.lit(FAN), count - (index - index % FAN))
        before = [F.when(slot >= i, F.lag("node", i * step).over(rows)).otherwise("") for i in range(FAN - 1, 0, -1)]
        after = [F.when(slot + i < length, F.lead("node", i * step).over(rows)).otherwise("") for i in range(1, FAN)]
        here = (F.col("place") % step == 0) & (count > 1)
        df = df.withColumn(f"_level{level}", F.when(here, F.struct(F.concat(*before).alias("before"), F.concat(*after).alias("after"))))
        parent = F.when(count > 1, digest(F.col("node"), F.col(f"_level{level}.after"))).otherwise(F.col("node"))
        df = df.withColumn("node", F.when(F.col("place") % (step * FAN) == 0, parent))
    # A row below a first child shares that child's siblings: those of the last first child up to it.
    levels = ["_level0", *[F.last(f"_level{n}", ignorenulls=True).over(so_far) for n in range(1, LEVELS)]]
    return (df.withColumn("path", F.array_compact(F.array(*levels)).cast(_PATH)).withColumnRenamed("node", "top")
            .drop(*[f"_level{n}" for n in range(LEVELS)]))


def _paths(nodes: DataFrame, store: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """``nodes`` with the ``path`` of each one to the last node of its tree, and that node as ``subroot``."""
    own = _climb(nodes)
    above = store(own.where(f"place % {BLOCK} = 0").select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("top").alias("node")), name)
    if above.where("total > 1").isEmpty():
        above = above.select("tree", "place", F.array().cast(_PATH).alias("path"), F.col("node").alias("subroot"))
    else:
        above = _paths(above, store, name + "_up")
    above = above.select("tree", F.col("place").alias("block"), F.col("path").alias("_rest"), "subroot")
    return own.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "_rest")).drop("block", "_rest", "top")


def merkle_paths(df: DataFrame, fields: Sequence[str], order_by: str, group_by: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``df``: the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the :func:`row_digest` of the ``fields``. Leaves of one ``group_by`` value form a tree in ascending
    ``order_by`` (NULL first, ties by digest, so equal rows may swap their places), ``subroot`` is its last node,
    and the subroots, ordered by group (NULL first, then by bytes), lead to ``root``. ``path`` holds the siblings
    before and after a row's ancestor at each level; :func:`fold` computes the root from it. An empty table
    has no rows and no root.
    """
    spark = df.sparkSession
    root = run_dir(spark, "merkle")

    def store(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.schema(table.schema).parquet(f"{root}/{name}")

    group = F.col(f"`{group_by}`").cast("string")
    columns = [F.col(f"`{c}`") for c in keep]
    leaves = store(df.select(
        F.when(group.isNull(), "-").otherwise(F.concat(F.lit("="), group)).alias("tree"), F.col(f"`{order_by}`").alias("rank"),
        row_digest([F.col(f"`{f}`") for f in fields]).alias("node"),
        F.struct(*columns, F.lit(0).alias("_")).alias("kept")), "leaves")  # the last field allows for no kept column
    numbered = store(global_row_number(leaves, ["tree", "rank", "node"]), "numbered")
    trees = store(numbered.groupBy("tree").agg(F.min("row_number").alias("_first"), F.count(F.lit(1)).alias("total")), "trees")
    count = trees.count()
    sized = F.broadcast if count <= MOST_BROADCAST else lambda table: table
    nodes = (numbered.join(sized(trees), "tree").withColumn("leaf", F.col("node"))
             .select("tree", (F.col("row_number") - F.col("_first")).alias("place"), "total", "node", "leaf", "kept"))
    rows = _paths(nodes, store, "blocks")

    subroots = store(rows.where("place = 0").select("tree", "subroot"), "subroots")
    top = global_row_number(subroots, ["tree"]).select(
        F.lit("").alias("tree"), (F.col("row_number") - 1).alias("place"), F.lit(count).cast("long").alias("total"),
        F.col("subroot").alias("node"), F.col("tree").alias("_group"))
    top = store(_paths(top, store, "top").select(F.col("_group").alias("tree"), F.col("path").alias("_rest"), F.col("subroot").alias("root")),
                "roots")
    return rows.join(sized(top), "tree").select(*[F.col("kept")[c].alias(c) for c in keep], "leaf", "subroot", "root",
                                         F.concat("path", "_rest").alias("path"))
