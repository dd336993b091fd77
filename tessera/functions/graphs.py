"""Connected components of undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest reachable node per node of an undirected graph ``edges(a, b)`` over ``nodes(node)``.

    Rounds of min-label propagation with pointer jumping; each round is checkpointed
    (cutting lineage) and carries the previous label so the stop test reads only it. The edges
    are checkpointed too, as they may cost more than all rounds. Labels grow with the graph, so
    the hints keep Spark, which underrates checkpointed rows, from broadcasting them.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        seen = (labels.join(both.hint("merge"), labels["node"] == both["a"])
                .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("seen")))
        step = (labels.join(seen.hint("merge"), "node", "left")
                .select("node", F.col("label").alias("prev"),
                        F.least("label", F.coalesce("seen", "label")).alias("label")))
        jump = step.select(F.col("node").alias("target"), F.col("label").alias("label_of_label"))
        jumped = (step.join(jump.hint("merge"), step["label"] == jump["target"], "left")
                  .select("node", "prev", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
                  .checkpoint())
        changed = jumped.where(F.col("label") != F.col("prev")).limit(1).count()
        labels = jumped.drop("prev")
        if changed == 0:
            break
    return labels
