"""Mix sources to target weights.

The weight of a source is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (as they come), made to add up to one. The exponent is found by bisection: the smallest one that
keeps to a limit on how often the rarest source is repeated, or the one that gives a wanted entropy.
Each source then fills its part of the token budget with whole permutations of its documents and the
beginning of a last one, spread evenly over blocks that each hold all sources by weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import SPACE_CLASS, fresh_name
from tessera.session import run_dir

#: Cells in which the order of a source's last permutation is added up before one cell is looked at in full.
CELLS = 4096


def weights(tokens: list[float], exponent: float) -> list[float]:
    """Normalised weights of sources with these token counts; a source without tokens weighs nothing."""
    total = sum(tokens)
    raised = [(t / total) ** exponent if t > 0 else 0.0 for t in tokens]
    return [r / sum(raised) for r in raised] if total else [0.0] * len(tokens)


def choose_exponent(tokens: list[float], max_repeats: float | None = 4.0, entropy: float | None = None) -> float:
    """Bisect the exponent for a target ``entropy`` (in nats) if given, else for the repetition limit.

    Repetitions are counted against the source that is repeated least. Entropy falls and repetitions
    fall as the exponent grows; a target out of reach gives the nearer end, 0 or 1.
    """
    present = [t for t in tokens if t > 0]
    if len(present) < 2:
        return 1.0

    def too_flat(exponent: float) -> bool:
        w = weights(present, exponent)
        if entropy is not None:
            return -sum(x * math.log(x) for x in w) > entropy
        repeats = [x / t for x, t in zip(w, present)]
        return max(repeats) / min(repeats) > max_repeats

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def _unit(*parts: Column) -> Column:
    """A repeatable number in [0, 1) from the values of some columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2 ** 53))


def _count_words(text_col: str) -> Column:
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return F.regexp_count(text, F.lit(SPACE_CLASS.replace("[", "[^") + "+")).cast("long")


def plan_mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 max_repeats: float | None = 4.0, entropy: float | None = None, budget: int | None = None,
                 tokens_col: str | None = None) -> DataFrame:
    """Add a struct column ``mix`` to ``docs``: ``n_tokens, weight, repeats, copies, spot``.

    ``copies`` is how often the document is used, ``repeats`` how often its source is on average. Tokens are
    words, unless ``tokens_col`` holds their numbers. Without a ``budget`` (in tokens), it is the smallest one that uses every document at least once. A
    document of the last, partial permutation is used if it starts within the budget. NULL sources form
    one source; a source without any words is used once. Repeated rows are used alike.
    """
    spark = docs.sparkSession
    out = fresh_name(docs, "mix")
    source = F.col(f"`{source_col}`")
    n_tokens = F.col(f"`{tokens_col}`") if tokens_col else _count_words(text_col)
    spot = _unit(F.col(f"`{id_col}`"), source)
    light = docs.select(source.alias("source"), n_tokens.alias("n"), spot.alias("spot"))
    cells = (light.groupBy("source", F.floor(F.col("spot") * CELLS).alias("cell")).agg(F.sum("n").alias("n")))
    totals = [(r["source"], r["n"]) for r in cells.groupBy("source").agg(F.sum("n").alias("n")).collect()]
    shares = weights([t for _, t in totals], choose_exponent([t for _, t in totals], max_repeats, entropy))
    full = max((t / w for (_, t), w in zip(totals, shares) if w > 0), default=0.0) if budget is None else budget
    table = [(s, float(w), full * w / t if t else 1.0, float((full * w / t % 1) * t) if t else 0.0)
             for (s, t), w in zip(totals, shares)]
    table = [(s, w, round(r) + 0.0, 0.0) if abs(r - round(r)) < 1e-9 else (s, w, r, rest) for s, w, r, rest in table]
    plan = spark.createDataFrame(table, f"source {dict(light.dtypes)['source']}, weight double, repeats double, rest double")

    # Where the last permutation of each source runs out: first the cell, then the place within it.
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    edge = (cells.withColumn("done", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where("done < rest and done + n >= rest").select("of", F.col("cell").alias("at"), "done", "rest"))
    inside = Window.partitionBy("source").orderBy("spot").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (light.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.floor(F.col("spot") * CELLS) == F.col("at")))
            .withColumn("sum", F.col("done") + F.sum("n").over(inside)).where("sum - n < rest")
            .groupBy("of").agg(F.max("spot").alias("until")))
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("plan_source"), "weight", "repeats", F.coalesce("until", F.lit(-1.0)).alias("until"))
    names = {c: fresh_name(docs, f"plan_{c}") for c in plan.columns}
    plan = plan.select(*[F.col(c).alias(n) for c, n in names.items()])
    p = {c: F.col(n) for c, n in names.items()}
    counted = fresh_name(docs, "n_words")  # counted before the join, which then need not carry texts nobody asks for
    return docs.withColumn(counted, n_tokens).join(plan, source.eqNullSafe(p["plan_source"])).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(F.col(counted).alias("n_tokens"), p["weight"].alias("weight"), p["repeats"].alias("repeats"),
                 (F.floor(p["repeats"]) + (spot <= p["until"]).cast("long")).cast("long").alias("copies"),
                 spot.alias("spot"), p["until"].alias("until")).alias(out))


def _in_blocks(docs: DataFrame, id_col: str, source_col: str, block_tokens: int, options: dict) -> tuple[DataFrame, Column]:
    """One row per use of a document, and its struct column: ``n_tokens, weight, copy, block``."""
    planned = plan_mixture(docs, id_col=id_col, source_col=source_col, **options)
    name = planned.columns[-1]
    m, doc_id, source = F.col(name), F.col(f"`{id_col}`"), F.col(f"`{source_col}`")
    total = planned.agg(F.sum(m["n_tokens"] * m["copies"])).first()[0] or 0
    blocks = max(1, math.ceil(total / block_tokens))
    copy_name = fresh_name(planned, "copy")
    uses = planned.where(m["copies"] > 0).withColumn(copy_name, F.explode(F.sequence(F.lit(0), m["copies"] - 1)))
    copy, whole = F.col(copy_name), F.floor(m["repeats"])
    spot = F.when(copy < whole, copy + _unit(doc_id, source, copy)).otherwise(
        whole + m["spot"] / F.greatest(m["until"], F.lit(1e-12)) * (m["repeats"] - whole))
    block = F.least(F.floor(spot / m["repeats"] * blocks), F.lit(blocks - 1)).cast("long")
    use = F.struct(m["n_tokens"].alias("n_tokens"), m["weight"].alias("weight"), copy.cast("long").alias("copy"), block.alias("block"))
    return uses.withColumn(name, use).drop(copy_name), F.col(name)


def mixture_order(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", block_tokens: int = 1 << 20,
                  text_col: str = "text", **options) -> DataFrame:
    """Every use of every document: ``doc_id, source, n_tokens, weight, copy, block, place``.

    Blocks hold about ``block_tokens`` tokens. A copy's block follows from its place in its source's
    permutations; ``place`` numbers the documents of a block in random order. Texts are read
    once: their numbers of words are stored and serve every later step. See :func:`plan_mixture`.
    """
    path = f"{run_dir(docs.sparkSession, 'mixture')}/counts"
    counts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{source_col}`").alias("source"), _count_words(text_col).alias("words"))
    counts.write.parquet(path)
    stored = docs.sparkSession.read.schema(counts.schema).parquet(path)
    uses, use = _in_blocks(stored, "doc_id", "source", block_tokens, {**options, "tokens_col": "words"})
    uses = uses.select("doc_id", "source", use.alias("use")).select("doc_id", "source", "use.*")
    order = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "copy", "block"), "doc_id", "copy")
    return uses.withColumn("place", F.row_number().over(order).cast("long"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", block_tokens: int = 1 << 20,
                    **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture uses it, with their columns unchanged.

    They lie in the order of :func:`mixture_order`: partition by partition, each block is a random mix of
    the sources by their weights.
    """
    uses, use = _in_blocks(docs, id_col, source_col, block_tokens, options)
    order = [use["block"], F.xxhash64(F.col(f"`{id_col}`"), use["copy"], use["block"])]
    return uses.repartitionByRange(*order).sortWithinPartitions(*order).select(*[F.col(f"`{c}`") for c in docs.columns])
