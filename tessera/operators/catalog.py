"""Rule tagging for loading the movie database: every row gets the first rule it breaks.

Rules, in the order they are reported: ``primary_key`` (the key is NULL or repeats;
every row of such a key), ``not_null``, ``unique`` (every row of a repeated non-NULL
value), ``range`` (rating outside 0..5) and ``foreign_key <child>.<column>`` (a
non-NULL reference with no *kept* parent). Repeats are found with a grouped count
joined back on the few offending keys, and references with the small set of orphan
values, so the large child tables are never shuffled against whole parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.audits import (NOT_NULL, PRIMARY_KEYS, RATING_RANGE, REFERENCES, UNIQUE, _any_null,
                                      check_foreign_key)

#: Parents are loaded (and their kept rows fixed) before the tables that reference them.
LOAD_ORDER = ["users", "movies", "genres", "taginfo", "ratings", "tags", "hasagenre"]


def _repeated(df: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """``df`` plus ``flag``: true where the non-NULL value of ``cols`` occurs in more than one row."""
    dups = (df.where(~_any_null(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(*cols, F.lit(True).alias(flag)))
    return df.join(dups, cols, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def tag_rules(df: DataFrame, table: str, kept_parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a ``rule`` column: the first rule the row breaks, NULL when it is kept."""
    columns = df.columns
    rules: list[tuple[str, Column]] = []
    if table in PRIMARY_KEYS:
        cols = PRIMARY_KEYS[table]
        df = _repeated(df, cols, "_pk_dup")
        rules.append(("primary_key", _any_null(cols) | F.col("_pk_dup")))
    if table in NOT_NULL:
        col = NOT_NULL[table][0]
        rules.append(("not_null", F.col(col).isNull()))
    for i, col in enumerate(UNIQUE.get(table, [])):
        df = _repeated(df, [col], f"_uq{i}")
        rules.append(("unique", F.col(f"_uq{i}")))
    if table == "ratings":
        lo, hi = RATING_RANGE
        rules.append(("range", F.col("rating").isNotNull() & ~F.col("rating").between(lo, hi)))
    for i, (child, col, parent, key) in enumerate(REFERENCES):
        if child != table:
            continue
        orphans = check_foreign_key(df.select(col), col, kept_parents[parent], key).select(
            F.col("value").alias(f"_fk{i}"), F.lit(True).alias(f"_orphan{i}"))
        df = df.join(orphans, df[col] == orphans[f"_fk{i}"], "left")
        rules.append((f"foreign_key {child}.{col}", F.coalesce(F.col(f"_orphan{i}"), F.lit(False))))
    rule = F.lit(None).cast("string")
    for name, bad in reversed(rules):
        rule = F.when(bad, F.lit(name)).otherwise(rule)
    return df.select(*columns, rule.alias("rule"))
