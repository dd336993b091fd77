"""Integrity audits of the movie schema: primary keys, uniqueness, required values,
references and the rating range.

Parquet tables do not enforce declared constraints, so each rule is a job returning
its violations. Every check aggregates first (partial, map-side) and only then
joins, so a hot key or a large child table moves once as a small aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Declared keys of the movie schema.
PRIMARY_KEYS = {"users": ["userid"], "movies": ["movieid"], "genres": ["genreid"], "taginfo": ["tagid"],
                "ratings": ["userid", "movieid"]}
#: Columns declared unique (NULLs may repeat).
UNIQUE = {"genres": ["name"], "taginfo": ["context"]}
#: Columns declared required besides keys, with the key that identifies the row.
NOT_NULL = {"users": ("name", "userid"), "movies": ("title", "movieid")}
#: References as (child table, child column, parent table, parent column).
REFERENCES = [("ratings", "userid", "users", "userid"), ("ratings", "movieid", "movies", "movieid"),
              ("tags", "userid", "users", "userid"), ("tags", "movieid", "movies", "movieid"),
              ("tags", "tagid", "taginfo", "tagid"), ("hasagenre", "movieid", "movies", "movieid"),
              ("hasagenre", "genreid", "genres", "genreid")]
#: Declared closed range of ``ratings.rating``.
RATING_RANGE = (0.0, 5.0)


def key_text(cols: list[str]) -> Column:
    """Key parts in decimal joined by ``,``, with ``NULL`` for a missing part."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values that repeat or have a NULL part: ``(cols..., n)``; NULL keys group together."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(_any_null(cols) | (F.col("n") > 1))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row: ``(col, n)``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows missing a required value; each repeated row is reported."""
    return df.where(F.col(col).isNull())


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values with no parent row: ``(value, n)`` with ``n`` child rows each."""
    values = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("value")).distinct()
    return values.join(keys, "value", "left_anti")


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL value lies outside ``[lo, hi]``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, key_text, n)`` for every keyed table."""
    parts = [check_primary_key(tables[t], cols).select(F.lit(t).alias("table_name"),
                                                       key_text(cols).alias("key_text"), "n")
             for t, cols in PRIMARY_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, n)`` for the columns declared unique."""
    parts = [check_unique(tables[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                               F.col(c).alias("value"), "n")
             for t, cols in UNIQUE.items() for c in cols]
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, row_id)`` for rows missing a required value."""
    parts = [check_not_null(tables[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                 F.col(k).alias("row_id"))
             for t, (c, k) in NOT_NULL.items()]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(reference, value, n)`` for orphan values of all seven references."""
    parts = [check_foreign_key(tables[c], cc, tables[p], pc).select(
        F.lit(f"{c}.{cc}").alias("reference"), "value", "n") for c, cc, p, pc in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def rating_range_violations(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a rating outside the declared range (NULL passes)."""
    return check_range(ratings, "rating", *RATING_RANGE).select("userid", "movieid", "rating", "timestamp")


# ---------------------------------------------------------------------------
# SQL statements of what the jobs above return.

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, concat_ws(',', {', '.join(f'coalesce(CAST({c} AS VARCHAR), {chr(39)}NULL{chr(39)})' for c in cols)}) AS key_text, count(*) AS n "
    f"FROM {t} GROUP BY {', '.join(cols)} HAVING count(*) > 1 OR {' OR '.join(f'{c} IS NULL' for c in cols)}"
    for t, cols in PRIMARY_KEYS.items())

UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, cols in UNIQUE.items() for c in cols)

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {k} AS row_id FROM {t} WHERE {c} IS NULL"
    for t, (c, k) in NOT_NULL.items())

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc}' AS reference, {cc} AS value, count(*) AS n FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for c, cc, p, pc in REFERENCES)

RATING_RANGE_VIOLATIONS_SQL = """
SELECT userid, movieid, rating, timestamp FROM ratings WHERE rating IS NOT NULL AND (rating < 0 OR rating > 5)
"""
