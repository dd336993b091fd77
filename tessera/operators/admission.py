"""Admission of new ratings: sound rows join the stored table, the others are kept apart with the rules they broke.

The stored table is partitioned by ``outcome`` (``stored`` or ``rejected``), by ``slot`` (a hash of the user) and by
``batch``. A batch is compared with the stored keys of its own slots only, and of those rows just the keys are read.
Its accepted and rejected rows are written together and replace those of an earlier run of the same batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.audits import PRIMARY_KEYS, RATING_RANGE
from tessera.sources.tables import SCHEMAS

KEY = PRIMARY_KEYS["ratings"]
#: Slots of a stored table; batches of few users read few of them. A table keeps the number it was written with.
SLOTS = 64
_SCHEMA = T.StructType([*SCHEMAS["ratings"], T.StructField("rules", T.ArrayType(T.StringType())), T.StructField("outcome", T.StringType()),
                        T.StructField("slot", T.LongType()), T.StructField("batch", T.StringType())])


def _slot(slots: int) -> Column:
    return F.pmod(F.xxhash64("userid"), F.lit(slots))


def _rules(**broken: Column) -> Column:
    """The names of the rules whose condition holds."""
    return F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in broken.items()]), lambda rule: rule.isNotNull())


def _write(rows: DataFrame, path: str, batch: str, slots: int) -> None:
    outcome = F.when(F.size("rules") > 0, "rejected").otherwise("stored")
    placed = rows.select(*SCHEMAS["ratings"].names, "rules", outcome.alias("outcome"), _slot(slots).alias("slot"), F.lit(batch).alias("batch"))
    # Rebalancing gathers each slot in few files and splits the slot of a user with very many rows.
    (placed.hint("rebalance", "outcome", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("outcome", "slot", "batch").parquet(path))


def store_rows(ratings: DataFrame, path: str, batch: str, slots: int = SLOTS) -> None:
    """Store ratings unchecked, such as a table that was there before batches are checked."""
    _write(ratings.withColumn("rules", F.array().cast("array<string>")), path, batch, slots)


def read_rows(spark: SparkSession, path: str, outcome: str = "stored") -> DataFrame:
    """The stored or the rejected ratings with their ``rules``, ``slot`` and ``batch``."""
    return spark.read.schema(_SCHEMA).parquet(path).where(F.col("outcome") == outcome).drop("outcome")


def admit_batch(ratings: DataFrame, users: DataFrame, movies: DataFrame, path: str, batch: str, slots: int = SLOTS) -> None:
    """Check a batch against its rules and the table at ``path``, and store each row there as accepted or rejected.

    Rules: ``primary_key`` (no NULL in the key, no other row with the same one, stored or new), ``userid`` and
    ``movieid`` (known, or NULL) and ``rating_range`` (NULL passes). Of new rows with equal keys none is accepted.
    Stored rows never change. Running a batch again gives the same rows once.
    """
    spark = ratings.sparkSession
    touched = [r[0] for r in ratings.select(_slot(slots)).distinct().collect()]  # at most one per slot
    stored = read_rows(spark, path).where(F.col("slot").isin(touched) & (F.col("batch") != F.lit(batch)))
    # One aggregation finds the keys that repeat: rows of a frequent key are summed before they are moved.
    keys = (ratings.select(*KEY, F.lit(1).alias("new"), F.lit(0).alias("old"))
            .unionAll(stored.select(*KEY, F.lit(0), F.lit(1)))
            .groupBy(*KEY).agg(F.sum("new").alias("new"), F.max("old").alias("old")).where("new > 0"))
    for column, parent in (("userid", users), ("movieid", movies)):
        keys = keys.join(parent.select(column).distinct().withColumn(f"known_{column}", F.lit(True)), column, "left")
    broken = _rules(
        primary_key=F.col("userid").isNull() | F.col("movieid").isNull() | (F.col("new") + F.col("old") > 1),
        userid=F.col("userid").isNotNull() & F.col("known_userid").isNull(),
        movieid=F.col("movieid").isNotNull() & F.col("known_movieid").isNull())
    faulty = keys.select(F.col("userid").alias("u"), F.col("movieid").alias("m"), broken.alias("of_key")).where(F.size("of_key") > 0)

    out_of_range = _rules(rating_range=~F.col("rating").between(*RATING_RANGE))
    checked = (ratings.join(faulty, F.col("userid").eqNullSafe(F.col("u")) & F.col("movieid").eqNullSafe(F.col("m")), "left")
               .withColumn("rules", F.concat(F.coalesce("of_key", F.array().cast("array<string>")), out_of_range)))
    _write(checked, path, batch, slots)


def rejections(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """``(rule, userid, movieid, n_rows)``: how many rows of a batch broke each rule, per key."""
    return (read_rows(spark, path, "rejected").where(F.col("batch") == F.lit(batch))
            .select(F.explode("rules").alias("rule"), *KEY).groupBy("rule", *KEY).agg(F.count(F.lit(1)).alias("n_rows")))
