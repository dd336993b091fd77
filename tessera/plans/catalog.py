"""Movie-database loading, audits and the stored report tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audits as au
from tessera.operators import movies as mv
from tessera.operators.catalog import LOAD_ORDER, tag_rules
from tessera.session import run_dir
from tessera.sources.sinks import save_table
from tessera.sources.tables import SCHEMAS, read_table

MOVIE_TABLES = ["users", "movies", "genres", "taginfo", "ratings", "tags", "hasagenre"]


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.primary_key_violations(_tables(spark, data_dir, list(au.PRIMARY_KEYS)))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.unique_violations(_tables(spark, data_dir, list(au.UNIQUE)))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.not_null_violations(_tables(spark, data_dir, list(au.NOT_NULL)))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.foreign_key_violations(_tables(spark, data_dir, MOVIE_TABLES))


def rating_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.rating_range_violations(read_table(spark, data_dir, "ratings"))


def load_catalog(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Check and store the seven tables; return ``(table_name, rows_read, rows_kept, rows_rejected)``.

    Each table is written once to ``out_dir/<table>``, partitioned by ``status``:
    ``status=kept`` is the clean table (declared column types; its ``rule`` column is
    NULL) and ``status=rejected`` holds the rejected rows with the rule each broke.
    Parents are stored first and their kept rows read back, so references are
    checked against what was actually kept.
    """
    spark = next(iter(tables.values())).sparkSession
    kept: dict[str, DataFrame] = {}
    summaries = []
    for name in LOAD_ORDER:
        tagged = tag_rules(tables[name], name, kept)
        status = F.when(F.col("rule").isNull(), F.lit("kept")).otherwise(F.lit("rejected"))
        tagged = tagged.withColumn("status", status)
        tagged.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/{name}")
        stored = spark.read.schema(tagged.schema).parquet(f"{out_dir}/{name}")
        kept[name] = stored.where(F.col("status") == "kept").select(
            *[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
        summaries.append(stored.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.sum(F.when(F.col("status") == "kept", 1).otherwise(0)).alias("rows_kept"),
            F.sum(F.when(F.col("status") == "rejected", 1).otherwise(0)).alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                   for c in ["rows_read", "rows_kept", "rows_rejected"]]))
    return reduce(DataFrame.unionByName, summaries)


def movie_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(_tables(spark, data_dir, MOVIE_TABLES), run_dir(spark, "movie_catalog"))


REPORTS = ["query1", "query2", "query3", "query4", "query5", "query6", "query7", "query8", "query9"]


def report_frames(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame, movies: DataFrame,
                  userid: int = 1) -> list[DataFrame]:
    """The nine report queries in their stored order."""
    return [
        mv.movies_per_genre(genres, hasagenre),
        mv.rating_per_genre(genres, hasagenre, ratings),
        mv.often_rated_titles(ratings, movies, min_count=10),
        mv.movies_in_genre(movies, hasagenre, genres, "Comedy"),
        mv.rating_per_movie(ratings, movies),
        mv.genre_rating(ratings, hasagenre, genres, "Comedy"),
        mv.genre_rating_with(ratings, hasagenre, genres, "Comedy", "Romance"),
        mv.genre_rating_without(ratings, hasagenre, genres, "Romance", "Comedy"),
        mv.user_ratings(ratings, userid),
    ]


def save_reports(spark: SparkSession, frames: list[DataFrame], database: str) -> DataFrame:
    """Store ``query1..query9`` in ``database`` (failing if a name is taken); return their row counts."""
    for name, df in zip(REPORTS, frames):
        save_table(df, f"{database}.{name}", mode="error")
    counts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(n).alias("table_name"), "n_rows") for n in REPORTS]
    return reduce(DataFrame.unionByName, counts)


def movie_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the nine reports in a new database located in the run folder."""
    database = f"movie_reports_{uuid.uuid4().hex[:10]}"
    location = run_dir(spark, "movie_reports")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    t = _tables(spark, data_dir, ["genres", "hasagenre", "ratings", "movies"])
    return save_reports(spark, report_frames(t["genres"], t["hasagenre"], t["ratings"], t["movies"]), database)
