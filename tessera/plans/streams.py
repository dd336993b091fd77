"""Streaming jobs over a folder of tables: each table file is streamed as it stands and the
job is run until all available input is processed (``availableNow``); the final
result is read back from the job's sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.trips import PARSED_TRIPS_CTE
from tessera.session import run_dir
from tessera.sources.tables import read_tables
from tessera.streaming import jobs


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The glob lets a single table file act as the folder the stream watches.
    return jobs.read_stream(spark, f"{data_dir.rstrip('/')}/{table}.parque[t]", table)


def ratings_stream_genre_average(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_genre_average")
    hasagenre, genres = read_tables(spark, data_dir, "hasagenre", "genres")
    jobs.wait(jobs.genre_average(_source(spark, data_dir, "ratings"), hasagenre, genres, f"{root}/out",
                                 f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def ratings_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_dedupe")
    jobs.wait(jobs.dedupe(_source(spark, data_dir, "ratings"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def trips_stream_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_cells")
    jobs.wait(jobs.cell_counts(_source(spark, data_dir, "trips"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def trips_stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_zones")
    (zones,) = read_tables(spark, data_dir, "zones")
    jobs.wait(jobs.zone_counts(_source(spark, data_dir, "trips"), zones, f"{root}/out", f"{root}/checkpoint"))
    return jobs.read_zone_counts(spark, f"{root}/out")


def trips_stream_hourly_late(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_hourly")
    jobs.wait(jobs.hourly_late(_source(spark, data_dir, "trips"), f"{root}/out", f"{root}/late",
                               f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def trips_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_ingest")
    jobs.wait(jobs.ingest(_source(spark, data_dir, "trips"), f"{root}/store", f"{root}/quarantine",
                          f"{root}/checkpoint"))
    return jobs.clean_store(spark, f"{root}/store")


# ---------------------------------------------------------------------------
# SQL statements of the results: once all input is processed, each stream equals a batch query.

RATINGS_STREAM_DEDUPE_SQL = "SELECT DISTINCT userid, movieid, rating, timestamp FROM ratings"

TRIPS_STREAM_HOURLY_LATE_SQL = f"""
WITH {PARSED_TRIPS_CTE},
w AS (SELECT date_trunc('hour', pickup_ts) AS window_start,
             received_at > CAST(date_trunc('hour', pickup_ts) + INTERVAL 3 HOUR AS TIMESTAMPTZ) AS late
      FROM parsed WHERE pickup_ts IS NOT NULL)
SELECT window_start, count(*) FILTER (WHERE NOT late) AS n_on_time, count(*) FILTER (WHERE late) AS n_late
FROM w GROUP BY window_start
"""
