"""Batch ingestion jobs: the clean trips table, the business table and the ratings store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import movies as mv
from tessera.operators import trips_ingest as ti
from tessera.operators.trips import PARSED_TRIPS_CTE
from tessera.session import run_dir
from tessera.sources.tables import SCHEMAS, read_table
from tessera.sources.upsert import merge_keyed, read_keyed, write_keyed

RATING_COLUMNS = ["userid", "movieid", "rating", "timestamp"]


#: Stored trips: the feed's columns, the parsed ones, and the two folder levels.
STORED_TRIPS = T.StructType([*SCHEMAS["trips"].fields,
                             *[T.StructField(n, t) for n, t in [
                                 ("pickup_ts", T.TimestampNTZType()), ("lon", T.DoubleType()), ("lat", T.DoubleType()),
                                 ("reason", T.StringType()), ("outcome", T.StringType()),
                                 ("pickup_date", T.DateType())]]])


def ingest_trips(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean trips and the quarantine, each to its own folder; return the clean table.

    ``out_dir/trips/outcome=clean`` holds the clean trips by pickup date and ``outcome=rejected`` the
    others with their ``reason``; one pass over the feed writes both. Both are overwritten, so a rerun
    over the same feed yields the same table.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    classified = (ti.classify(ti.current_versions(feed.select(*ti.FEED_COLUMNS)))
                  .withColumn("outcome", outcome).withColumn("pickup_date", F.to_date("pickup_ts")))
    # Range-partitioning on (date, trip) gives each task a contiguous run of dates, so the
    # number of files grows with tasks plus dates rather than tasks times dates.
    (classified.repartitionByRange("pickup_date", "trip_id")
     .write.mode("overwrite").partitionBy("outcome", "pickup_date").parquet(f"{out_dir}/trips"))
    stored = feed.sparkSession.read.schema(STORED_TRIPS).parquet(f"{out_dir}/trips")
    return stored.where(F.col("outcome") == "clean").select(*ti.CLEAN_COLUMNS)


def trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_trips(read_table(spark, data_dir, "trips"), run_dir(spark, "trips_ingest"))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ti.trip_flows(read_table(spark, data_dir, "trips"))


def taxi_idle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ti.taxi_idle_times(read_table(spark, data_dir, "trips"))


def store_ratings(base: DataFrame, path: str) -> None:
    """Write the ratings store: the current rating per (user, movie) of ``base``."""
    write_keyed(mv.latest_ratings(base), path)


def merge_ratings(batch: DataFrame, path: str) -> None:
    """Upsert a batch of rating rows by (user, movie); the latest row wins, as in :func:`latest_ratings`."""
    merge_keyed(batch.select(*RATING_COLUMNS), path, mv.latest_ratings)


def read_ratings_store(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, SCHEMAS["ratings"]).select(*RATING_COLUMNS)


TRIPS_INGEST_SQL = (
    f"WITH latest AS ({ti._LATEST}), " + PARSED_TRIPS_CTE.replace("FROM trips)", "FROM latest)")
    + " SELECT trip_id, medallion, vendor_id, pickup_ts, lon, lat, fare_amount, received_at FROM parsed"
    + " WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL")
