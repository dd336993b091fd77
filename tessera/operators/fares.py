"""Expected taxi fares: a robust linear tariff over distance and duration, learned from past trips.

The Huber loss makes wrong charges in the training trips count little, so they need no removal beforehand.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_pickup_time
from tessera.operators.trips import whole_seconds
from tessera.operators.trips_ingest import current_versions


def metered_trips(feed: DataFrame) -> DataFrame:
    """Current trips whose length is known: ``trip_id, picked, distance, minutes, fare_amount``.

    Left out are trips without two readable times, with a drop-off before the pickup, or with a distance that is
    NULL, negative or not finite.
    """
    trips = current_versions(feed.select("trip_id", "received_at", "pickup_time", "dropoff_time", "trip_distance", "fare_amount"))
    timed = trips.select("trip_id", parse_pickup_time("pickup_time").alias("picked"), parse_pickup_time("dropoff_time").alias("dropped"),
                         F.col("trip_distance").alias("distance"), "fare_amount")
    minutes = (whole_seconds(F.col("dropped")) - whole_seconds(F.col("picked"))) / 60
    return (timed.select("trip_id", "picked", "distance", minutes.alias("minutes"), "fare_amount")
            .where((F.col("minutes") >= 0) & (F.col("distance") >= 0) & (F.col("distance") < float("inf"))))


def fit_fares(trips: DataFrame) -> PipelineModel | None:
    """The tariff learned from trips with a finite fare, or None if there are none."""
    charged = trips.where(F.abs("fare_amount") < float("inf"))
    if charged.isEmpty():
        return None
    features = VectorAssembler(inputCols=["distance", "minutes"], outputCol="features")
    tariff = LinearRegression(featuresCol="features", labelCol="fare_amount", predictionCol="expected", loss="huber", maxIter=200)
    return PipelineModel([features, tariff.fit(features.transform(charged))])


def expected_fares(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """``trip_id, fare_amount, expected_fare`` for every trip; expected fares are never negative, and 0 without a model."""
    priced = model.transform(trips) if model else trips.withColumn("expected", F.lit(0.0))
    return priced.select("trip_id", "fare_amount", F.greatest(F.col("expected"), F.lit(0.0)).alias("expected_fare"))


def fare_error(checked: DataFrame, past: DataFrame) -> DataFrame:
    """Median absolute errors ``n_trips, error, baseline_error``, the second with the median past fare for every trip."""
    usual = past.agg(F.percentile_approx("fare_amount", 0.5, 10000)).scalar()

    def error(expected: Column) -> Column:
        return F.percentile_approx(F.abs(expected - F.col("fare_amount")), 0.5, 10000)
    return checked.select("*", usual.alias("usual")).agg(
        F.count("fare_amount").alias("n_trips"), error(F.col("expected_fare")).alias("error"), error(F.col("usual")).alias("baseline_error"))
