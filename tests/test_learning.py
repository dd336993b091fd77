"""Rating prediction is judged on held-out ratings; recommendations never repeat rated movies."""

from __future__ import annotations

from table_checks import filters_that_parse
from tessera.operators import demand, fares


def test_demand_forecast_beats_the_mean_of_each_cell(spark):
    """Made-up pickups with rush hours: the model predicts later weeks better than a flat mean, for every hour once."""
    counts = spark.range(24 * 70).selectExpr("id", "timestamp_ntz '2023-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id AS int)) AS hour_start",
                                             "50 * IF(id % 24 BETWEEN 7 AND 9, 6 + id % 3, id % 2) AS n").where("n > 0")
    counts = counts.selectExpr("1 AS x", "2 AS y", "hour_start", "n").unionAll(counts.where("id % 24 = 8").selectExpr("3", "2", "hour_start", "1"))
    start, later = "2023-01-01 00:00:00", "2023-02-26 00:00:00"
    model = demand.fit_demand(counts.where(f"hour_start < timestamp_ntz '{later}'"), start, 24 * 56)
    predicted = demand.forecast(model, start, later, 24 * 14)
    assert predicted.select("x", "y", "hour_start").distinct().count() == predicted.count() == 2 * 24 * 14
    assert predicted.where("prediction IS NULL OR prediction < 0").count() == 0
    report = demand.forecast_error(predicted, counts).first()
    assert report.rmse_model < 0.5 * report.rmse_mean
    assert demand.forecast(demand.fit_demand(counts.limit(0), start, 24), start, later, 24).count() == 0


def test_metered_trips_take_the_last_version_with_sound_times_and_distance(spark):
    """Made-up feed rows: a correction, and one trip for each reason to leave it out."""
    at, end = "2023-06-01 10:00:00", "2023-06-01 10:10:30.000"
    rows = [(1, 1, at, end, 2.0, 9.0), (1, 2, at, end, 2.5, None), (1, 2, at, end, 2.5, None), (2, 1, at, at, 0.0, -4.0),
            (3, 1, end, at, 1.0, 5.0), (4, 1, at, None, 1.0, 5.0), (5, 1, "2023-02-30 10:00:00", end, 1.0, 5.0),
            (6, 1, at, end, None, 5.0), (7, 1, at, end, -1.0, 5.0), (8, 1, at, end, float("nan"), 5.0),
            (9, 1, at, end, 1.0, 5.0), (9, 2, at, "", 1.0, 5.0)]
    feed = spark.createDataFrame(rows, "trip_id long, received_at long, pickup_time string, dropoff_time string, "
                                       "trip_distance double, fare_amount double")
    got = {r.trip_id: (r.distance, r.minutes, r.fare_amount) for r in fares.metered_trips(feed).collect()}
    assert got == {1: (2.5, 10.5, None), 2: (0.0, 0.0, -4.0)}
    assert fares.metered_trips(feed.limit(0)).count() == 0


def test_tariff_is_found_despite_wrong_charges(spark):
    """Made-up fares of 3 + 2 a mile + 0.5 a minute, a tenth of them wrong by far."""
    trips = spark.range(2000).selectExpr("id AS trip_id", "id % 17 / 2D AS distance", "id % 23 * 1D AS minutes").selectExpr(
        "*", "IF(trip_id % 10 = 3, 900D, 3 + 2 * distance + 0.5 * minutes) AS fare_amount")
    off = fares.expected_fares(fares.fit_fares(trips), trips).where("trip_id % 10 <> 3").selectExpr("max(abs(expected_fare - fare_amount))").first()[0]
    assert off < 1
    # One trip is enough to learn from; without any there is nothing to expect.
    assert fares.expected_fares(fares.fit_fares(trips.limit(1)), trips).where("expected_fare >= 0 AND NOT isnan(expected_fare)").count() == 2000
    assert fares.fit_fares(trips.limit(0)) is None
    assert fares.expected_fares(None, trips).where("expected_fare = 0").count() == 2000


def test_cell_hours_parse_no_text_in_filters(spark, sf001):
    assert not filters_that_parse(demand.cell_hours(spark.read.parquet(f"{sf001}/trips.parquet")))
