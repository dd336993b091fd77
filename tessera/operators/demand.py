"""Hourly taxi demand per grid cell: a seasonal count model learned from past pickups.

Expected pickups are a cell's mean per hour times a factor for the hour of the week. A cell's own factor is
drawn towards that of the whole area by as much as its counts are thin, and the area's towards one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import STUDY_GRID, Grid
from tessera.functions.parsing import parse_pickup_time, parse_point
from tessera.operators.trips import hour_start
from tessera.operators.trips_ingest import current_versions

HOURS_A_WEEK = 168


def hours_since(ts: Column, origin: str) -> Column:
    """Whole hours from ``origin`` to a TIMESTAMP_NTZ."""
    return F.timestamp_diff("HOUR", F.lit(origin).cast("timestamp_ntz"), ts)


def cell_hours(feed: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Current trips counted per grid cell and clock hour: ``x, y, hour_start, n``; empty hours have no row."""
    parsed = feed.select("trip_id", "received_at", parse_point("pickup_point").alias("p"), parse_pickup_time("pickup_time").alias("ts"))
    # Parsed before the versions are compared: the filter on cells and hours then can't take copies of the parsing with it.
    cells = current_versions(parsed.select("trip_id", "received_at", grid.cell_x(F.col("p.lon")).alias("x"),
                                           grid.cell_y(F.col("p.lat")).alias("y"), hour_start(F.col("ts")).alias("hour_start")))
    inside = grid.contains(F.col("x"), F.col("y"), F.lit(grid.min_z)) & F.col("hour_start").isNotNull()
    return cells.where(inside).groupBy("x", "y", "hour_start").agg(F.count(F.lit(1)).alias("n"))


def fit_demand(counts: DataFrame, start: str, hours: int, cell_weight: float = 30.0, area_weight: float = 300.0) -> DataFrame:
    """The model, one row per cell and hour of the week: ``x, y, slot, mean, rate``.

    ``counts`` are those of the ``hours`` clock hours from ``start``. ``mean`` is the cell's count per hour, empty
    hours included, and ``rate`` the expected count in that slot. The weights are in pickups: a slot with as many
    expected pickups believes its own counts and the wider average in equal parts.
    """
    slots = F.explode(F.sequence(F.lit(0), F.lit(HOURS_A_WEEK - 1))).alias("slot")
    # How often each slot occurs in the training hours.
    times = F.floor((F.lit(hours - 1) - F.col("slot")) / HOURS_A_WEEK) + 1
    by_slot = counts.groupBy("x", "y", (hours_since(F.col("hour_start"), start) % HOURS_A_WEEK).cast("int").alias("slot")).agg(F.sum("n").alias("n"))
    cells = by_slot.groupBy("x", "y").agg((F.sum("n") / hours).alias("mean"))
    total = cells.agg(F.sum("mean")).scalar()
    area = by_slot.groupBy("slot").agg(F.sum("n").alias("n"))
    area = (counts.sparkSession.range(1).select(slots).join(area, "slot", "left")
            .select("slot", ((F.coalesce("n", F.lit(0)) + area_weight) / (total * times + area_weight)).alias("season")))
    expected = F.col("mean") * times
    own = (F.coalesce("n", F.lit(0)) + cell_weight * F.col("season")) / (expected + cell_weight)
    return (cells.select("*", slots).join(F.broadcast(area), "slot").join(by_slot, ["x", "y", "slot"], "left")
            .select("x", "y", "slot", "mean", (F.col("mean") * own).alias("rate")))


def forecast(model: DataFrame, start: str, first: str, hours: int) -> DataFrame:
    """``x, y, hour_start, prediction, mean`` for every cell of the model and each of ``hours`` hours from ``first``.

    ``start`` is the hour that the model's slots count from.
    """
    begin = F.lit(first).cast("timestamp_ntz")
    early = F.pmod(F.col("slot") - hours_since(begin, start), F.lit(HOURS_A_WEEK)).cast("int")  # the slot's first hour from there
    own = F.when(early < hours, F.sequence(early, F.lit(hours - 1), F.lit(HOURS_A_WEEK)))
    return model.select("x", "y", "rate", "mean", F.explode(own).alias("h")).select(
        "x", "y", F.timestamp_add("HOUR", F.col("h"), begin).alias("hour_start"), F.col("rate").alias("prediction"), "mean")


def forecast_error(predicted: DataFrame, counts: DataFrame) -> DataFrame:
    """Root mean squared errors over all predicted hours: ``n_rows, rmse_model, rmse_mean``, the second of the cells' means."""
    truth = predicted.join(counts, ["x", "y", "hour_start"], "left").withColumn("n", F.coalesce("n", F.lit(0)))

    def error(name: str) -> Column:
        return F.sqrt(F.avg((F.col(name) - F.col("n")) ** 2))
    return truth.agg(F.count(F.lit(1)).alias("n_rows"), error("prediction").alias("rmse_model"), error("mean").alias("rmse_mean"))
