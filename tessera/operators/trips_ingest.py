"""Cleaning the raw trip feed into one current, parsed record per trip.

The feed redelivers records and sends corrections with the same ``trip_id`` and a
later ``received_at``; rows equal in both are identical. The current version of a
trip is its row with the greatest ``received_at``, found with a ``max`` over a struct
led by ``received_at`` -- a partial aggregate, so repeats collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.grid import STUDY_GRID, Grid
from tessera.functions.parsing import parse_pickup_time, parse_point
from tessera.functions.sessions import time_slot
from tessera.operators.trips import whole_seconds

CLEAN_COLUMNS = ["trip_id", "medallion", "vendor_id", "pickup_ts", "lon", "lat", "fare_amount", "received_at"]
FEED_COLUMNS = ["trip_id", "vendor_id", "medallion", "pickup_time", "dropoff_time", "passenger_count",
                "trip_distance", "pickup_point", "dropoff_point", "fare_amount", "received_at"]


def current_versions(feed: DataFrame) -> DataFrame:
    """One row per ``trip_id``: the one with the greatest ``received_at``."""
    others = [c for c in feed.columns if c not in ("trip_id", "received_at")]
    return (feed.groupBy("trip_id").agg(F.max(F.struct("received_at", *others)).alias("v"))
            .select("trip_id", *[F.col(f"v.{c}").alias(c) for c in feed.columns if c != "trip_id"]))


def classify(trips: DataFrame) -> DataFrame:
    """Trips with parsed ``pickup_ts``, ``lon``, ``lat`` and ``reason`` (NULL when valid,
    else ``bad_point``, ``bad_time`` or ``bad_point_and_time``)."""
    parsed = trips.select("*", parse_pickup_time("pickup_time").alias("pickup_ts"), parse_point("pickup_point").alias("_point"))
    no_point, no_time = F.col("_point").isNull(), F.col("pickup_ts").isNull()
    reason = (F.when(no_point & no_time, F.lit("bad_point_and_time"))
              .when(no_point, F.lit("bad_point")).when(no_time, F.lit("bad_time")))
    return parsed.select("*", F.col("_point.lon").alias("lon"), F.col("_point.lat").alias("lat"), reason.alias("reason")).drop("_point")


def _where_parsed(classified: DataFrame, condition: Column) -> DataFrame:
    """Rows that meet a condition on parsed columns. Spark moves no filter below a row id, so the parsing is not copied into it."""
    numbered = classified.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(condition & (F.col("_row") >= 0)).drop("_row")


def clean_trips(classified: DataFrame) -> DataFrame:
    return _where_parsed(classified, F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    return _where_parsed(classified, F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def trip_flows(feed: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Current trips from each pickup cell to each drop-off cell, with their share of the pickup cell's
    trips and mean distance. Trips with an unreadable point or a cell outside the grid are left out."""
    points = feed.select("trip_id", "received_at", "trip_distance", parse_point("pickup_point").alias("a"),
                         parse_point("dropoff_point").alias("b"))
    # Parsed before the versions are compared: a filter on the cells then can't take copies of the parsing with it.
    cells = current_versions(points.select(
        "trip_id", "received_at", "trip_distance", grid.cell_x(F.col("a.lon")).alias("from_x"),
        grid.cell_y(F.col("a.lat")).alias("from_y"), grid.cell_x(F.col("b.lon")).alias("to_x"),
        grid.cell_y(F.col("b.lat")).alias("to_y")))
    day = F.lit(grid.min_z)
    flows = (cells.where(grid.contains(F.col("from_x"), F.col("from_y"), day)
                         & grid.contains(F.col("to_x"), F.col("to_y"), day))
             .groupBy("from_x", "from_y", "to_x", "to_y")
             .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("trip_distance").alias("avg_distance")))
    leaving = F.sum("n_trips").over(Window.partitionBy("from_x", "from_y"))
    return flows.select("from_x", "from_y", "to_x", "to_y", "n_trips", (F.col("n_trips") / leaving).alias("share"),
                        "avg_distance")


def taxi_idle_times(feed: DataFrame, limit_minutes: int = 30, grid: Grid = STUDY_GRID) -> DataFrame:
    """Per drop-off cell, how many drop-offs a new pickup of the same taxi follows within the limit, and how soon.

    Columns: ``x, y, n_dropoffs, n_followed, avg_wait`` (seconds). Pickups are those of other current trips, wherever
    they are; drop-offs without a readable time or a cell of the grid are left out. Time is cut into slots as long as
    the limit. A drop-off looks for pickups in its own slot and the next, so a taxi with very many trips is spread
    over its slots, and pickups at the same time are one row.
    """
    limit = limit_minutes * 60
    parsed = feed.select("trip_id", "received_at", "medallion", parse_pickup_time("pickup_time").alias("up"),
                         parse_pickup_time("dropoff_time").alias("off"), parse_point("dropoff_point").alias("p"))
    # Parsed before the versions are compared: filters on times and cells then can't take copies of the parsing with them.
    trips = current_versions(parsed.select(
        "trip_id", "received_at", "medallion", whole_seconds(F.col("up")).alias("picked"), whole_seconds(F.col("off")).alias("dropped"),
        grid.cell_x(F.col("p.lon")).alias("x"), grid.cell_y(F.col("p.lat")).alias("y")))
    pickups = (trips.where(F.col("medallion").isNotNull() & F.col("picked").isNotNull())
               .groupBy("medallion", F.col("picked").alias("time")).agg(F.count(F.lit(1)).alias("n")))
    slot = time_slot(F.col("time"), limit)
    pickups = pickups.select("medallion", F.explode(F.array(slot - limit, slot)).alias("slot"), "time", "n")
    drops = (trips.select("medallion", F.col("dropped").alias("time"), "picked", "x", "y")
             .where(F.col("time").isNotNull() & grid.contains(F.col("x"), F.col("y"), F.lit(grid.min_z))))
    events = pickups.unionByName(drops.withColumn("slot", slot), allowMissingColumns=True)

    # From late to early, the last pickup passed is the next one in time. A trip's own pickup can only come after its
    # drop-off where the times are mixed up; if no other trip shares it, the one after it counts.
    backwards = Window.partitionBy("medallion", "slot").orderBy(F.desc("time"), F.col("n").isNull())
    is_pickup = F.col("n").isNotNull()
    after = F.last(F.when(is_pickup, F.col("time")), ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    passed = F.last(F.when(is_pickup, F.struct("time", "n", "after")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("after", after).withColumn("next", passed).where(~is_pickup)
    alone = F.col("next.time").eqNullSafe(F.col("picked")) & (F.col("next.n") == 1)
    wait = F.when(alone, F.col("next.after")).otherwise(F.col("next.time")) - F.col("time")
    return (found.select("x", "y", F.when(F.col("medallion").isNotNull() & (wait <= limit), wait).alias("wait"))
            .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_dropoffs"), F.count("wait").alias("n_followed"), F.avg("wait").alias("avg_wait")))


_LATEST = "SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1"


def _time_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match(left({column}, 19), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
            f" THEN epoch(TRY_CAST(left({column}, 19) AS TIMESTAMP)) END")


TAXI_IDLE_TIMES_SQL = f"""
WITH latest AS ({_LATEST}),
t AS (SELECT trip_id, medallion, {_time_sql("pickup_time")} AS picked, {_time_sql("dropoff_time")} AS dropped,
             string_split(replace(replace(dropoff_point, '(', ''), ')', ''), ',') AS p FROM latest),
d AS (SELECT *, floor(TRY_CAST(trim(p[1]) AS DOUBLE) / 0.01::DOUBLE)::INTEGER AS x,
             floor(TRY_CAST(trim(p[2]) AS DOUBLE) / 0.01::DOUBLE)::INTEGER AS y
      FROM t WHERE len(p) = 2 AND dropped IS NOT NULL),
w AS (SELECT d.trip_id, any_value(d.x) AS x, any_value(d.y) AS y, min(n.picked - d.dropped) AS wait
      FROM d LEFT JOIN t n ON n.medallion = d.medallion AND n.trip_id <> d.trip_id
                              AND n.picked BETWEEN d.dropped AND d.dropped + 1800
      WHERE d.x BETWEEN -7450 AND -7370 AND d.y BETWEEN 4050 AND 4090 GROUP BY d.trip_id)
SELECT x, y, count(*) AS n_dropoffs, count(wait) AS n_followed, avg(wait) AS avg_wait FROM w GROUP BY x, y
"""
