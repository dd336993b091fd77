"""Row-level cleaning of taxi trip records: points, calendar fields and grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grid import STUDY_GRID, Grid
from tessera.functions.parsing import parse_pickup_time, parse_point
from tessera.functions.sessions import number_sessions, time_slot


def with_parsed(trips: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat`` (from ``pickup_point``) and ``pickup_ts`` (from ``pickup_time``).

    Each text is parsed once, in one projection; later expressions only reference the
    parsed columns. Filters on them belong after an aggregate or inside a NULL-tolerant
    expression, so the optimizer does not copy the parsing into a scan filter.
    """
    parsed = trips.select("*", parse_point(F.col("pickup_point")).alias("_pt"),
                          parse_pickup_time(F.col("pickup_time")).alias("pickup_ts"))
    return parsed.select(*trips.columns, F.col("_pt.lon").alias("lon"), F.col("_pt.lat").alias("lat"),
                         "pickup_ts")


NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

#: SQL common-table expressions defining ``parsed``: trips plus ``lon``, ``lat`` and ``pickup_ts``.
PARSED_TRIPS_CTE = f"""
p0 AS (SELECT *, string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',') AS parts,
              substr(pickup_time, 1, 19) AS t19 FROM trips),
p1 AS (SELECT *,
              CASE WHEN regexp_matches(trim(parts[1]), '{NUMBER_RE}') THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS lon0,
              CASE WHEN regexp_matches(trim(parts[2]), '{NUMBER_RE}') THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS lat0,
              CASE WHEN regexp_matches(t19, '{DATETIME_RE}') THEN TRY_STRPTIME(t19, '%Y-%m-%d %H:%M:%S') END AS pickup_ts
       FROM p0),
parsed AS (SELECT *, CASE WHEN len(parts) = 2 AND lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lon0 END AS lon,
                     CASE WHEN len(parts) = 2 AND lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lat0 END AS lat
           FROM p1)"""

#: SQL common-table expression ``cells``: occupied cells of the study grid with their counts ``n``.
CELL_COUNTS_CTE = PARSED_TRIPS_CTE + """,
cells AS (SELECT x, y, z, count(*) AS n FROM (
            SELECT CAST(floor(lon / 0.01::DOUBLE) AS INTEGER) AS x, CAST(floor(lat / 0.01::DOUBLE) AS INTEGER) AS y,
                   CAST(dayofmonth(pickup_ts) AS INTEGER) AS z
            FROM parsed WHERE lon IS NOT NULL AND pickup_ts IS NOT NULL)
          WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31
          GROUP BY x, y, z)"""

TRIP_POINTS_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT trip_id, pickup_point, lon, lat FROM parsed
"""


def trip_points(trips: DataFrame) -> DataFrame:
    """Every trip row with its pickup point text and parsed ``lon``, ``lat`` (NULL when unreadable)."""
    point = parse_point(F.col("pickup_point"))
    return trips.select("trip_id", "pickup_point", point["lon"].alias("lon"), point["lat"].alias("lat"))


TRIP_CALENDAR_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT trip_id, pickup_time, pickup_ts, CAST(dayofmonth(pickup_ts) AS INTEGER) AS day_of_month,
       CAST(dayofyear(pickup_ts) AS INTEGER) AS day_of_year
FROM parsed
"""


def trip_calendar(trips: DataFrame) -> DataFrame:
    """Every trip row with parsed pickup time, day of month and day of year (NULL when unreadable)."""
    ts = parse_pickup_time(F.col("pickup_time"))
    return trips.select("trip_id", "pickup_time", ts.alias("pickup_ts"),
                        F.dayofmonth(ts).alias("day_of_month"), F.dayofyear(ts).alias("day_of_year"))


def binned(trips: DataFrame, grid: Grid = STUDY_GRID, keep: tuple[str, ...] = (),
           in_grid_only: bool = False) -> DataFrame:
    """Cell numbers ``x, y, z`` of every row plus ``keep`` columns; ``z`` is the day of month
    (months fold together). Cells are NULL when the point or time is unreadable, and with
    ``in_grid_only`` also when the cell lies outside the grid."""
    parsed = with_parsed(trips)
    x, y, z = grid.cell_x(F.col("lon")), grid.cell_y(F.col("lat")), F.dayofmonth("pickup_ts")
    ok = F.col("lon").isNotNull() & F.col("pickup_ts").isNotNull()
    if in_grid_only:
        ok = ok & grid.contains(x, y, z)
    return parsed.select(*keep, F.when(ok, x).alias("x"), F.when(ok, y).alias("y"), F.when(ok, z).alias("z"))


TRIP_CELLS_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT trip_id,
       CASE WHEN lon IS NOT NULL AND pickup_ts IS NOT NULL THEN CAST(floor(lon / 0.01::DOUBLE) AS INTEGER) END AS x,
       CASE WHEN lon IS NOT NULL AND pickup_ts IS NOT NULL THEN CAST(floor(lat / 0.01::DOUBLE) AS INTEGER) END AS y,
       CASE WHEN lon IS NOT NULL AND pickup_ts IS NOT NULL THEN CAST(dayofmonth(pickup_ts) AS INTEGER) END AS z
FROM parsed
"""


def trip_cells(trips: DataFrame, grid: Grid = STUDY_GRID) -> DataFrame:
    """Every trip row with its space-time cell; all three NULL unless point and time are readable."""
    return binned(trips, grid, keep=("trip_id",))


TRIP_HOURLY_VOLUME_SQL = f"""
WITH {PARSED_TRIPS_CTE}
SELECT date_trunc('hour', pickup_ts) AS hour_start, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips
FROM parsed WHERE pickup_ts IS NOT NULL GROUP BY 1
"""


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, built from its fields (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def trip_hourly_volume(trips: DataFrame) -> DataFrame:
    """Per clock hour of valid pickup times: rows and distinct trip ids."""
    ts = parse_pickup_time(F.col("pickup_time"))
    return (trips.select("trip_id", ts.alias("ts")).where(F.col("ts").isNotNull())
            .groupBy(hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("trip_id").alias("n_trips")))


def whole_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 to a time without zone."""
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def taxi_shift_sessions(trips: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each taxi's distinct valid pickup times into sessions at gaps over ``gap_minutes``.

    Repeated times are counted once, map-side; see :mod:`tessera.functions.sessions` for how a taxi
    with a large share of all trips stays small.
    """
    ts = F.col("ts")
    seconds = whole_seconds(ts)
    times = (trips.select("medallion", parse_pickup_time(F.col("pickup_time")).alias("ts"))
             .where(ts.isNotNull() & F.col("medallion").isNotNull()))
    spans = (times.groupBy("medallion", time_slot(seconds, gap_minutes * 60).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.countDistinct("ts").alias("n")))
    return (number_sessions(spans, "medallion", F.expr(f"INTERVAL '{int(gap_minutes)}' MINUTE"))
            .groupBy("medallion", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").alias("n_pickups"))
            .drop("session"))


TAXI_SHIFT_SESSIONS_SQL = f"""
WITH {PARSED_TRIPS_CTE},
t AS (SELECT DISTINCT medallion, pickup_ts AS ts FROM parsed WHERE pickup_ts IS NOT NULL AND medallion IS NOT NULL),
f AS (SELECT medallion, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY medallion ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY medallion ORDER BY ts) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS cut
      FROM t),
s AS (SELECT medallion, ts, sum(cut) OVER (PARTITION BY medallion ORDER BY ts) AS sid FROM f)
SELECT medallion, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_pickups
FROM s GROUP BY medallion, sid
"""

TRIP_FLOWS_SQL = """
WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
p AS (SELECT trip_distance, string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',') AS a,
             string_split(replace(replace(dropoff_point, '(', ''), ')', ''), ',') AS b FROM latest),
c AS (SELECT trip_distance, floor(TRY_CAST(trim(a[1]) AS DOUBLE) / 0.01::DOUBLE)::INTEGER AS from_x,
             floor(TRY_CAST(trim(a[2]) AS DOUBLE) / 0.01::DOUBLE)::INTEGER AS from_y,
             floor(TRY_CAST(trim(b[1]) AS DOUBLE) / 0.01::DOUBLE)::INTEGER AS to_x,
             floor(TRY_CAST(trim(b[2]) AS DOUBLE) / 0.01::DOUBLE)::INTEGER AS to_y
      FROM p WHERE len(a) = 2 AND len(b) = 2)
SELECT from_x, from_y, to_x, to_y, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY from_x, from_y) AS share, avg(trip_distance) AS avg_distance
FROM c WHERE from_x BETWEEN -7450 AND -7370 AND to_x BETWEEN -7450 AND -7370
         AND from_y BETWEEN 4050 AND 4090 AND to_y BETWEEN 4050 AND 4090
GROUP BY from_x, from_y, to_x, to_y
"""
