"""Taxi hot-spot jobs over a folder of tables, and the command that runs both analyses.

Command line::

    python -m tessera.plans.hotspots --trips PATH --zones PATH --out DIR [--format parquet|csv]

reads the trip feed and the rectangle file (Parquet tables, or the headerless
``;``-separated trip text and tab-separated rectangle text), writes the hot-zone
counts to ``DIR/hot_zones`` and the ranked hot cells to ``DIR/hot_cells``, and
reports rejected rectangles in ``DIR/invalid_rectangles``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import hotcells as hc
from tessera.operators import trips as tr
from tessera.operators import zones as zn
from tessera.session import build_session, checkpoint_root, run_dir
from tessera.sources.tables import read_table, read_tables
from tessera.sources.text import read_rectangles, read_trip_feed


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trip_points(read_table(spark, data_dir, "trips"))


def trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trip_calendar(read_table(spark, data_dir, "trips"))


def trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trip_cells(read_table(spark, data_dir, "trips"))


def trip_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trip_hourly_volume(read_table(spark, data_dir, "trips"))


def taxi_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.taxi_shift_sessions(read_table(spark, data_dir, "trips"), gap_minutes=30)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.cell_counts(read_table(spark, data_dir, "trips"))


def grid_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.grid_moments(hc.cell_counts(read_table(spark, data_dir, "trips")))


def neighbor_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.neighbor_sums(hc.cell_counts(read_table(spark, data_dir, "trips")))


def cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.cell_scores(read_table(spark, data_dir, "trips"))


def standard_gi_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.standard_gi_star(read_table(spark, data_dir, "trips"))


def hot_cells_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.hot_cells_top(read_table(spark, data_dir, "trips"), k=50)


def hot_cells_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.hot_cells_by_month(read_table(spark, data_dir, "trips"))


def hot_cell_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return hc.hot_cell_clusters(read_table(spark, data_dir, "trips"), threshold=1.96)


def zone_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every rectangle; invalid ones are also written to a quarantine folder."""
    bounds = zn.zone_bounds(read_table(spark, data_dir, "zones"))
    out = run_dir(spark, "zone_bounds")
    bounds.write.mode("overwrite").partitionBy("valid").parquet(out)
    stored = spark.read.schema("rectangle string, xmin double, ymin double, xmax double, ymax double, valid boolean")
    return stored.parquet(out).select("rectangle", *zn.BOUNDS, "valid")


def points_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return zn.points_in_zones(trips, zones)


def zone_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return zn.zone_daily_counts(trips, zones)


def zone_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return zn.zone_trip_stats(trips, zones)


def approx_distinct_taxis_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return zn.approx_distinct_taxis_per_zone(trips, zones)


def zone_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_hot_cells(*read_tables(spark, data_dir, "trips", "zones"))


def zone_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return zn.zone_overlap_pairs(read_table(spark, data_dir, "zones"))


# ---------------------------------------------------------------------------
# The two analyses with their outputs.

def run_hot_zones(trips: DataFrame, zones: DataFrame, out_dir: str) -> DataFrame:
    """Write rejected rectangles and the per-rectangle counts (in rectangle order); return the counts."""
    spark = trips.sparkSession
    bounds = zn.zone_bounds(zones)
    bounds.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/invalid_rectangles")
    zn.hot_zones(trips, zones).write.mode("overwrite").parquet(f"{out_dir}/hot_zones")
    return spark.read.parquet(f"{out_dir}/hot_zones").orderBy("rectangle")


def run_hot_cells(trips: DataFrame, out_dir: str) -> DataFrame:
    """Write every occupied cell ranked hottest first; return them in that order.

    The cells are written with their score so the order can be restored on read; the
    sorted write is range-partitioned, so part files follow the ranking.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    # The scores hold at most one row per grid cell; checkpointing them lets the sorted
    # write sample and write them without computing them twice.
    scores = hc.cell_scores(trips).checkpoint()
    scores.orderBy(*hc.hot_order()).write.mode("overwrite").parquet(f"{out_dir}/hot_cells")
    return spark.read.parquet(f"{out_dir}/hot_cells").orderBy(*hc.hot_order()).select(*hc.CELL)


def hot_zone_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per valid rectangle, by rectangle text; rejected rectangles are reported, not fatal."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return run_hot_zones(trips, zones, run_dir(spark, "hot_zone_analysis"))


def hot_cell_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied space-time cells ranked by the Getis-Ord style score, hottest first."""
    return run_hot_cells(read_table(spark, data_dir, "trips"), run_dir(spark, "hot_cell_analysis"))


def read_inputs(spark: SparkSession, trips_path: str, zones_path: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    if fmt == "csv":
        return read_trip_feed(spark, trips_path), read_rectangles(spark, zones_path)
    return spark.read.parquet(trips_path), spark.read.parquet(zones_path)


def run_hotspots(spark: SparkSession, trips_path: str, zones_path: str, out_dir: str,
                 fmt: str = "parquet") -> DataFrame:
    """Run both analyses and return ``(analysis, output, rows)`` for what was written."""
    trips, zones = read_inputs(spark, trips_path, zones_path, fmt)
    zones_out = run_hot_zones(trips, zones, out_dir)
    cells_out = run_hot_cells(trips, out_dir)

    def summary(name: str, df: DataFrame, path: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("analysis"), F.lit(path).alias("output"), "rows")

    return summary("hot_zones", zones_out, f"{out_dir}/hot_zones").unionByName(
        summary("hot_cells", cells_out, f"{out_dir}/hot_cells"))


def hotspot_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command's work on the ``trips`` and ``zones`` tables of ``data_dir``."""
    return run_hotspots(spark, f"{data_dir}/trips.parquet", f"{data_dir}/zones.parquet",
                        run_dir(spark, "hotspots"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the hot-zone and hot-cell analyses.")
    parser.add_argument("--trips", required=True)
    parser.add_argument("--zones", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    run_hotspots(spark, args.trips, args.zones, args.out, args.format).show(truncate=False)


if __name__ == "__main__":
    main()
