"""Trip parsing, hot cells and zones against their SQL statements and hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck_rows
from tessera.functions.parsing import parse_pickup_time, parse_point
from tessera.operators import hotcells as hc
from tessera.operators import trips as tr
from tessera.plans import hotspots as jobs


def test_point_and_time_parsing_edge_cases(spark):
    rows = [("(-73.985,40.755)", "2024-01-05 13:10:00"), ("( -73.985 , 40.755 )", "2024-12-31 00:00:00.000"),
            ("(,)", "2024-02-30 00:00:00"), ("N/A", "2024-01-05T13:10:00"), ("(1.5)", "2024-1-5 13:10:00"),
            (None, None), ("", ""), ("(1.5d,2)", "2024-01-05 24:00:00")]
    df = spark.createDataFrame(rows, "p string, t string")
    p, t = parse_point(F.col("p")), parse_pickup_time(F.col("t"))
    got = df.select(p["lon"], p["lat"], F.dayofmonth(t), F.dayofyear(t)).collect()
    assert tuple(got[0]) == (-73.985, 40.755, 5, 5)
    assert tuple(got[1]) == (-73.985, 40.755, 31, 366)
    for r in got[2:]:
        assert tuple(r) == (None, None, None, None)


def test_cells_floor_not_truncate_and_months_fold(spark):
    trips = spark.createDataFrame(
        [(1, "(-73.985,40.755)", "2024-01-05 13:10:00"), (2, "(-73.985,40.755)", "2024-02-05 09:00:00")],
        "trip_id bigint, pickup_point string, pickup_time string")
    assert [tuple(r) for r in hc.cell_counts(trips).collect()] == [(-7399, 4075, 5, 2)]


def test_isolated_cell_has_one_neighbour_and_grid_edges(spark):
    counts = spark.createDataFrame([(-7450, 4050, 1, 3), (-7400, 4070, 31, 1), (-7400, 4070, 1, 1)],
                                   "x int, y int, z int, n long")
    got = {(r.x, r.y, r.z): (r.neighbors, r.neighbor_sum) for r in hc.neighbor_sums(counts).collect()}
    assert got == {(-7450, 4050, 1): (1, 3), (-7400, 4070, 31): (1, 1), (-7400, 4070, 1): (1, 1)}


def test_no_points_in_grid_gives_no_scores(spark):
    trips = spark.createDataFrame([(1, "(0,0)", "2024-01-05 13:10:00")],
                                  "trip_id bigint, pickup_point string, pickup_time string")
    assert hc.cell_scores(trips).count() == 0
    moments = hc.grid_moments(hc.cell_counts(trips)).collect()
    assert [tuple(r) for r in moments] == [(102951, 0, 0, 0.0, 0.0)]


def test_clusters_match_brute_force(spark, sf001):
    got = jobs.hot_cell_clusters(spark, sf001)
    rows = [tuple(r) for r in got.collect()]
    hot = {(r[0], r[1], r[2]) for r in duck_rows(
        f"WITH {hc._SCORES_CTE} SELECT x, y, z FROM scores WHERE zscore >= 1.96", sf001)}
    assert {(r[0], r[1], r[2]) for r in rows} == hot
    # Union-find over all adjacent pairs, in plain Python, as the independent answer.
    parent = {c: c for c in hot}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a in hot:
        for b in hot:
            if all(abs(i - j) <= 1 for i, j in zip(a, b)):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for c in hot:
        members.setdefault(find(c), []).append(c)
    expected = [(*c, *min(members[find(c)]), len(members[find(c)])) for c in hot]
    assert_same_rows(rows, expected)


def test_clusters_follow_long_chains(spark):
    cells = spark.createDataFrame([(i, 0, 1) for i in range(40)] + [(100, 100, 5)], "x int, y int, z int")
    labels = {(r.x, r.y, r.z): tuple(r.label) for r in hc.connected_cells(cells).collect()}
    assert all(labels[(i, 0, 1)] == (0, 0, 1) for i in range(40))
    assert labels[(100, 100, 5)] == (100, 100, 5)


def test_by_month_scores_each_month_alone(spark, sf001):
    by_month = jobs.hot_cells_by_month(spark, sf001)
    months = [r[0] for r in by_month.select("month").distinct().collect()]
    assert len(months) >= 2
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    one = months[0]
    alone = hc.cell_scores(trips.where(F.substring(tr.parse_pickup_time(F.col("pickup_time")).cast("string"), 1, 7)
                                       == one))
    expect = [tuple(r) for r in alone.collect()]
    got = [tuple(r)[1:] for r in by_month.where(F.col("month") == one).collect()]
    assert_same_rows(got, expect)


def test_zone_join_reads_and_parses_trips_once(spark, sf001):
    plan = jobs.points_in_zones(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("trips.parquet") == 1 and "BroadcastHashJoin" in plan
    parsing = [line for line in plan.splitlines() if "pickup_point" in line and "Scan" not in line]
    assert len(parsing) == 1 and "Filter" not in parsing[0]
