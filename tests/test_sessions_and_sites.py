"""Rating sessions, trip flows, business sites, searches with a caller's paths, and hot cells by rectangle."""

from __future__ import annotations

from datetime import datetime

import pytest

from table_checks import assert_matches_sql, filters_that_parse
from tessera.operators import business as bz
from tessera.operators import movies as mv
from tessera.operators import trips as tr
from tessera.operators import trips_ingest as ti
from tessera.plans import catalog, hotspots, ingest, movies, ratings_layouts
from tessera.sources.tables import SCHEMAS

DAY = 86400


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rating_sessions_and_trip_flows_equal_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(movies.user_rating_sessions(spark, data_dir), mv.USER_RATING_SESSIONS_SQL, data_dir)
    assert_matches_sql(ingest.trip_flows(spark, data_dir), tr.TRIP_FLOWS_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_genres_and_idle_times_equal_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(movies.user_session_genres(spark, data_dir), mv.USER_SESSION_GENRES_SQL, data_dir)
    assert_matches_sql(ingest.taxi_idle_times(spark, data_dir), ti.TAXI_IDLE_TIMES_SQL, data_dir)


def test_idle_times_of_hand_worked_trips(spark):
    """Made-up trips: (trip_id, medallion, pickup and drop-off in minutes after noon)."""
    def trip(i, taxi, picked, dropped):
        start, end = (f"2023-05-01 {12 + m // 60}:{m % 60:02d}:00" for m in (picked, dropped))
        return (i, "v", taxi, start, end, 1, 1.0, None, "(-73.985,40.755)", 5.0, datetime(2023, 6, 1))

    rows = [trip(1, "a", 0, 10), trip(2, "a", 40, 50),  # exactly 30 minutes later
            trip(3, "b", 0, 10), trip(4, "b", 41, 45), trip(5, "b", 45, 90),  # too late; at once; never
            trip(6, "c", 25, 20), trip(7, "c", 35, 80),  # own pickup after the drop-off is not the next one
            trip(8, "d", 25, 20), trip(9, "d", 25, 70)]  # another trip shares that time
    found = ti.taxi_idle_times(spark.createDataFrame(rows + rows[:1], SCHEMAS["trips"])).collect()
    assert [tuple(r)[2:] for r in found] == [(9, 4, (1800 + 0 + 900 + 300) / 4)]


def test_a_gap_of_exactly_thirty_days_continues_a_session(spark):
    times = [-5, 0, 30 * DAY, 60 * DAY + 1, 60 * DAY + 1]
    rows = spark.createDataFrame([(7, 1, None if t < 0 else 4.0, t) for t in times], SCHEMAS["ratings"])
    got = sorted(tuple(r) for r in mv.user_rating_sessions(rows).collect())
    assert got == [(7, -5, 30 * DAY, 3, 1, 4.0), (7, 60 * DAY + 1, 60 * DAY + 1, 2, 1, 4.0)]


def _shops(spark, rows):
    """Made-up shops: (id, latitude, longitude, categories, address)."""
    return spark.createDataFrame([(i, i.upper(), address, "Elm", "ZZ", cats, lat, lon, None, None)
                                  for i, lat, lon, cats, address in rows], SCHEMAS["businesses"])


def test_sites_follow_chains_and_count_repeats_once(spark):
    step = 0.0001  # about 0.007 miles of latitude
    shops = _shops(spark, [("c", 10.0, 20.0, ["Tea"], "1 Row"), ("b", 10.0 + step, 20.0, ["Art", None], "2 Row"),
                           ("a", 10.0 + 2 * step, 20.0, None, "3 Row"), ("a", 10.0 + 2 * step, 20.0, None, "3 Row"),
                           ("x", 11.0, 20.0, ["Tea"], "4 Row"), ("y", None, 20.0, ["Tea"], "5 Row"),
                           ("p", 12.0, 20.0, None, "6 Row"), ("q", 12.0, 20.0, None, "6 Row")])
    got = sorted(tuple(r) for r in bz.cluster_sites(bz.site_members(shops)).collect())
    assert got == [("a", 3, ["Art", "Tea"]), ("p", 2, [])]


def test_searches_write_to_the_paths_they_name(spark, tmp_path):
    shops = _shops(spark, [("a", 10.0, 20.0, ["Tea"], "1 Row, Elm"), ("b", 50.0, 20.0, ["Tea"], "2 Row, Oak")])
    searches = [bz.Search("elm", f"{tmp_path}/elm", city="Elm"), bz.Search("none", f"{tmp_path}/none", city="Ash"),
                bz.Search("tea", f"{tmp_path}/tea", categories=("Tea",), latitude=10.0, longitude=20.0, max_miles=1.0)]
    got = sorted(tuple(r) for r in bz.run_searches(shops, searches).collect())
    assert got == [("elm", "A$1 Row, Elm$Elm$ZZ"), ("tea", "A")]
    assert [r.value for r in spark.read.text(f"{tmp_path}/tea").collect()] == ["A"]
    assert spark.read.text(f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("job", [ingest.trips_ingest, hotspots.zone_bounds, ratings_layouts.ratings_file_load,
                                 ratings_layouts.ratings_round_robin_layout, catalog.movie_catalog_load,
                                 hotspots.points_in_zones], ids=lambda j: j.__name__)
def test_empty_tables(spark, tmp_path, job):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = job(spark, str(tmp_path)).collect()
    assert all(r.rows_read == 0 for r in got) if job is catalog.movie_catalog_load else got == []


def test_sites_are_found_without_a_broadcast(spark, sf001):
    plan = bz.site_members(spark.read.parquet(f"{sf001}/businesses.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_trip_flows_parse_no_text_in_filters(spark, sf001):
    assert not filters_that_parse(ingest.trip_flows(spark, sf001))


def test_idle_times_parse_no_text_in_filters(spark, sf001):
    assert not filters_that_parse(ingest.taxi_idle_times(spark, sf001))
