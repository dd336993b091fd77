"""Business search against SQL statements, exports and hand-built edge cases."""

from __future__ import annotations

import math

import pytest

from table_checks import assert_matches_sql
from tessera.operators import business as bz
from tessera.plans import business as jobs
from tessera.sources.sinks import write_delimited

CASES = [
    (jobs.businesses_ingest, bz.BUSINESSES_INGEST_SQL, False),
    (jobs.business_city_search, bz.BUSINESS_CITY_SEARCH_SQL, False),
    (jobs.business_category_filter, bz.BUSINESS_CATEGORY_FILTER_SQL, False),
    (jobs.business_distances, bz.BUSINESS_DISTANCES_SQL, False),
    (jobs.business_nearby_search, bz.BUSINESS_NEARBY_SEARCH_SQL, False),
    (jobs.business_category_counts, bz.BUSINESS_CATEGORY_COUNTS_SQL, False),
    (jobs.nearest_businesses, bz.NEAREST_BUSINESSES_SQL, True),
    (jobs.business_pairs_within, bz.BUSINESS_PAIRS_WITHIN_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir, ordered=ordered)


def _docs(spark):
    # Made up for the test: workshops by a lake, one named after a street in another town.
    rows = [
        ("w1", "Harbour Bikes", "7 Pier Lane, Lindmoor, VT 05999", "Lindmoor", "VT", ["Bicycles", "Repairs"], 44.5, -73.25),
        ("w2", "Saddle & Sons", "31 Lindmoor Road, Eastfell, VT 05998", "Eastfell", "VT", ["Leather", None], 44.62, -73.1),
        ("w3", None, "8 pier lane, lindmoor", "lindmoor", None, None, None, None),
        ("w4", "South Pole Skis", "1 Ice Street, Lindmoor, VT 05999", "Lindmoor", None, ["Repairs", "Repairs"], -44.5, 106.75),
        ("w5", "Silent Partner", None, None, "VT", [], 44.5, -73.25),
    ]
    schema = ("business_id string, name string, full_address string, city string, state string, "
              "categories array<string>, latitude double, longitude double")
    return spark.createDataFrame(rows, schema)


def test_city_search_reads_the_address_and_exports_it(spark, tmp_path):
    found = bz.in_city(_docs(spark), "Lindmoor")
    assert {r["name"] for r in found.collect()} == {"Harbour Bikes", "Saddle & Sons", "South Pole Skis"}
    out = str(tmp_path / "town")
    write_delimited(found, out, sep="$")
    assert {r.value for r in spark.read.text(out).collect()} == {
        "Harbour Bikes$7 Pier Lane, Lindmoor, VT 05999$Lindmoor$VT",
        "Saddle & Sons$31 Lindmoor Road, Eastfell, VT 05998$Eastfell$VT",
        "South Pole Skis$1 Ice Street, Lindmoor, VT 05999$Lindmoor$None"}


def test_category_filter_lists_each_business_once(spark):
    assert sorted(r.business_id for r in bz.in_categories(_docs(spark), ["Repairs", "Leather"]).collect()) == ["w1", "w2", "w4"]
    assert bz.in_categories(_docs(spark), []).count() == 0


def test_distance_from_the_pier(spark):
    miles = {r.business_id: r.distance_miles for r in bz.with_distance(_docs(spark), 44.5, -73.25).collect()}
    assert miles["w1"] == miles["w5"] == 0.0 and miles["w3"] is None
    assert miles["w4"] == pytest.approx(3959 * math.pi, rel=1e-6)  # half way round the globe
    assert [r.name for r in bz.nearby(_docs(spark), ["Repairs"], 44.5, -73.25, 0).collect()] == ["Harbour Bikes"]


def test_pairs_match_brute_force_on_the_sphere(spark):
    # Points spread over the globe, including near the poles and the date line.
    pts = []
    for i in range(60):
        lat = -89.9999 + (i * 37 % 180) + (i % 7) * 0.00001
        lon = -180 + (i * 53 % 360) + (i % 5) * 0.00002
        pts.append((f"p{i:03d}", lat, lon))
        pts.append((f"q{i:03d}", lat + 0.0001, lon))
        pts.append((f"r{i:03d}", lat, lon + 0.004))
    pts.append(("z1", 89.99999, 0.0))
    pts.append(("z2", 89.99999, 179.0))
    df = spark.createDataFrame([(i, "n", lat, lon) for i, lat, lon in pts],
                               "business_id string, name string, latitude double, longitude double")

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        x = (math.sin(math.radians(b[1] - a[1]) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2)
        x = min(max(x, 0.0), 1.0)
        return 3959 * 2 * math.atan2(math.sqrt(x), math.sqrt(1 - x))

    expected = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and hav(a, b) <= 0.01}
    got = {(r.business_id_a, r.business_id_b) for r in bz.pairs_within(df, 0.01).collect()}
    assert got == expected
    assert ("z1", "z2") in got


def test_pairs_are_joined_without_a_broadcast(spark, sf001):
    plan = bz.pairs_within(spark.read.parquet(f"{sf001}/businesses.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_search_replaces_its_earlier_output(spark, sf001, tmp_path):
    businesses = spark.read.parquet(f"{sf001}/businesses.parquet")
    for city in ("Palo Verde", "Atlantis"):
        bz.run_searches(businesses, [bz.Search("s", f"{tmp_path}/out", city=city)], mode="overwrite")
        lines = spark.read.text(f"{tmp_path}/out").count()
        assert (lines > 0) == (city == "Palo Verde")
