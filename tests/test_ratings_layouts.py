"""Ratings file parsing and partitioned layouts: SQL statements, laws and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, assert_same_rows
from tessera.operators import partitioning as pt
from tessera.operators import ratings_file as rf
from tessera.plans import ratings_layouts as jobs

CASES = [
    (jobs.ratings_file_load, rf.RATINGS_FILE_LOAD_SQL),
    (jobs.rating_lines_rejects, rf.RATING_LINES_REJECTS_SQL),
    (jobs.ratings_file_head, rf.RATINGS_FILE_HEAD_SQL),
    (jobs.ratings_range_layout, jobs.RATINGS_RANGE_LAYOUT_SQL),
    (jobs.ratings_round_robin_layout, jobs.RATINGS_ROUND_ROBIN_LAYOUT_SQL),
    (jobs.ratings_layout_summary, jobs.RATINGS_LAYOUT_SUMMARY_SQL),
    (jobs.ratings_range_lookup, jobs.RATINGS_RANGE_LOOKUP_SQL),
    (jobs.ratings_point_lookup, jobs.RATINGS_POINT_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")


def test_line_rules(spark):
    lines = ["1::2::3.5::9", " 1::2::3.5::9\r", "1::2::3.5::", "1::2::3.5", "1::2::3.5::9::9", "", "\t",
             "x::2::3.5::0", "1::2::four::0", "1::2::5.5::0", "1.5::2::3::0", "1::2::1.5d::0"]
    parsed = rf.parse_rating_lines(_lines(spark, lines))
    got = {r.line_no: r.reason for r in parsed.collect()}
    assert got == {1: None, 2: None, 3: None, 4: "field_count", 5: "field_count", 6: "field_count",
                   7: "field_count", 8: "bad_number", 9: "bad_number", 10: None, 11: "bad_number",
                   12: "bad_number"}
    head = rf.head(parsed, 2).collect()
    assert [r.line_no for r in head] == [1, 2]


def test_bands_close_on_the_right(spark):
    df = spark.createDataFrame([(float(r),) if r is not None else (None,) for r in
                                [0, 1, 1.5, 2, 5, -1, 5.5, None]], "rating double")
    got = [r.bucket for r in pt.range_partition(df, pt.Layout("range", 5)).collect()]
    assert got == [0, 0, 1, 1, 4, None, None, None]
    odd = spark.createDataFrame([(5.0,)], "rating double")
    assert pt.range_partition(odd, pt.Layout("range", 77)).collect()[0].bucket == 76
    with pytest.raises(ValueError):
        pt.Layout("range", 0)


def test_round_robin_continues_the_cycle(spark, tmp_path):
    rows = spark.createDataFrame([(i, 1, 1, 1.0) for i in range(1, 10)],
                                 "line_no bigint, userid bigint, movieid bigint, rating double")
    path = str(tmp_path / "rr")
    jobs.build_round_robin_layout(rows.where("line_no <= 7"), path, n=3)
    pt.round_robin_append(rows.where("line_no > 7"), path, "b1", ["line_no"])
    pt.round_robin_append(rows.where("line_no > 7"), path, "b1", ["line_no"])  # rerun of the same batch
    got = sorted((r.line_no, r.bucket) for r in pt.read_fragments(spark, path, rows.schema).collect())
    assert [b for _, b in got] == [0, 1, 2, 0, 1, 2, 0, 1, 2]


def test_range_append_equals_banding_everything(spark, sf001, tmp_path):
    rows = jobs._loaded(spark, sf001)
    path = str(tmp_path / "range")
    jobs.build_range_layout(rows.where(F.col("line_no") % 7 != 0), path)
    pt.range_append(rows.where(F.col("line_no") % 7 == 0), path, "late")
    pt.range_append(rows.where(F.col("line_no") % 7 == 0), path, "late")
    whole = [tuple(r) for r in pt.read_fragments(spark, path, rows.schema).drop("batch").collect()]
    at_once = [tuple(r) for r in pt.range_partition(rows, pt.Layout("range", 5)).collect()]
    assert_same_rows(whole, at_once)


def test_range_lookup_prunes_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, 1, 0.5), (2, 1, 2, 2.5), (3, 2, 1, 4.0)],
                                 "line_no bigint, userid bigint, movieid bigint, rating double")
    by_range = jobs.build_range_layout(rows, str(tmp_path / "r"))
    by_rr = jobs.build_round_robin_layout(rows, str(tmp_path / "d"))
    found = pt.lookup(by_range, pt.Layout("range", 5), by_rr, 2.5, 2.5)
    assert sorted(r.fragment for r in found.collect()) == ["range_part2", "rrobin_part1"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = [scan.split("PushedFilters")[0] for scan in plan.split("PartitionFilters: ")[1:]]
    assert any("isnotnull(bucket" in f and "bucket#" in f for f in filters)
    assert pt.lookup(by_range, pt.Layout("range", 5), by_rr, 3.0, 2.0).count() == 0


def test_numbering_matches_a_global_row_number(spark, sf001):
    rows = jobs._loaded(spark, sf001)
    from tessera.functions.numbering import global_row_number
    got = sorted((r.line_no, r.k) for r in global_row_number(rows, ["line_no"], "k", ranges=7).collect())
    assert [k for _, k in got] == list(range(1, len(got) + 1))


def _files(root) -> set[str]:
    return {str(f) for f in root.rglob("*.parquet")}


def test_lookups_share_stored_layouts_until_the_file_changes(spark, tmp_path):
    from pathlib import Path
    from tessera.session import checkpoint_root
    lines = [f"{i}::{i % 7}::{i % 11 / 2}::0" for i in range(3000)]
    _lines(spark, lines).write.parquet(f"{tmp_path}/rating_lines.parquet")
    first = jobs.stored_layouts(spark, str(tmp_path))
    before = _files(Path(checkpoint_root(spark)))
    found = jobs.ratings_point_lookup(spark, str(tmp_path))
    assert found.count() == 2 * sum(i % 11 == 8 for i in range(3000))
    assert _files(Path(checkpoint_root(spark))) == before and jobs.stored_layouts(spark, str(tmp_path)) == first
    assert "GreaterThanOrEqual(rating,4.0)" in found._jdf.queryExecution().executedPlan().toString()
    for kind in ("range", "rrobin"):  # sorted files: bounds of their row groups are narrow
        for file in Path(first, kind).glob("bucket=*/batch=*/*.parquet"):
            values = [r.rating for r in spark.read.parquet(str(file)).collect()]
            assert values == sorted(values)
    _lines(spark, lines[:10]).write.mode("overwrite").parquet(f"{tmp_path}/rating_lines.parquet")
    assert jobs.stored_layouts(spark, str(tmp_path)) != first
    assert jobs.ratings_range_lookup(spark, str(tmp_path)).count() == 2 * sum(1.5 <= i % 11 / 2 <= 3 for i in range(10))
