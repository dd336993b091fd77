"""Merging the small files of a layout."""

from __future__ import annotations

from tessera.operators import compaction as cp
from tessera.operators import partitioning as pt

N_BATCHES = 5


def _rows(spark, batch):
    made = [(batch * 100 + i, i, None if i == 3 else 7, None if i == 5 else i % 12 / 2.0) for i in range(20)]
    return spark.createDataFrame(made + made[:2], pt.ROW_SCHEMA)


def _held(spark, path):
    return sorted(map(repr, pt.read_fragments(spark, path, pt.ROW_SCHEMA).drop("batch").collect()))


def _n_files(spark, path):
    return sum(r["n_files"] for r in cp.fragment_files(spark, path, pt.ROW_SCHEMA).collect())


def test_merges_keep_rows_and_bound_files(spark, tmp_path):
    path, layout = str(tmp_path / "range"), pt.Layout("range", 3)
    pt.write_layout(pt.range_partition(_rows(spark, 0), layout), path, layout)
    for i in range(1, N_BATCHES):
        pt.range_append(_rows(spark, i), path, f"batch{i}")
    before = _held(spark, path)
    started = pt.read_fragments(spark, path, pt.ROW_SCHEMA)  # a reader that is at work during the merge

    # A merge that stopped before its record, and an append that stopped before its end.
    pt.write_fragments(pt.range_partition(_rows(spark, 0), layout), path, f"{pt.MERGED_PREFIX}stopped")
    assert _held(spark, path) == before
    unfinished = pt.range_partition(_rows(spark, 8).limit(3), layout)
    unfinished.selectExpr("*", "'batch8' AS batch").write.mode("append").partitionBy("bucket", "batch").parquet(path)

    assert cp.compact_fragments(spark, path, pt.ROW_SCHEMA, "rating")
    assert started.count() == len(before)
    pt.range_append(_rows(spark, 8), path, "batch8")
    pt.range_append(_rows(spark, 2), path, "batch2")  # merged already, so nothing changes
    whole = pt.range_partition(pt.union_all([_rows(spark, i) for i in [*range(N_BATCHES), 8]]), layout)
    assert _held(spark, path) == sorted(map(repr, whole.collect()))

    assert cp.compact_fragments(spark, path, pt.ROW_SCHEMA, "rating")
    assert _held(spark, path) == sorted(map(repr, whole.collect()))
    assert _n_files(spark, path) <= 4  # three bands and the rows in none
    assert not cp.compact_fragments(spark, path, pt.ROW_SCHEMA, "rating")


def test_large_files_are_not_rewritten(spark, tmp_path):
    path, layout = str(tmp_path / "range"), pt.Layout("range", 2)
    pt.write_layout(pt.range_partition(_rows(spark, 0), layout), path, layout)
    assert not cp.compact_fragments(spark, path, pt.ROW_SCHEMA, "rating", file_bytes=100)


def test_merged_files_hold_a_bounded_number_of_rows(spark, tmp_path):
    path, layout = str(tmp_path / "range"), pt.Layout("range", 2)
    pt.write_layout(pt.range_partition(_rows(spark, 0), layout), path, layout)
    for i in range(1, N_BATCHES):
        pt.range_append(_rows(spark, i), path, f"batch{i}")
    before = _held(spark, path)
    assert cp.compact_fragments(spark, path, pt.ROW_SCHEMA, "rating", file_rows=40)
    files = pt.read_fragments(spark, path, pt.ROW_SCHEMA).groupBy("_metadata.file_path").count().collect()
    assert max(f["count"] for f in files) <= 60 and len(files) <= 3 + 3
    assert _held(spark, path) == before
    assert not cp.compact_fragments(spark, path, pt.ROW_SCHEMA, "rating", file_rows=40)


def test_empty_layout(spark, tmp_path):
    path, layout = str(tmp_path / "range"), pt.Layout("range", 2)
    pt.write_layout(pt.range_partition(_rows(spark, 0).where("false"), layout), path, layout)
    assert not cp.compact_fragments(spark, path, pt.ROW_SCHEMA, "rating")
    assert _held(spark, path) == []
