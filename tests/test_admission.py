"""Admission of rating batches against a stored table."""

from __future__ import annotations

import pytest

from tessera.operators import admission
from tessera.sources.tables import SCHEMAS

#: Made-up ratings: (userid, movieid, rating, timestamp).
STORED = [(1, 10, 3.0, 1), (1, 10, 4.0, 2), (2, 10, 9.0, 3), (None, 10, 1.0, 4)]
BATCH = [(1, 10, 2.0, 5),            # stored already
         (1, 11, 5.0, 6), (2, 11, None, 7), (3, 10, 0.0, 8),  # sound
         (3, 11, 4.0, 9), (3, 11, 4.0, 9),  # repeats within the batch
         (4, 12, 6.0, 10),           # unknown user and movie, out of range
         (None, 11, 1.0, 11), (2, None, -1.0, 12)]


@pytest.fixture(scope="module")
def parents(spark):
    return spark.createDataFrame([(1,), (2,), (3,)], "userid long"), spark.createDataFrame([(10,), (11,)], "movieid long")


def _rows(spark, path, outcome="stored"):
    return sorted(map(repr, (tuple(r)[:4] for r in admission.read_rows(spark, path, outcome).collect())))


def test_sound_rows_join_the_table(spark, parents, tmp_path):
    path = str(tmp_path / "ratings")
    batch = spark.createDataFrame(BATCH, SCHEMAS["ratings"])
    admission.store_rows(spark.createDataFrame(STORED, SCHEMAS["ratings"]), path, "base")
    for _ in range(2):  # the second run changes nothing
        admission.admit_batch(batch, *parents, path, "new")
        assert _rows(spark, path) == sorted(map(repr, STORED + BATCH[1:4]))
        assert _rows(spark, path, "rejected") == sorted(map(repr, BATCH[:1] + BATCH[4:]))
        assert {tuple(r) for r in admission.rejections(spark, path, "new").collect()} == {
            ("primary_key", 1, 10, 1), ("primary_key", 3, 11, 2), ("primary_key", None, 11, 1), ("primary_key", 2, None, 1),
            ("userid", 4, 12, 1), ("movieid", 4, 12, 1), ("rating_range", 4, 12, 1), ("rating_range", 2, None, 1)}

    admission.admit_batch(batch.where("movieid = 11 AND userid < 3"), *parents, path, "later")
    assert {r["rule"] for r in admission.rejections(spark, path, "later").collect()} == {"primary_key"}
    admission.admit_batch(batch.where("false"), *parents, path, "empty")
    assert admission.rejections(spark, path, "empty").count() == 0


def test_only_touched_slots_are_read(spark, tmp_path):
    path = str(tmp_path / "ratings")
    admission.store_rows(spark.range(500).selectExpr("id AS userid", "id AS movieid", "1D AS rating", "id AS timestamp"), path, "base", slots=8)
    read = admission.read_rows(spark, path).where("slot = 3").select("userid")
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "slot" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert 0 < len(read.inputFiles()) and 0 < read.count() < 200
