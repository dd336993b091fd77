"""Merges into a stored table survive a stop at any moment."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_checks import assert_same_rows
from tessera.plans import ingest


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_stopped_merge_leaves_the_table_and_can_be_repeated(spark, tmp_path):
    schema = "userid long, movieid long, rating double, timestamp long"
    store = str(tmp_path / "store")
    assert ingest.read_ratings_store(spark, store).count() == 0
    ingest.store_ratings(spark.createDataFrame([(1, 1, 3.0, 10), (2, 1, 4.0, 10)], schema), store)
    before = _rows(ingest.read_ratings_store(spark, store))
    batch = spark.createDataFrame([(1, 1, 5.0, 20), (3, 1, 1.0, 20)], schema)
    ingest.merge_ratings(batch, store)
    expected = [(1, 1, 5.0, 20), (2, 1, 4.0, 10), (3, 1, 1.0, 20)]
    assert_same_rows(_rows(ingest.read_ratings_store(spark, store)), expected)
    # Without its mark, the second table is what a stopped write leaves behind.
    os.rename(f"{store}/generation-2/_SUCCESS", f"{store}/generation-2/_stopped")
    assert_same_rows(_rows(ingest.read_ratings_store(spark, store)), before)
    for _ in range(2):
        ingest.merge_ratings(batch.where(F.lit(True)), store)
        assert_same_rows(_rows(ingest.read_ratings_store(spark, store)), expected)
