"""Streaming jobs: final results equal the batch queries, and restarts neither lose nor repeat."""

from __future__ import annotations

import os
import shutil

import pytest

from table_checks import assert_same_rows, filters_that_parse
from tessera.operators import trips_ingest as ti
from tessera.plans import ingest
from tessera.plans import movies as movie_jobs
from tessera.plans import streams as jobs
from tessera.streaming import jobs as sj


def _assert_same(actual, expected):
    assert_same_rows([tuple(r) for r in actual.collect()], [tuple(r) for r in expected.collect()])


def test_genre_stream_equals_batch_report(spark, sf001):
    _assert_same(jobs.ratings_stream_genre_average(spark, sf001), movie_jobs.rating_per_genre(spark, sf001))


def _copy_parts(src_dir: str, dst: str, table: str, parts: int, spark):
    """Split one table into ``parts`` files in a folder, to arrive as separate batches."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    df.repartition(parts).write.mode("overwrite").parquet(dst)
    return sorted(f for f in os.listdir(dst) if f.endswith(".parquet"))


def test_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    landing, arrived = str(tmp_path / "all"), str(tmp_path / "landing")
    files = _copy_parts(sf001, landing, "ratings", 4, spark)
    os.makedirs(arrived)
    hasagenre = spark.read.parquet(f"{sf001}/hasagenre.parquet")
    genres = spark.read.parquet(f"{sf001}/genres.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for f in files[:2]:
        shutil.copy(f"{landing}/{f}", arrived)
    sj.wait(sj.genre_average(sj.read_stream(spark, arrived, "ratings"), hasagenre, genres, out, ckpt))
    for f in files[2:]:
        shutil.copy(f"{landing}/{f}", arrived)
    # A new run with the same checkpoint picks up only the new files.
    sj.wait(sj.genre_average(sj.read_stream(spark, arrived, "ratings"), hasagenre, genres, out, ckpt))
    _assert_same(spark.read.parquet(out), movie_jobs.rating_per_genre(spark, sf001))


def test_clean_and_rejected_trips_parse_no_text_in_filters(spark, sf001):
    trips = ti.classify(spark.read.parquet(f"{sf001}/trips.parquet"))
    assert not filters_that_parse(ti.clean_trips(trips)) and not filters_that_parse(ti.quarantined(trips))
