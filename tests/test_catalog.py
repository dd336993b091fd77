"""Integrity audits, the checked catalog load and the stored report tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, duck_rows
from tessera.operators import audits as au
from tessera.plans import catalog as jobs
from tessera.plans import movies as movie_jobs

CASES = [
    (jobs.primary_key_violations, au.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.unique_violations, au.UNIQUE_VIOLATIONS_SQL),
    (jobs.not_null_violations, au.NOT_NULL_VIOLATIONS_SQL),
    (jobs.foreign_key_violations, au.FOREIGN_KEY_VIOLATIONS_SQL),
    (jobs.rating_range_violations, au.RATING_RANGE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _small_tables(spark):
    users = spark.createDataFrame([(1, "Ann"), (2, None), (3, "Cy"), (3, "Cy2"), (None, "Dee")],
                                  "userid bigint, name string")
    movies = spark.createDataFrame([(10, "A"), (11, "B")], "movieid bigint, title string")
    genres = spark.createDataFrame([(1, "Comedy"), (2, "Comedy"), (3, None), (4, None), (5, "Drama")],
                                   "genreid bigint, name string")
    taginfo = spark.createDataFrame([(1, "funny"), (2, " funny")], "tagid bigint, context string")
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 1), (1, 10, 3.0, 2), (1, 11, 5.5, 3), (1, 12, 1.0, 4), (3, 10, 1.0, 5), (None, 11, 2.0, 6),
         (2, 11, None, 7), (1, 99, 0.0, 8)],
        "userid bigint, movieid bigint, rating double, timestamp bigint")
    tags = spark.createDataFrame([(1, 10, 1, 1), (1, 10, 1, 1), (None, 10, 2, 2), (1, 10, 3, 3)],
                                 "userid bigint, movieid bigint, tagid bigint, timestamp bigint")
    hasagenre = spark.createDataFrame([(10, 5), (10, 5), (11, 1), (None, 5), (10, 99)],
                                      "movieid bigint, genreid bigint")
    return {"users": users, "movies": movies, "genres": genres, "taginfo": taginfo, "ratings": ratings,
            "tags": tags, "hasagenre": hasagenre}


def test_injected_faults_are_reported(spark):
    t = _small_tables(spark)
    pk = {(r.table_name, r.key_text, r.n) for r in au.primary_key_violations(t).collect()}
    assert pk == {("users", "3", 2), ("users", "NULL", 1), ("ratings", "1,10", 2), ("ratings", "NULL,11", 1)}
    uq = {(r.value, r.n) for r in au.unique_violations(t).collect()}
    assert uq == {("Comedy", 2)}
    fk = {(r.reference, r.value, r.n) for r in au.foreign_key_violations(t).collect()}
    assert fk == {("ratings.movieid", 12, 1), ("ratings.movieid", 99, 1), ("tags.tagid", 3, 1),
                  ("hasagenre.genreid", 99, 1)}
    rng = [r.rating for r in au.rating_range_violations(t["ratings"]).collect()]
    assert rng == [5.5]


def test_catalog_load_rejects_by_first_rule_and_checks_kept_parents(spark, tmp_path):
    t = _small_tables(spark)
    summary = {r.table_name: (r.rows_read, r.rows_kept, r.rows_rejected)
               for r in jobs.load_catalog(t, str(tmp_path)).collect()}
    assert summary["users"] == (5, 1, 4)      # user 2 lacks a name; user 3 and the NULL key repeat or are NULL
    assert summary["genres"] == (5, 3, 2)     # Comedy twice; NULL names may repeat
    # Ratings: (1,10) twice, NULL user, 5.5 out of range, 12 and 99 orphans, user 3 and 2 no longer kept.
    assert summary["ratings"] == (8, 0, 8)
    assert summary["tags"] == (4, 3, 1)       # NULL user passes; only tag 3 is unknown
    assert summary["hasagenre"] == (5, 3, 2)  # NULL movie passes; repeats kept; genres 1 and 99 not kept
    for read, kept, rejected in summary.values():
        assert kept + rejected == read
    rules = {r.rule for r in spark.read.parquet(str(tmp_path / "ratings")).where("status = 'rejected'").collect()}
    assert rules == {"primary_key", "range", "foreign_key ratings.userid", "foreign_key ratings.movieid"}
    kept_types = spark.read.parquet(str(tmp_path / "users" / "status=kept")).schema["userid"].dataType
    assert kept_types.simpleString() == "bigint"


def test_catalog_load_on_tables(spark, sf001):
    rows = {r.table_name: r for r in jobs.movie_catalog_load(spark, sf001).collect()}
    assert set(rows) == set(jobs.MOVIE_TABLES)
    for name, r in rows.items():
        assert r.rows_kept + r.rows_rejected == r.rows_read
        assert r.rows_read == duck_rows(f"SELECT count(*) FROM {name}", sf001)[0][0]
    assert rows["ratings"].rows_rejected > 0


def test_report_tables_store_nine_queries_once(spark, sf001):
    counts = {r.table_name: r.n_rows for r in jobs.movie_report_tables(spark, sf001).collect()}
    assert list(sorted(counts)) == jobs.REPORTS
    reports = [movie_jobs.movies_per_genre, movie_jobs.rating_per_genre, movie_jobs.often_rated_titles,
               movie_jobs.movies_in_genre, movie_jobs.rating_per_movie, movie_jobs.genre_rating,
               movie_jobs.genre_rating_with, movie_jobs.genre_rating_without, movie_jobs.user_ratings]
    assert [counts[n] for n in jobs.REPORTS] == [report(spark, sf001).count() for report in reports]


def test_saving_a_taken_name_fails(spark, tmp_path):
    db = f"taken_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}'")
    frames = [spark.range(3).withColumn("v", F.lit(1))] * 9
    jobs.save_reports(spark, frames, db)
    with pytest.raises(Exception):
        jobs.save_reports(spark, frames, db)
