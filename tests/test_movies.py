"""Movie analytics against their SQL statements, plus hand-built edge cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, assert_same_rows
from tessera.operators import movies as mv
from tessera.plans import movies as jobs

CASES = [
    (jobs.genre_summary, mv.GENRE_SUMMARY_SQL),
    (jobs.user_genre_affinity, mv.USER_GENRE_AFFINITY_SQL),
    (jobs.genre_pair_ratings, mv.GENRE_PAIR_RATINGS_SQL),
    (jobs.movie_tag_counts, mv.MOVIE_TAG_COUNTS_SQL),
    (jobs.top_tags_per_genre, mv.TOP_TAGS_PER_GENRE_SQL),
    (jobs.top_rated_movies, mv.TOP_RATED_MOVIES_SQL),
    (jobs.title_namesakes, mv.TITLE_NAMESAKES_SQL),
    (jobs.latest_ratings, mv.LATEST_RATINGS_SQL),
    (jobs.rating_monthly_trend, mv.RATING_MONTHLY_TREND_SQL),
    (jobs.movie_similarity, mv.MOVIE_SIMILARITY_SQL),
    (jobs.genre_monthly_trend, mv.GENRE_MONTHLY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _frames(spark):
    genres = spark.createDataFrame([(1, "Comedy"), (2, "Romance"), (3, None), (4, "Opera")],
                                   "genreid bigint, name string")
    movies = spark.createDataFrame([(10, "Twin"), (11, "Twin"), (12, "Solo"), (12, "Solo II")],
                                   "movieid bigint, title string")
    hasagenre = spark.createDataFrame([(10, 1), (10, 1), (10, 2), (11, 2), (11, 2), (12, 3), (None, 1)],
                                      "movieid bigint, genreid bigint")
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 1), (2, 10, 2.0, 2), (1, 11, 5.0, 3), (3, 11, None, 4), (4, 12, 5.5, 5), (5, 99, 1.0, 6),
         (None, 10, 3.0, 7)],
        "userid bigint, movieid bigint, rating double, timestamp bigint")
    return genres, movies, hasagenre, ratings


def test_repeated_link_counts_twice(spark):
    genres, movies, hasagenre, ratings = _frames(spark)
    got = {r["name"]: r["rating"] for r in mv.rating_per_genre(genres, hasagenre, ratings).collect()}
    # Comedy: movie 10 linked twice, ratings 4, 2, 3 -> each counted twice -> mean 3.
    assert got["Comedy"] == pytest.approx(3.0)
    assert got[None] == pytest.approx(5.5)
    counts = {r["name"]: r["moviecount"] for r in mv.movies_per_genre(genres, hasagenre).collect()}
    assert counts == {"Comedy": 3, "Romance": 3, None: 0}


def test_with_counts_other_membership_once(spark):
    genres, movies, hasagenre, ratings = _frames(spark)
    with_rows = mv.genre_rating_with(ratings, hasagenre, genres, "Comedy", "Romance").collect()
    assert [r["average"] for r in with_rows] == [pytest.approx(3.0)]
    without = mv.genre_rating_without(ratings, hasagenre, genres, "Romance", "Comedy").collect()
    assert [r["average"] for r in without] == [pytest.approx(5.0)]
    none = mv.genre_rating(ratings, hasagenre, genres, "Opera").collect()
    assert none == []


def test_namesakes_merge_in_titles_but_not_in_movie_means(spark):
    genres, movies, hasagenre, ratings = _frames(spark)
    titles = mv.often_rated_titles(ratings, movies, min_count=1).collect()
    assert sorted((r["title"], r["countofratings"]) for r in titles) == [
        ("Solo", 1), ("Solo II", 1), ("Twin", 5)]
    means = sorted((r["title"], r["average"]) for r in mv.rating_per_movie(ratings, movies).collect())
    assert means == [("Solo", 5.5), ("Solo II", 5.5), ("Twin", 3.0), ("Twin", 5.0)]


def test_reports_on_a_small_catalog(spark):
    genres, movies, hasagenre, ratings = _frames(spark)
    listed = mv.movies_in_genre(movies, hasagenre, genres, "Romance").collect()
    assert_same_rows([tuple(r) for r in listed], [(10, "Twin"), (11, "Twin"), (11, "Twin")])
    # Romance: movie 10 with 4, 2 and 3 once, movie 11 with 5 twice (its missing rating does not count).
    assert mv.genre_rating(ratings, hasagenre, genres, "Romance").first()["average"] == pytest.approx(19 / 5)
    assert_same_rows([tuple(r) for r in mv.user_ratings(ratings, 3).collect()], [(11, None)])
    twice = movies.unionAll(movies)  # a repeated catalog row changes no mean
    assert mv.rating_per_movie(ratings, twice).count() == 4


def test_latest_rating_prefers_timestamp_then_rating(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 5.0, None), (2, 1, None, 5), (2, 1, 2.0, 5), (3, 1, 1.0, None),
         (None, 1, 1.0, 1)],
        "userid bigint, movieid bigint, rating double, timestamp bigint")
    got = [tuple(r) for r in mv.latest_ratings(ratings).collect()]
    assert_same_rows(got, [(1, 1, 4.0, 10), (2, 1, 2.0, 5), (3, 1, 1.0, None)])


def test_monthly_trend_uses_utc(spark):
    ratings = spark.createDataFrame([(1, 1, 1.0, 1672531199), (1, 1, 3.0, 1672531200)],
                                    "userid bigint, movieid bigint, rating double, timestamp bigint")
    got = sorted(r["month"] for r in mv.rating_monthly_trend(ratings).collect())
    assert got == ["2022-12", "2023-01"]


def test_approximate_reports_within_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.genre_summary(spark, sf001).select("genreid", "n_raters").collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_raters_per_genre(spark, sf001).collect()}
    assert set(approx) == {g for g, n in exact.items() if n > 0}
    for g, est in approx.items():
        assert abs(est - exact[g]) <= 0.05 * exact[g]
    q = jobs.approx_rating_quantiles_per_genre(spark, sf001)
    assert q.where(F.col("p50") > F.col("p90")).count() == 0


def test_similarity_forms_more_tasks_for_more_pairs(spark, sf001, monkeypatch):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    monkeypatch.setattr(mv, "PAIRS_PER_TASK", 10_000)
    monkeypatch.setattr(mv, "RATINGS_PER_SQUARE", 10)
    found = mv.movie_similarity(ratings)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    tasks = {int(n) for n in re.findall(r"RepartitionByExpression .*\], (\d+)", plan)}
    assert len(tasks) == 1 and min(tasks) > 8
    assert_matches_sql(found, mv.MOVIE_SIMILARITY_SQL, sf001)
