"""Movie-database jobs over a folder of tables (``<data_dir>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import movies as mv
from tessera.sources.tables import read_tables


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    genres, hasagenre = read_tables(spark, data_dir, "genres", "hasagenre")
    return mv.movies_per_genre(genres, hasagenre)


def rating_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    genres, hasagenre, ratings = read_tables(spark, data_dir, "genres", "hasagenre", "ratings")
    return mv.rating_per_genre(genres, hasagenre, ratings)


def often_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return mv.often_rated_titles(ratings, movies, min_count=10)


def movies_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    movies, hasagenre, genres = read_tables(spark, data_dir, "movies", "hasagenre", "genres")
    return mv.movies_in_genre(movies, hasagenre, genres, genre="Comedy")


def rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return mv.rating_per_movie(ratings, movies)


def genre_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, hasagenre, genres = read_tables(spark, data_dir, "ratings", "hasagenre", "genres")
    return mv.genre_rating(ratings, hasagenre, genres, genre="Comedy")


def genre_rating_with(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, hasagenre, genres = read_tables(spark, data_dir, "ratings", "hasagenre", "genres")
    return mv.genre_rating_with(ratings, hasagenre, genres, genre="Comedy", other="Romance")


def genre_rating_without(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, hasagenre, genres = read_tables(spark, data_dir, "ratings", "hasagenre", "genres")
    return mv.genre_rating_without(ratings, hasagenre, genres, genre="Romance", other="Comedy")


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    (ratings,) = read_tables(spark, data_dir, "ratings")
    return mv.user_ratings(ratings, userid=1)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    genres, hasagenre, ratings = read_tables(spark, data_dir, "genres", "hasagenre", "ratings")
    return mv.genre_summary(genres, hasagenre, ratings)


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, hasagenre, genres = read_tables(spark, data_dir, "ratings", "hasagenre", "genres")
    return mv.user_genre_affinity(ratings, hasagenre, genres)


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    hasagenre, genres, ratings = read_tables(spark, data_dir, "hasagenre", "genres", "ratings")
    return mv.genre_pair_ratings(hasagenre, genres, ratings)


def movie_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tags, taginfo = read_tables(spark, data_dir, "tags", "taginfo")
    return mv.movie_tag_counts(tags, taginfo)


def top_tags_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    tags, taginfo, hasagenre, genres = read_tables(spark, data_dir, "tags", "taginfo", "hasagenre", "genres")
    return mv.top_tags_per_genre(tags, taginfo, hasagenre, genres, k=5)


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return mv.top_rated_movies(ratings, movies, min_ratings=10, k=20)


def title_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    (movies,) = read_tables(spark, data_dir, "movies")
    return mv.title_namesakes(movies)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    (ratings,) = read_tables(spark, data_dir, "ratings")
    return mv.latest_ratings(ratings)


def rating_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    (ratings,) = read_tables(spark, data_dir, "ratings")
    return mv.rating_monthly_trend(ratings)


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, hasagenre, genres = read_tables(spark, data_dir, "ratings", "hasagenre", "genres")
    return mv.approx_distinct_raters_per_genre(ratings, hasagenre, genres)


def approx_rating_quantiles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, hasagenre, genres = read_tables(spark, data_dir, "ratings", "hasagenre", "genres")
    return mv.approx_rating_quantiles_per_genre(ratings, hasagenre, genres)


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    (ratings,) = read_tables(spark, data_dir, "ratings")
    return mv.movie_similarity(ratings, k=10, min_common=5)


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, hasagenre, genres = read_tables(spark, data_dir, "ratings", "hasagenre", "genres")
    return mv.genre_monthly_trend(ratings, hasagenre, genres)


def user_session_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.user_session_genres(*read_tables(spark, data_dir, "ratings", "hasagenre", "genres"))


def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mv.user_rating_sessions(*read_tables(spark, data_dir, "ratings"))
