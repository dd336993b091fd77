"""Movie-database analytics: the nine report queries and further genre, tag and rating reports.

Conventions shared by every job here:

- Joins are inner equality joins that keep repeats: a repeated genre link or rating
  row counts each time; NULL or unmatched keys drop out.
- Averages ignore NULL ratings; out-of-range ratings count as stored.
- Ratings are reduced per movie (count and sum) *before* they meet the genre links.
  The reduction runs map-side, so a blockbuster holding a large share of all ratings
  becomes one row per task instead of a hot join key, and the join that follows
  touches one row per movie instead of one per rating.

A ``*_SQL`` constant states what the job beside it returns, as SQL over tables
registered under their own names; the tests compare both.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.sessions import number_sessions, time_slot


def _per_movie(ratings: DataFrame) -> DataFrame:
    """Per rated movie id: ``rows`` (rating rows), ``rated`` (non-NULL ratings), ``total``."""
    return (ratings.where(F.col("movieid").isNotNull())
            .groupBy("movieid")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"),
                 F.sum("rating").alias("total")))


def _mean(total: Column, count: Column) -> Column:
    return F.try_divide(total, count)


def genre_links(hasagenre: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct ``(movieid, genreid)`` links whose genre exists; a repeated link counts once."""
    return (hasagenre.where(F.col("movieid").isNotNull() & F.col("genreid").isNotNull())
            .join(genres.select("genreid"), "genreid", "left_semi")
            .select("movieid", "genreid").distinct())


# ---------------------------------------------------------------------------
# The nine report queries.

def movies_per_genre(genres: DataFrame, hasagenre: DataFrame) -> DataFrame:
    """Links per genre name; a NULL name is its own row with count 0. Genres without links are omitted."""
    per_genre = (hasagenre.where(F.col("genreid").isNotNull())
                 .groupBy("genreid").agg(F.count(F.lit(1)).alias("links")))
    return (genres.join(per_genre, "genreid")
            .groupBy("name")
            .agg(F.sum(F.when(F.col("name").isNotNull(), F.col("links")).otherwise(0))
                 .cast("long").alias("moviecount")))


def rating_per_genre(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean of all ratings of each genre's movies, a rating counted once per link.

    Not a mean of movie means. NULL when every joined rating is NULL.
    """
    links = hasagenre.join(genres, "genreid").select("movieid", "name")
    return (links.join(_per_movie(ratings), "movieid")
            .groupBy("name")
            .agg(_mean(F.sum("total"), F.sum("rated")).alias("rating")))


def often_rated_titles(ratings: DataFrame, movies: DataFrame, min_count: int = 10) -> DataFrame:
    """Titles with at least ``min_count`` ratings; namesake movies count together."""
    return (movies.join(_per_movie(ratings), "movieid")
            .groupBy("title").agg(F.sum("rows").cast("long").alias("countofratings"))
            .where(F.col("countofratings") >= min_count))


def movies_in_genre(movies: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                    genre: str = "Comedy") -> DataFrame:
    """One row per link of the named genre (exact name): ``movieid, title``."""
    wanted = genres.where(F.col("name") == F.lit(genre)).select("genreid")
    return hasagenre.join(wanted, "genreid").join(movies, "movieid").select("movieid", "title")


def rating_per_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per rated movie id, shown with its title; namesakes stay apart."""
    return (movies.select("movieid", "title").distinct().join(_per_movie(ratings), "movieid")
            .select("title", _mean(F.col("total"), F.col("rated")).alias("average")))


def _genre_ratings(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame, genre: str) -> DataFrame:
    wanted = genres.where(F.col("name") == F.lit(genre)).select("genreid", "name")
    return hasagenre.join(wanted, "genreid").select("movieid", "name")


def _average_of(links: DataFrame, ratings: DataFrame) -> DataFrame:
    # Grouping on the (single) genre name gives zero rows, not one NULL row, when nothing joins.
    return (links.join(_per_movie(ratings), "movieid")
            .groupBy("name").agg(_mean(F.sum("total"), F.sum("rated")).alias("average"))
            .select("average"))


def _movies_of(hasagenre: DataFrame, genres: DataFrame, genre: str) -> DataFrame:
    wanted = genres.where(F.col("name") == F.lit(genre)).select("genreid")
    return hasagenre.join(wanted, "genreid").select("movieid")


def genre_rating(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Mean rating of one genre's movies; zero rows when nothing joins."""
    return _average_of(_genre_ratings(ratings, hasagenre, genres, genre), ratings)


def genre_rating_with(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame, genre: str = "Comedy",
                      other: str = "Romance") -> DataFrame:
    """As :func:`genre_rating`, limited to movies also linked to ``other`` (a yes/no test)."""
    links = _genre_ratings(ratings, hasagenre, genres, genre)
    return _average_of(links.join(_movies_of(hasagenre, genres, other), "movieid", "left_semi"), ratings)


def genre_rating_without(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame, genre: str = "Romance",
                         other: str = "Comedy") -> DataFrame:
    """As :func:`genre_rating`, dropping movies linked to ``other``.

    An anti join is exact here: the outer rows are ratings of the movie, so "linked to
    ``other`` and rated" reduces to "linked to ``other``", and join keys are never NULL.
    """
    links = _genre_ratings(ratings, hasagenre, genres, genre)
    return _average_of(links.join(_movies_of(hasagenre, genres, other), "movieid", "left_anti"), ratings)


def user_ratings(ratings: DataFrame, userid: int = 1) -> DataFrame:
    """Every rating row of one user, NULL ratings included (the filter reaches the Parquet scan)."""
    return ratings.where(F.col("userid") == F.lit(userid)).select("movieid", "rating")


# ---------------------------------------------------------------------------
# Genre, tag and rating reports.

_LINKS_SQL = """links AS (
    SELECT DISTINCT h.movieid, h.genreid FROM hasagenre h
    WHERE h.movieid IS NOT NULL AND h.genreid IN (SELECT genreid FROM genres))"""

GENRE_SUMMARY_SQL = f"""
WITH {_LINKS_SQL},
lr AS (SELECT l.genreid, r.userid, r.rating FROM links l JOIN ratings r ON r.movieid = l.movieid
       WHERE r.rating IS NOT NULL)
SELECT g.genreid, g.name, coalesce(m.n_movies, 0) AS n_movies, coalesce(s.n_ratings, 0) AS n_ratings,
       s.avg_rating, coalesce(s.n_raters, 0) AS n_raters
FROM genres g
LEFT JOIN (SELECT genreid, count(DISTINCT movieid) AS n_movies FROM links GROUP BY genreid) m
  ON m.genreid = g.genreid
LEFT JOIN (SELECT genreid, count(*) AS n_ratings, avg(rating) AS avg_rating,
                  count(DISTINCT userid) AS n_raters FROM lr GROUP BY genreid) s
  ON s.genreid = g.genreid
"""


def genre_summary(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per genre: linked movies, ratings, mean rating and distinct raters."""
    links = genre_links(hasagenre, genres)
    movies_n = links.groupBy("genreid").agg(F.count(F.lit(1)).alias("n_movies"))
    rated = ratings.where(F.col("rating").isNotNull() & F.col("movieid").isNotNull())
    stats = (links.join(rated, "movieid")
             .groupBy("genreid")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                  F.countDistinct("userid").alias("n_raters")))
    return (genres.select("genreid", "name")
            .join(movies_n, "genreid", "left").join(stats, "genreid", "left")
            .select("genreid", "name",
                    F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies"),
                    F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
                    "avg_rating",
                    F.coalesce("n_raters", F.lit(0)).cast("long").alias("n_raters")))


USER_GENRE_AFFINITY_SQL = f"""
WITH {_LINKS_SQL}
SELECT r.userid, l.genreid, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN links l ON r.movieid = l.movieid
WHERE r.userid IS NOT NULL AND r.rating IS NOT NULL
GROUP BY r.userid, l.genreid
"""


def user_genre_affinity(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame) -> DataFrame:
    """Per user and genre: number of ratings given and their mean."""
    rated = ratings.where(F.col("userid").isNotNull() & F.col("rating").isNotNull())
    # Pre-reduce per (user, movie) so repeated rating rows cross the join once.
    per_user_movie = (rated.groupBy("userid", "movieid")
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    return (per_user_movie.join(genre_links(hasagenre, genres), "movieid")
            .groupBy("userid", "genreid")
            .agg(F.sum("n").cast("long").alias("n_ratings"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating")))


GENRE_PAIR_RATINGS_SQL = f"""
WITH {_LINKS_SQL},
pm AS (SELECT movieid, count(*) AS n, sum(rating) AS s FROM ratings
       WHERE rating IS NOT NULL AND movieid IS NOT NULL GROUP BY movieid)
SELECT a.genreid AS genreid_a, b.genreid AS genreid_b, count(*) AS n_movies,
       coalesce(sum(pm.n), 0) AS n_ratings, sum(pm.s) / sum(pm.n) AS avg_rating
FROM links a JOIN links b ON a.movieid = b.movieid AND a.genreid < b.genreid
LEFT JOIN pm ON pm.movieid = a.movieid
GROUP BY a.genreid, b.genreid
"""


def genre_pair_ratings(hasagenre: DataFrame, genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per pair of genres sharing a movie: shared movies, their ratings and mean rating.

    Pairs are formed per movie among its own genres, whose number is bounded by the
    genre table, and ratings are reduced per movie before they meet the pairs.
    """
    links = genre_links(hasagenre, genres)
    pairs = (links.withColumnRenamed("genreid", "genreid_a")
             .join(links.withColumnRenamed("genreid", "genreid_b"), "movieid")
             .where(F.col("genreid_a") < F.col("genreid_b")))
    per_movie = (ratings.where(F.col("rating").isNotNull() & F.col("movieid").isNotNull())
                 .groupBy("movieid").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return (pairs.join(per_movie, "movieid", "left")
            .groupBy("genreid_a", "genreid_b")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
                 F.try_divide(F.sum("s"), F.sum("n")).alias("avg_rating")))


MOVIE_TAG_COUNTS_SQL = """
SELECT t.movieid, t.tagid, i.context, count(*) AS n, count(DISTINCT t.userid) AS n_users
FROM tags t JOIN taginfo i ON t.tagid = i.tagid
WHERE t.movieid IS NOT NULL
GROUP BY t.movieid, t.tagid, i.context
"""


def _known_tags(tags: DataFrame, taginfo: DataFrame) -> DataFrame:
    return (tags.where(F.col("movieid").isNotNull())
            .join(taginfo.select("tagid"), "tagid", "left_semi"))


def movie_tag_counts(tags: DataFrame, taginfo: DataFrame) -> DataFrame:
    """Per movie and known tag: times applied and distinct users; context added after counting."""
    counts = (_known_tags(tags, taginfo).groupBy("movieid", "tagid")
              .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("userid").alias("n_users")))
    return counts.join(taginfo.select("tagid", "context"), "tagid").select(
        "movieid", "tagid", "context", "n", "n_users")


TOP_TAGS_PER_GENRE_SQL = f"""
WITH {_LINKS_SQL},
c AS (SELECT l.genreid, t.tagid, count(*) AS n
      FROM tags t JOIN links l ON t.movieid = l.movieid
      WHERE t.tagid IN (SELECT tagid FROM taginfo)
      GROUP BY l.genreid, t.tagid),
r AS (SELECT genreid, tagid, n, row_number() OVER (PARTITION BY genreid ORDER BY n DESC, tagid) AS rank FROM c)
SELECT r.genreid, CAST(r.rank AS INTEGER) AS rank, r.tagid, i.context, r.n
FROM r JOIN taginfo i ON i.tagid = r.tagid
WHERE r.rank <= 5
"""


def top_tags_per_genre(tags: DataFrame, taginfo: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                       k: int = 5) -> DataFrame:
    """The ``k`` most used known tags on each genre's movies (ties by tag id)."""
    per_movie = _known_tags(tags, taginfo).groupBy("movieid", "tagid").agg(F.count(F.lit(1)).alias("n"))
    per_genre = (per_movie.join(genre_links(hasagenre, genres), "movieid")
                 .groupBy("genreid", "tagid").agg(F.sum("n").cast("long").alias("n")))
    w = Window.partitionBy("genreid").orderBy(F.desc("n"), F.asc("tagid"))
    top = per_genre.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(taginfo.select("tagid", "context"), "tagid").select(
        "genreid", "rank", "tagid", "context", "n")


TOP_RATED_MOVIES_SQL = """
WITH pm AS (SELECT movieid, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings
            WHERE rating IS NOT NULL AND movieid IS NOT NULL GROUP BY movieid),
t AS (SELECT movieid, min(title) AS title FROM movies GROUP BY movieid),
c AS (SELECT pm.movieid, t.title, pm.n_ratings, pm.avg_rating,
             row_number() OVER (ORDER BY pm.avg_rating DESC, pm.n_ratings DESC, pm.movieid) AS rank
      FROM pm JOIN t ON t.movieid = pm.movieid WHERE pm.n_ratings >= 10)
SELECT CAST(rank AS INTEGER) AS rank, movieid, title, n_ratings, avg_rating FROM c WHERE rank <= 20
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` best-rated catalogued movies among those with at least ``min_ratings`` ratings.

    Ranked by mean desc, count desc, id asc. ``orderBy().limit()`` plans as a per-task
    top-k merge, so only ``k`` rows per task move.
    """
    per_movie = (ratings.where(F.col("rating").isNotNull() & F.col("movieid").isNotNull())
                 .groupBy("movieid")
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    titles = movies.where(F.col("movieid").isNotNull()).groupBy("movieid").agg(F.min("title").alias("title"))
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movieid")]
    top = (per_movie.where(F.col("n_ratings") >= min_ratings).join(titles, "movieid")
           .orderBy(*order).limit(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "movieid", "title", "n_ratings", "avg_rating")


TITLE_NAMESAKES_SQL = """
SELECT title, count(DISTINCT movieid) AS n_movies, list_sort(list(DISTINCT movieid)) AS movieids
FROM movies WHERE title IS NOT NULL
GROUP BY title HAVING count(DISTINCT movieid) >= 2
"""


def title_namesakes(movies: DataFrame) -> DataFrame:
    """Titles (exact text) held by two or more movie ids, with the ids ascending."""
    pairs = movies.where(F.col("title").isNotNull() & F.col("movieid").isNotNull()).select(
        "title", "movieid").distinct()
    return (pairs.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.array_sort(F.collect_list("movieid")).alias("movieids"))
            .where(F.col("n_movies") >= 2))


LATEST_RATINGS_SQL = """
SELECT userid, movieid, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userid, movieid
                               ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL) WHERE rn = 1
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, movie): latest timestamp wins (NULL oldest), then highest rating.

    A ``max`` over ``struct(timestamp, rating)`` is a partial aggregate, so repeats are
    resolved map-side with no sort of whole groups.
    """
    keyed = ratings.where(F.col("userid").isNotNull() & F.col("movieid").isNotNull())
    return (keyed.groupBy("userid", "movieid")
            .agg(F.max(F.struct("timestamp", "rating")).alias("w"))
            .select("userid", "movieid", F.col("w.rating").alias("rating"),
                    F.col("w.timestamp").alias("timestamp")))


RATING_MONTHLY_TREND_SQL = """
SELECT strftime(to_timestamp(timestamp), '%Y-%m') AS month, count(*) AS n_rows, count(rating) AS n_rated,
       avg(rating) AS avg_rating, count(DISTINCT userid) AS n_users
FROM ratings WHERE timestamp IS NOT NULL
GROUP BY 1
"""


def epoch_month(seconds: Column) -> Column:
    """UTC calendar month ``yyyy-MM`` of epoch seconds, independent of the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "yyyy-MM")


def rating_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC month of the rating timestamp: rows, rated rows, mean rating, distinct users."""
    return (ratings.where(F.col("timestamp").isNotNull())
            .groupBy(epoch_month(F.col("timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
                 F.avg("rating").alias("avg_rating"), F.countDistinct("userid").alias("n_users")))


def approx_distinct_raters_per_genre(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                                     rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per genre (relative standard deviation ``rsd``)."""
    rated = ratings.where(F.col("userid").isNotNull() & F.col("rating").isNotNull()).select("movieid", "userid")
    return (rated.join(genre_links(hasagenre, genres), "movieid")
            .groupBy("genreid").agg(F.approx_count_distinct("userid", rsd).alias("raters")))


def approx_rating_quantiles_per_genre(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame,
                                      accuracy: int = 10000) -> DataFrame:
    """Exact rating count and approximate median and 90th percentile per genre.

    ``percentile_approx`` keeps a bounded sketch per group (rank error ``1/accuracy``),
    so a large genre never gathers its ratings in one place.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("movieid", "rating")
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (rated.join(genre_links(hasagenre, genres), "movieid")
            .groupBy("genreid").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("genreid", "n_ratings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


MOVIE_SIMILARITY_SQL = f"""
WITH cur AS ({LATEST_RATINGS_SQL}),
r AS (SELECT userid, movieid, CAST(round(rating * 100) AS BIGINT) AS rating FROM cur WHERE rating IS NOT NULL),
p AS (SELECT a.movieid AS a, b.movieid AS b, count(*) AS common_raters,
             sum(a.rating * b.rating) AS dot, sum(a.rating * a.rating) AS na, sum(b.rating * b.rating) AS nb
      FROM r a JOIN r b ON a.userid = b.userid AND a.movieid <> b.movieid
      GROUP BY a.movieid, b.movieid HAVING count(*) >= 5),
c AS (SELECT a, b, common_raters, dot / (sqrt(na) * sqrt(nb)) AS cosine,
             dot::DOUBLE * abs(dot)::DOUBLE / (na::DOUBLE * nb::DOUBLE) AS square
      FROM p WHERE na > 0 AND nb > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY square DESC, common_raters DESC, b) AS rank
      FROM c)
SELECT a AS movieid, CAST(rank AS INTEGER) AS rank, b AS similar_movieid, common_raters, cosine FROM k WHERE rank <= 10
"""


#: Pairs of ratings that a task forms or sums; the number of tasks follows from it, so their memory stays the same.
PAIRS_PER_TASK = 2_000_000
#: The ratings of one user meet in squares of about so many by so many.
RATINGS_PER_SQUARE = 1000


def movie_similarity(ratings: DataFrame, k: int = 10, min_common: int = 5) -> DataFrame:
    """For each movie, the ``k`` most similar movies by cosine over their common raters.

    Current ratings (latest per user and movie, non-NULL) are paired per user with a
    self-join. The ratings of a user with very many are cut into squares, which are join keys
    of their own, and the pairs are counted first to set the number of tasks. Norms
    run over the common raters only. Pairs need ``min_common`` raters; a zero norm gives
    no cosine and no row. Ranks order by cosine, then common raters desc, then the other
    movie's id. Ratings count in whole hundredths, so sums are exact, and cosines are compared by
    their signed squares: equal ones tie, and close ones do not.
    """
    r = latest_ratings(ratings).where(F.col("rating").isNotNull()).select(
        "userid", "movieid", F.round(F.col("rating") * 100).cast("long").alias("rating"))
    per_user = r.groupBy("userid").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_user.agg(F.sum(F.col("_n").cast("double") * (F.col("_n") - 1) / 2)).first()[0] or 0
    tasks = math.ceil(pairs / PAIRS_PER_TASK) or 1
    sides = F.ceil(F.col("_n") / RATINGS_PER_SQUARE)
    sized = r.join(per_user, "userid").select("userid", "movieid", "rating", F.pmod(F.xxhash64("movieid"), sides).alias("_own"),
                                              F.explode(F.sequence(F.lit(0).cast("long"), sides - 1)).alias("_other"))
    key = ["userid", "_row", "_column"]
    a = sized.select("userid", F.col("_own").alias("_row"), F.col("_other").alias("_column"), F.col("movieid").alias("a"), F.col("rating").alias("ra"))
    b = sized.select("userid", F.col("_other").alias("_row"), F.col("_own").alias("_column"), F.col("movieid").alias("b"), F.col("rating").alias("rb"))
    sums = (a.repartition(tasks, *key).join(b.repartition(tasks, *key).hint("merge"), key).where(F.col("a") < F.col("b"))
            .repartition(tasks, "a", "b").groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("common_raters"), F.sum(F.col("ra") * F.col("rb")).alias("dot"),
                 F.sum(F.col("ra") * F.col("ra")).alias("na"), F.sum(F.col("rb") * F.col("rb")).alias("nb"))
            .where((F.col("common_raters") >= min_common) & (F.col("na") > 0) & (F.col("nb") > 0)))
    cos = (F.col("dot") / (F.sqrt("na") * F.sqrt("nb"))).alias("cosine")
    dot = F.col("dot").cast("double")
    square = (dot * F.abs(dot) / (F.col("na").cast("double") * F.col("nb"))).alias("square")
    ways = F.explode(F.array(*[F.struct(F.col(x).alias("movieid"), F.col(y).alias("similar_movieid")) for x, y in ("ab", "ba")]))
    both = sums.select(ways.alias("way"), "common_raters", cos, square).select("way.*", "common_raters", "cosine", "square")
    w = Window.partitionBy("movieid").orderBy(F.desc("square"), F.desc("common_raters"),
                                              F.asc("similar_movieid"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("movieid", "rank", "similar_movieid", "common_raters", "cosine"))


GENRE_MONTHLY_TREND_SQL = f"""
WITH {_LINKS_SQL}
SELECT l.genreid, strftime(to_timestamp(r.timestamp), '%Y-%m') AS month, count(*) AS n_ratings,
       avg(r.rating) AS avg_rating, count(DISTINCT r.userid) AS n_users
FROM ratings r JOIN links l ON r.movieid = l.movieid
WHERE r.rating IS NOT NULL AND r.timestamp IS NOT NULL
GROUP BY 1, 2
"""


def genre_monthly_trend(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and UTC month of the rating: ratings (non-NULL, repeats counted), their mean
    and distinct raters; a movie's repeated genre link counts once."""
    rated = (ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
             .select("movieid", "userid", "rating", epoch_month(F.col("timestamp")).alias("month")))
    return (rated.join(genre_links(hasagenre, genres), "movieid")
            .groupBy("genreid", "month")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.countDistinct("userid").alias("n_users")))


USER_RATING_SESSIONS_SQL = """
WITH r AS (SELECT * FROM ratings WHERE userid IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY userid ORDER BY timestamp) <= 2592000
                     THEN 0 ELSE 1 END AS cut FROM r),
s AS (SELECT *, sum(cut) OVER (PARTITION BY userid ORDER BY timestamp) AS session FROM c)
SELECT userid, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_ratings,
       count(DISTINCT movieid) AS n_movies, avg(rating) AS avg_rating
FROM s GROUP BY userid, session
"""


def _session_parts(ratings: DataFrame, gap_days: int) -> DataFrame:
    """Sums of each user's ratings per time slot and movie, with the number of the ``session`` they belong to."""
    gap = gap_days * 86400
    sums = (ratings.where(F.col("userid").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("userid", time_slot(F.col("timestamp"), gap).alias("slot"), "movieid")
            .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"),
                 F.sum("rating").alias("total"), F.count("rating").alias("rated")))
    spans = sums.groupBy("userid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    start = F.min("first").over(Window.partitionBy("userid", "session")).alias("session_start")
    return sums.join(number_sessions(spans, "userid", gap).select("userid", "slot", "session", start), ["userid", "slot"])


def user_rating_sessions(ratings: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each user's ratings split into sessions at gaps longer than ``gap_days``.

    Ratings are first summed per user, time slot and movie, so that a user with a large share of all
    ratings reaches the window as a few rows (see :mod:`tessera.functions.sessions`).
    """
    return (_session_parts(ratings, gap_days).groupBy("userid", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").alias("n_ratings"), F.countDistinct("movieid").alias("n_movies"),
                 F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"))
            .drop("session"))


def user_session_genres(ratings: DataFrame, has_genre: DataFrame, genres: DataFrame, gap_days: int = 30) -> DataFrame:
    """The genres that each user rated most in each session of :func:`user_rating_sessions`; ties all count.

    Columns: ``userid, session_start, genreid, name, n_ratings``. Sessions without a rating of a movie with a known
    genre give no row.
    """
    links = has_genre.select("movieid", "genreid").distinct().join(genres.select("genreid"), "genreid", "left_semi")
    counts = (_session_parts(ratings, gap_days).where("rated > 0").join(links, "movieid")
              .groupBy("userid", "session_start", "genreid").agg(F.sum("rated").alias("n_ratings")))
    most = F.max("n_ratings").over(Window.partitionBy("userid", "session_start"))  # no more rows than genres
    return (counts.withColumn("most", most).where("n_ratings = most").join(genres, "genreid")
            .select("userid", "session_start", "genreid", "name", "n_ratings"))


USER_SESSION_GENRES_SQL = """
WITH r AS (SELECT * FROM ratings WHERE userid IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY userid ORDER BY timestamp) <= 2592000
                     THEN 0 ELSE 1 END AS cut FROM r),
s AS (SELECT *, sum(cut) OVER (PARTITION BY userid ORDER BY timestamp) AS session FROM c),
t AS (SELECT *, min(timestamp) OVER (PARTITION BY userid, session) AS session_start FROM s),
n AS (SELECT userid, session_start, genreid, count(*) AS n_ratings
      FROM t JOIN (SELECT DISTINCT movieid, genreid FROM hasagenre) USING (movieid)
      WHERE rating IS NOT NULL AND genreid IN (SELECT genreid FROM genres) GROUP BY ALL)
SELECT userid, session_start, genreid, name, n_ratings FROM n JOIN genres USING (genreid)
QUALIFY n_ratings = max(n_ratings) OVER (PARTITION BY userid, session_start)
"""
