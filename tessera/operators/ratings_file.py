"""Parsing of the ``userid::movieid::rating::timestamp`` ratings text file.

A line is trimmed of spaces, tabs, CR and LF, then split at ``::``. Lines without
exactly four fields (blank lines included) are skipped as ``field_count``; four-field
lines whose first two fields are not integers or whose third is not a decimal
number are set aside as ``bad_number``. The fourth field is ignored and may be empty.
Out-of-range ratings are loaded as read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_decimal, parse_long, strip_line


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` as ``(line_no, userid, movieid, rating, reason, line)``.

    ``reason`` is NULL when the line is loaded; only other lines keep their text."""
    line = strip_line(F.col("line"))
    sep = F.lit("::")
    # Fields counted and cut with literal-delimiter functions (no regular expressions):
    # each "::" removed shortens the text by two, left to right as a split would cut it.
    fields = (F.length(line) - F.length(F.replace(line, sep, F.lit("")))) / 2 + 1
    userid, movieid = parse_long(F.split_part(line, sep, F.lit(1))), parse_long(F.split_part(line, sep, F.lit(2)))
    rating = parse_decimal(F.split_part(line, sep, F.lit(3)))
    four = fields == 4
    numbers = userid.isNotNull() & movieid.isNotNull() & rating.isNotNull()
    reason = (F.when(~four, F.lit("field_count")).when(~numbers, F.lit("bad_number"))
              .otherwise(F.lit(None).cast("string")))
    return lines.select("line_no", F.when(four, userid).alias("userid"), F.when(four, movieid).alias("movieid"),
                        F.when(four, rating).alias("rating"), reason.alias("reason"),
                        F.when(reason.isNotNull(), F.col("line")).alias("line"))


def loaded(parsed: DataFrame) -> DataFrame:
    """Loaded rows ``(line_no, userid, movieid, rating)``; repeated lines give repeated rows."""
    return parsed.where(F.col("reason").isNull()).select("line_no", "userid", "movieid", "rating")


def rejects(parsed: DataFrame) -> DataFrame:
    """Every line not loaded, with its reason: ``(line_no, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "reason")


def head(parsed: DataFrame, max_rows: int = 500) -> DataFrame:
    """The first ``max_rows`` loaded lines in file order; skipped lines do not count.

    Plans as a per-task top-``max_rows`` merge, so only that many rows per task move.
    """
    return loaded(parsed).orderBy("line_no").limit(max_rows)


_STRIP = r"regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
_INT = r"'^[+-]?[0-9]+$'"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PARSED_LINES_CTE = f"""
s AS (SELECT line_no, string_split({_STRIP}, '::') AS f FROM rating_lines),
p AS (SELECT line_no, len(f) = 4 AS four,
             CASE WHEN regexp_matches(trim(f[1]), {_INT}) THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS userid,
             CASE WHEN regexp_matches(trim(f[2]), {_INT}) THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movieid,
             CASE WHEN regexp_matches(trim(f[3]), {_NUM}) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS rating
      FROM s),
parsed AS (SELECT line_no, userid, movieid, rating,
                  CASE WHEN NOT four THEN 'field_count'
                       WHEN userid IS NULL OR movieid IS NULL OR rating IS NULL THEN 'bad_number' END AS reason
           FROM p)"""

RATINGS_FILE_LOAD_SQL = f"WITH {PARSED_LINES_CTE} SELECT line_no, userid, movieid, rating FROM parsed WHERE reason IS NULL"

RATING_LINES_REJECTS_SQL = f"WITH {PARSED_LINES_CTE} SELECT line_no, reason FROM parsed WHERE reason IS NOT NULL"

RATINGS_FILE_HEAD_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_no, userid, movieid, rating FROM parsed WHERE reason IS NULL ORDER BY line_no LIMIT 500
"""
