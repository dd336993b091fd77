"""Readers for the raw delimited and document formats.

- Ratings text file: one ``userid::movieid::rating::timestamp`` record per line.
- Trip feed: headerless ``;``-separated text; pickup time and point are positional.
- Rectangle file: headerless tab-separated text, the rectangle in the first column.
- Business documents: JSON Lines read with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbering import global_row_number
from tessera.operators import ratings_file as rf
from tessera.sources.tables import SCHEMAS


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """A ratings text file as ``(line_no, line)``, ``line_no`` counting from 1 in file order.

    Files follow each other by path and their lines by byte offset. Numbering spreads one large
    file over many tasks.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq"))
    return global_row_number(raw, ["_file", "_block", "_seq"], name="line_no").select("line_no", "line")


def read_trip_feed(spark: SparkSession, path: str, sep: str = ";", time_column: int = 1,
                   point_column: int = 5) -> DataFrame:
    """Headerless delimited trip records as ``(pickup_time, pickup_point)`` strings."""
    raw = spark.read.option("sep", sep).option("header", "false").csv(path)
    return raw.select(F.col(f"_c{time_column}").alias("pickup_time"),
                      F.col(f"_c{point_column}").alias("pickup_point"))


def read_rectangles(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Headerless rectangle file as ``(rectangle)`` text from its first column."""
    raw = spark.read.option("sep", sep).option("header", "false").csv(path)
    return raw.select(F.col("_c0").alias("rectangle"))


def read_business_documents(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Business documents with the declared schema, from JSON Lines or Parquet."""
    reader = spark.read.schema(SCHEMAS["businesses"])
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_ratings(spark: SparkSession, path: str, max_rows: int | None = None) -> DataFrame:
    """Load a ratings text file as ``(userid, movieid, rating)``.

    Lines with another field count than four are skipped; four-field lines with
    unreadable numbers are left out (see :mod:`tessera.operators.ratings_file` for the
    rejects). With ``max_rows``, only the first that many loaded lines in file order are
    kept, the skipped ones not counting.
    """
    if max_rows is not None:
        # A line's place stands in for its number: each task keeps its first rows, and nothing is sorted or stored.
        place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
        lines = spark.read.text(path).select(place.alias("line_no"), F.col("value").alias("line"))
        rows = rf.head(rf.parse_rating_lines(lines), max_rows)
    else:
        lines = spark.read.text(path).select(F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
        rows = rf.loaded(rf.parse_rating_lines(lines))
    return rows.select("userid", "movieid", "rating")
