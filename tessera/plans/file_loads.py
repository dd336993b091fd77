"""Loads of text files into typed tables, with the lines that cannot be used set aside.

The files are given as tables ``(line_no, line)`` in a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.business_file import parse_business_lines
from tessera.operators.trip_file import parse_trip_lines
from tessera.session import run_dir
from tessera.sources.tables import read_table


def store_lines(parsed: DataFrame, path: str) -> DataFrame:
    """Write parsed lines under ``path``, one folder per ``reason``, in one pass; return the loaded ones.

    Rejected lines are there with their text: read ``path`` and keep the rows that have a ``reason``.
    """
    # Written whole: a filter on the reason would repeat the parsing.
    parsed.write.mode("overwrite").partitionBy("reason").parquet(path)
    stored = parsed.sparkSession.read.schema(parsed.schema).parquet(path)
    return stored.where(F.col("reason").isNull()).drop("reason", "line")


def business_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business documents of a JSON Lines file as a stored, typed table."""
    return store_lines(parse_business_lines(read_table(spark, data_dir, "business_lines")), run_dir(spark, "business_file"))


def trip_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of the taxi feed's text file as a stored, typed table.

    The stored table also holds passengers, distance, drop-off point and which numbers were unreadable.
    """
    stored = store_lines(parse_trip_lines(read_table(spark, data_dir, "trip_lines")), run_dir(spark, "trip_file"))
    return stored.select("line_no", "vendor_id", "medallion", "pickup_ts", "lon", "lat", "fare_amount")
