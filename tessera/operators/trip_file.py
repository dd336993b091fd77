"""Parsing of the taxi feed's ``;``-separated text file, whose fields may be wrapped in double quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import parse_decimal, parse_pickup_time, parse_point
from tessera.sources.tables import conform

#: The fields of a line, in order.
FIELDS = ["vendor_id", "pickup_time", "dropoff_time", "passenger_count", "trip_distance", "pickup_point", "dropoff_point",
          "fare_amount", "medallion"]
#: A field starts the line or follows a separator. A closing quote is one that a separator or the end follows.
_FIELD = r'(?<=^|;)(?:"[^"]*+(?:"(?!;|$)[^"]*+)*+"(?=;|$)|[^;]*+)'
#: What a line is cast to; a value that cannot be cast becomes NULL and its column is named beside it.
TYPES = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("vendor_id", T.StringType()), T.StructField("medallion", T.StringType()),
    T.StructField("pickup_ts", T.TimestampNTZType()), T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()), T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()), T.StructField("dropoff_point", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` as typed trips with ``reason``, ``line`` and ``invalid_columns``.

    A line with a readable pickup time and point is loaded, whatever else it holds: missing fields are NULL, those
    after the ninth are ignored, and ``invalid_columns`` lists the numbers that could not be read. Other lines
    keep their text, with ``blank``, ``pickup_time`` or ``pickup_point`` as the ``reason``.
    """
    text = F.regexp_replace("line", r"\r$", "")
    split = lines.select("line_no", "line", F.regexp_extract_all(text, F.lit(_FIELD), F.lit(0)).alias("fields"))
    raw = [F.get("fields", F.lit(i)) for i in range(len(FIELDS))]
    wrapped = [(F.length(f) > 1) & f.startswith('"') & f.endswith('"') for f in raw]
    plain = split.select("line_no", "line", *[
        F.nullif(F.when(w, F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f), F.lit("")).alias(n)
        for n, f, w in zip(FIELDS, raw, wrapped)])
    parsed = plain.select("*", parse_pickup_time("pickup_time").alias("pickup_ts"), parse_point("pickup_point").alias("point"))
    reason = (F.when(F.coalesce(F.length(F.trim("line")), F.lit(0)) == 0, "blank").when(F.col("pickup_ts").isNull(), "pickup_time")
              .when(F.col("point").isNull(), "pickup_point"))
    fare = F.when(F.col("fare_amount").isNotNull(), F.coalesce(parse_decimal("fare_amount").cast("string"), F.lit("unreadable")))
    rows = parsed.select("line_no", "vendor_id", "medallion", "pickup_ts", "point.lon", "point.lat", fare.alias("fare_amount"),
                         "passenger_count", "trip_distance", "dropoff_point", reason.alias("reason"),
                         F.when(reason.isNotNull(), F.col("line")).alias("line"))
    return conform(rows, TYPES)
