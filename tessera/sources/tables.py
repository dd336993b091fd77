"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema skips inference, fixes column types across files and
lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D = T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("userid", L), ("name", S)),
    "movies": _schema(("movieid", L), ("title", S)),
    "genres": _schema(("genreid", L), ("name", S)),
    "taginfo": _schema(("tagid", L), ("context", S)),
    "hasagenre": _schema(("movieid", L), ("genreid", L)),
    "ratings": _schema(("userid", L), ("movieid", L), ("rating", D), ("timestamp", L)),
    "tags": _schema(("userid", L), ("movieid", L), ("tagid", L), ("timestamp", L)),
    "rating_lines": _schema(("line_no", L), ("line", S)),
    "trip_lines": _schema(("line_no", L), ("line", S)),
    "business_lines": _schema(("line_no", L), ("line", S)),
    "trips": _schema(("trip_id", L), ("vendor_id", S), ("medallion", S), ("pickup_time", S),
                     ("dropoff_time", S), ("passenger_count", T.IntegerType()), ("trip_distance", D),
                     ("pickup_point", S), ("dropoff_point", S), ("fare_amount", D),
                     ("received_at", T.TimestampType())),
    "zones": _schema(("rectangle", S), ("zone_name", S)),
    "businesses": _schema(("business_id", S), ("name", S), ("full_address", S), ("city", S),
                          ("state", S), ("categories", T.ArrayType(S, True)), ("latitude", D),
                          ("longitude", D), ("stars", D), ("review_count", L)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system ``path`` names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name and add ``invalid_columns``.

    Each column is cast with ``try_cast``; ``invalid_columns`` lists (in schema order)
    the columns whose non-NULL value could not be cast and so became NULL. Columns of
    the schema missing from ``df`` are NULL; extra columns are dropped.
    """
    cast, bad = [], []
    for f in schema.fields:
        if f.name in df.columns:
            value = F.col(f.name).try_cast(f.dataType)
            bad.append(F.when(F.col(f.name).isNotNull() & value.isNull(), F.lit(f.name)))
        else:
            value = F.lit(None).cast(f.dataType)
        cast.append(value.alias(f.name))
    invalid = F.filter(F.array(*bad), lambda c: c.isNotNull()) if bad else F.array().cast("array<string>")
    return df.select(*cast, invalid.alias("invalid_columns"))
