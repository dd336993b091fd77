"""Declared schemas of the corpus tables, and small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])
PAGES = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType())])
CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType()))])
BENCHMARK = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("text", T.StringType())])

SCHEMAS = {"documents": DOCUMENTS, "pages": PAGES, "conversations": CONVERSATIONS, "embeddings": EMBEDDINGS,
           "benchmark": BENCHMARK}

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema, cast where a file differs in width."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def fresh_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores in front until no column of ``df`` has it (case is ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
