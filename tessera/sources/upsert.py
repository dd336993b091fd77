"""Upserts into a Parquet table without a transactional table format.

The table is a folder of generations, each a complete copy. A merge resolves the stored and the
new rows with a caller-given reduction (for example "latest row wins") and writes the result as the
next generation, which counts only once Spark has put its ``_SUCCESS`` mark there. A stop at any
moment therefore leaves the last complete table readable, and merging the same batch again gives
the same rows. Older generations stay until the owner of the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREFIX = "generation-"


def _generations(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of all generations under ``path``, and whether each is complete."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    return {int(n.removeprefix(PREFIX)): files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))
            for n in names if n.startswith(PREFIX)}


def write_keyed(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` by ``df``, whose rows are already unique per key."""
    number = max(_generations(df.sparkSession, path), default=0) + 1
    df.write.parquet(f"{path}/{PREFIX}{number}")


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The last complete table at ``path``; no rows when there is none yet."""
    complete = [n for n, done in _generations(spark, path).items() if done]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{PREFIX}{max(complete)}")


def merge_keyed(batch: DataFrame, path: str, resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into the table: ``resolve`` picks the rows to keep among the stored and the new ones."""
    stored = read_keyed(batch.sparkSession, path, batch.schema)
    write_keyed(resolve(stored.unionByName(batch)), path)
