"""Merging the small files that appended batches leave in a partitioned layout.

Only batches whose files are small are read and written again, as one new batch of few files per fragment; large
files stay as they are, so each row is rewritten a few times however many batches arrive. Until the merge is
recorded, readers see the old batches and not the new one; afterwards the new one and not the old. The record is one
file, so a stop at any moment leaves one of the two. Old files stay on disk for readers that started earlier, until
the owner of the folder removes them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.partitioning import MERGED_PREFIX, MERGES, read_fragments, write_fragments

#: Size that merged files aim at.
FILE_BYTES = 128 << 20
#: Rows that merged files hold at most, about. One task sorts them, and ratings take many times their stored size in memory.
FILE_ROWS = 2_000_000


def fragment_files(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """``(bucket, batch, n_files, n_bytes, n_rows)`` of the files that readers of a layout scan; files without rows don't count."""
    files = read_fragments(spark, path, row_schema).select(
        "bucket", "batch", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return (files.groupBy("bucket", "batch", "file", "size").agg(F.count(F.lit(1)).alias("rows")).groupBy("bucket", "batch")
            .agg(F.count("file").alias("n_files"), F.sum("size").alias("n_bytes"), F.sum("rows").alias("n_rows")))


def compact_fragments(spark: SparkSession, path: str, row_schema: T.StructType, sort_by: str,
                      file_bytes: int = FILE_BYTES, file_rows: int = FILE_ROWS) -> bool:
    """Merge the batches of a layout whose files are, on average, below half of ``file_bytes`` and of ``file_rows``.

    Afterwards these rows lie in at most one file per ``file_bytes`` or ``file_rows`` and one more per fragment; where they already do,
    nothing is written and the result is False. Batches whose append has not finished are left alone. Rows, their
    fragments and repeated rows stay as they are. Merge one layout from one job at a time.
    """
    done = {r["batch"] for r in spark.read.schema("id long, batch string").parquet(f"{path}/_done").collect()}
    batches = (fragment_files(spark, path, row_schema).groupBy("batch")
               .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"),
                    F.collect_set(F.coalesce("bucket", F.lit(-1))).alias("buckets"))
               .where(F.greatest(F.col("n_bytes") / file_bytes, F.col("n_rows") / file_rows) < F.col("n_files") / 2).collect())
    small = [b for b in batches if b["batch"] in done]
    n_files = math.ceil(max(sum(b["n_bytes"] for b in small) / file_bytes, sum(b["n_rows"] for b in small) / file_rows))
    if not small or sum(b["n_files"] for b in small) < n_files + len({i for b in small for i in b["buckets"]}):
        return False

    names = sorted(b["batch"] for b in small)
    merged = f"{MERGED_PREFIX}{uuid.uuid4().hex[:12]}"
    rows = read_fragments(spark, path, row_schema).where(F.col("batch").isin(names)).drop("batch")
    # All columns take part, so that ranges are even where many rows share a value.
    order = ["bucket", sort_by, *(c for c in row_schema.names if c != sort_by)]
    write_fragments(rows.repartitionByRange(n_files, *order), path, merged, sort_by=sort_by)
    (spark.createDataFrame([(name, merged) for name in names], MERGES).coalesce(1)
     .write.mode("append").parquet(f"{path}/_merges"))
    return True
