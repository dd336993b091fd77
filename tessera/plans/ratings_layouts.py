"""Ratings text-file loading and the partitioned rating layouts, over a folder of tables.

The ratings file is given as the ``rating_lines`` table ``(line_no, line)``; a raw
text file can be read into the same shape with
:func:`tessera.sources.text.read_rating_lines`.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import partitioning as pt
from tessera.operators.compaction import compact_fragments, fragment_files
from tessera.operators import ratings_file as rf
from tessera.session import checkpoint_root, run_dir
from tessera.sources.sinks import write_delimited
from tessera.sources.tables import read_table, table_path

#: Fragments per layout in the standard reports.
FRAGMENTS = 5
ROW_ORDER = ["line_no"]


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def load_ratings_file(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Store the file's lines once under ``out_dir/lines``, partitioned by ``reason``.

    The partition with no reason is the loaded ratings table; ``reason=bad_number``
    is the quarantine of four-field lines whose numbers do not parse; lines with
    another field count are skipped (kept apart as ``reason=field_count``). Returns the
    loaded rows.
    """
    spark = parsed.sparkSession
    # Written whole, without a filter that would repeat the parsing in the scan; skipped
    # lines land in their own ``reason=field_count`` partition.
    parsed.write.mode("overwrite").partitionBy("reason").parquet(f"{out_dir}/lines")
    stored = spark.read.schema(parsed.schema).parquet(f"{out_dir}/lines")
    return stored.where(F.col("reason").isNull()).select(*pt.ROW_COLUMNS)


def ratings_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ratings_file(parsed_lines(spark, data_dir), run_dir(spark, "ratings_file"))


def rating_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.rejects(parsed_lines(spark, data_dir))


def ratings_file_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.head(parsed_lines(spark, data_dir), max_rows=500)


def build_range_layout(rows: DataFrame, path: str, n: int = FRAGMENTS) -> DataFrame:
    layout = pt.Layout("range", n)
    pt.write_layout(pt.range_partition(rows, layout), path, layout)
    return pt.read_fragments(rows.sparkSession, path, rows.schema).drop("batch")


def build_round_robin_layout(rows: DataFrame, path: str, n: int = FRAGMENTS) -> DataFrame:
    layout = pt.Layout("rrobin", n)
    pt.write_layout(pt.round_robin_partition(rows, layout, ROW_ORDER), path, layout)
    return pt.read_fragments(rows.sparkSession, path, rows.schema).drop("batch")


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.loaded(parsed_lines(spark, data_dir))


def _stored_loaded(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Parse the file once and store the loaded rows; layouts are built from the stored table."""
    return load_ratings_file(parsed_lines(spark, data_dir), f"{root}/file")


def ratings_range_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "range_layout")
    return build_range_layout(_stored_loaded(spark, data_dir, root), f"{root}/range")


def ratings_round_robin_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "rrobin_layout")
    return build_round_robin_layout(_stored_loaded(spark, data_dir, root), f"{root}/rrobin")


def _both_layouts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    root = run_dir(spark, "layouts")
    rows = _stored_loaded(spark, data_dir, root)
    return build_range_layout(rows, f"{root}/range"), build_round_robin_layout(rows, f"{root}/rrobin"), root


def ratings_layout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    by_range, by_rr, _ = _both_layouts(spark, data_dir)
    return pt.fragment_summary(by_range, pt.Layout("range", FRAGMENTS)).unionByName(
        pt.fragment_summary(by_rr, pt.Layout("rrobin", FRAGMENTS)))


def stored_layouts(spark: SparkSession, data_dir: str) -> str:
    """The folder of the ratings and both layouts built from the ratings file as it is now.

    They are built by the first caller and then shared: a small table names the folder once it is complete, under
    a name that follows from the file's parts, their sizes and times. So a changed file gets new layouts,
    and a build that stops halfway is never read.
    """
    parts = (spark.read.parquet(table_path(data_dir, "rating_lines"))
             .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             .agg(F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()[0])
    index = f"{checkpoint_root(spark)}/tessera-layouts"
    known = f"{index}/source={parts}-{FRAGMENTS}"
    schema = "root string, source string"
    try:
        for row in spark.read.schema(schema).option("basePath", index).parquet(known).take(1):
            pt.read_layout(spark, f"{row['root']}/range")
            return row["root"]
    except AnalysisException:
        pass  # not built yet, or cleared away since
    root = run_dir(spark, "layouts")
    store_ratings(_stored_loaded(spark, data_dir, root), root)
    spark.createDataFrame([(root,)], "root string").write.mode("append").parquet(known)
    return root


def _lookup_export(spark: SparkSession, data_dir: str, lo: float, hi: float, name: str) -> DataFrame:
    return lookup_stored(spark, stored_layouts(spark, data_dir), lo, hi, f"{run_dir(spark, 'lookups')}/{name}")


def ratings_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings in ``[1.5, 3.0]`` from both layouts; exported as ``RangeQueryOut`` text."""
    return _lookup_export(spark, data_dir, 1.5, 3.0, "RangeQueryOut")


def ratings_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings equal to 4.0 from both layouts; exported as ``PointQueryOut`` text."""
    return _lookup_export(spark, data_dir, 4.0, 4.0, "PointQueryOut")


def store_ratings(rows: DataFrame, root: str, n: int = FRAGMENTS) -> None:
    """Write a ratings table and both its layouts under ``root``."""
    pt.write_batch(rows, f"{root}/ratings", "base")
    build_range_layout(rows, f"{root}/range", n)
    build_round_robin_layout(rows, f"{root}/rrobin", n)


def append_ratings(rows: DataFrame, root: str, batch: str) -> None:
    """Add a batch to the stored ratings and both layouts; running it again leaves each row once."""
    pt.write_batch(rows, f"{root}/ratings", batch)
    pt.range_append(rows, f"{root}/range", batch)
    pt.round_robin_append(rows, f"{root}/rrobin", batch, ROW_ORDER)


def compact_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of both layouts under ``root``.

    Returns ``(layout, stage, bucket, n_files, n_bytes)``, the files per fragment before and after, which are also
    kept in a new folder under ``root/file_counts``.
    """
    def count(stage: str) -> DataFrame:
        kinds = [fragment_files(spark, f"{root}/{kind}", pt.ROW_SCHEMA).select(F.lit(kind).alias("layout"), "*") for kind in ("range", "rrobin")]
        return (pt.union_all(kinds).groupBy("layout", F.lit(stage).alias("stage"), "bucket")
                .agg(F.sum("n_files").alias("n_files"), F.sum("n_bytes").alias("n_bytes")))

    report = f"{root}/file_counts/{uuid.uuid4().hex[:12]}"
    count("before").write.parquet(f"{report}/before")
    for kind in ("range", "rrobin"):
        compact_fragments(spark, f"{root}/{kind}", pt.ROW_SCHEMA, sort_by="rating")
    count("after").write.parquet(f"{report}/after")
    return spark.read.parquet(f"{report}/before", f"{report}/after")


def lookup_stored(spark: SparkSession, root: str, lo: float, hi: float, out: str) -> DataFrame:
    """Ratings in ``[lo, hi]`` from the fragments stored under ``root``, also written to ``out`` as text."""
    by_range, by_rr = (pt.read_fragments(spark, f"{root}/{kind}", pt.ROW_SCHEMA) for kind in ("range", "rrobin"))
    found = pt.lookup(by_range, pt.read_layout(spark, f"{root}/range"), by_rr, lo, hi)
    write_delimited(found, out, sep=",", order_by=pt.export_order())
    return found


# ---------------------------------------------------------------------------
# SQL statements of what the standard reports return (five fragments).

_LOADED = f"WITH {rf.PARSED_LINES_CTE}, loaded AS (SELECT line_no, userid, movieid, rating FROM parsed WHERE reason IS NULL)"
_BAND = """CASE WHEN rating BETWEEN 0 AND 1 THEN 0 WHEN rating > 1 AND rating <= 2 THEN 1
                WHEN rating > 2 AND rating <= 3 THEN 2 WHEN rating > 3 AND rating <= 4 THEN 3
                WHEN rating > 4 AND rating <= 5 THEN 4 END"""
_DEALT = "CAST((row_number() OVER (ORDER BY line_no) - 1) % 5 AS INTEGER)"

RATINGS_RANGE_LAYOUT_SQL = f"{_LOADED} SELECT line_no, userid, movieid, rating, {_BAND} AS bucket FROM loaded"

RATINGS_ROUND_ROBIN_LAYOUT_SQL = f"{_LOADED} SELECT line_no, userid, movieid, rating, {_DEALT} AS bucket FROM loaded"

RATINGS_LAYOUT_SUMMARY_SQL = f"""{_LOADED},
r AS (SELECT {_BAND} AS bucket FROM loaded), d AS (SELECT {_DEALT} AS bucket FROM loaded),
f AS (SELECT CAST(i AS INTEGER) AS partitionnum FROM range(5) t(i))
SELECT 'range' AS layout, f.partitionnum, f.partitionnum * 1.0 AS minrating, (f.partitionnum + 1) * 1.0 AS maxrating,
       (SELECT count(*) FROM r WHERE r.bucket = f.partitionnum) AS n_rows FROM f
UNION ALL
SELECT 'rrobin', f.partitionnum, NULL, NULL, (SELECT count(*) FROM d WHERE d.bucket = f.partitionnum) FROM f
"""


def _lookup_sql(lo: float, hi: float) -> str:
    return f"""{_LOADED},
b AS (SELECT userid, movieid, rating, {_BAND} AS rb, {_DEALT} AS db FROM loaded)
SELECT 'rrobin_part' || db AS fragment, userid, movieid, rating FROM b WHERE rating BETWEEN {lo} AND {hi}
UNION ALL
SELECT 'range_part' || rb, userid, movieid, rating FROM b WHERE rating BETWEEN {lo} AND {hi}
"""


RATINGS_RANGE_LOOKUP_SQL = _lookup_sql(1.5, 3.0)
RATINGS_POINT_LOOKUP_SQL = _lookup_sql(4.0, 4.0)
