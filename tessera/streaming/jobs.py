"""Structured Streaming jobs that keep ratings and trip results current as files arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job restarted with
the same folder resumes where it stopped: offsets, aggregation state and sink
commits are recovered, and no record is lost or counted twice. Aggregates run in
``complete`` mode into ``foreachBatch`` writers that overwrite their (small,
key-bounded) result table, so a replayed micro-batch rewrites the same result.
Row sinks use the file sink, whose commit log makes appends exactly-once.

No watermark drops late records: late ratings and trips count like the others.
Deduplication and upserts therefore keep state for every key they have seen; give
large deployments the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.grid import STUDY_GRID, Grid
from tessera.operators import hotcells as hc
from tessera.operators import trips as tr
from tessera.operators import trips_ingest as ti
from tessera.operators import zones as zn
from tessera.sources.tables import SCHEMAS
from tessera.sources.upsert import merge_keyed


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files under ``path`` (a folder or glob) with the declared schema of ``table``.

    Each micro-batch takes all files that have arrived, unless ``files_per_batch`` sets a limit."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(df: DataFrame, mode: str, checkpoint: str, once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    return writer.format("parquet").option("path", sink["path"]).start()


def genre_average(ratings: DataFrame, hasagenre: DataFrame, genres: DataFrame, out: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Mean rating per genre name (a rating counted once per link) kept in ``out``.

    The state is a running total and count per movie, so a much-rated movie is summed before any
    join; each micro-batch derives the genres from these totals.
    """
    links = hasagenre.join(genres, "genreid").select("movieid", "name")
    totals = (ratings.where(F.col("movieid").isNotNull()).groupBy("movieid")
              .agg(F.sum("rating").alias("total"), F.count("rating").alias("rated")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.join(links, "movieid").groupBy("name")
         .agg(F.try_divide(F.sum("total"), F.sum("rated")).alias("rating"))
         .write.mode("overwrite").parquet(out))
    return _start(totals, "complete", checkpoint, once, foreach_batch=write)


def dedupe(ratings: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pass ratings through with exact repeats (all four columns, NULLs equal) removed."""
    cols = ["userid", "movieid", "rating", "timestamp"]
    return _start(ratings.dropDuplicates(cols), "append", checkpoint, once, path=out)


def cell_counts(trips: DataFrame, out: str, checkpoint: str, grid: Grid = STUDY_GRID,
                once: bool = True) -> StreamingQuery:
    """Pickups per occupied grid cell, kept in ``out``; state is bounded by the grid."""
    return _start(hc.cell_counts(trips, grid), "complete", checkpoint, once, foreach_batch=_overwrite(out))


def zone_counts(trips: DataFrame, zones: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pickups per valid rectangle text and micro-batch, kept in ``out``; read them with :func:`read_zone_counts`.

    Each micro-batch is counted as a batch query, which first sums pickups at one place and may split hot
    tiles. A replayed micro-batch replaces its own counts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        zn.hot_zones(batch, zones).coalesce(1).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return _start(trips.select("pickup_point"), "append", checkpoint, once, foreach_batch=write)


def read_zone_counts(spark: SparkSession, out: str) -> DataFrame:
    """Pickups per rectangle text over all micro-batches so far."""
    counts = spark.read.schema("rectangle string, count long, batch long").parquet(out)
    return counts.groupBy("rectangle").agg(F.sum("count").alias("count"))


def _hour_windows(trips: DataFrame, allowance_hours: int) -> DataFrame:
    ts = F.col("pickup_ts")
    start_utc = F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0),
                                 F.lit("UTC"))
    deadline = start_utc + F.expr(f"INTERVAL '{1 + int(allowance_hours)}' HOUR")
    return (tr.with_parsed(trips).where(ts.isNotNull())
            .select("*", tr.hour_start(ts).alias("window_start"),
                    (F.col("received_at") > deadline).alias("late")))


def hourly_late(trips: DataFrame, out: str, late_out: str, checkpoint: str, allowance_hours: int = 2,
                once: bool = True) -> list[StreamingQuery]:
    """Hourly pickup windows (read as UTC) with on-time and late counts in ``out``; late rows,
    received more than ``allowance_hours`` after their window closed, also go to ``late_out``."""
    rows = _hour_windows(trips, allowance_hours)
    counts = rows.groupBy("window_start").agg(
        F.sum(F.when(~F.col("late"), 1).otherwise(0)).cast("long").alias("n_on_time"),
        F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("n_late"))
    late_rows = rows.where("late").select(*ti.FEED_COLUMNS, "window_start")
    return [_start(counts, "complete", f"{checkpoint}/counts", once, foreach_batch=_overwrite(out)),
            _start(late_rows, "append", f"{checkpoint}/late", once, path=late_out)]


def ingest(trips: DataFrame, store: str, quarantine: str, checkpoint: str,
           once: bool = True) -> StreamingQuery:
    """Upsert each trip's latest record into the keyed table ``store``.

    Every micro-batch is merged into the store, where for each trip
    the row with the greater ``received_at`` wins, so corrections replace earlier
    versions and redeliveries change nothing. Invalid latest rows of each batch are
    also written to ``quarantine`` (partitioned by batch, replaced on replay).
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        feed = batch.select(*ti.FEED_COLUMNS)
        merge_keyed(feed, store, ti.current_versions)
        bad = ti.quarantined(ti.classify(ti.current_versions(feed)))
        (bad.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine))
    return _start(trips, "append", checkpoint, once, foreach_batch=merge)


def clean_store(spark: SparkSession, store: str) -> DataFrame:
    """The clean trips table of an ingest store: latest versions with a valid point and time."""
    from tessera.sources.upsert import read_keyed
    latest = read_keyed(spark, store, SCHEMAS["trips"])
    return ti.clean_trips(ti.classify(latest))


def wait(queries: StreamingQuery | list[StreamingQuery]) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
