"""Exact deduplication by sorting contents.

Spark samples splitters and range-partitions the normalised texts by how they begin and, where this is equal,
by their digest. Each partition is sorted (spilling to disk when it must), and equal texts then lie next to each
other: comparing each text in full with the one before it finds the groups. Equal texts are ordered by id, so one
that makes up a large share of the corpus is spread over several partitions. Only the first and
the last group of a partition can continue in another one; a summary of at most two rows per
partition joins these up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import fresh_name
from tessera.session import run_dir

#: What the sorted pass adds to a row: its partition, the smallest id and the length of its run of
#: equal texts there, whether it is the run's first row, whether the run may go on in another
#: partition, and the digest of the text.
MARKS = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("run_keep", T.LongType()),
    T.StructField("run_size", T.LongType()), T.StructField("head", T.BooleanType()),
    T.StructField("open", T.BooleanType()), T.StructField("sha256", T.StringType())])
#: How much of a text decides where it is sorted, before its digest does.
KEY_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; NULL counts as empty.

    Single spaces stay as they are without a match, which skips most of the replacements.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _mark_runs(text_col: str, id_col: str, heads_only: bool) -> Callable:
    """A pass over one sorted partition that marks runs of equal texts and drops the sort text."""

    def marked(rows: pa.RecordBatch, part: int, starts: np.ndarray, sizes: np.ndarray, is_open: np.ndarray,
               keeps: pa.Array, digests: list[str], head: bool = True) -> pa.RecordBatch:
        """``rows`` cut into runs at ``starts``; ``head``: the first of these rows begins its run."""
        lengths = np.diff([*starts, rows.num_rows])
        heads = np.zeros(rows.num_rows, dtype=bool)
        heads[starts] = True
        heads[0] = head
        run = pa.array(np.repeat(np.arange(len(starts)), lengths))
        marks = pa.StructArray.from_arrays([
            pa.array(np.full(rows.num_rows, part, np.int32)), keeps.take(run), pa.array(np.repeat(sizes, lengths)),
            pa.array(heads), pa.array(np.repeat(is_open, lengths)), pa.array(digests, pa.string()).take(run)],
            names=MARKS.names)
        out = pa.RecordBatch.from_arrays([*rows.columns, marks], names=[*rows.schema.names, "marks"])
        return out.filter(pa.array(heads)) if heads_only else out

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[pa.RecordBatch] = []  # rows of the run that is still going on, without their text
        last = keep = digest = None
        size, first_run = 0, True

        def close(at_end: bool) -> Iterator[pa.RecordBatch]:
            for i, rows in enumerate(held):
                yield marked(rows, part, np.zeros(1, int), np.array([size]), np.array([first_run or at_end]),
                             keep, [digest], head=i == 0)

        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            texts = batch.column(text_col)
            rows = batch.select([c for c in batch.schema.names if c != text_col])
            same = pc.equal(texts.slice(1), texts.slice(0, n - 1)).to_numpy(zero_copy_only=False).astype(bool)
            starts = np.concatenate([[0], np.flatnonzero(~same) + 1]).astype(np.int64)
            if last is not None and texts[0].as_py() == last:  # the first run began in an earlier batch
                stop = int(starts[1]) if len(starts) > 1 else n
                size += stop
                if not heads_only:
                    held.append(rows.slice(0, stop))
                starts = starts[1:]
                if not len(starts):
                    continue
            if held:
                yield from close(at_end=False)
                first_run = False
            digests = [hashlib.sha256(texts[int(i)].as_py().encode()).hexdigest() for i in starts]
            keeps = batch.column(id_col).take(pa.array(starts)).cast(pa.int64())
            if len(starts) > 1:  # runs that begin and end in this batch
                begin, end = int(starts[0]), int(starts[-1])
                is_open = np.zeros(len(starts) - 1, dtype=bool)
                is_open[0] = first_run
                yield marked(rows.slice(begin, end - begin), part, starts[:-1] - begin, np.diff(starts), is_open,
                             keeps.slice(0, len(starts) - 1), digests[:-1])
                first_run = False
            begin = int(starts[-1])
            held, size = [rows.slice(begin)], n - begin
            last, keep, digest = texts[begin].as_py(), keeps.slice(len(starts) - 1), digests[-1]
        yield from close(at_end=True)
    return mark


def _sorted_runs(docs: DataFrame, id_col: str, text_col: str, heads_only: bool) -> DataFrame:
    """The columns of ``docs`` (whole rows, or the id alone with every row) and ``marks``, stored once.

    Adds what a run's continuation in other partitions changes: ``keep_id``, ``group_size``, ``kept``.
    """
    spark = docs.sparkSession
    columns = docs.columns if heads_only else [id_col]
    sort_text = fresh_name(docs, "sort_text")
    # Renaming by position keeps columns whose names clash with the marks apart.
    plain = {c: f"c{i}" for i, c in enumerate(columns)}
    rows = docs.select(*[F.col(f"`{c}`").alias(p) for c, p in plain.items()],
                       normalised(F.col(f"`{text_col}`")).alias(sort_text))
    # The splitters that Spark samples are short: the start of the text and its digest, instead of the text.
    sort_key = fresh_name(docs, "sort_key")
    rows = rows.withColumn(sort_key, F.concat(F.left(F.col(sort_text), F.lit(KEY_CHARS)), F.sha2(sort_text, 256)))
    order = [F.col(sort_key), F.col(plain[id_col]).asc_nulls_last()]
    schema = T.StructType([*[f for f in rows.schema.fields if f.name not in (sort_text, sort_key)], T.StructField("marks", MARKS)])
    path = run_dir(spark, "exact_dedup")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).drop(sort_key)
     .mapInArrow(_mark_runs(sort_text, plain[id_col], heads_only), schema).write.parquet(path))
    runs = spark.read.schema(schema).parquet(path)
    m = F.col("marks")
    across = (runs.where(m["open"] & m["head"]).groupBy(m["sha256"].alias("sha256"))
              .agg(F.min(m["run_keep"]).alias("keep"), F.sum(m["run_size"]).alias("size"), F.min(m["part"]).alias("first"),
                   F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    joined = runs.join(F.broadcast(across), m["open"] & (m["sha256"] == across["sha256"]), "left")
    return joined.select(
        *[F.col(p).alias(c) for c, p in plain.items()],
        F.struct(F.coalesce("keep", m["run_keep"]).alias("keep_id"), F.coalesce("size", m["run_size"]).alias("group_size"),
                 (m["head"] & (F.coalesce("first", m["part"]) == m["part"])).alias("kept"),
                 m["sha256"].alias("text_sha256")).alias(fresh_name(docs.select(*[f"`{c}`" for c in columns]), "group")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of white space became one space; NULL
    equals the empty text. Of equal texts the row with the smallest id stays (NULL ids come last).
    Where whole rows repeat, exactly one of them has ``kept``. An empty table gives no rows.
    """
    ids = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    runs = _sorted_runs(ids, "doc_id", "text", heads_only=False)
    return runs.select("doc_id", "group.*")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_groups` keeps, with all their columns."""
    runs = _sorted_runs(docs, id_col, text_col, heads_only=True)
    return runs.where(F.col(runs.columns[-1])["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
