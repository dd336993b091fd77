"""Whitening of embeddings: projections on principal components, each scaled to unit variance.

Spark reduces the distinct vectors to a covariance matrix, whose size depends on the number of dimensions
alone. Its eigenvectors are found in single precision and then corrected by Ogita and Aishima's iteration,
a few matrix products in extended precision that square the error each time. Eigenvalues too close together for
that step form a cluster: the matrix is projected on the cluster's vectors, and this small problem,
shifted by its mean, is solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir

#: Entries of this size or more would lose digits in sums of a batch.
LARGEST = 1 << 44
#: The covariance matrix is collected; this many dimensions take 512 MB.
MOST_DIMENSIONS = 1 << 13
_RESULT = "id long, component int, n long, deviation long, whitened double, explained double"


def _refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One correction of approximate eigenvectors, and the eigenvalues found with it."""
    n = len(matrix)
    gram = vectors.T @ vectors
    loss, image = np.eye(n, dtype=matrix.dtype) - gram, vectors.T @ (matrix @ vectors)
    values = np.diag(image) / np.diag(gram)
    spread = 2 * (np.linalg.norm((image - np.diag(values)).astype(float))
                  + np.linalg.norm(matrix.astype(float)) * np.linalg.norm(loss.astype(float)))
    gaps = values[None, :] - values[:, None]
    near = np.abs(gaps) <= spread
    change = np.where(near, loss / 2, (image + values[None, :] * loss) / np.where(near, 1, gaps))
    vectors = vectors + vectors @ change

    order = np.argsort(-values)
    values, vectors = values[order], vectors[:, order]
    cuts = np.flatnonzero(values[:-1] - values[1:] > spread) + 1
    for cluster in np.split(np.arange(n), cuts):
        if len(cluster) > 1:
            own = vectors[:, cluster]
            small = own.T @ (matrix @ own)
            shift = np.trace(small) / len(cluster)
            small = small - shift * (own.T @ own)
            turned = np.linalg.eigh(((small + small.T) / 2).astype(float))[1][:, ::-1]
            vectors[:, cluster] = own @ turned.astype(matrix.dtype)
            values[cluster] = np.einsum("ij,ij->j", vectors[:, cluster], matrix @ vectors[:, cluster])
    return values, vectors


def eigenpairs(matrix: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (as columns) of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    exact = (matrix / scale).astype(np.longdouble)
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(rounds):
        values, vectors = _refined(exact, vectors)
    vectors = vectors / np.sqrt((vectors ** 2).sum(axis=0))
    return (values * scale).astype(float), vectors.astype(float)


@dataclass(frozen=True)
class Centre:
    """Number and exact sums of the fitted vectors; their mean is split so that differences keep all digits."""

    n: int
    sums: tuple[int, ...]

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(n*x - sum)**2``: exact, as products that leave 64 bits come back if the result fits. Else NULL."""
        wrapped = np.array([s & (2**64 - 1) for s in self.sums], dtype=np.uint64)
        apart = x.astype(np.uint64) * np.uint64(self.n) - wrapped
        fits = ((self.from_mean(x) * self.n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64), mask=~fits)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _sums(width: int):
    """Count and sum of each dimension, per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(np.full(width, len(x))), pa.array(x.sum(axis=0))],
                                             names=["i", "n", "total"])
    return run


def _products(width: int, prepare: Callable[[np.ndarray], np.ndarray]):
    """Products of all pairs of prepared dimensions, summed over a task: one row per dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = prepare(_matrix(batch.column("x"), width))
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["i", "row"])
    return run


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows of one dimension; a task holds its own dimensions only."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, row in zip(batch.column("i").to_pylist(), batch.column("row")):
            row = row.values.to_numpy()
            sums[i] = sums[i] + row if i in sums else row
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()))], names=["i", "row"])


def _covariance(fit: DataFrame, width: int, n: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean products of the prepared dimensions over all fitted vectors."""
    kind = "i long, row array<double>"
    rows = fit.mapInArrow(_products(width, prepare), kind).repartition("i").mapInArrow(_add_rows, kind).collect()
    return np.array([r.row for r in sorted(rows)]) / n


def _project(width: int, centre: Centre, axes: np.ndarray, explained: np.ndarray):
    """One row per vector and component."""
    k = len(explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            at = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(at), centre.n)), centre.deviation(x).take(at),
                 pa.array((centre.from_mean(x) @ axes).ravel()), pa.array(np.tile(explained, len(x)))],
                names=["id", "component", "n", "deviation", "whitened", "explained"])
    return run


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 16) -> DataFrame:
    """Whitened components of vectors of whole numbers, one row per vector and component.

    The model is fitted on each distinct vector once. Returns ``id_col``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (sum of squares of ``n * x - sum``, NULL beyond 64 bits),
    ``whitened``, ``explained`` (share of the total variance) and ``identity_error`` (largest distance between the
    whitened values' covariance, measured over the distinct vectors, and the identity).

    Left out are vectors that are NULL, empty, hold NULL or an entry of 2**44 or more, or differ in length from most
    others (the shorter length wins a tie), and components without variance, so a table whose vectors are all
    equal has no rows. Repeated rows stay.
    """
    spark = df.sparkSession
    x = F.col(f"`{vector_col}`").cast("array<bigint>")
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), x.alias("x")).where(
        F.forall("x", lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False))) & (F.size("x") > 0))
    sizes = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    nothing = spark.createDataFrame([], _RESULT + ", identity_error double").withColumnRenamed("id", id_col)
    if sizes is None:
        return nothing
    width = sizes.width
    if width > MOST_DIMENSIONS:
        raise ValueError(f"vectors of {width} dimensions; at most {MOST_DIMENSIONS} are supported")
    rows = rows.where(F.size("x") == width)
    path = f"{run_dir(spark, 'whitening')}/distinct"
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<bigint>").parquet(path)

    totals = (fit.mapInArrow(_sums(width), "i long, n long, total long").groupBy("i")
              .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect())
    centre = Centre(totals[0].n, tuple(int(r.total) for r in totals))
    covariance = _covariance(fit, width, centre.n, centre.from_mean)
    values, vectors = eigenpairs(covariance)
    values, vectors = values[:components], vectors[:, :components]
    real = values > np.trace(covariance) * width * np.finfo(float).eps
    if not real.any():
        return nothing
    axes = vectors[:, real] / np.sqrt(values[real])
    whitened = _covariance(fit, width, centre.n, lambda v: centre.from_mean(v) @ axes)
    error = float(np.abs(whitened - np.eye(len(whitened))).max())
    result = rows.mapInArrow(_project(width, centre, axes, values[real] / np.trace(covariance)), _RESULT)
    return result.withColumnRenamed("id", id_col).withColumn("identity_error", F.lit(error))
