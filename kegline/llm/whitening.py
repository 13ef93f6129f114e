"""Whitening of embeddings: principal components with unit variance and no correlation.

Vectors are centred and multiplied in Spark tasks, and only their covariance, a matrix of
dimension times dimension, reaches the driver. Its eigenvectors are found in two steps:
a fast decomposition in single precision, then corrections that consist of matrix products
in double precision. Each correction squares the error. Where eigenvalues lie too close
together to be told apart at the current precision, their eigenvectors are turned by the
solution of a small problem within their common space.

Embeddings count as fixed-point numbers: ``SCALE`` steps a unit, and ``OFFSET`` added so
that all are positive. Their sums are exact whole numbers, so the mean is the same on each run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.sources import tables

# Executors receive this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE, OFFSET = 1024, 100_000
# Entries from here on have no exact fixed-point number and count as not finite.
LARGEST = 2.0**43
MAX_STEPS = 30


# ---------------------------------------------------------------- eigenvectors


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Groups of two or more places whose sorted values follow each other within ``width``."""
    order = np.argsort(values)
    return [g for g in np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1) if len(g) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, largest first.

    Single-precision eigenvectors X are corrected to X + XE. E follows from how far X is
    from orthogonal (R) and from making the matrix diagonal (S).
    """
    size = np.abs(matrix).max(initial=0) or 1.0
    a = matrix / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    one, norm, last = np.eye(len(a)), np.linalg.norm(a, 2), np.inf
    for _ in range(MAX_STEPS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        near = 2 * (np.linalg.norm(s - np.diag(values), 2) + norm * np.linalg.norm(r, 2))
        if near >= last / 2:  # as exact as double precision allows
            break
        last = near
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        e = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ e
        for places in _clusters(values, near):
            basis = np.linalg.qr(x[:, places])[0]
            middle = values[places].mean()
            block = basis.T @ (a @ basis - middle * basis)
            x[:, places] = basis @ np.linalg.eigh((block + block.T) / 2)[1]
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


# ---------------------------------------------------------------- distributed sums


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


ROWS = pa.schema([("row", pa.int32()), ("values", pa.list_(pa.float64()))])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds rows of the same number."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[row] = sums.get(row, 0) + values.values.to_numpy()
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), ROWS.field(1).type)], schema=ROWS)


def squares(vectors: DataFrame, centred) -> np.ndarray:
    """The sum of z zᵀ over all rows, where ``centred`` gives the vectors z of a batch.

    Each task adds up its own rows. The partial sums are added in further tasks, row by row.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                z = centred(_matrix(batch, "x"))
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), ROWS.field(1).type)], schema=ROWS)

    ddl = "row INT, values ARRAY<DOUBLE>"
    rows = vectors.select("x").mapInArrow(multiply, ddl).repartition("row").mapInArrow(_added, ddl).collect()
    return np.array([r["values"] for r in sorted(rows)])


# ---------------------------------------------------------------- whitening


@dataclass
class Whitening:
    """What is needed to whiten a vector x: (x - sums / n), projected and divided by the deviation."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """One column per component; without variance along a component, its values are not a number."""
        usable = self.values > len(self.sums) * np.finfo(float).eps * max(self.values.max(initial=0), 0)
        deviation = np.sqrt(np.where(usable, self.values, np.nan))
        return self.centred(x) @ self.components / deviation


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fits the largest ``components`` on all rows of ``vectors``, whose arrays ``x`` of whole numbers have one length."""
    sums = vectors.select(F.posexplode("x").alias("at", "_x")).groupBy("at").agg(F.sum("_x").alias("s"), F.count("*").alias("n")).collect()
    found = Whitening(sums[0]["n"], np.array([r["s"] for r in sorted(sums)]), *[np.empty(0)] * 3)
    covariance = squares(vectors, found.centred) / found.n
    values, directions = eigenvectors(covariance)
    trace = np.trace(covariance)
    found.values, found.components = values[:components], directions[:, :components]
    found.explained = found.values / trace if trace > 0 else np.full(len(found.values), np.nan)
    return found


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened rows is from the identity, over components with variance."""
    found = squares(vectors, model.whitened) / model.n
    error = np.abs(found - np.eye(len(found)))
    return None if np.isnan(error).all() else float(np.nanmax(error))


def fixed_point(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the rows whose vector is not empty and holds only finite numbers, below ``LARGEST``."""
    v = F.col("embedding")
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    return vectors.where(v.isNotNull() & (F.size(v) > 0) & ~F.coalesce(bad, F.lit(True))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        # Spark may test x before the filter above, where a sum can overflow.
        F.transform(v, lambda c: F.try_add(F.floor(c.cast("double") * SCALE), F.lit(OFFSET))).alias("x"))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The whitened components of every vector, fitted on all of them.

    ``vectors`` has vec_id and embedding; other columns are ignored. Null and empty
    vectors and those with null or non-finite entries take no part. Repeated rows count and
    are returned as often as they occur. Vectors of different lengths have nothing in
    common, so each length is whitened for itself. An empty table gives no rows.

    Returns vec_id, component (from 1, the largest variance first), n (vectors fitted),
    deviation (squared distance from the mean, in steps of 1/n, null beyond 64 bits),
    whitened (null where the vectors don't vary along the component), explained (share of
    all variance) and identity_error (see ``identity_error``).
    """
    numbers = fixed_point(vectors)
    lengths = [r[0] for r in numbers.select(F.size("x")).distinct().collect()]
    ddl = ("vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE")
    result = vectors.sparkSession.createDataFrame([], ddl)
    for length in sorted(lengths):
        own = numbers.where(F.size("x") == length)
        result = result.unionByName(_whitened_rows(own, fit(own, components)))
    return result


def _whitened_rows(vectors: DataFrame, model: Whitening) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch, "x")
                # Whole numbers wrap around at 64 bits, so a sum that fits is exact.
                steps = x * model.n - model.sums
                fits = (steps.astype(float) ** 2).sum(axis=1) < 2.0**63
                rows = pa.array(list(model.whitened(x)), pa.list_(pa.float64()))
                yield pa.record_batch([batch.column(0), pa.array((steps * steps).sum(axis=1), mask=~fits), rows], names=["vec_id", "deviation", "values"])

    known = lambda value: F.when(~F.isnan(value), value)
    shares = F.array(*[F.lit(float(v)) for v in model.explained])
    rows = vectors.mapInArrow(project, "vec_id BIGINT, deviation BIGINT, values ARRAY<DOUBLE>").select(
        "vec_id", "deviation", F.posexplode("values").alias("_at", "_value"))
    return rows.select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", known(F.col("_value")).alias("whitened"),
        known(F.get(shares, F.col("_at"))).alias("explained"), F.lit(identity_error(vectors, model)).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 largest whitened components of all embeddings."""
    return whiten(tables.load(spark, data_dir, "embeddings"))
