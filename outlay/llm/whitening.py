"""Whitening of embeddings: their strongest components, each with variance one.

The covariance is summed up by Spark and is as large as a vector is long, however
many vectors there are.  Its eigenvectors come from contour integration (the FEAST
method): solves with the matrix shifted to points on a circle around an interval of
eigenvalues add up to a projection onto their eigenvectors, and a Rayleigh-Ritz
step takes these apart.  How many eigenvalues an interval holds is known
beforehand from the inertia of the shifted matrix, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm.neighbours import matrix
from outlay.sources import read_table
from outlay.sources.workspace import written

#: Entries are turned into whole numbers: SCALE times the entry, rounded down.
SCALE = 64
#: Eigenvalues of one interval at most, unless they lie too close to be parted.
TOGETHER = 16
#: Points on the upper half of a contour, and filter steps at most.
POINTS, STEPS = 12, 100
#: Rows added up by the second last task of a sum.
PARTS = 16


@dataclass
class Moments:
    """Number of rows, their sum, and the sum of products of their differences from the mean."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        centred = rows - rows.mean(0)
        return cls(len(rows), rows.sum(0), centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        gap = other.sums / other.n - self.sums / self.n
        between = np.outer(gap, gap) * (self.n * other.n / (self.n + other.n))
        return Moments(self.n + other.n, self.sums + other.sums, self.scatter + other.scatter + between)


def moments(rows: DataFrame, column: str) -> Moments | None:
    """Moments of the vectors in ``column``; None without rows.

    Every task adds up its rows, and few tasks add up what these found, so the
    driver gets one matrix.
    """
    def add(found: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
        total = None
        for more in found:
            total = more if total is None else total + more
        if total:
            columns = [pa.array([total.n]), *(pa.array([x.ravel()], pa.list_(pa.float64())) for x in (total.sums, total.scatter))]
            yield pa.RecordBatch.from_arrays(columns, ["n", "sums", "scatter"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(Moments.of(matrix(b.column(0))) for b in batches if b.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(
            Moments(n.as_py(), sums.values.to_numpy(), scatter.values.to_numpy().reshape(len(sums), -1))
            for b in batches for n, sums, scatter in zip(*b.columns)
        )

    kind = "n bigint, sums array<double>, scatter array<double>"
    parts = rows.select(column).mapInArrow(measure, kind).repartition(PARTS).mapInArrow(merge, kind)
    found = parts.coalesce(1).mapInArrow(merge, kind).toArrow()
    return next((Moments(n.as_py(), s.values.to_numpy(), m.values.to_numpy().reshape(len(s), -1)) for n, s, m in zip(*found.columns)), None)


def below(symmetric: np.ndarray, at: float) -> int:
    """How many eigenvalues of a matrix are smaller than ``at``.

    Symmetric elimination keeps the signs of the eigenvalues.  Pivots are the largest
    entries left; one beside the diagonal stands for a positive and a negative
    eigenvalue.
    """
    a, count = symmetric - at * np.eye(len(symmetric)), 0
    while len(a):
        i, j = np.unravel_index(np.abs(a).argmax(), a.shape)
        best = np.abs(a.diagonal()).argmax()
        if a[i, j] == 0:
            break
        if abs(a[best, best]) >= 0.64 * abs(a[i, j]):
            i = j = best
        pivot = [i] if i == j else [i, j]
        count += int(a[i, i] < 0) if i == j else 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return count


def intervals(symmetric: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that hold at least the ``wanted`` largest eigenvalues."""
    size = np.abs(symmetric).sum(1).max()
    near = 1e-9 * size

    def split(low: float, under_low: int, high: float, under_high: int) -> list[tuple[float, float, int]]:
        inside = under_high - under_low
        if not inside or len(symmetric) - under_high >= wanted:
            return []
        if inside > TOGETHER:
            for share in (0.5, 0.25, 0.75, 0.4, 0.6):
                at = low + share * (high - low)
                under = below(symmetric, at)
                # No cut so close to an eigenvalue that rounding decides its side.
                if high - low > 8 * near and below(symmetric, at - near) == below(symmetric, at + near):
                    return split(low, under_low, at, under) + split(at, under, high, under_high)
        return [(low, high, inside)]

    return split(-2 * near, 0, size + 2 * near, len(symmetric))


def eigenvectors_between(symmetric: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors (columns) of the ``count`` eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(symmetric), (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(POINTS) + 0.5) / POINTS
    solvers = [np.linalg.inv((centre + radius * np.exp(1j * t)) * np.eye(size) - symmetric) for t in angles]
    project = sum((np.exp(1j * t) * s).real for t, s in zip(angles, solvers)) * radius / POINTS
    scale, last = np.abs(symmetric).sum(1).max(), np.inf
    basis = np.random.default_rng(8).normal(size=(size, min(size, 2 * count + 8)))
    for _ in range(STEPS):
        basis = np.linalg.qr(project @ basis)[0]
        values, turn = np.linalg.eigh(basis.T @ symmetric @ basis)
        basis = basis @ turn
        inside = np.flatnonzero((values >= low) & (values <= high))
        if len(inside) != count:
            continue
        found = basis[:, inside]
        error = np.abs(symmetric @ found - found * values[inside]).max()
        # Go on until rounding keeps the result from getting better.
        if error <= 1e-15 * scale or error >= last / 2 and error <= 1e-11 * scale:
            return found
        last = error
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but they were not found")


def components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors (columns).

    Eigenvalues that rounding cannot tell from zero are left out.  Each vector's
    largest entry is positive.
    """
    found = [eigenvectors_between(covariance, *part) for part in intervals(covariance, wanted)] if covariance.any() else []
    # One more Rayleigh-Ritz step makes vectors of neighbouring intervals orthogonal.
    basis = np.linalg.qr(np.hstack([np.empty((len(covariance), 0)), *found]))[0]
    values, turn = np.linalg.eigh(basis.T @ covariance @ basis)
    order = [i for i in np.argsort(-values)[:wanted] if values[i] > 1e-12 * np.trace(covariance)]
    vectors = (basis @ turn)[:, order]
    largest = np.abs(vectors).argmax(0)
    return values[order], vectors * np.sign(vectors[largest, np.arange(len(order))])


def finite(vector: Column) -> Column:
    """True for vectors that have entries, all of them finite."""
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def squared_distances(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact squared length of n times each row of whole numbers less ``sums``; null where it exceeds 64 bits."""
    about = ((n * rows - sums) ** 2).sum(1)
    with np.errstate(all="ignore"):
        exact = ((n * rows.astype(np.int64) - sums.astype(np.int64)) ** 2).sum(1)
    return pa.array(exact, mask=about > 2**63 * (1 - 1e-9))


def whiten(vectors: DataFrame, wanted: int = 32) -> DataFrame:
    """Project ``embedding`` onto its ``wanted`` strongest components, scaled to variance one.

    Entries are first turned into whole numbers (see SCALE), within 10**12 of zero;
    adding a constant to all of them would change nothing.  Vectors that are null, empty or have a null or non-finite entry take no
    part; all others must have the same length.  All of them count towards the
    covariance.  There are fewer components if vectors are shorter or vary in fewer
    directions, and none without vectors that differ.

    Returns ``vec_id``, ``n`` (vectors), ``deviation`` (squared distance from the
    mean of n times the whole numbers; null beyond 64 bits), ``whitened`` (one entry
    per component), ``explained`` (the components' shares of the variance) and
    ``identity_error`` (largest entry by which the covariance of ``whitened``, as
    measured, differs from the identity).  Rows that repeat a ``vec_id`` are kept;
    other columns are ignored.
    """
    whole = F.transform("embedding", lambda c: F.greatest(F.lit(-1e12), F.least(F.lit(1e12), F.floor(SCALE * c.cast("double")).cast("double"))))
    rows = vectors.where(finite(F.col("embedding"))).select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("x"))
    kind = "vec_id bigint, n bigint, deviation bigint, whitened array<double>"
    found = moments(rows, "x")
    values, basis = components(found.scatter / found.n, wanted) if found else (np.empty(0), None)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], f"{kind}, explained array<double>, identity_error double")
    n, sums = found.n, found.sums
    onto, explained = basis / np.sqrt(values), (values / np.trace(found.scatter / n)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            new = (x - sums / n) @ onto
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * new.shape[1]), pa.array(new.ravel()))
            deviation = squared_distances(x, n, sums)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.full(len(x), n)), deviation, rows], ["vec_id", "n", "deviation", "whitened"])

    white = written(rows.mapInArrow(project, kind), "whitened")
    measured = moments(white, "whitened")
    error = float(np.abs(measured.scatter / n - np.eye(len(values))).max())
    return white.select("*", F.array(*map(F.lit, explained)).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings, one row per vector and component."""
    found = whiten(read_table(spark, folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
