"""Whitening of embeddings: the leading principal components, each scaled to unit variance.

Executors add up the vectors' sums and then their covariance, centred before
multiplying, so that values far from zero lose no digits. What reaches the
driver has the size of the covariance matrix, however many vectors there are.
The driver brings the matrix to tridiagonal form by Householder reflections,
finds its leading eigenvalues by bisection on Sturm counts and its vectors by
inverse iteration, where vectors of close eigenvalues are kept orthogonal. The
components then go to the executors, which project every vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import Scratch

COMPONENTS = 8
#: Share of the greatest eigenvalue up to which two eigenvalues count as close.
CLOSE = 1e-3
#: Share of the total variance below which a component has none.
NO_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. ``scaled`` has one column for each component, divided by its standard deviation."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a, mirrors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = -np.copysign(np.sqrt(v @ v), v[0])
        v[0] -= length
        if norm := np.sqrt(v @ v):
            v /= norm
        rest = a[k + 1 :, k + 1 :]
        turned = rest @ v
        turned -= (v @ turned) * v
        rest -= 2 * (np.outer(v, turned) + np.outer(turned, v))
        a[k + 1, k] = length
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling. A Sturm count tells how many lie below a value."""
    squares, n = off * off, len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    wanted = n - np.arange(count)  # eigenvalues up to the wanted one, itself included
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return high
        pivot, below = np.ones(count), np.zeros(count, int)
        for d, s in zip(diagonal, np.append(0, squares)):
            pivot = d - middle - s / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        inside = (low < middle) & (middle < high)
        high = np.where(inside & (below >= wanted), middle, high)
        low = np.where(inside & (below < wanted), middle, low)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of falling eigenvalues, by inverse iteration."""
    matrix, n = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1), len(diagonal)
    scale = np.abs(matrix).max() or 1.0
    random, out, first = np.random.default_rng(3), np.zeros((n, len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * scale:
            first = k
        close = out[:, first:k]
        shift = value + (k - first + 1) * 4 * np.finfo(float).eps * scale  # off the eigenvalue, so that there is a solution
        x = random.standard_normal(n)
        for _ in range(4):
            x = np.linalg.solve(matrix - shift * np.eye(n), x)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= close @ (close.T @ x)
            x /= np.sqrt(x @ x)
        out[:, k] = x
    return out


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a covariance, falling, and their unit vectors as columns."""
    diagonal, off, mirrors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, count)
    vectors = eigenvectors(diagonal, off, values)
    for k in reversed(range(len(mirrors))):
        v = mirrors[k][:, None]
        vectors[k + 1 :] -= 2 * v * (v * vectors[k + 1 :]).sum(axis=0)
    return values, vectors


def _finite_rows(column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the vectors of this size without NULL or non-finite entries."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), size)
    good = np.isfinite(values).all(axis=1)
    return rows[good], values[good]


def _sum_batches(batches):
    """Number and sums of the vectors of each size."""
    sums: dict[int, list] = {}
    for batch in batches:
        column = batch.column("vector")
        for size in pc.unique(pc.list_value_length(column)).to_pylist():
            if size:
                _, values = _finite_rows(column, size)
                own = sums.setdefault(size, [0, np.zeros(size)])
                own[0] += len(values)
                own[1] += values.sum(axis=0)
    for size, (n, total) in sums.items():
        yield pa.RecordBatch.from_pydict({"size": [size], "n": [n], "part": [total]}, pa.schema([("size", pa.int32()), ("n", pa.int64()), ("part", pa.list_(pa.float64()))]))


def _product_batches(mean: np.ndarray, scaled: np.ndarray | None = None):
    """Sums of products of all pairs of dimensions, of the centred vectors or of their projections."""

    def run(batches):
        width = len(mean) if scaled is None else scaled.shape[1]
        total = np.zeros((width, width))
        for batch in batches:
            centred = _finite_rows(batch.column("vector"), len(mean))[1] - mean
            rows = centred if scaled is None else np.einsum("ni,ik->nk", centred, scaled)
            total += np.einsum("ni,nj->ij", rows, rows)  # in one thread, unlike a matrix product
        yield pa.RecordBatch.from_pydict({"part": [total.ravel()]}, pa.schema([("part", pa.list_(pa.float64()))]))

    return run


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, scaled: np.ndarray | None = None) -> np.ndarray:
    parts = vectors.mapInArrow(_product_batches(mean, scaled), "part array<double>")
    rows = parts.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect()
    width = len(mean) if scaled is None else scaled.shape[1]
    total = np.zeros(width * width)
    for at, x in rows:
        total[at] = x
    return total.reshape(width, width) / n


def fit_whitening(vectors: DataFrame, scratch: Scratch, components: int = COMPONENTS) -> Whitening:
    """Fit on the column ``vector`` (array of double) of all rows.

    Vectors that are NULL or hold NULL or non-finite entries are left out, as are those whose length is not the
    most frequent one (the greatest of equally frequent ones). Directions without variance give no component, so there may be
    fewer than asked, or none.
    """
    parts = vectors.select("vector").mapInArrow(_sum_batches, "size int, n long, part array<double>")
    parts = scratch.store(parts.select("size", "n", F.posexplode("part").alias("at", "x")).groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("x")), "sums")
    top = parts.where("at = 0 AND n > 0").orderBy(F.desc("n"), F.desc("size")).first()
    if top is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = np.array([r["x"] for r in parts.where(F.col("size") == top["size"]).orderBy("at").collect()])
    scratch.drop(parts)
    n, mean = top["n"], sums / top["n"]
    covariance = _covariance(vectors.select("vector"), n, mean)
    trace = np.trace(covariance)
    values, directions = principal_components(covariance, min(components, len(mean)))
    varied = values > NO_VARIANCE * trace
    values, scaled = values[varied], directions[:, varied] / np.sqrt(values[varied])
    error = np.abs(_covariance(vectors.select("vector"), n, mean, scaled) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, sums, scaled, values / trace if trace else values, float(error))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Rows of ``vectors`` that the fit could use, with ``whitened`` (array of double), one entry for each component.

    A column of that name is replaced.
    """
    vectors = vectors.drop("whitened")
    mean, scaled = fitted.mean, fitted.scaled

    def run(batches):
        for batch in batches:
            rows, values = _finite_rows(batch.column("vector"), len(mean))
            flat = np.einsum("ni,ik->nk", values - mean, scaled)
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * scaled.shape[1], pa.int32()), pa.array(flat.ravel()))
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, whitened], names=[*kept.schema.names, "whitened"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    if not len(mean):
        return vectors.where("false").withColumn("whitened", F.lit(None).cast("array<double>"))
    return vectors.mapInArrow(run, f"{fields}, whitened array<double>")
