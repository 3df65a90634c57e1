"""Whitening of vectors by an incremental eigendecomposition.

A spectrum holds the number of vectors seen, their sum, and the eigenvalues and eigenvectors of their
scatter (the sum of squares about the mean). It grows by rank-one updates: each new vector adds its
distance from the mean, and the eigenvalues move to the roots of a secular equation. Every task
builds the spectrum of its own vectors. Two spectra merge the same way, one eigenvector at a time,
so tasks' results fold into one in a few rounds, and no covariance of raw vectors is ever gathered.

Rounding errors of many updates add up. So a last pass projects all vectors on the basis found and
solves the small projected problem (Rayleigh-Ritz), which gives the eigenvectors to double precision.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.frames import stored, table, with_columns

EPS = np.finfo(float).eps
FOLD = 16  # spectra merged by one task
SPECTRUM = "part long, n long, total array<long>, values array<double>, vectors array<double>"


def secular_roots(d: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(w / (d - x)), one above each d (ascending), as the pole next to each root and the distance from it.

    Each step replaces the terms on both sides of a root by one pole each, fitted to value and slope,
    and takes the root of that; a step that leaves the interval is replaced by halving it.
    """
    k = len(d)
    gap = np.r_[np.diff(d), w.sum()]
    inner = np.arange(k) < k - 1
    left = np.tri(k, dtype=float)  # poles below each root
    middle = 1 + (w / (d - (d + gap / 2)[:, None])).sum(1)
    pole = np.where((middle < 0) & inner, np.arange(k) + 1, np.arange(k))
    poles = d - d[pole][:, None]
    low = np.where(pole > np.arange(k), -gap / 2, np.where(middle < 0, gap / 2, 0))
    high = np.where(pole > np.arange(k), 0, np.where(middle < 0, gap, gap / 2))
    below, above = np.diagonal(poles), np.r_[np.diagonal(poles, 1), np.inf]
    x = (low + high) / 2
    widest = low, high
    for step in range(80):
        r = 1 / (poles - x[:, None])
        f, slopes = 1 + r @ w, r * r
        slope, slope_below = slopes @ w, (slopes * left) @ w
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        if (np.abs(f) <= 16 * EPS * (1 + np.abs(r) @ w)).all():
            break
        a, b = below - x, np.where(inner, above - x, 0)
        c = f - a * slope_below - b * (slope - slope_below)
        p, q = (a + b) * f - a * b * slope, a * b * f
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        two = np.where(p <= 0, p - root, 2 * q) / np.where(p <= 0, 2 * c, p + root)
        new = x + np.where(inner, two, a + a * a * slope / c)
        floor, ceiling = widest if step < 12 else (low, high)  # near a root, rounding may put a good step just outside low and high
        x = np.where((new > floor) & (new < ceiling), new, (low + high) / 2)
        if (high - low <= 4 * EPS * np.abs(x)).all():
            break
    return pole, x


def add_vector(values: np.ndarray, vectors: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding u u' to the matrix they describe."""
    size = np.sqrt(u @ u)
    if not size:
        return values, vectors
    z = vectors.T @ u
    if vectors.shape[1] < len(u):
        rest = u - vectors @ z
        rest -= vectors @ (vectors.T @ rest)
        length = np.sqrt(rest @ rest)
        if length > 1e-10 * size:  # a new direction, with eigenvalue 0 so far
            values, vectors, z = np.r_[0.0, values], np.c_[rest / length, vectors], np.r_[length, z]
    # Deflation: a direction that u does not touch stays, and of two equal eigenvalues one can be turned away from u.
    small = 8 * EPS * max(values[-1], size * size)
    close = np.flatnonzero(np.diff(values) <= small)
    if len(close):
        vectors, z = vectors.copy(), z.copy()
        for i in close:
            if h := np.hypot(z[i], z[i + 1]):
                c, s = z[i + 1] / h, z[i] / h
                vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
                z[i], z[i + 1] = 0.0, h
    touched = np.abs(z) * size > small
    d, w = values[touched], z[touched] ** 2
    if not len(d):
        return values, vectors
    pole, x = secular_roots(d, w)
    away = (d - d[pole][:, None]) - x[:, None]  # d_j - root_i, without cancellation
    # The weights for which these roots are exact give orthogonal eigenvectors.
    between = d[:, None] - d
    np.fill_diagonal(between, 1.0)
    ratio = -away / between.T
    exact = np.sqrt(np.abs(np.prod(ratio, 0))) * np.sign(z[touched])
    turn = exact / away
    turn /= np.sqrt((turn * turn).sum(1))[:, None]
    values, vectors = values.copy(), vectors.copy()
    values[touched], vectors[:, touched] = d[pole] + x, vectors[:, touched] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """n vectors, their exact sum, and the eigenvalues (ascending) and eigenvectors (columns) of their scatter."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(0), np.zeros((size, 0)))

    def add(self, x: np.ndarray) -> None:
        if self.n:
            self.values, self.vectors = add_vector(self.values, self.vectors, (x - self.total / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n, self.total = self.n + 1, self.total + x

    def merge(self, other: Spectrum) -> None:
        for value, v in zip(other.values, other.vectors.T):
            self.values, self.vectors = add_vector(self.values, self.vectors, v * np.sqrt(max(value, 0)))
        if self.n and other.n:
            apart = self.total / self.n - other.total / other.n
            self.values, self.vectors = add_vector(self.values, self.vectors, apart * np.sqrt(self.n / (self.n + other.n) * other.n))
        self.n, self.total = self.n + other.n, self.total + other.total

    def row(self, part: int) -> pa.RecordBatch:
        cells = [part, self.n, self.total.tolist(), self.values.tolist(), self.vectors.ravel().tolist()]
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(cells, types)], names=["part", "n", "total", "values", "vectors"])

    @staticmethod
    def of(row: dict) -> Spectrum:
        total, values = np.array(row["total"], np.int64), np.array(row["values"], float)
        return Spectrum(row["n"], total, values, np.array(row["vectors"], float).reshape(len(total), len(values)))


def matrix(column: pa.Array) -> np.ndarray:
    """One row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def spectrum(fit: DataFrame) -> Spectrum | None:
    """Spectrum of the vectors x (array<long>, all of one length) of fit; None without any."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            for x in matrix(batch.column("x")):
                own = own or Spectrum.empty(len(x))
                own.add(x)
        if own:
            yield own.row(TaskContext.get().partitionId())

    def fold(rows: pa.Table) -> pa.Table:
        first, *others = sorted(rows.to_pylist(), key=lambda r: r["part"])
        whole = Spectrum.of(first)
        for other in others:
            whole.merge(Spectrum.of(other))
        return pa.Table.from_batches([whole.row(first["part"] // FOLD)])

    parts = stored(fit.select("x").mapInArrow(build, SPECTRUM), "spectra")
    while parts.count() > 1:
        parts = stored(parts.groupBy(F.floor(F.col("part") / FOLD)).applyInArrow(fold, SPECTRUM), "spectra")
    row = parts.first()
    return Spectrum.of(row.asDict()) if row else None


def summed(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of a matrix (size x size) that `of` computes for a batch of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(matrix(batch.column("x"))) for batch in batches if batch.num_rows), np.zeros((size, size)))
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], names=["cell", "x"])

    out = np.zeros(size * size)
    for r in fit.select("x").mapInArrow(add, "cell int, x double").groupBy("cell").agg(F.sum("x").alias("x")).collect():
        out[r.cell] = r.x
    return out.reshape(size, size)


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: number and sum of the vectors it was fitted on, variances in falling order and their directions."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of each vector from the mean, times n squared; None beyond the range of a long."""
        y = self.n * x - self.total
        if y.size and float(np.abs(y).max()) ** 2 * y.shape[1] >= 2.0**62:
            y = y.astype(object)
        return [d if d < 2**63 else None for d in (y * y).sum(1).tolist()]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.total) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def fit_whitening(fit: DataFrame, components: int = 16) -> Whitening | None:
    """Whitening by the leading principal components of the vectors x (array<long>) of fit; None without vectors.

    Each row counts once, so pass distinct vectors if copies should not. Directions in which the
    vectors don't differ are left out; there may be fewer components than asked for.
    """
    found = spectrum(fit)
    if found is None:
        return None
    basis = found.vectors
    raw = Whitening(found.n, found.total, np.ones(basis.shape[1]), basis, 0.0, 0.0)
    variances, turn = np.linalg.eigh(summed(fit, lambda x: (y := raw.apply(x)).T @ y, basis.shape[1]) / found.n)
    trace = float(variances.sum())
    order = [i for i in np.argsort(-variances) if variances[i] > 1e-12 * trace][:components]
    out = Whitening(found.n, found.total, variances[order], basis @ turn[:, order], trace, 0.0)
    if not order:
        return out
    covariance = summed(fit, lambda x: (y := out.apply(x)).T @ y, len(order)) / out.n
    return Whitening(out.n, out.total, out.variances, out.directions, trace, float(np.abs(covariance - np.eye(len(order))).max()))


def whiten(rows: DataFrame, by: Whitening) -> DataFrame:
    """rows (with x: array<long>) plus whitened, one value per component, and deviation, the exact squared distance from the
    mean times n squared (null beyond the range of a long). Existing columns of these names are replaced."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("row").field("x")) if batch.num_rows else np.zeros((0, len(by.total)), np.int64)
            y = by.apply(x)
            ends = np.arange(0, y.size + 1, y.shape[1] or 1) if y.size else np.zeros(len(y) + 1)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(y.ravel())), pa.array(by.deviation(x), pa.int64())], names=["row", "whitened", "deviation"])

    packed = rows.select(F.struct(*rows.columns).alias("row"))
    return with_columns(packed.mapInArrow(apply, f"row {packed.schema['row'].dataType.simpleString()}, whitened array<double>, deviation long"), rows.columns, ["whitened", "deviation"])


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable vectors, on a grid of 1/64: x = floor(64 * component) + 1000000.

    A vector that is null, empty, or holds a null or non-finite component takes no part, nor does one
    whose length is not the most frequent (of equally frequent lengths, the greatest counts).
    """
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    good = embeddings.where((F.size("embedding") > 0) & F.forall("embedding", usable))
    lengths = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    on_grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    return good.where(F.size("embedding") == (lengths.size if lengths else 0)).select("vec_id", on_grid.alias("x"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and component: the whitened value, with the fit's size, shares of variance and error.

    The fit counts each distinct vector once. Rows that repeat an id or a vector are all returned.
    """
    rows = grid_vectors(table(spark, folder, "embeddings"))
    fit = stored(rows.select("x").distinct(), "vectors")
    by = fit_whitening(fit)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if by is None:
        return spark.createDataFrame([], schema)
    each = whiten(rows, by).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, (by.variances / (by.trace or 1)).tolist()))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(by.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(by.identity_error).alias("identity_error"),
    )
