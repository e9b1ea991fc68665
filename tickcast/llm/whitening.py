"""Whitening of embeddings: uncorrelated components of variance one, from an incremental eigendecomposition.

Every partition follows the scatter matrix of its vectors one vector at a time. A vector changes it by a centred
rank-one update, whose new eigenvalues are the roots of a secular equation; directions that an update leaves alone are
deflated out of it. The partitions' spectra are merged in a tree, again by rank-one updates, one for each direction of
the other spectrum and one for the distance of the two means. A last pass over all vectors corrects what rounding has
left: a Rayleigh-Ritz step in the basis found, with the exact mean taken off first.

Tasks and the driver hold matrices of the vectors' length squared, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickcast.llm.stored import stored

FAN_IN = 16
EPS = float(np.finfo(float).eps)
SPECTRUM = "part bigint, n bigint, sums array<double>, mean array<double>, values array<double>, basis array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``root[i] - poles[j]`` for the roots of ``1 + sum(weights / (poles - x))``, poles rising and apart.

    Each root lies above its pole and below the next one. It is sought as a distance from the nearer of the two by
    rational interpolation, and by halving where that leaves the bracket.
    """
    ends = np.append(poles[1:], poles[-1] + 2 * weights.sum())  # the last root has no pole above, but this bound
    half = (ends - poles) / 2
    n = np.arange(len(poles))
    below = n[:, None] >= n
    value = 1 + (weights / (poles - (poles + half)[:, None])).sum(1)
    near_low = (value > 0) | (n == len(poles) - 1)
    origin = np.where(near_low, poles, ends)
    apart = poles - origin[:, None]
    to_low, to_high = poles - origin, ends - origin
    low, high = np.where(near_low, 0, -half), np.where(near_low, np.where(value > 0, half, 2 * half), 0)
    at = (low + high) / 2
    for _ in range(60):
        terms = weights / (apart - at[:, None])
        slopes = terms / (apart - at[:, None])
        value = 1 + terms.sum(1)
        open_roots = np.abs(value) > 1e-13 * (1 + np.abs(terms).sum(1))
        if not open_roots.any():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        slope = slopes.sum(1)
        slope_low = (slopes * below).sum(1)
        first, last = to_low - at, to_high - at
        a = (first + last) * value - first * last * slope
        b = first * last * value
        c = value - first * slope_low - last * (slope - slope_low)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = at + step
        inside = (moved > low) & (moved < high)
        at = np.where(open_roots, np.where(inside, moved, (low + high) / 2), at)
    return at[:, None] - apart


@dataclass
class Spectrum:
    """Count, sums, mean and eigendecomposition of the scatter matrix of some vectors; columns of ``basis`` are directions."""

    size: int
    n: int = 0
    sums: np.ndarray = field(default=None)
    mean: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    basis: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.values is None:
            self.sums, self.mean, self.values, self.basis = *np.zeros((3, self.size)), np.eye(self.size)

    def add_outer(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the scatter matrix."""
        along = self.basis.T @ vector
        total = float(along @ along)
        least = 8 * EPS * max(total, self.values[-1])
        if total <= 0:
            return
        alike = np.flatnonzero(np.diff(self.values) <= least)
        if len(alike):  # turn directions of equal value so that only one of them meets the vector
            for group in np.split(np.arange(self.size), np.flatnonzero(np.diff(self.values) > least) + 1):
                norm = np.linalg.norm(along[group])
                if len(group) > 1 and norm > 0:
                    mirror = along[group].copy()
                    mirror[-1] += norm if mirror[-1] >= 0 else -norm
                    mirror /= np.linalg.norm(mirror)
                    self.basis[:, group] -= np.outer(2 * (self.basis[:, group] @ mirror), mirror)
                    along[group] = self.basis[:, group].T @ vector
                    along[group[:-1]] = 0
        met = np.flatnonzero(np.abs(along) * np.sqrt(total) > least)
        if not len(met):
            return
        poles = self.values[met]
        gaps = secular_roots(poles, along[met] ** 2)
        # The weights that have exactly these roots give directions at right angles, however the roots are rounded.
        ratios = gaps / np.where(np.eye(len(met), dtype=bool), 1, poles[:, None] - poles)
        turned = np.sqrt(np.abs(ratios.prod(0))) * np.sign(along[met]) / gaps
        turned /= np.linalg.norm(turned, axis=1)[:, None]
        self.basis[:, met] = self.basis[:, met] @ turned.T
        self.values[met] = poles + np.diag(gaps)
        order = np.argsort(self.values)
        self.values, self.basis = self.values[order], self.basis[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        off = vector - self.mean
        self.add_outer(off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.sums += vector
        self.mean = self.mean + off / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        n = self.n + other.n
        off = other.mean - self.mean
        self.add_outer(off * np.sqrt(self.n * other.n / n))
        for value, direction in zip(other.values, other.basis.T):
            if value > 0:
                self.add_outer(direction * np.sqrt(value))
        self.mean = self.mean + off * (other.n / n)
        self.sums, self.n = self.sums + other.sums, n

    def row(self, part: int) -> pa.RecordBatch:
        arrays = [self.sums, self.mean, self.values, self.basis.ravel()]
        return pa.record_batch([[part], [self.n], *[pa.array([a]) for a in arrays]], ["part", "n", "sums", "mean", "values", "basis"])

    @staticmethod
    def from_row(row: dict) -> Spectrum:
        arrays = [np.array(row[k], float) for k in ("sums", "mean", "values", "basis")]
        size = len(arrays[0])
        return Spectrum(size, row["n"], *arrays[:3], arrays[3].reshape(size, size))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """Spectrum of all vectors, each of ``size`` entries, in the one column of ``vectors``; None if there are none."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(size)
        part = None
        for batch in batches:
            for part, vector in zip(batch["part"].to_pylist(), _matrix(batch["vector"])):
                found.add(vector)
        if found.n:
            yield found.row(part)

    def merge(rows: pa.Table) -> pa.Table:
        first, *others = map(Spectrum.from_row, rows.to_pylist())
        for other in others:
            first.merge(other)
        return pa.Table.from_batches([first.row(rows["part"][0].as_py() // FAN_IN)])

    numbered = vectors.toDF("vector").select(F.spark_partition_id().cast("bigint").alias("part"), "vector")
    parts = stored(numbered.mapInArrow(follow, SPECTRUM), "spectra")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, SPECTRUM)
        last //= FAN_IN
    rows = parts.collect()
    return Spectrum.from_row(rows[0].asDict()) if rows else None


def _covariance(vectors: DataFrame, n: int, view: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean outer product of what ``view`` makes of the matrix of vectors, summed in every partition and over them."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                seen = view(_matrix(batch.column(0)))
                total = total + seen.T @ seen
        if np.ndim(total):
            i, j = np.indices(total.shape, np.int32)
            yield pa.record_batch([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "v"])

    cells = vectors.mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j, v = (cells[c].to_numpy() for c in "ijv")
    matrix = np.zeros((i.max() + 1, j.max() + 1))
    matrix[i, j] = v / n
    return matrix


@dataclass
class Whitening:
    """``directions`` (rows) and their ``variances``, falling, with the ``explained`` shares of the total variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.sums) @ self.directions.T / np.sqrt(self.variances)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; whole numbers lose nothing before the division, as long as their sums stay below 2**53."""
    return (n * vectors - sums) / n


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Up to ``components`` directions of largest variance of the one column of ``vectors``; None if there is no row."""
    found = spectrum(vectors, size)
    if found is None:
        return None
    n, sums = found.n, found.sums
    basis = np.linalg.qr(found.basis)[0]
    inner = _covariance(vectors, n, lambda x: _centred(x, n, sums) @ basis)
    values, turned = np.linalg.eigh((inner + inner.T) / 2)
    total = float(np.trace(inner))
    best = [i for i in np.argsort(-values)[:components] if values[i] > size * EPS * total]
    return Whitening(n, sums, (basis @ turned[:, best]).T, values[best], values[best] / (total or 1))


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def with_whitened(df: DataFrame, vector: str, components: int = 8, into: str = "whitened") -> DataFrame:
    """Rows of ``df`` with a usable ``vector`` and its whitened components, largest variance first, in ``into``.

    ``into`` is a struct: ``components`` (fewer where fewer directions have any variance, none where all vectors are
    equal), the ``explained`` share of variance of each, ``n`` and ``sums`` of the vectors the fit rests on, and
    ``identity_error``, how far the covariance of the whitened vectors is from the identity.

    Null vectors, empty ones and those with null or non-finite entries are left out. Vectors of different lengths have
    no common covariance, so each length is whitened by itself. Repeated rows count again and stay.
    """
    rows = df.where(is_usable(F.col(vector)))
    sizes = sorted(r[0] for r in rows.select(F.size(vector)).distinct().collect())
    kind = "components array<double>, explained array<double>, n bigint, sums array<double>, identity_error double"
    if not sizes:
        return rows.withColumn(into, F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ', ')}>"))
    return reduce(DataFrame.union, [_whitened_alike(rows.where(F.size(vector) == size), vector, size, components, into) for size in sizes])


def _whitened_alike(rows: DataFrame, vector: str, size: int, components: int, into: str) -> DataFrame:
    vectors = rows.select(F.col(vector).cast("array<double>"))
    model = fit_whitening(vectors, size, components)
    error = None
    if len(model.variances):
        error = float(np.abs(_covariance(vectors, model.n, model.apply) - np.eye(len(model.variances))).max())

    @F.arrow_udf("array<double>")
    def whiten(column: pa.Array) -> pa.Array:
        return pa.array(list(model.apply(_matrix(column))), pa.list_(pa.float64()))

    return rows.withColumn(
        into,
        F.struct(
            whiten(F.col(vector).cast("array<double>")).alias("components"),
            F.lit(model.explained.tolist()).cast("array<double>").alias("explained"),
            F.lit(model.n).cast("bigint").alias("n"),
            F.lit(model.sums.tolist()).cast("array<double>").alias("sums"),
            F.lit(error).cast("double").alias("identity_error"),
        ),
    )
