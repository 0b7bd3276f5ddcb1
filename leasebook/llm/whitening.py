"""Whitening of embeddings: uncorrelated components of equal variance, from an incremental eigendecomposition.

Every partition keeps the eigenvectors and eigenvalues of its own scatter matrix and changes
them with each vector by a rank-one update, so no covariance matrix is ever decomposed anew.
Spectra of partitions are combined by the same updates, and a last pass over the data makes
the eigenvectors exact.

Vectors are arrays of whole numbers (scale and round embeddings first). Their sums are exact,
so the result doesn't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.sources.stored import stored

COMPONENTS = 16
ROWS = 4096  # distinct vectors to a task
TOGETHER = 16  # spectra combined by one task
LARGEST = 2**31  # entries must be smaller, so that sums fit 64 bits
FLAT = 1e-12  # share of the variance under which a component counts as constant
EPSILON = np.finfo(float).eps
ROUNDING = 64 * EPSILON  # the last pass over the data corrects more than that

SPECTRUM_SCHEMA = "part long, n long, sums array<long>, mean array<double>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Eigenvalues of ``diag(poles) + z z'`` as differences: row i holds all poles less eigenvalue i.

    The poles ascend and differ, and no ``z`` is zero, so one root of the secular equation
    ``1 + sum(z**2 / (poles - x)) = 0`` lies between each pole and the next. Each is found as a
    distance from the pole nearer to it, which keeps digits that the sum would lose.
    """
    squares = z * z
    upper = np.append(poles[1:], poles[-1] + squares.sum())
    middle = (poles + upper) / 2
    at_middle = 1 + (squares / (poles - middle[:, None])).sum(1)
    near_low = (at_middle >= 0) | (np.arange(len(poles)) == len(poles) - 1)
    origin = np.where(near_low, poles, upper)
    apart = poles - origin[:, None]
    low = np.where(at_middle >= 0, poles - origin, middle - origin)
    high = np.where(at_middle >= 0, middle - origin, upper - origin)
    below = np.tri(len(poles))
    to_low, to_high = poles - origin, upper - origin
    x = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (apart - x[:, None])
        value = 1 + inverse @ squares
        found = np.abs(value) <= ROUNDING * (1 + np.abs(inverse) @ squares)
        if found.all():
            break
        inverse *= inverse
        slope, lower_slope = inverse @ squares, (inverse * below) @ squares
        low, high = np.where(value < 0, x, low), np.where(value >= 0, x, high)
        under, over = to_low - x, to_high - x
        a = (under + over) * value - under * over * slope  # the two poles around it, and a constant for all others
        b = under * over * value
        c = value - under * lower_slope - over * (slope - lower_slope)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            following = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        x = np.where(found, x, np.where((following > low) & (following < high), following, (low + high) / 2))
    return apart - x[:, None]


def with_outer(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of a symmetric matrix, given as such, plus ``added added'``.

    Deflation leaves out eigenvectors that the new direction doesn't touch. Of equal
    eigenvalues one is turned towards it, and the others stay.
    """
    z = vectors.T @ added
    least = 8 * EPSILON * max(np.abs(values).max(), z @ z)
    if not least:
        return values, vectors
    some = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > least)
    if not len(some):
        return values, vectors
    equal = np.append(np.diff(values[some]) <= least, False)
    vectors = vectors.copy()
    for i, j in zip(some[equal], some[1:][equal[:-1]]):
        length = np.hypot(z[i], z[j])
        cos, sin = z[j] / length, z[i] / length
        vectors[:, i], vectors[:, j] = cos * vectors[:, i] - sin * vectors[:, j], sin * vectors[:, i] + cos * vectors[:, j]
        z[j] = length
    some = some[~equal]
    poles = values[some]
    gaps = secular_roots(poles, z[some])  # [i, j]: pole j less eigenvalue i
    between = poles - poles[:, None]
    np.fill_diagonal(between, -1)
    exact = np.sqrt(np.abs(np.prod(gaps / between, axis=0)))  # the z that has exactly these roots
    turned = np.copysign(exact, z[some]) / gaps
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values = values.copy()
    values[some] = poles - np.diagonal(gaps)
    vectors[:, some] = vectors[:, some] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, sums and mean of some vectors, and the spectrum of their scatter matrix."""

    def __init__(self, size: int):
        self.n, self.sums, self.mean = 0, np.zeros(size, np.int64), np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector by a centred rank-one update."""
        away = vector - self.mean
        self.values, self.vectors = with_outer(self.values, self.vectors, away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.sums += vector
        self.mean += away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in another spectrum: one update for each of its components, and one for the distance of the means."""
        away, total = other.mean - self.mean, self.n + other.n
        parts = np.sqrt(np.maximum(other.values, 0)) * other.vectors
        for added in [*parts.T, away * np.sqrt(self.n * other.n / total)]:
            self.values, self.vectors = with_outer(self.values, self.vectors, added)
        self.mean += away * (other.n / total)
        self.n, self.sums = total, self.sums + other.sums

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [self.n], "sums": [self.sums], "mean": [self.mean], "values": [self.values],
                             "vectors": [self.vectors.ravel()]})

    @classmethod
    def of(cls, row) -> Spectrum:
        found = cls(len(row.mean))
        found.n, found.sums, found.mean = row.n, np.array(row.sums), np.array(row.mean)
        found.values, found.vectors = np.array(row.values), np.array(row.vectors).reshape(len(row.mean), -1)
        return found


class Whitening(NamedTuple):
    """How to whiten: number of vectors, their sums, unit eigenvectors as columns by falling eigenvalue, and all variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def scaled_distances(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector less the sums, exactly."""
        whole = self.sums // self.n
        return self.n * (vectors - whole) - (self.sums - self.n * whole)

    def whitened(self, distances: np.ndarray) -> np.ndarray:
        """Components of equal variance; not a number where the vectors have no variance."""
        enough = self.variances > FLAT * self.variances.sum()
        scale = np.sqrt(np.where(enough, self.variances, np.nan))[:self.components.shape[1]]
        return distances / self.n @ self.components / scale


def summed(vectors: DataFrame, size: int, products) -> np.ndarray:
    """Sum over all vectors of a ``size`` x ``size`` matrix that ``products`` gives for an array of them."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                total += products(np.stack(batch["vector"]))
        yield pd.DataFrame({"place": np.arange(size * size), "value": total.ravel()})

    sums = vectors.mapInPandas(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy().reshape(size, size)


def combined_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors, none if there are no vectors. The driver gets one, whatever their number."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            for vector in batch["vector"]:
                found = found or Spectrum(len(vector))
                found.add(vector)
        if found:
            yield found.row(int(vector.sum()))

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(Spectrum.of, rows.itertuples())
        for other in others:
            first.merge(other)
        return first.row(rows["part"].iloc[0])

    spectra = vectors.mapInPandas(fit, SPECTRUM_SCHEMA).withColumn("part", F.spark_partition_id().cast("long"))
    while True:
        spectra = stored(spectra, "spectra")
        if spectra.count() <= 1:
            return next(map(Spectrum.of, spectra.toPandas().itertuples()), None)
        last = spectra.agg(F.max("part")).first()[0]
        group = F.floor(F.col("part") / TOGETHER).alias("group") if last else F.lit(0).alias("group")
        spectra = spectra.groupBy(group).applyInPandas(combine, SPECTRUM_SCHEMA).withColumn("part", F.floor(F.col("part") / TOGETHER))


def fitted_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the distinct rows of the column ``vector``, all of one length. None without vectors."""
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    distinct = distinct.repartition(distinct.count() // ROWS + 1, "vector")
    found = combined_spectrum(distinct)
    if found is None:
        return None
    size = len(found.mean)
    rough = Whitening(found.n, found.sums, found.vectors, found.values)

    def projected(rows: np.ndarray) -> np.ndarray:
        own = rough.scaled_distances(rows) / rough.n @ rough.components
        return own.T @ own

    variances, turned = np.linalg.eigh(summed(distinct, size, projected) / found.n)
    exact = (found.vectors @ turned)[:, ::-1][:, :components]
    return Whitening(found.n, found.sums, exact, np.maximum(variances[::-1], 0))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest entry by which the covariance of the whitened distinct vectors differs from the identity."""
    size = fit.components.shape[1]

    def products(rows: np.ndarray) -> np.ndarray:
        own = np.nan_to_num(fit.whitened(fit.scaled_distances(rows)))
        return own.T @ own

    covariance = summed(vectors.select("vector").distinct(), size, products) / fit.n
    return float(np.abs(covariance - np.diag(np.diagonal(covariance) > 0.5)).max())


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows whose ``vector`` can be fitted: without null or too large entries, and of the most frequent length (of equals, the longest)."""
    fine = rows.where("size(vector) > 0").where(F.forall("vector", lambda x: F.coalesce((x > -LARGEST) & (x < LARGEST), F.lit(False))))
    lengths = fine.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    return fine.join(F.broadcast(lengths.select("length")), F.size("vector") == F.col("length"), "left_semi")


def with_whitening(rows: DataFrame, fit: Whitening) -> DataFrame:
    """Add to each row its ``whitened`` components, and ``deviation``, the squared length of ``n * vector - sums``.

    A component without variance is null, and so is a deviation beyond 64 bits. Given columns of
    these names are replaced.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            away = fit.scaled_distances(np.stack(vectors)) if len(vectors) else np.zeros((0, len(fit.sums)), np.int64)
            fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            squares = pd.Series((away * away).sum(1), dtype="Int64").where(fits)
            yield pd.DataFrame({"deviation": squares, "whitened": list(fit.whitened(away))})

    carried = [F.col(f"`{c}`") for c in rows.columns if c not in ("deviation", "whitened")]
    found = rows.select(*carried, project("vector").alias("whitening_result"))
    return found.select(*carried, "whitening_result.deviation", F.transform(
        "whitening_result.whitened", lambda x: F.when(~F.isnan(x), x)).alias("whitened"))
