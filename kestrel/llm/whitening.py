"""Whitening of embeddings: directions of falling variance, each scaled to variance 1.

The covariance of all vectors is split by spectral divide-and-conquer: the polar
factor of the shifted covariance tells the eigenvectors above the shift from
those below, and each of the two invariant subspaces is split again until single
components remain.  Dynamically weighted Halley steps with QR decompositions
(QDWH) find the polar factor.  Every task then gets the components, a matrix as
large as the vectors are long, and whitens its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.files import read_table

EPSILON = float(np.finfo(np.float64).eps)
#: Shifts tried before the best split found is taken.
SHIFTS = 12


# ---------------------------------------------------------------- eigenvectors

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors, with eigenvalues 1 and -1."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPSILON  # all singular values lie in low..1
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        h = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (h - 1) ** 2 / 4
        c = h + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        step = b / c * x + (h - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        step = (step + step.T) / 2
        moved = np.linalg.norm(step - x)
        x, low = step, min(1.0, low * (h + b * low**2) / (1 + c * low**2))
        if moved < np.cbrt(EPSILON) and 1 - low < 10 * EPSILON:
            return x


def _split(a: np.ndarray, shift: float, random: np.random.Generator) -> tuple[float, int, np.ndarray] | None:
    """(error, k, basis): the first k basis vectors span the eigenvectors above the shift, the others those below."""
    n = len(a)
    u = polar_factor(a - shift * np.eye(n))
    k = round((n + np.trace(u)) / 2)
    if not 0 < k < n:
        return None
    projector = (u + np.eye(n)) / 2
    above, _ = np.linalg.qr(projector @ random.standard_normal((n, k)))
    basis, _ = np.linalg.qr(projector @ above, mode="complete")
    return float(np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])), k, basis


def _eigen(a: np.ndarray, tolerance: float, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    n, diagonal = len(a), np.diag(a)
    middle = diagonal.mean()
    spread = np.linalg.norm(a - middle * np.eye(n))
    if n == 1 or spread <= tolerance:  # one eigenvalue, as far as doubles tell
        return diagonal.copy(), np.eye(n)
    best = None
    for i in range(SHIFTS):
        # The mean always lies between the eigenvalues; a shift may hit one of them, then another is tried.
        shift = (np.median(diagonal), middle)[i] if i < 2 else middle + spread / n * random.uniform(-1, 1)
        found = _split(a, shift, random)
        if found and (best is None or found[0] < best[0]):
            best = found
        if best and best[0] <= tolerance:
            break
    if best is None:
        return diagonal.copy(), np.eye(n)
    _, k, basis = best
    parts = []
    for side in (basis[:, :k], basis[:, k:]):
        inner = side.T @ a @ side
        values, vectors = _eigen((inner + inner.T) / 2, tolerance, random)
        parts.append((values, side @ vectors))
    return np.concatenate([p[0] for p in parts]), np.hstack([p[1] for p in parts])


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a symmetric matrix, the largest eigenvalue first."""
    if not np.any(a):
        return np.zeros(len(a)), np.eye(len(a))
    values, vectors = _eigen(a, 4 * len(a) * EPSILON * float(np.linalg.norm(a)), np.random.default_rng(13))
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


# ---------------------------------------------------------------- statistics of all rows

def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", below: float = float("inf")) -> DataFrame:
    """(vec_id, vector) of the rows that can be whitened.

    Rows whose vector is null or empty, or holds null or non-finite entries or
    any not ``below`` a bound in size, go.  Should lengths differ, the commonest
    counts, of equally common ones the largest.
    """
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < below, F.lit(False)))  # not a number is above infinity
    sound = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where((F.size("vector") > 0) & finite)
    common = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size("vector") == (common["length"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a batch's list column, which have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """(rows, sum per dimension) of a ``vector`` column; sums of whole numbers are exact."""
    whole = vectors.schema["vector"].dataType.elementType.simpleString() not in ("float", "double")
    kind, name = (np.int64, "bigint") if whole else (np.float64, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if len(batch):
                part = _matrix(batch.column(0)).sum(axis=0, dtype=kind)
                n, total = n + len(batch), part if total is None else total + part
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total), pa.int64()), pa.array(total)],
                                             names=["dimension", "n", "total"])

    sums = vectors.select("vector").mapInArrow(run, f"dimension int, n bigint, total {name}")
    rows = sums.groupBy("dimension").agg(F.sum("n"), F.sum("total")).orderBy("dimension").collect()  # one row per dimension
    return (rows[0][1] if rows else 0), np.array([r[2] for r in rows], dtype=kind)


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """The covariance of a ``vector`` column with the given mean, divided by ``n``; rows are centred before they are multiplied."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column(0)) - mean
                products += centred.T @ centred
        i, j = np.triu_indices(len(mean))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(products[i, j])], names=["i", "j", "product"])

    parts = vectors.select("vector").mapInArrow(run, "i int, j int, product double")
    i, j, total = (np.array(c) for c in zip(*parts.groupBy("i", "j").agg(F.sum("product")).collect(), strict=True))  # half a matrix
    out = np.zeros((len(mean), len(mean)))
    out[i, j] = out[j, i] = total / n
    return out


# ---------------------------------------------------------------- whitening

@dataclass
class Whitening:
    """What all rows have in common: their number, sums, components as columns, and shares of the variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learns from every row of a ``vector`` column; None for an empty table.

    Directions without variance can't be scaled and are left out, so equal rows
    give no component at all.
    """
    n, sums = column_sums(vectors)
    if not n:
        return None
    spread = covariance(vectors, n, sums / n)
    values, directions = eigenvectors(spread)
    kept = np.flatnonzero(values > len(values) * EPSILON * max(values[0], 0))[:components]
    return Whitening(n, sums, directions[:, kept], values[kept], values[kept] / max(np.trace(spread), EPSILON**2))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(vec_id, vector, whitened array<double>) for every row of (vec_id, vector)."""
    mean, scaled = fitted.sums / fitted.n, fitted.components / np.sqrt(fitted.variances)
    ids, given = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = scaled.shape[1]
        for batch in batches:
            if len(batch):
                flat = ((_matrix(batch.column(1)) - mean) @ scaled).ravel()
                ends = pa.array(np.arange(0, len(flat) + 1, width) if width else np.zeros(len(batch) + 1), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(flat))], names=["vec_id", "vector", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(run, f"vec_id {ids}, vector {given}, whitened array<double>")


def identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """How far the covariance of all whitened rows is from the identity, at its worst entry."""
    if not width:
        return 0.0
    spread = covariance(whitened.select(F.col("whitened").alias("vector")), n, np.zeros(width))  # they are centred already
    return float(np.abs(spread - np.eye(width)).max())


def whitened_grid_vectors(vectors: DataFrame, components: int = 32, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitens vectors put on a grid of whole numbers; one row per vector and component.

    An entry c counts as floor(steps * c) + offset.  Columns: vec_id, component
    (from 1, by falling variance), n (rows fitted), deviation (squared distance
    of n times the vector from the sum of all; null where no bigint holds it),
    whitened, explained (the component's share of the variance), identity_error.
    Unusable rows go, see `usable_vectors`, and so do those with entries of 2^40
    and more, whose squares no bigint holds.  Repeated rows and rows without an
    id count like any other, and other columns are ignored.
    """
    on_grid = F.transform("vector", lambda c: F.floor(c.cast("double") * steps).cast("bigint") + offset)
    grid = usable_vectors(vectors, below=2.0**40).select("vec_id", on_grid.alias("vector"))
    fitted = fit_whitening(grid, components)
    if fitted is None:
        return grid.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    rows = whiten(grid, fitted)
    error = identity_error(rows, fitted.n, len(fitted.variances))
    apart = F.zip_with("vector", F.lit(fitted.sums.tolist()).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.get(F.lit(fitted.explained.tolist()).cast("array<double>"), F.col("at"))
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
                    explained.alias("explained"), F.lit(error).alias("identity_error")))


def run_whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole embeddings table, whitened."""
    return whitened_grid_vectors(read_table(spark, base_dir, "embeddings"))
