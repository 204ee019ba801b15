"""Whitening of vectors: projections on their principal components, scaled to unit variance.

Each partition keeps the eigendecomposition of its scatter matrix up to date vector by vector: a
centred vector is a rank-one change, whose new eigenvalues are the roots of a secular equation. The
spectra of partitions are merged by such changes too, one for each eigenpair. A last pass over
the vectors projects their covariance on the basis found and solves the small problem that is
left (Rayleigh-Ritz), which removes the rounding errors of all the steps before.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import scratch_dir, table_path

COMPONENTS = 32
#: Entries become whole numbers, with so many steps to 1.
STEPS = 64
#: Halvings of the interval that holds a root, and the share of the largest eigenvalue that counts as nothing.
HALVINGS, NOTHING = 30, 1e-13
#: Share of all variance from which a component can be scaled to unit variance.
LEAST = 1e-10
#: States merged in one task.
FAN_IN = 16


def rank_one_change(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of a matrix to which ``weight * outer(change, change)`` is added.

    ``values`` and ``vectors`` (in columns) are those of the matrix before; ``weight`` is not negative.
    """
    vectors, z = vectors.copy(), change @ vectors
    nothing = NOTHING * max(values[-1], weight * float(z @ z), 1e-300)
    # Deflation: of equal eigenvalues, one vector can be turned to hold the whole change.
    apart = np.flatnonzero(np.diff(values) > nothing) + 1
    if len(apart) < len(values) - 1:
        for start, end in zip([0, *apart], [*apart, len(values)], strict=True):
            mirror, size = z[start:end].copy(), np.linalg.norm(z[start:end])
            if end - start > 1 and size > 0:
                mirror[0] += np.copysign(size, mirror[0])
                block = vectors[:, start:end]
                vectors[:, start:end] = block - np.outer(block @ mirror, mirror * (2 / (mirror @ mirror)))
                z[start], z[start + 1 : end] = -np.copysign(size, z[start]), 0
    # What the change hardly touches stays as it is.
    moved = np.flatnonzero(weight * z * z > nothing)
    if not len(moved):
        return values, vectors
    d, z = values[moved], z[moved]
    gaps = d[None, :] - d[:, None]
    push = weight * z * z
    low, high = np.zeros(len(d)), np.append(np.diff(d), push.sum())
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = (push / (gaps - middle[:, None])).sum(axis=1) > -1
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    # Vectors of the change that has exactly these roots are orthogonal, however exact the roots are.
    distance = gaps - ((low + high) / 2)[:, None]
    np.fill_diagonal(gaps, 1)
    exact = np.sqrt(np.abs(np.prod(distance / gaps, axis=0)))
    turn = np.copysign(exact, z)[None, :] / distance
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    values = values.copy()
    values[moved], vectors[:, moved] = d + (low + high) / 2, vectors[:, moved] @ turn.T
    order = np.argsort(values)
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, exact sums, mean and scatter matrix (as eigenvalues and eigenvectors) of some vectors."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        away = vector - self.mean
        self.values, self.vectors = rank_one_change(self.values, self.vectors, away, self.n / (self.n + 1))
        self.n, self.sums, self.mean = self.n + 1, self.sums + vector, self.mean + away / (self.n + 1)

    def merge(self, other: Spectrum) -> Spectrum:
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        values, vectors = rank_one_change(self.values, self.vectors, other.mean - self.mean, self.n * other.n / n)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                values, vectors = rank_one_change(values, vectors, vector, value)
        return Spectrum(n, self.sums + other.sums, self.mean + (other.mean - self.mean) * other.n / n, values, vectors)


def reduce_partitions(rows: DataFrame, begin: Callable[[Iterator[np.ndarray]], Any], merge: Callable[[Any, Any], Any]) -> Any:
    """Work out ``begin`` on the vectors of each partition and merge the results, ``FAN_IN`` to a task.

    Results must be small. They are stored after each round, so only the last one reaches the driver.
    """
    spark, root = rows.sparkSession, scratch_dir(rows.sparkSession, "reduce")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(begin(map(whole_numbers, batches)))]})

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = [pickle.loads(state.as_py()) for batch in batches for state in batch.column("state")]
        if states:
            yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(reduce(merge, states))]})

    states = rows.select("embedding").mapInArrow(first, "state binary")
    for number in range(64):
        states.write.parquet(f"{root}/{number}")
        states = spark.read.schema("state binary").parquet(f"{root}/{number}")
        count = states.count()
        if count <= 1:
            break
        states = states.repartition(-(-count // FAN_IN)).mapInArrow(further, "state binary")
    return pickle.loads(states.first()["state"])


def whole_numbers(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch in rows, in whole steps."""
    flat = batch.column("embedding").flatten().to_numpy().astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(batch.num_rows, -1)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones: ``components`` in columns, by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has the commonest length, no NULL and only entries within 2**31."""
    sound = vectors.where(F.size("embedding") > 0).where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float(1 << 31))))
    sizes = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``vectors``, which must be sound; None where there is none.

    Directions in which the vectors hardly vary can't be scaled and are left out.
    """
    if vectors.isEmpty():
        return None
    size = len(vectors.select("embedding").first()[0])

    def spectrum(blocks: Iterator[np.ndarray]) -> Spectrum:
        found = Spectrum.empty(size)
        for block in blocks:
            for vector in block:
                found.add(vector)
        return found

    found = reduce_partitions(vectors, spectrum, Spectrum.merge)
    basis, mean = np.linalg.qr(found.vectors)[0], found.sums / found.n

    def scatter(blocks: Iterator[np.ndarray]) -> np.ndarray:
        turned = ((block - mean) @ basis for block in blocks)
        return sum((block.T @ block for block in turned), np.zeros((size, size)))

    variances, turn = np.linalg.eigh(reduce_partitions(vectors, scatter, np.add) / found.n)
    total = float(variances.sum())
    best = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST * total]
    return Whitening(found.n, found.sums, basis @ turn[:, best], variances[best], total)


def whitening_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(fitted.variances)

    def scatter(blocks: Iterator[np.ndarray]) -> np.ndarray:
        white = map(fitted.apply, blocks)
        return sum((block.T @ block for block in white), np.zeros((size, size)))

    return float(np.abs(reduce_partitions(vectors, scatter, np.add) / fitted.n - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Rows are left out, and don't
    count, if the vector is NULL or empty, holds a NULL, a non-finite entry or one of 2**31 or more, or has another length than
    most. Rows that repeat count each. Entries are cut to steps of 1/64 first.

    Returns a row for each vector and ``component`` (from 1, by falling variance): ``n`` vectors fitted on,
    ``deviation`` (squared distance from the mean, times n squared; exact, NULL beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (see
    :func:`whitening_error`). Vectors that are all equal have no components and give no rows.
    """
    vectors = sound_vectors(vectors.select("vec_id", "embedding"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(vectors, components)
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, count = whitening_error(vectors, fitted), len(fitted.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block = whole_numbers(batch)
            furthest = fitted.n * int(np.abs(block).max()) + int(np.abs(fitted.sums).max())
            fits = furthest**2 * block.shape[1] < 1 << 63
            away = fitted.n * block.astype(np.int64 if fits else object) - fitted.sums
            squares = [int(x) if x < 1 << 63 else None for x in (away * away).sum(axis=1)]
            at = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(at)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(at), fitted.n)),
                "deviation": pa.array(squares, pa.int64()).take(pa.array(at)),
                "whitened": pa.array(fitted.apply(block).ravel()),
                "explained": pa.array(np.tile(fitted.variances / fitted.total, batch.num_rows)),
                "identity_error": pa.array(np.full(len(at), error)),
            })

    return vectors.mapInArrow(rows, schema)


def run_whiten(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened vectors of the embeddings table."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")))
