"""Embedding whitening: vectors in uncorrelated components of unit variance.

The covariance is gathered by Spark; what is left is a small square matrix, as wide as a vector. Spectral divide
and conquer takes it apart: the polar factor of the matrix less a shift tells the directions with more variance
than the shift from those with less. Both parts are rotated into smaller matrices of their own and divided again
until every component stands alone. The polar factor comes from dynamically weighted Halley steps, each a QR
factorisation, so no step needs an inverse and small components keep their accuracy. The few chosen components then
go to every task with its code.

Vectors are read on a grid of 1/64, so that repeated vectors count once and sums are exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.plans.runtime import materialize

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000

# Entries of this size or more count as not finite: their grid places would leave no room for exact sums.
TOO_LARGE = float(1 << 43)
_LONG = 1 << 63
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with the signs of their eigenvalues."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = max(np.abs(np.diag(np.linalg.qr(x, mode="r"))).min() / size, _EPS / 8)
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1)**2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if moved < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def _divide(a: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions of large and of small eigenvalues; None if all are equal."""
    size = len(a)
    centre = np.trace(a) / size
    spread = np.linalg.norm(a - centre * np.eye(size)) / np.sqrt(size)
    if spread <= noise:
        return None
    start = np.random.default_rng(size).standard_normal((size, size))
    best = None
    # Some eigenvalue lies on each side of their mean. A shift too near to one of them doesn't part the space
    # cleanly; then the next is tried.
    for step in (0, 0.05, -0.05, 0.13, -0.13, 0.29, -0.29, 0.5, -0.5, 0.8, -0.8):
        projector = (polar_factor(a - (centre + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        basis = np.linalg.qr(projector @ start[:, :rank])[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        large, small = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(small.T @ a @ large)
        if best is None or left < best[0]:
            best = left, large, small
        if left <= noise:
            break
    return best and best[1:]


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    noise = 8 * _EPS * len(a) * max(np.linalg.norm(a), np.finfo(float).tiny)
    values, vectors = [], []
    todo = [np.eye(len(a))]
    while todo:
        basis = todo.pop()
        part = basis.T @ a @ basis
        parts = _divide((part + part.T) / 2, noise) if len(part) > 1 else None
        if parts:
            todo += [basis @ p for p in parts]
        else:
            values.append(np.diag(part))
            vectors.append(basis)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def grid_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``vectors`` with their grid places in ``_x``, and the number of entries of each.

    Left out are null vectors, those with a null, non-finite or too large entry, and those whose length is not the
    most frequent one (of equally frequent lengths the greatest)."""
    whole = vectors.filter(F.col(column).isNotNull() & F.forall(column, lambda c: F.coalesce(
        F.abs(c.cast("double")) < TOO_LARGE, F.lit(False))))
    lengths = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    places = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET)
    return whole.filter(F.size(column) == size).withColumn("_x", places), size


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def column_sums(places: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of vectors, and the exact sum of each of their entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * (size + 1)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            totals = [a + int(b) for a, b in zip(totals, [*x.sum(0), len(x)])]
        yield pa.RecordBatch.from_pydict({
            "entry": pa.array(range(size + 1), pa.int32()),
            "total": pa.array([Decimal(t) for t in totals], pa.decimal128(38, 0))})

    rows = (places.mapInArrow(add, "entry int, total decimal(38,0)").groupBy("entry")
            .agg(F.sum("total").alias("total")).orderBy("entry").collect())
    sums = [int(r.total) for r in rows]
    return sums[-1], sums[:-1]


def covariance(places: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Mean outer product of the vectors after ``centred``. Every task adds up its own vectors; the rows of these
    partial matrices are then added up apart."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = centred(_matrix(batch.column(0), size))
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"entry": pa.array(range(len(total)), pa.int32()), "row": [*total]})

    def add(group: pa.Table) -> pa.Table:
        return pa.table({"entry": group["entry"][:1], "row": [np.sum(group["row"].to_pylist(), axis=0)]})

    schema = "entry int, row array<double>"
    rows = places.mapInArrow(multiply, schema).groupBy("entry").applyInArrow(add, schema).orderBy("entry").collect()
    return np.array([r.row for r in rows]) / n


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """A row for every whole vector and component, the component with most variance first.

    ``whitened`` is the vector's place along the component, in standard deviations from the mean; ``explained`` is the
    component's part of all variance. ``deviation`` is the exact squared distance from the mean in grid steps, times
    ``n`` squared (null if it fits no long), where ``n`` counts the distinct vectors that mean and variance are taken
    from. ``identity_error`` tells how far the whitened vectors are from uncorrelated unit variance.

    Fewer components come out if the vectors vary in fewer directions; none if there are no vectors or all are equal.
    Repeated rows give repeated results. For vectors left out see :func:`grid_vectors`.
    """
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    rows, size = grid_vectors(vectors.select(key, column), column)
    distinct = materialize(rows.select("_x").distinct(), "distinct-vectors")
    n, sums = column_sums(distinct, size) if size else (0, [])
    base = np.array([s // n for s in sums] if n else [], np.int64)
    rest = np.array([s % n / n for s in sums] if n else [])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest

    values, axes, error = np.zeros(0), np.zeros((size, 0)), 0.0
    total = 0.0
    if n:
        spread = covariance(distinct, n, centred, size)
        total = float(np.trace(spread))
        values, axes = spectral_components(spread)
        kept = (values > 8 * _EPS * size * total)[:components].sum()
        values, axes = values[:kept], axes[:, :kept] / np.sqrt(values[:kept])
    if len(values):
        error = float(np.abs(covariance(distinct, n, lambda x: centred(x) @ axes, size) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            distance = n * (np.abs(x).max(initial=0) + np.abs(base).max() + 1.0)
            exact = x if distance**2 * size < _LONG else x.astype(object)
            deviation = ((exact * n - np.array(sums, exact.dtype))**2).sum(1)
            places = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values),
                                              (centred(x) @ axes).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([d if d < _LONG else None for d in deviation.tolist()], pa.int64()), places],
                names=[key, "deviation", "whitened"])

    if not len(values):
        found = vectors.sparkSession.createDataFrame([], schema)
    else:
        found = rows.select(key, "_x").mapInArrow(project, schema)
    explained = F.array(*[F.lit(float(v / total)) for v in values]) if len(values) else F.lit(None).cast("array<double>")
    return (found.select(key, "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of a data folder in their 16 strongest components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
