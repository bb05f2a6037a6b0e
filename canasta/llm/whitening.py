"""Whitening of embeddings by spectral divide and conquer.

Spark adds up the exact sums and then the centred covariance of all vectors. The
covariance, one small matrix, is taken apart by polar decompositions: the polar factor
of the matrix less a shift has eigenvalue 1 where the matrix exceeds the shift and -1
elsewhere, which gives the projectors of two invariant subspaces. Each is split again
until single components are left. Their whitening matrix is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import map_batches

COMPONENTS = 32
# Components whose variance is below this share of the largest carry only rounding errors.
LEAST_VARIANCE = 1e-13
# Tasks that add up the other tasks' matrices.
SUM_TASKS = 64
_LARGEST = float(2**63 - 2**11)


def polar_factor(matrix: np.ndarray, steps: int = 30) -> np.ndarray:
    """The orthogonal polar factor of a symmetric regular matrix, by dynamically weighted Halley steps on QR factors."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))  # no singular value is smaller
    for _ in range(steps):
        # The weights that lift all singular values in [low, 1] fastest towards 1.
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        a = np.sqrt(1 + d) + np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)), 0)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if moved < 1e-14 * size:
            break
    return x


def spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    rounding = np.finfo(float).eps * len(matrix) * np.linalg.norm(matrix)
    random = np.random.default_rng(0)
    found: list[tuple[float, np.ndarray]] = []
    open_parts = [(np.eye(len(matrix)), matrix)]
    while open_parts:
        basis, part = open_parts.pop()
        size = len(part)
        middle = np.trace(part) / size
        spread = np.linalg.norm(part - middle * np.eye(size))
        if size == 1 or spread <= rounding:
            found += [(part[i, i], basis[:, i]) for i in range(size)]
            continue
        # The mean eigenvalue lies between the least and the greatest. A little beside it, none is likely to be hit.
        shift = middle + spread / size * random.uniform(-1e-3, 1e-3)
        projector = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
        rank = min(max(int(round(np.trace(projector))), 1), size - 1)
        q, _ = np.linalg.qr(projector @ random.standard_normal((size, rank)))
        q, _ = np.linalg.qr(projector @ q, mode="complete")
        for side in (q[:, :rank], q[:, rank:]):
            inner = side.T @ part @ side
            open_parts.append((basis @ side, (inner + inner.T) / 2))
    found.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.stack([vector for _, vector in found], axis=1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("vector")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """The sum over all vectors of what ``part`` adds up for a block of them. Tasks add up first, so one small array each is sent."""

    def task_sum(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(blocks, np.zeros(shape, dtype=dtype))
        if total.any():
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    arrays = lambda batches: (np.frombuffer(t.as_buffer(), dtype=dtype).reshape(shape) for b in batches for t in b.column("total"))
    sums = map_batches(rows, lambda batches: task_sum(part(_matrix(b)) for b in batches if b.num_rows), "total binary")
    sums = sums.withColumn("at", F.spark_partition_id() % SUM_TASKS).repartition("at").drop("at")
    return sum(arrays(map_batches(sums, lambda batches: task_sum(arrays(batches)), "total binary").toArrow().to_batches()), np.zeros(shape, dtype=dtype))


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not NULL and holds only finite numbers."""
    finite = lambda x: F.coalesce(~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")), F.lit(False))
    return vectors.where(F.col(column).isNotNull() & F.forall(column, finite))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector on the strongest components, each with unit variance over all vectors.

    ``vectors`` holds arrays of whole numbers (fixed-point values), whose sums are exact in
    any order. One row per vector and component: the id, ``component`` from 1 by falling
    variance, ``n`` vectors, ``deviation`` (sum over dimensions of (n x - sum of x)², NULL if no long
    can hold it), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (largest
    departure of the whitened covariance from the identity).

    Vectors that are NULL, empty or hold a NULL are left out, as are those of another length than most.
    Components without variance are left out, so equal vectors or a single one give no rows. Repeated
    rows count as often as they stand. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    schema = rows.select(
        F.col("id").alias(id_col), F.expr("0 as component"), F.expr("0L as n"), F.expr("cast(null as long) as deviation"),
        *[F.lit(0.0).alias(name) for name in ("whitened", "explained", "identity_error")],
    ).schema
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths
    rows = rows.where(F.size("vector") == size)
    sums = _summed(rows.select("vector"), lambda x: x.sum(axis=0), (size,), np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        # A whole number still, divided once: no digits are lost however far the vectors lie from zero.
        return (x * n - sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return y.T @ y

    covariance = _summed(rows.select("vector"), products, (size, size), np.float64) / n
    values, directions = spectrum(covariance)
    kept = int(np.count_nonzero(values[:components] > max(values[0], 0) * LEAST_VARIANCE))
    if not kept:
        return spark.createDataFrame([], schema)
    values, directions, total = values[:kept], directions[:, :kept], float(np.trace(covariance))
    scaled = spark.sparkContext.broadcast(directions / np.sqrt(values))

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled.value
        return y.T @ y

    # The mean of the whitened vectors is zero up to rounding.
    unit = _summed(rows.select("vector"), whitened_products, (kept, kept), np.float64) / n
    error = float(np.abs(unit - np.eye(kept)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            fits = ((x * n - sums).astype(np.float64) ** 2).sum(axis=1) < _LARGEST
            with np.errstate(over="ignore"):
                deviation = ((x * n - sums) ** 2).sum(axis=1)
            every = lambda a: np.repeat(a, kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(every(np.arange(len(x))))), pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                    pa.array(np.full(len(x) * kept, n)), pc.if_else(pa.array(every(fits)), pa.array(every(deviation)), None),
                    pa.array((centred(x) @ scaled.value).reshape(-1)), pa.array(np.tile(values / total, len(x))), pa.array(np.full(len(x) * kept, error)),
                ],
                names=schema.names,
            )

    return map_batches(rows, coordinates, schema)
