"""Whitening of embeddings on their leading principal components.

The components are the top eigenvectors of the covariance V of the distinct vectors.
V is never built. A block of trial vectors Q is multiplied by it, which takes one
distributed pass over the centred vectors X: VQ = X'(XQ) / n. Chebyshev polynomials of V, made by
a recurrence of such passes, damp the part of Q that belongs to small eigenvalues.
QR and a Rayleigh-Ritz step then turn the block into estimates of eigenvectors.
That repeats until a bound on their error certifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import stored
from farebox.llm.vectors import embeddings, matrix, usual_length, whole_numbers

COMPONENTS = 4
SPARE = 28              # trial vectors beyond the wanted ones; more make each pass dearer and fewer passes needed
MOST_STEPS = 10         # degree of one polynomial
MOST_GROWTH = 1e6       # by one polynomial; rounding errors grow as much
TOLERANCE = 1e-11       # of the angle between an estimate and its eigenvector
NEAR = 1e-4
BLOCK_NUMBERS = 1 << 20  # components of the vectors in one stored block, on average


class Whitening(NamedTuple):
    """The fitted transform: (x - total / n) on each row of ``components``, over the root of its ``variance``."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                         spare: int = SPARE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix and their vectors, as columns.

    ``product`` multiplies the matrix with a block of columns. Where a polynomial hardly
    helps, because too many eigenvalues are nearly as large, the block is doubled. One of
    all ``size`` columns is exact, so this ends on every matrix.
    """
    random = np.random.default_rng(0)
    block = np.linalg.qr(random.standard_normal((size, min(size, wanted + spare))))[0]
    probe = random.standard_normal(size)
    basis, diagonal, beside = [probe / np.linalg.norm(probe)], [], []
    floor, last = None, np.inf
    while True:
        image = product(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        # A vector's error is at most its residual over the distance to the next eigenvalue. Those closer than
        # NEAR of the largest one count as equal.
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted]
        away = np.abs(values[:wanted, None] - values)
        np.fill_diagonal(away, np.inf)
        error = np.max(residual / np.maximum(away.min(axis=1), NEAR * values[0])) if values[0] > 0 else 0
        if error <= TOLERANCE or block.shape[1] == size:
            return values[:wanted], block[:, :wanted]
        if error > last / 4:
            more = random.standard_normal((size, min(block.shape[1], size - block.shape[1])))
            block, last = np.linalg.qr(np.c_[block, more])[0], np.inf
            continue
        last = error

        # Eigenvalues from the lowest one to the block's lowest estimate are damped, those above grow.
        low = floor or 0.0
        top = max(values[-1], low + 1e-6 * values[0])
        centre, half = (top + low) / 2, (top - low) / 2
        steps = int(np.clip(np.log(2 * MOST_GROWTH) / np.arccosh((values[0] - centre) / half), 1, MOST_STEPS))
        first = ratio = half / (values[0] - centre)
        before, block = block, (image - centre * block) * (first / half)
        for _ in range(steps - 1):
            # The first recurrence takes a single vector along, whose Lanczos values bound the spectrum from below.
            image = product(np.c_[block, basis[-1]] if floor is None else block)
            if image.shape[1] > block.shape[1]:
                image, probe = image[:, :-1], image[:, -1]
                diagonal.append(probe @ basis[-1])
                probe = probe - np.array(basis).T @ (np.array(basis) @ probe)
                beside.append(np.linalg.norm(probe))
                basis.append(probe / (beside[-1] or 1.0))
            following = 1 / (2 / first - ratio)
            before, block = block, (image - centre * block) * (2 * following / half) - before * (ratio * following)
            ratio = following
        if floor is None and diagonal:
            found, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
            floor = found[0] - beside[-1] * abs(vectors[-1, 0])
        floor = max(floor or 0.0, 0.0)
        block = np.linalg.qr(block)[0]


def fit_blocks(vectors: DataFrame, length: int) -> DataFrame:
    """The distinct vectors ``x``, many to a row as the bytes of a matrix, with their number, sums and squares."""
    rows = max(1, BLOCK_NUMBERS // length)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), length)
            parts = [x[i:i + rows] for i in range(0, len(x), rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(p) for p in parts], pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary()),
                 pa.array([p.sum(axis=0) for p in parts], pa.list_(pa.int64())),
                 pa.array([float(np.square(p, dtype=float).sum()) for p in parts])], ["n", "x", "total", "squares"])

    return stored(vectors.select("x").distinct().mapInArrow(
        build, "n long, x binary, total array<long>, squares double"), "vectors")


def covariance_product(blocks: DataFrame, mean: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplies the covariance of the vectors in ``blocks`` with the columns of a matrix, in one pass over them.

    Each task sends one row for each dimension, whose sums are all that reaches the caller.
    """

    def product(columns: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(columns.shape)
            for batch in batches:
                for block in batch.column("x"):
                    x = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean)) - mean
                    out += x.T @ (x @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out))), *map(pa.array, out.T)], names)

        names = ["dimension", *(f"c{i}" for i in range(columns.shape[1]))]
        parts = blocks.select("x").mapInArrow(multiply, ", ".join([f"{names[0]} long", *(f"{c} double" for c in names[1:])]))
        rows = parts.groupBy("dimension").agg(*(F.sum(c).alias(c) for c in names[1:])).orderBy("dimension").collect()
        return np.array([r[1:] for r in rows]) / n

    return product


def fit_whitening(vectors: DataFrame, length: int, wanted: int = COMPONENTS) -> Whitening:
    """Fits the transform to the distinct vectors ``x`` of ``vectors``, each of ``length`` whole numbers."""
    blocks = fit_blocks(vectors, length)
    n, squares = blocks.agg(F.sum("n"), F.sum("squares")).first()
    totals = blocks.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    total = np.array([r["total"] for r in totals], np.int64)
    mean = total / n
    product = covariance_product(blocks, mean, n)
    variance, components = leading_eigenvectors(product, length, min(wanted, length))
    trace = squares / n - mean @ mean
    real = variance > 1e-12 * max(trace, 0)
    components, variance = components[:, real], variance[real]
    # One more pass measures the covariance of the whitened vectors, instead of trusting the estimates.
    inner = components.T @ product(components) if len(variance) else np.zeros((0, 0))
    error = np.abs(inner / np.sqrt(np.outer(variance, variance)) - np.eye(len(variance))).max(initial=0.0)
    return Whitening(n, total, components.T, variance, variance / trace if len(variance) else variance, float(error))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, an array of one number for each component, of every row of ``vectors``.

    ``deviation`` is the squared distance of n times the vector from the total of all. It is null where it
    needs more than 64 bits.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), len(fitted.total))
            away = x - fitted.total / fitted.n
            out = away @ fitted.components.T / np.sqrt(fitted.variance)
            too_large = fitted.n ** 2.0 * np.square(away).sum(axis=1) > 2.0 ** 62.99
            deviation = np.square(fitted.n * x - fitted.total).sum(axis=1)  # steps beyond 64 bits cancel out
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, mask=too_large), pa.array(list(out), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding on the leading components of all, with a row for each component.

    Vectors that are null, hold null or non-finite components, or have another length than most take no part.
    Repeated rows all stay and weigh once. A component without variance has no rows; equal vectors alone have none.
    """
    rows = embeddings(spark, base).select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    length = usual_length(rows)
    if not length:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = rows.where(F.size("x") == length)
    fitted = fit_whitening(rows, length)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), explained[F.col("pos")].alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))
