"""Whiten embeddings with leading principal components found by Jacobi-Davidson.

The covariance matrix is never formed.  Tasks multiply their centred rows with a few
vectors and add up; the driver holds those few vectors only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised
from arcflow.llm.vectors import matrix, whole_vectors

ROUNDING = float(np.finfo(float).eps)
# Steps of one inner solve, and the widest search space as a multiple of the vectors sought.
INNER_STEPS = 3
WIDEST = 24
LONG = 2**63

Multiply = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that add to ``basis`` what is new in the columns of ``new``."""
    out = basis
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - out @ (out.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            out = np.column_stack([out, column / left])
    return out[:, basis.shape[1] :]


def _corrections(multiply: Multiply, found: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(A - value)(I - QQ') t = -residual, by MINRES.

    Q are the ``found`` vectors.  The solves of all residuals advance together, so
    that each step is one product with A.
    """
    def outside(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    start = -outside(residuals)
    sizes = np.linalg.norm(start, axis=0)
    krylov = [start / sizes]
    images = []
    for _ in range(min(INNER_STEPS, len(found) - found.shape[1])):
        at = krylov[-1]
        images.append(outside(multiply(at) - at * values))
        following = images[-1]
        for _ in range(2):
            for k in krylov:
                following = following - k * (k * following).sum(axis=0)
        norm = np.linalg.norm(following, axis=0)
        if (norm <= 1e-12 * np.abs(values).max()).any():
            break
        krylov.append(following / norm)
    out = []
    for i in range(start.shape[1]):
        # The residual is least over the Krylov space of what A does to it.
        a = np.column_stack([x[:, i] for x in images])
        out.append(np.column_stack([k[:, i] for k in krylov[: a.shape[1]]]) @ np.linalg.lstsq(a, start[:, i], rcond=None)[0])
    return np.column_stack(out)


def leading_eigenvectors(multiply: Multiply, size: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``multiply`` is its product with a few columns; no eigenvalue is negative.  Vectors
    are locked once their residual is no more than rounding, and the search goes on
    until all are, or until the search space is the whole space.
    """
    count = min(count, size)
    draw = np.random.default_rng(seed)
    basis = _orthonormal(draw.normal(size=(size, min(size, 8 * count))), np.empty((size, 0)))
    image, least, idle = multiply(basis), np.inf, 0
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1][:count], turn[:, ::-1]
        vectors = basis @ turn[:, :count]
        residuals = image @ turn[:, :count] - vectors * values
        norms = np.linalg.norm(residuals, axis=0)
        open_ = norms > 8 * size**0.5 * ROUNDING * max(values[0], 0)
        # Rounding in the products can keep a residual just above the mark.
        idle = idle + 1 if norms.max() > least / 2 else 0
        least = min(least, norms.max())
        if not open_.any() or basis.shape[1] == size or (idle >= 3 and least < 1e-12 * values[0]):
            return values, vectors
        if basis.shape[1] > WIDEST * count:
            keep = turn[:, : 8 * count]
            basis, image = basis @ keep, image @ keep
        new = _orthonormal(_corrections(multiply, vectors, values[open_], residuals[:, open_]), basis)
        if not new.shape[1]:
            new = _orthonormal(draw.normal(size=(size, 1)), basis)
        basis, image = np.column_stack([basis, new]), np.column_stack([image, multiply(new)])


def _added_up(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``part``, an array that each batch of them gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                add = part(matrix(batch["v"], width))
                total = add if total is None else total + add
        if total is not None:
            yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("v").mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(map(tuple, sums.collect()))])


def whiten(rows: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """Project ``rows (vec_id, embedding)`` on their leading components, each with variance 1.

    The components are fitted to the different vectors, each counted once, as whole
    numbers ``floor(scale * x)``.  Returns for each row and component, the one with
    the largest variance first: ``vec_id, component, n`` (how many different vectors
    there are), ``deviation`` (the exact sum over dimensions of (n * x - sum)^2, null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity, at most).

    Vectors that are null, or hold a null, NaN or infinite component, are left out.
    Shorter vectors end in zeros.  Directions without variance are no components, so
    there are fewer rows if the vectors lie on fewer dimensions, and none if all are
    equal.  Repeated rows each have their result.  Other columns are not read.
    """
    whole, width = whole_vectors(rows.select("vec_id", "embedding"), scale)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    fit = materialised(whole.select("v").distinct(), "vectors") if width else whole
    n = fit.count() if width else 0
    if n < 2:
        return rows.sparkSession.createDataFrame([], schema)
    exact = fit.select(F.posexplode("v")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(19,0)")).alias("sum"))
    sums = [int(total) for _, total in sorted(map(tuple, exact.collect()))]
    mean = np.array([s / n for s in sums])

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _added_up(fit, width, part).reshape(block.shape) / n

    trace = _added_up(fit, width, lambda x: ((x - mean) ** 2).sum(keepdims=True))[0] / n
    values, vectors = leading_eigenvectors(multiply, width, count)
    real = values > 8 * width * ROUNDING * trace
    values, vectors = values[real], vectors[:, real]
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    weights = vectors / values**0.5
    error = float(np.abs(weights.T @ multiply(weights) - np.eye(len(values))).max())
    explained = values / trace

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = matrix(batch["v"], width)
            largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
            kind = np.int64 if width * largest**2 < LONG else object
            squares = ((x.astype(kind) * n - np.array(sums, kind)) ** 2).sum(axis=1)
            deviation = pa.array([int(s) if s < LONG else None for s in squares], pa.int64())
            each = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(each), n),
                    "deviation": deviation.take(pa.array(each)),
                    "whitened": ((x - mean) @ weights).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(each), error),
                }
            )

    return whole.select(F.col("vec_id").cast("bigint"), "v").mapInArrow(run, schema)
