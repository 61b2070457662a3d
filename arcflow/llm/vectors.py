"""Embedding vectors as rows of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.col(vector).isNotNull()


def whole_vectors(rows: DataFrame, scale: int = 256) -> tuple[DataFrame, int]:
    """``rows`` with a usable ``embedding``, as a column ``v`` of whole numbers, and its length.

    A component x counts as ``floor(scale * x)``.  Of vectors of unequal length the
    shorter ones end in zeros.
    """
    good = rows.where(usable("embedding"))
    width = good.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("embedding"))
    return good.withColumn("v", F.concat(whole, zeros)).drop("embedding"), width


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The rows of an Arrow column of ``whole_vectors``."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), width)
