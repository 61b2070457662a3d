"""Exact nearest neighbours by inner product, pruned while scores build up.

Candidates lie in columnar layout, one array per dimension.  Scores grow block by
block of dimensions; after each block a candidate leaves if its score plus the
most that the remaining dimensions can add stays below the current k-th best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 8192
# The largest whole number up to which sums of doubles are exact.
EXACT = 2.0**53


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    flat = vectors.combine_chunks()
    sizes = np.diff(flat.offsets.to_numpy())
    values = flat.flatten().to_numpy(zero_copy_only=False)
    if len(values) == len(sizes) * width:
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int, step: int = 16
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query place, row id, score)`` of each query's ``k`` best rows but its own.

    Ties go to the smaller row id.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    energy = np.argsort(-(rows.astype(float) ** 2).sum(axis=0), kind="stable")
    bound = np.abs(rows).max(initial=0).astype(float) * np.abs(queries).max(initial=0).astype(float) * max(1, rows.shape[1])
    kind = np.float64 if bound < EXACT else np.int64
    columns, queries = np.ascontiguousarray(rows.T[energy], kind), queries[:, energy].astype(kind)

    def remaining(x: np.ndarray, axis: int) -> np.ndarray:
        """Length of what follows after each block of dimensions, rounded up."""
        squares = x.astype(float) ** 2
        ends = range(step, x.shape[axis] + step, step)
        return np.array([np.take(squares, range(min(e, x.shape[axis]), x.shape[axis]), axis).sum(axis) for e in ends]) ** 0.5 * (1 + 1e-9)

    row_rest, query_rest = remaining(columns, 0), remaining(queries, 1)
    sample = np.arange(min(len(rows), 64 * k))
    places, ids, scores = [], [], []
    for i, q in enumerate(queries):
        own = row_ids == query_ids[i]
        # Full scores of a few rows give the first bound to beat.
        some = (q @ columns[:, : len(sample)])[~own[: len(sample)]]
        least = np.partition(some, len(some) - k)[len(some) - k] if len(some) >= k else -np.inf
        alive, score = np.flatnonzero(~own), None
        for b, at in enumerate(range(0, len(q), step)):
            part = columns[at : at + step] if len(alive) == len(rows) else columns[at : at + step, alive]
            add = q[at : at + step] @ part
            score = add if score is None else score + add
            stays = score + query_rest[b][i] * row_rest[b][alive] >= least
            alive, score = alive[stays], score[stays]
        best = np.lexsort((row_ids[alive], -score))[:k]
        places.append(np.full(len(best), i))
        ids.append(row_ids[alive[best]])
        scores.append(score[best].astype(np.int64))
    return np.concatenate(places), np.concatenate(ids), np.concatenate(scores)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row with ``is_query`` the ``k`` rows of largest inner product.

    ``vectors`` has ``vec_id, embedding``.  Components count as the whole number
    ``floor(scale * x)``, so scores are exact.  Returns ``query_id, rank, vec_id,
    score`` with ranks from 1 and ties to the smaller id; a query never finds its
    own id, and has fewer rows if there are fewer candidates.

    Vectors that are null, or hold a null, NaN or infinite component, take no
    part, nor do rows without an id.  Of vectors of unequal length the shorter
    ones count as ending in zeros.  Rows that share an id are separate candidates, but
    one query, that with the smallest vector.  Further columns are not read.

    Blocks of queries meet blocks of candidates: either side is copied to the
    blocks of the other, so what a task holds is bounded at any size.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col("vec_id").cast("bigint").alias("id"), "embedding", is_query.alias("asks"))
        .where(F.col("id").isNotNull() & usable)
        .select("id", "asks", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    )
    n, asking, width = rows.agg(
        F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))
    ).first()
    left, right = asking // QUERIES_PER_BLOCK + 1, n // CANDIDATES_PER_BLOCK + 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    queries = asked.select("id", "v", block(left).alias("q"), every(right).alias("c"))
    candidates = rows.select("id", "v", block(right).alias("c"), every(left).alias("q"))

    def run(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not (len(asked) and len(found) and width):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids = asked["id"].to_numpy()
        places, near, scores = search_block(_matrix(asked["v"], width), ids, _matrix(found["v"], width), found["id"].to_numpy(), k)
        return pa.table({"query_id": ids[places], "vec_id": near, "score": scores})

    best = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
