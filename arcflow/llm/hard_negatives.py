"""Mine hard negatives with R-trees packed by sorting and tiling.

The boxes around the rows of a node give, coordinate by coordinate, the least and the
greatest inner product that an anchor can have with any of them.  A queue visits the
most promising node first, and leaves out nodes that no longer matter.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised
from arcflow.llm.vectors import matrix, whole_vectors

ANCHORS_PER_BLOCK = 2048
ROWS_PER_BLOCK = 16384
LEAF_ROWS = 256
BRANCHES = 8
# The largest whole number up to which sums of doubles are exact.
EXACT = 2.0**53


def packed_order(rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Places of the rows in each leaf: sort by a coordinate, cut into slabs, go on inside.

    Coordinates take turns, the one with the largest spread first, and all slabs
    of a turn have about equally many leaves.
    """
    turns = np.argsort(-rows.var(axis=0), kind="stable") if rows.size else np.arange(rows.shape[1])
    parts = [np.arange(len(rows))]
    for turn, axis in enumerate(turns):
        pages = -(-max(map(len, parts)) // leaf)
        if pages <= 1:
            break
        slabs = int(np.ceil(pages ** (1 / (len(turns) - turn)) - 1e-9))
        parts = [
            piece
            for part in parts
            for piece in np.array_split(part[np.argsort(rows[part, axis], kind="stable")], slabs)
            if len(piece)
        ]
    return [part[at : at + leaf] for part in parts for at in range(0, len(part), leaf)]


class PackedTree:
    """An R-tree over ``rows``; node numbers below ``len(leaves)`` are leaves, the last is the root."""

    def __init__(self, rows: np.ndarray, leaf: int = LEAF_ROWS):
        self.leaves = packed_order(rows, leaf)
        low = [rows[part].min(axis=0) for part in self.leaves]
        high = [rows[part].max(axis=0) for part in self.leaves]
        self.children: dict[int, range] = {}
        level = range(len(low))
        while len(level) > 1:
            above = len(low)
            for at in range(level.start, level.stop, BRANCHES):
                below = range(at, min(at + BRANCHES, level.stop))
                self.children[len(low)] = below
                low.append(np.min(low[at : below.stop], axis=0))
                high.append(np.max(high[at : below.stop], axis=0))
            level = range(above, len(low))
        self.low, self.high = np.array(low), np.array(high)

    def products(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each anchor with each node's box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def best_in_windows(
    tree: PackedTree, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
    least: np.ndarray, most: np.ndarray, windows: list[tuple[int, int]], k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(ids, scores)`` of the ``k`` best allowed rows with a score in each window.

    ``least`` and ``most`` are the anchor's products with the nodes, windows include
    both ends, and ties go to the smaller id.
    """
    found = [(np.empty(0, np.int64), np.empty(0, rows.dtype)) for _ in windows]
    kth = [-np.inf] * len(windows)

    def wanted(node: int) -> bool:
        high, low = most[node], least[node]
        return any(high >= max(start, bound) and low <= end for (start, end), bound in zip(windows, kth, strict=True))

    root = len(most) - 1
    queue = [(-most[root], root)]
    while queue:
        node = heappop(queue)[1]
        if not wanted(node):
            continue
        if node in tree.children:
            for child in tree.children[node]:
                if wanted(child):
                    heappush(queue, (-most[child], child))
            continue
        part = tree.leaves[node]
        part = part[allowed[part]]
        scores = rows[part] @ anchor
        for i, (start, end) in enumerate(windows):
            fits = np.flatnonzero((scores >= max(start, kth[i])) & (scores <= end))
            if len(fits):
                near, points = np.concatenate([found[i][0], ids[part[fits]]]), np.concatenate([found[i][1], scores[fits]])
                best = np.lexsort((near, -points))[:k]
                found[i] = near[best], points[best]
                if len(best) == k:
                    kth[i] = found[i][1][-1]
    return found


def _best(anchors: DataFrame, rows: DataFrame, width: int, k: int, same: bool) -> DataFrame:
    """``anchor_id, asked, vec_id, score``: an anchor's ``k`` best rows for each of its windows.

    ``anchors`` has ``id, v, label, windows``, the last an array of ``(asked, low,
    high)``, and is small beside ``rows (id, v, label)``; labels must be equal, or else
    different.  Blocks of anchors meet blocks of rows, so what a task holds is bounded.
    """
    left, right = anchors.count() // ANCHORS_PER_BLOCK + 1, rows.count() // ROWS_PER_BLOCK + 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asking = anchors.select("*", block(left).alias("a"), every(right).alias("r"))
    # Rows of one id can be many, so their place depends on the vector too.
    dealt = F.pmod(F.xxhash64("id", "v"), F.lit(right)).cast("int")
    offered = rows.select("*", dealt.alias("r")).select("*", every(left).alias("a"))
    schema = "anchor_id bigint, asked bigint, vec_id bigint, score bigint"

    def run(asked: pa.Table, given: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if len(asked) and len(given):
            x, q = matrix(given["v"], width), matrix(asked["v"], width)
            bound = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * max(1, width)
            kind = np.float64 if bound < EXACT else np.int64
            x, q = x.astype(kind), q.astype(kind)
            ids, labels = given["id"].to_numpy(), given["label"].to_numpy()
            tree = PackedTree(x)
            least, most = tree.products(q)
            for i, (anchor, label, windows) in enumerate(
                zip(asked["id"].to_pylist(), asked["label"].to_pylist(), asked["windows"].to_pylist(), strict=True)
            ):
                allowed = ((labels == label) == same) & (ids != anchor)
                limits = [(w["low"], w["high"]) for w in windows]
                for w, (near, scores) in zip(windows, best_in_windows(tree, x, ids, allowed, q[i], least[i], most[i], limits, k), strict=True):
                    for column, values in zip(out, (np.full(len(near), anchor), np.full(len(near), w["asked"]), near, scores), strict=True):
                        column.append(values.astype(np.int64))
        columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in out]
        return pa.table(dict(zip(("anchor_id", "asked", "vec_id", "score"), columns, strict=True)))

    found = asking.groupBy("a", "r").cogroup(offered.groupBy("a", "r")).applyInArrow(run, schema)
    order = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that are not too close.

    ``rows`` has ``vec_id, embedding, label``.  Scores are inner products of components
    ``floor(scale * x)``; higher ones come first, ties by smaller id.  An anchor's
    positives are its ``positives`` best other rows of its label.  The negatives of a
    positive are the ``negatives`` best rows of other labels whose score is between
    the two percentages of ``window`` of the positive's.  Returns ``anchor_id,
    positive_id, rank`` (from 1, among the negatives), ``negative_id, positive_score,
    negative_score``.

    Rows without id or label take no part, nor do those whose vector is null or has
    a null, NaN or infinite component.  Shorter vectors end in zeros.  Rows that share
    an id are separate rows, but never meet an anchor of that id; of several anchors
    with one id, that with the smallest label, then vector, counts.  An anchor without
    positives, or a positive without negatives, has no row.  Other columns are not read.
    """
    whole, width = whole_vectors(
        rows.select(F.col("vec_id").cast("bigint").alias("id"), "embedding", F.col("label").cast("bigint").alias("label"), is_anchor.alias("asks"))
        .where("id IS NOT NULL AND label IS NOT NULL"),
        scale,
    )
    whole = materialised(whole, "whole-vectors")
    anchors = whole.where("asks").groupBy("id").agg(F.min(F.struct("label", "v")).alias("first")).select("id", "first.*")
    others = whole.select("id", "v", "label")

    def limits(asked: Column, low: Column, high: Column) -> Column:
        return F.struct(asked.cast("bigint").alias("asked"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    anything = F.array(limits(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    good = materialised(_best(anchors.withColumn("windows", anything), others, width, positives, same=True), "positives")
    # Whole scores between the two shares; a negative score has none.
    score = F.col("score")
    between = limits(score, F.ceil(score * window[0] / 100), F.floor(score * window[1] / 100))
    asked = good.where(score * window[0] <= score * window[1]).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(between).alias("windows"))
    bad = _best(materialised(anchors.join(asked, "id"), "windows"), others, width, negatives, same=False)
    pairs = good.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("asked"))
    return pairs.join(bad, ["anchor_id", "asked"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("asked").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
