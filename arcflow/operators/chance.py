"""Directed triangles that a graph would have by chance, given everyone's numbers of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.operators.edges import pair_degrees, pair_multiplicities
from arcflow.operators.triangles import count_triangles

# Degrees up to EXACT are told apart; larger ones share a class if they differ by less than STEP.
EXACT = 16
STEP = 1.25


def _degree_class(degree: Column) -> Column:
    above = EXACT + F.floor(F.log(F.greatest(degree, F.lit(1)) / EXACT) / float(np.log(STEP)))
    return F.when(degree <= EXACT, degree).otherwise(above).cast("int")


def degree_classes(edges: DataFrame) -> DataFrame:
    """``n, followers, followees``: how many vertices there are of each kind, and their mean degrees.

    Less than a hundred classes of either degree cover a billion edges at one vertex,
    so this is a small table for a graph of any size.
    """
    return (
        pair_degrees(pair_multiplicities(edges)).groupBy(_degree_class(F.col("i")).alias("ci"), _degree_class(F.col("o")).alias("co"))
        .agg(F.count("*").alias("n"), F.avg("i").alias("followers"), F.avg("o").alias("followees"))
        .select("n", "followers", "followees")
    )


def edge_chances(n: np.ndarray, followers: np.ndarray, followees: np.ndarray, error: float = 1e-4, steps: int = 5000) -> np.ndarray:
    """The chance of an edge from a vertex of one class to another vertex of each class.

    These are the chances ``x * y / (1 + x * y)`` of the most random graph without
    self-loops or repeated edges in which all mean degrees are as given.  So even a
    vertex that nearly everyone follows has no chance above one.
    """
    total = max(1.0, float(n @ followees))
    x, y = followees / total**0.5, followers / total**0.5
    for _ in range(steps):
        for given, own, other in ((followees, x, y), (followers, y, x)):
            share = other / (1 + own[:, None] * other)
            reach = share @ n - share.diagonal()
            np.divide(given, reach, out=own, where=reach > 0)
        p = x[:, None] * y / (1 + x[:, None] * y)
        if np.abs(p @ n - p.diagonal() - followees).max() <= error * max(1.0, followees.max()):
            break
    return p


def expected_triangles(n: np.ndarray, p: np.ndarray) -> float:
    """Mean number of directed triangles over three different vertices, rotations once."""
    walk = p * n
    loop = p.diagonal()
    back = np.einsum("ij,ji->i", walk, p)
    every = np.einsum("ij,ji->", walk @ walk, walk)
    return float(every - 3 * (n * loop * back).sum() + 2 * (n * loop**3).sum()) / 3


def triangles_by_chance(edges: DataFrame) -> DataFrame:
    """``triangles, chance_triangles``: directed triangles, and how many chance would bring.

    Chance means a random graph without self-loops and repeated edges in which every
    account keeps its numbers of followers and followees.  The mean over such graphs
    comes from the chance of each single edge, which depends on the degrees of its ends only;
    so the work after counting degrees is the same for a graph of any size.  Degrees and
    triangles are counted in one job, which shuffles the edges to their pairs once.
    """
    found = degree_classes(edges).unionByName(count_triangles(edges), allowMissingColumns=True).collect()
    rows = [r[:3] for r in found if r["n"] is not None]
    triangles = sum(r["triangles"] or 0 for r in found)
    chance = 0.0
    if rows:
        n, followers, followees = np.array(sorted(rows), float).T
        chance = max(0.0, expected_triangles(n, edge_chances(n, followers, followees)))
    return edges.sparkSession.range(1).select(F.lit(triangles).cast("bigint").alias("triangles"), F.lit(chance).alias("chance_triangles"))
