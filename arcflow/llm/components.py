"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of the undirected ``edges (a, b)``.

    ``component`` is the smallest vertex that can be reached.  Both steps are a
    minimum per vertex and a join with it, so a vertex with very many
    neighbours is aggregated before the shuffle and its rows can be split.
    Self-loops and edges with a null end name no link and are ignored; an empty
    edge table gives an empty result.
    """
    step = materialised(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "edges",
    )
    seen = None
    while True:
        # Finished when the edges are stars: then neither step changes them.
        state = step.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            break
        seen = state
        step = materialised(_small_star(_large_star(step)), "stars")
    return step.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        step.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
