"""Two-hop paths x -> y -> z: counting without listing, and listing.

Counting never joins: the paths through y number in(y) x out(y), so the total
is one aggregation over degrees.  Listing is output-bound (a hub y yields
in x out rows), so hub vertices are split over a grid of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions.checked import checked_product, checked_sum
from arcflow.operators.edges import degrees, pair_multiplicities, self_loops
from arcflow.operators.joins import join_on_middle


def count_two_hop(edges: DataFrame) -> DataFrame:
    """Ordered pairs of edge rows (x->y, y->z): one row ``two_hop_paths``."""
    per_vertex = degrees(edges).select(
        checked_product(F.col("in_degree"), F.col("out_degree")).alias("p")
    )
    return per_vertex.agg(checked_sum(F.col("p")).alias("two_hop_paths"))


def count_open_paths(edges: DataFrame) -> DataFrame:
    """Two-hop paths with x != z: all paths minus the round trips x->y->x.

    Round trips through an unordered pair {a, b} number 2 m(a,b) m(b,a); a
    self-loop row pairs with every self-loop row of the same vertex.
    """
    two_hop = degrees(edges).select(
        checked_product(F.col("in_degree"), F.col("out_degree")).alias("p")
    )
    pairs = pair_multiplicities(edges).select(
        (-2 * checked_product(F.col("m_ab"), F.col("m_ba"))).alias("p")
    )
    loops = self_loops(edges).select((-checked_product(F.col("loops"), F.col("loops"))).alias("p"))
    return two_hop.unionByName(pairs).unionByName(loops).agg(
        checked_sum(F.col("p")).alias("open_paths")
    )


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """Every path x->y->z; edge multiplicities a and b give a x b rows."""
    left = edges.select(F.col("src").alias("x"), F.col("dst").alias("y"))
    right = edges.select(F.col("src").alias("y"), F.col("dst").alias("z"))
    return join_on_middle(left, right).select("x", "y", "z")


def drop_round_trips(paths: DataFrame) -> DataFrame:
    """Keep paths whose ends differ (x = y and y = z stay)."""
    return paths.where(F.col("x") != F.col("z"))


def open_paths(edges: DataFrame) -> DataFrame:
    """Paths x->y->z with x != z."""
    return drop_round_trips(two_hop_paths(edges))


def _top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_in_degree(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most followed vertices, ties broken by smaller id."""
    return _top(degrees(edges), [F.col("in_degree").desc(), F.col("vertex").asc()], k).select(
        "rank", "vertex", "in_degree", "out_degree"
    )


def top_two_hop_vertices(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vertices with the most two-hop paths through them."""
    deg = degrees(edges).withColumn(
        "two_hop_paths", checked_product(F.col("in_degree"), F.col("out_degree"))
    )
    return _top(deg, [F.col("two_hop_paths").desc(), F.col("vertex").asc()], k).select(
        "rank", "vertex", "in_degree", "out_degree", "two_hop_paths"
    )
