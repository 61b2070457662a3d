"""Edge-level operators: capping, incidence, degrees, multiplicities, checks.

Every aggregation here groups by a vertex or an edge, so Spark combines
map-side before the shuffle; a hub contributes one partial row per task, not
one row per edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.functions.checked import checked_product
from arcflow.functions.ids import below_cap, is_wide_id


def cap_edges(edges: DataFrame, cap=None) -> DataFrame:
    """Induced subgraph on ids strictly below ``cap``; ``None`` keeps everything."""
    if cap is None:
        return edges
    return edges.where(below_cap(cap, "src", "dst"))


def count_edges(edges: DataFrame, cap=None) -> DataFrame:
    """Edge rows (repeats included) surviving ``cap``: one row ``edges``."""
    return cap_edges(edges, cap).agg(F.count(F.lit(1)).alias("edges"))


def incidence(edges: DataFrame) -> DataFrame:
    """An ``OUT`` row for each edge's source and an ``IN`` row for its target."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("src").alias("vertex"),
                    F.col("dst").alias("neighbor"),
                    F.lit("OUT").alias("direction"),
                ),
                F.struct(
                    F.col("dst").alias("vertex"),
                    F.col("src").alias("neighbor"),
                    F.lit("IN").alias("direction"),
                ),
            )
        )
    )


def degrees(edges: DataFrame) -> DataFrame:
    """``vertex, in_degree, out_degree`` counting repeats; a missing side is 0."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("vertex"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("vertex"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        )
    )
    return ends.groupBy("vertex").agg(
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("o").cast("bigint").alias("out_degree"),
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Sorted follower and followee lists per vertex, one entry per edge row.

    A vertex's lists live in one row, so the largest degree bounds what one task
    holds; prefer ``degrees`` or the path operators for hub-heavy graphs.
    """
    inc = incidence(edges)
    return inc.groupBy("vertex").agg(
        F.sort_array(F.collect_list(F.when(F.col("direction") == "IN", F.col("neighbor")))).alias(
            "followers"
        ),
        F.sort_array(F.collect_list(F.when(F.col("direction") == "OUT", F.col("neighbor")))).alias(
            "following"
        ),
    )


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """Occurrences of each distinct edge: ``src, dst, multiplicity``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity"))


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Edges recorded more than once."""
    return edge_multiplicity(edges).where(F.col("multiplicity") > 1)


def self_loops(edges: DataFrame) -> DataFrame:
    """Vertices following themselves, with the number of such rows."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.count(F.lit(1)).alias("loops"))
    )


def simple_edges(edges: DataFrame) -> DataFrame:
    """The simple directed graph: each distinct non-loop edge once."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def pair_multiplicities(edges: DataFrame, by: Sequence[str] = (), mark: str | None = None) -> DataFrame:
    """Per unordered pair of different vertices ``a < b``: rows a->b and b->a.

    The columns ``by`` tell separate graphs apart.  ``mark`` names a column of positive
    numbers, of which the least then stands for the number of rows; no row is 0 still.

    One shuffle on the pair; both directions of a pair meet in one row, which
    is what reciprocity, mutual pairs and the triangle operators need.
    """

    def figure(way: Column) -> Column:
        return F.count_if(way) if mark is None else F.coalesce(F.min(F.when(way, F.col(mark))), F.lit(0))

    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            *by,
            *([mark] if mark else []),
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
            (F.col("src") < F.col("dst")).alias("fwd"),
        )
        # Nothing here is null.  Joins would say so and other uses would not, and then
        # the pairs of one query were shuffled twice.
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*by, "a", "b")
        .agg(
            figure(F.col("fwd")).cast("bigint").alias("m_ab"),
            figure(~F.col("fwd")).cast("bigint").alias("m_ba"),
        )
    )


def pair_degrees(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``v, i, o`` from ``pair_multiplicities``: each vertex's distinct incoming and outgoing edges."""
    ab, ba = (F.col("m_ab") > 0).cast("bigint"), (F.col("m_ba") > 0).cast("bigint")
    ends = pairs.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.col("a").alias("v"), ba.alias("i"), ab.alias("o")),
                F.struct(F.col("b").alias("v"), ab.alias("i"), ba.alias("o")),
            )
        ),
    )
    return ends.where("v IS NOT NULL").groupBy(*by, "v").agg(F.sum("i").alias("i"), F.sum("o").alias("o"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` of different vertices following each other."""
    return (
        pair_multiplicities(edges)
        .where((F.col("m_ab") > 0) & (F.col("m_ba") > 0))
        .select("a", "b")
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Share of distinct non-loop edges whose reverse also exists."""
    pairs = pair_multiplicities(edges)
    agg = pairs.agg(
        F.sum((F.col("m_ab") > 0).cast("bigint") + (F.col("m_ba") > 0).cast("bigint")).alias("d"),
        F.sum(((F.col("m_ab") > 0) & (F.col("m_ba") > 0)).cast("bigint") * 2).alias("r"),
    )
    return agg.select(
        F.coalesce("d", F.lit(0)).cast("bigint").alias("distinct_edges"),
        F.coalesce("r", F.lit(0)).cast("bigint").alias("reciprocated_edges"),
        F.when(F.col("d") > 0, F.col("r") / F.col("d")).cast("double").alias("reciprocity"),
    )


def degree_assortativity(edges: DataFrame) -> DataFrame:
    """Whether much-followed vertices follow much-followed ones.

    One row: ``edges``, the distinct non-loop edges, and ``assortativity``, the
    correlation of the follower counts of their two ends.  It is null without
    edges, or when one end has the same count on all of them.
    """
    d = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    followers = d.groupBy(F.col("dst").alias("v")).agg(F.count("*").alias("n"))
    ends = (
        d.join(followers.select(F.col("v").alias("dst"), F.col("n").alias("y")), "dst")
        .join(followers.select(F.col("v").alias("src"), F.col("n").alias("x")), "src", "left")
        .select(F.coalesce("x", F.lit(0)).cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    )
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return ends.agg(F.count("*").alias("edges"), F.when(varied, F.corr("x", "y")).alias("assortativity"))


def count_vertices(edges: DataFrame) -> DataFrame:
    """Number of distinct ids: one row ``vertices``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("v")).agg(
        F.count_distinct("v").cast("bigint").alias("vertices")
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many vertices have each in-degree and each out-degree."""
    deg = degrees(edges).select(
        F.inline(
            F.array(
                F.struct(F.lit("IN").alias("direction"), F.col("in_degree").alias("degree")),
                F.struct(F.lit("OUT").alias("direction"), F.col("out_degree").alias("degree")),
            )
        )
    )
    return deg.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def wide_id_edges(edges: DataFrame) -> DataFrame:
    """Edge rows, rows with an id outside int32, and distinct such ids."""
    ends = edges.select(
        (is_wide_id(F.col("src")) | is_wide_id(F.col("dst"))).alias("row_wide"),
        F.posexplode(F.array("src", "dst")).alias("pos", "v"),
    )
    return ends.agg(
        F.count_if(F.col("pos") == 0).cast("bigint").alias("edges"),
        F.count_if((F.col("pos") == 0) & F.col("row_wide")).cast("bigint").alias("wide_edges"),
        F.count_distinct(F.when(is_wide_id(F.col("v")), F.col("v"))).cast("bigint").alias(
            "wide_vertices"
        ),
    )


def two_hop_by_vertex(edges: DataFrame) -> DataFrame:
    """Two-hop paths through each vertex as the middle one: in x out."""
    return degrees(edges).select(
        "vertex", checked_product(F.col("in_degree"), F.col("out_degree")).alias("two_hop_paths")
    )
