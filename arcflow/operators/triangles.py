"""Directed triangles and closed two-hop paths without listing paths.

Every undirected triangle is found exactly once, from its lowest-ranked vertex,
where rank orders vertices by (number of distinct edges, id).  A vertex
then only pairs neighbours ranked above it, so hubs (high rank) pair few and
the wedge count is bounded by O(m^1.5) (Suri and Vassilvitskii, WWW 2011).
Each found triangle carries the multiplicities of its six possible directed
edges, which is enough to derive:

* distinct directed triangles (each rotation once, the two orientations apart),
* closed paths of the shuffle job (x->y->z with x != z closed by z->x, the two
  path edges weighted by their multiplicities, the closing edge counted once),
* per-vertex and per-edge triangle counts and the triangle listing.

The enumeration is a shuffle join or, on request, a replicated join; see
``triangle_units``.  No vertex pairs more than sqrt(2m) neighbours, so neither
needs a special plan for hubs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.functions.checked import checked_product, checked_sum
from arcflow.operators.edges import pair_degrees, pair_multiplicities, self_loops
from arcflow.operators.joins import cell_of, join_on_middle, replicate_to_cells, sampled_join_on_middle, vertex_groups


def oriented_pairs(edges: DataFrame, by: Sequence[str] = (), mark: str | None = None) -> DataFrame:
    """Unordered pairs oriented from lower to higher rank.

    Columns: ``lo, hi`` (lo ranks below hi), ``m_lh`` and ``m_hl`` (rows lo->hi and
    hi->lo in the bag, 0 when absent).  The columns ``by`` tell separate graphs apart;
    for ``mark`` see ``pair_multiplicities``.
    """
    pairs = pair_multiplicities(edges, by, mark)
    deg = pair_degrees(pairs, by).select(*by, "v", (F.col("i") + F.col("o")).alias("d"))
    da = deg.select(*by, F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(*by, F.col("v").alias("b"), F.col("d").alias("db"))
    a_low = F.col("da") <= F.col("db")  # a < b, so a tie in degree keeps a lower
    return pairs.join(da, [*by, "a"]).join(db, [*by, "b"]).select(
        *by,
        F.when(a_low, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_low, F.col("b")).otherwise(F.col("a")).alias("hi"),
        F.when(a_low, F.col("m_ab")).otherwise(F.col("m_ba")).alias("m_lh"),
        F.when(a_low, F.col("m_ba")).otherwise(F.col("m_ab")).alias("m_hl"),
    )


def _named(o: DataFrame, lo: str, hi: str) -> DataFrame:
    """The oriented pairs as one side of a triangle, named by its two vertices."""
    return o.withColumnsRenamed({"lo": lo, "hi": hi, "m_lh": f"m_{lo}{hi}", "m_hl": f"m_{hi}{lo}"})


def _closing(o: DataFrame) -> DataFrame:
    """The oriented pairs as the side that closes a triangle, from the smaller id ``u`` to ``w``."""
    up, kept = F.col("lo") < F.col("hi"), [c for c in o.columns if c not in ("lo", "hi", "m_lh", "m_hl")]
    return o.select(
        *kept,
        F.least("lo", "hi").alias("u"),
        F.greatest("lo", "hi").alias("w"),
        F.when(up, F.col("m_lh")).otherwise(F.col("m_hl")).alias("m_uw"),
        F.when(up, F.col("m_hl")).otherwise(F.col("m_lh")).alias("m_wu"),
    )


UNIT_COLUMNS = ("v", "u", "w", "m_vu", "m_uv", "m_vw", "m_wv", "m_uw", "m_wu")


def _passes() -> Column:
    """A directed path u -> v -> w or w -> v -> u exists; every directed triangle has one."""
    return ((F.col("m_uv") > 0) & (F.col("m_vw") > 0)) | ((F.col("m_wv") > 0) & (F.col("m_vu") > 0))


def triangle_units(
    edges: DataFrame, replicated: bool = False, by: Sequence[str] = (), directed: bool = False, mark: str | None = None
) -> DataFrame:
    """One row per undirected triangle {v, u, w} of the non-loop graph.

    v is the lowest-ranked vertex and u < w.  ``m_xy`` columns hold the number of x->y
    rows for all six ordered pairs, or their least ``mark``.  With ``directed``, triangles
    in which no path leads through v may be absent: they hold no directed triangle,
    and so are dropped before anything is shuffled to close them.

    Paths of two edges are formed at v and then shuffled to the pair (u, w) that
    may close them, where the pairs are since their rows were counted.  With ``replicated`` the edges are copied instead, to cells
    where all paths through them can be formed and closed, and no path is
    shuffled.  Both work at any size, and neither looks at the data first.

    The columns ``by`` tell separate graphs apart; a shuffle join finds the
    triangles of all of them at once.
    """
    if replicated and by:
        raise ValueError("separate graphs are joined by shuffles only")
    o, cell, own = oriented_pairs(edges, by, mark), list(by), F.lit(True)
    if not replicated:
        closing = pair_multiplicities(edges, by, mark).withColumnsRenamed({"a": "u", "b": "w", "m_ab": "m_uw", "m_ba": "m_wu"})
    else:
        groups = vertex_groups(edges.sparkSession)
        # Nothing here is null.  Where Spark knows that, and all sides use the same
        # columns, one shuffle serves the three of them.
        o = replicate_to_cells(o.select(*(F.coalesce(c, F.lit(0)).alias(c) for c in o.columns)), "lo", "hi", groups)
        # Paths whose ends are in one group are formed in several cells and count in one.
        cell, own = ["cell"], F.col("cell") == cell_of("v", "u", "w", groups)
        closing = _closing(o)
    paths = _named(o, "v", "u").join(_named(o, "v", "w"), ["v", *cell]).where((F.col("u") < F.col("w")) & own)
    if directed:
        paths = paths.where(_passes())
    return paths.join(closing, [*cell, "u", "w"]).select(*by, *UNIT_COLUMNS)


def sampled_triangle_units(o: DataFrame, rate: float, seed: int) -> DataFrame:
    """Rows of ``triangle_units``, each drawn with chance ``rate``, from oriented pairs.

    The path of two edges is drawn before it is formed, so only the drawn ones
    are closed (``sampled_join_on_middle``).
    """
    first = _named(o, "y", "u").withColumnsRenamed({"m_yu": "m_vu", "m_uy": "m_uv"})
    second = _named(o, "y", "w").withColumnsRenamed({"m_yw": "m_vw", "m_wy": "m_wv"})
    paths = sampled_join_on_middle(first, second, rate, seed, ["y", "u"], ["y", "w"]).where("u < w")
    return paths.withColumnRenamed("y", "v").join(_closing(o), ["u", "w"]).select(*UNIT_COLUMNS)


# The edges of the two directed triangles that three vertices can form.
CYCLES = (("m_vu", "m_uw", "m_wv"), ("m_vw", "m_wu", "m_uv"))


def _cycle_a() -> Column:
    """v -> u -> w -> v exists."""
    return (F.col("m_vu") > 0) & (F.col("m_uw") > 0) & (F.col("m_wv") > 0)


def _cycle_b() -> Column:
    """v -> w -> u -> v exists."""
    return (F.col("m_vw") > 0) & (F.col("m_wu") > 0) & (F.col("m_uv") > 0)


def directed_count() -> Column:
    return _cycle_a().cast("bigint") + _cycle_b().cast("bigint")


def closed_weight() -> Column:
    """Closed x->y->z paths inside one triangle, path edges weighted."""

    def around(p: str, q: str, r: str) -> Column:
        return (
            checked_product(F.col(p), F.col(q))
            + checked_product(F.col(q), F.col(r))
            + checked_product(F.col(r), F.col(p))
        )

    a = F.when(_cycle_a(), around("m_vu", "m_uw", "m_wv")).otherwise(F.lit(0))
    b = F.when(_cycle_b(), around("m_vw", "m_wu", "m_uv")).otherwise(F.lit(0))
    return (a + b).cast("bigint")


def count_triangles(edges: DataFrame, replicated: bool = False) -> DataFrame:
    """Distinct directed triangles (three different vertices), rotations once."""
    units = triangle_units(edges, replicated, directed=True)
    return units.agg(checked_sum(directed_count()).alias("triangles"))


def count_triangles_by(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """``count_triangles`` of every graph that the columns ``by`` tell apart.

    Graphs without a triangle have no row.
    """
    return triangle_units(edges, by=by, directed=True).groupBy(*by).agg(checked_sum(directed_count()).alias("triangles")).where("triangles > 0")


TRIAD_TYPES = ("030C", "030T", "120C", "120D", "120U", "210", "300")


def triangle_census(edges: DataFrame) -> DataFrame:
    """How many sets of three mutually linked vertices have each direction pattern.

    The names are those of the usual triad census; every type has a row.
    """

    def has(name: str) -> Column:
        return (F.col(name) > 0).cast("int")

    vu, vw, uw = (has(f"m_{p}{q}") * has(f"m_{q}{p}") for p, q in ("vu", "vw", "uw"))
    # Edges that leave the vertex outside the only mutual pair.
    leaving = (
        F.when(vu == 1, has("m_wv") + has("m_wu"))
        .when(vw == 1, has("m_uv") + has("m_uw"))
        .otherwise(has("m_vu") + has("m_vw"))
    )
    mutual = vu + vw + uw
    kind = (
        F.when(mutual == 3, "300")
        .when(mutual == 2, "210")
        .when(mutual == 1, F.when(leaving == 2, "120D").when(leaving == 0, "120U").otherwise("120C"))
        .when(_cycle_a() | _cycle_b(), "030C")
        .otherwise("030T")
    )
    counts = triangle_units(edges).select(kind.alias("type")).agg(
        *(F.count_if(F.col("type") == t).alias(t) for t in TRIAD_TYPES)
    )
    return counts.select(
        F.inline(F.array(*(F.struct(F.lit(t).alias("type"), F.col(t).alias("triples")) for t in TRIAD_TYPES)))
    )


def _rotations(units: DataFrame) -> DataFrame:
    """Each directed triangle as (p, q, r), meaning p->q->r->p."""
    cyc = F.filter(
        F.array(
            F.when(_cycle_a(), F.struct(F.col("v").alias("p"), F.col("u").alias("q"), F.col("w").alias("r"))),
            F.when(_cycle_b(), F.struct(F.col("v").alias("p"), F.col("w").alias("q"), F.col("u").alias("r"))),
        ),
        lambda s: s.isNotNull(),
    )
    return units.select(F.inline(cyc))


def list_triangles(edges: DataFrame) -> DataFrame:
    """Each distinct directed triangle once, rotated so ``a`` is its smallest id."""
    t = _rotations(triangle_units(edges, directed=True))
    p, q, r = F.col("p"), F.col("q"), F.col("r")
    a = F.least(p, q, r)
    return t.select(
        a.alias("a"),
        F.when(a == p, q).when(a == q, r).otherwise(p).alias("b"),
        F.when(a == p, r).when(a == q, p).otherwise(q).alias("c"),
    )


def triangle_growth(dated: DataFrame) -> DataFrame:
    """``day, new_edges, new_triangles`` of ``dated (src, dst, day)``, one row per edge sighting.

    An edge is new on its first day, and a directed triangle on the day that brings
    its last edge.  Edges without any day, and triangles with such an edge, are
    counted in the row whose day is null.
    """
    # Days as positive numbers, and after all of them the edges without a day.
    first, never = 1 << 31, 1 << 40
    marked = dated.select("src", "dst", F.coalesce(F.unix_date("day") + F.lit(first), F.lit(never)).alias("mark"))
    pairs, units = pair_multiplicities(marked, mark="mark"), triangle_units(marked, directed=True, mark="mark")
    edges = pairs.select(F.explode(F.array("m_ab", "m_ba")).alias("mark"), F.lit(1).alias("e"), F.lit(0).alias("t"))
    cycles = F.array(*(F.when(F.least(*c) > 0, F.greatest(*c)) for c in CYCLES))
    events = edges.union(units.select(F.explode(cycles), F.lit(0), F.lit(1))).where("mark > 0")
    totals = events.groupBy("mark").agg(F.sum("e").alias("new_edges"), F.sum("t").alias("new_triangles"))
    day = F.when(F.col("mark") < never, F.date_from_unix_date((F.col("mark") - first).cast("int")))
    return totals.select(day.alias("day"), "new_edges", "new_triangles")


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """Distinct directed triangles each vertex belongs to (vertices in none absent)."""
    units = triangle_units(edges, directed=True).where(_cycle_a() | _cycle_b())
    n = directed_count()
    return (
        units.select(F.explode(F.array("v", "u", "w")).alias("vertex"), n.alias("n"))
        .groupBy("vertex")
        .agg(F.sum("n").cast("bigint").alias("triangles"))
    )


def triangles_per_edge(edges: DataFrame) -> DataFrame:
    """Distinct directed triangles through each distinct edge (edges on none absent)."""
    t = _rotations(triangle_units(edges, directed=True))
    e = t.select(
        F.inline(
            F.array(
                F.struct(F.col("p").alias("src"), F.col("q").alias("dst")),
                F.struct(F.col("q").alias("src"), F.col("r").alias("dst")),
                F.struct(F.col("r").alias("src"), F.col("p").alias("dst")),
            )
        )
    )
    return e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("triangles"))


def loop_closures(edges: DataFrame) -> DataFrame:
    """Closed paths that use a self-loop: x->x->z or x->z->z, closed by z->x.

    Only mutual pairs {a, b} qualify; each contributes
    (m(a,b) + m(b,a)) x (loops(a) + loops(b)).  Columns ``a, b, p``.
    """
    mutual = pair_multiplicities(edges).where((F.col("m_ab") > 0) & (F.col("m_ba") > 0))
    loops = self_loops(edges)
    la = loops.select(F.col("vertex").alias("a"), F.col("loops").alias("la"))
    lb = loops.select(F.col("vertex").alias("b"), F.col("loops").alias("lb"))
    j = mutual.join(la, "a", "left").join(lb, "b", "left")
    return j.select(
        "a",
        "b",
        checked_product(
            F.col("m_ab") + F.col("m_ba"), F.coalesce("la", F.lit(0)) + F.coalesce("lb", F.lit(0))
        ).alias("p"),
    ).where(F.col("p") > 0)


def count_closed_paths(edges: DataFrame, replicated: bool = False) -> DataFrame:
    """Open two-hop paths closed by a returning edge, as the triangle job counts them.

    Path edges with multiplicities a and b count a x b, the closing edge once,
    and every triangle once per rotation (not divided by 3).
    """
    tri = triangle_units(edges, replicated, directed=True).select(closed_weight().alias("p"))
    loops = loop_closures(edges).select("p")
    return tri.unionByName(loops).agg(checked_sum(F.col("p")).alias("closed_paths"))


def closed_fraction(edges: DataFrame) -> DataFrame:
    """Share of open paths among distinct non-loop edges closed by a returning edge.

    Everything comes from one aggregation of unordered pairs: a pair {a, b}
    holds the distinct edges a->b and/or b->a, which give each vertex's
    distinct in- and out-degree (open paths are the sum of their products
    minus the two round trips of every mutual pair), and the same pairs feed
    the triangle enumeration (each directed triangle closes three paths).
    """
    pairs = pair_multiplicities(edges)
    ab, ba = (F.col("m_ab") > 0).cast("bigint"), (F.col("m_ba") > 0).cast("bigint")
    open_part = pair_degrees(pairs).select(
        checked_product(F.col("i"), F.col("o")).alias("o"), F.lit(0).cast("bigint").alias("c")
    )
    round_trips = pairs.select((-2 * ab * ba).alias("o"), F.lit(0).cast("bigint").alias("c"))
    closed = triangle_units(edges, directed=True).select(
        F.lit(0).cast("bigint").alias("o"), (3 * directed_count()).alias("c")
    )
    tot = open_part.unionByName(round_trips).unionByName(closed).agg(
        checked_sum(F.col("o")).alias("open_paths"), checked_sum(F.col("c")).alias("closed_paths")
    )
    return tot.select(
        "open_paths",
        "closed_paths",
        F.when(F.col("open_paths") > 0, F.col("closed_paths") / F.col("open_paths"))
        .cast("double")
        .alias("closed_fraction"),
    )


def endpoint_counts(edges: DataFrame) -> DataFrame:
    """Per (x, z) with an open path: number of paths and whether z->x exists."""
    from arcflow.operators.edges import edge_multiplicity

    m = edge_multiplicity(edges)
    left = m.select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("multiplicity").alias("a"))
    right = m.select(F.col("src").alias("y"), F.col("dst").alias("z"), F.col("multiplicity").alias("b"))
    pairs = (
        join_on_middle(left, right)
        .where(F.col("x") != F.col("z"))
        .groupBy("x", "z")
        .agg(checked_sum(checked_product(F.col("a"), F.col("b"))).alias("paths"))
    )
    back = m.select(F.col("src").alias("z"), F.col("dst").alias("x"), F.lit(True).alias("closed"))
    return pairs.join(back, ["x", "z"], "left").select(
        "x", "z", "paths", F.coalesce("closed", F.lit(False)).alias("closed")
    )


def closed_paths(edges: DataFrame) -> DataFrame:
    """List open paths x->y->z that some edge z->x closes (path edges multiply)."""
    from arcflow.operators.paths import open_paths

    back = edges.select(F.col("src").alias("z"), F.col("dst").alias("x"))
    return open_paths(edges).join(back, ["z", "x"], "left_semi").select("x", "y", "z")
