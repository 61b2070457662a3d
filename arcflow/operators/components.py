"""Sets of vertices or triangles that belong together.

Everything here passes labels along links until they settle.  Labels also jump: what
reaches the vertex that a label names reaches the label's holder too.  Together with
labels in random order, that keeps the number of steps near the logarithm of the
longest path, so long chains and cycles need few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.operators.triangles import list_triangles
from arcflow.session import materialised


def least_reaching(links: DataFrame) -> DataFrame:
    """``part, vertex, label``: the smallest vertex from which each vertex can be reached.

    ``links (part, src, dst)`` holds separate graphs, one per ``part``.  There is a row
    for every vertex that a link leads to; any other is reached from itself only.
    Each step is one minimum per vertex, combined before the shuffle, so vertices
    with very many links do no harm.
    """
    links = materialised(links, "links")
    state = links.groupBy("part", F.col("dst").alias("vertex")).agg(F.min("src").alias("label"))
    state = materialised(
        state.select("part", "vertex", F.least("label", "vertex").alias("label"), F.lit(True).alias("moved")), "labels"
    )
    while not state.where("moved").isEmpty():
        known = state.select("part", F.col("vertex").alias("src"), F.col("label").alias("known"))
        heard = links.join(known, ["part", "src"], "left").select(
            "part", F.col("dst").alias("vertex"), F.coalesce("known", "src").alias("label"), F.lit(None).cast("bigint").alias("old")
        )
        jumped = state.select("part", "vertex", F.col("label").alias("src")).join(known, ["part", "src"], "left").select(
            "part", "vertex", F.coalesce("known", "src").alias("label"), F.col("src").alias("old")
        )
        heard = heard.unionByName(jumped).groupBy("part", "vertex").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        state = materialised(heard.select("part", "vertex", "label", (F.col("label") < F.col("old")).alias("moved")), "labels")
    return state.select("part", "vertex", "label")


def linked_sets(links: DataFrame) -> DataFrame:
    """``vertex, label`` for vertices that undirected ``links (a, b)`` join to a smaller one.

    ``label`` is the same throughout a connected set; the one vertex of the set that it
    names has no row.  In every step vertices merge with a neighbour that has no smaller one
    itself, and the links between merged vertices go; with ids in random order,
    each step has a fraction of the links of the one before.
    """
    steps = []
    while True:
        pair = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = materialised(pair.where("a <> b").distinct(), "links")
        if links.isEmpty():
            break
        ends = links.select(
            F.inline(F.array(F.struct(F.col("a").alias("vertex"), F.col("a").alias("label")), F.struct(F.col("b").alias("vertex"), F.col("a").alias("label"))))
        )
        least = materialised(ends.groupBy("vertex").agg(F.min("label").alias("label")), "labels")
        firsts = least.where("vertex = label").select("label")
        merged = materialised(least.where("vertex <> label").join(firsts, "label", "left_semi").select("vertex", "label"), "merged")
        steps.append(merged)
        links = links.join(merged.toDF("a", "to_a"), "a", "left").join(merged.toDF("b", "to_b"), "b", "left")
        links = links.select(F.coalesce("to_a", "a").alias("a"), F.coalesce("to_b", "b").alias("b"))
    found = links.toDF("vertex", "label")
    for merged in reversed(steps):
        later = found.toDF("label", "last")
        found = found.unionByName(merged.join(later, "label", "left").select("vertex", F.coalesce("last", "label").alias("label")))
        found = materialised(found, "labels")
    return found


def _on_both_sides(d: DataFrame) -> DataFrame:
    """Edges from a vertex with an incoming edge to one with an outgoing edge.

    No other edge is on a cycle.
    """
    sources, targets = d.select("src").distinct(), d.select("dst").distinct()
    return d.join(targets.toDF("src"), "src", "left_semi").join(sources.toDF("dst"), "dst", "left_semi")


def _led_to(links: DataFrame, start: int, steps: int) -> DataFrame:
    """``vertex, step`` of all that ``links (src, dst)`` lead to from ``start`` in so many steps.

    Each vertex passes the news on once, right after it got it.
    """
    found = materialised(links.sparkSession.range(1).select(F.lit(start).alias("vertex"), F.lit(0).alias("step")), "reached")
    for step in range(1, steps + 1):
        last = found.where(F.col("step") == step - 1).select(F.col("vertex").alias("src"))
        heard = links.join(last, "src").select(F.col("dst").alias("vertex")).distinct().withColumn("step", F.lit(step))
        found = materialised(found.unionByName(heard).groupBy("vertex").agg(F.min("step").alias("step")), "reached")
        if found.where(F.col("step") == step).isEmpty():
            break
    return found


def _around_hub(d: DataFrame, steps: int = 8) -> tuple[DataFrame, DataFrame]:
    """``vertex, hub`` for vertices that reach one hub and are reached by it, and the other edges.

    Most edges of a follow graph lie among such vertices.  In the other edges the hub
    stands for all of them.  The edges are placed once by either end; steps shuffle vertices only.
    """
    partitions = int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ahead = d.repartition(partitions, "src").persist()
    behind = d.select(F.col("dst").alias("src"), F.col("src").alias("dst")).repartition(partitions, "src").persist()
    followed, following = (side.groupBy("src").agg(F.count("*").cast("double").alias(n)) for side, n in ((behind, "i"), (ahead, "o")))
    hub = followed.join(following, "src").agg(F.max_by("src", F.struct(F.col("i") * F.col("o"), "src"))).first()[0]
    if hub is None:
        near = materialised(d.select(F.col("src").alias("vertex"), F.col("src").alias("hub")).limit(0), "hub")
    else:
        near = _led_to(ahead, hub, steps).join(_led_to(behind, hub, steps), "vertex", "left_semi")
        near = materialised(near.select("vertex", F.lit(hub).alias("hub")), "hub")
    ids = near.select(F.col("vertex").alias("src"))
    # An edge with an end elsewhere is found from that end.
    left = ahead.join(ids, "src", "left_anti").select("src", "dst").union(behind.join(ids, "src", "left_anti").select("dst", "src"))
    left = left.join(near.toDF("src", "a"), "src", "left").join(near.toDF("dst", "b"), "dst", "left")
    left = materialised(left.select(F.coalesce("a", "src").alias("src"), F.coalesce("b", "dst").alias("dst")).distinct(), "edges")
    ahead.unpersist()
    behind.unpersist()
    return near, left


def strong_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest vertex among those that reach each other.

    What is around the greatest hub is found first, and is one vertex from then on.
    Every vertex gets two labels: the first vertex, in a random order, that reaches
    it, and the first that it reaches.  Where they agree, the component is found.
    Any other component lies inside a set with equal pairs of labels, so only edges
    inside such sets are looked at again.
    """
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    # The hash of one 64-bit number is a number of its own: a random order without ties.
    near, d = _around_hub(edges.where("src <> dst").select(F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst")))
    found = [near.limit(0).toDF("vertex", "set")]
    while True:
        d = materialised(_on_both_sides(d), "edges")
        if d.isEmpty():
            break
        ways = F.array(
            F.struct(F.lit(0).alias("part"), "src", "dst"),
            F.struct(F.lit(1).alias("part"), F.col("dst").alias("src"), F.col("src").alias("dst")),
        )
        labels = least_reaching(d.select(F.inline(ways)))

        def first(way: int) -> F.Column:
            return F.coalesce(F.max(F.when(F.col("part") == way, F.col("label"))), F.col("vertex"))

        both = materialised(labels.groupBy("vertex").agg(first(0).alias("from"), first(1).alias("to")), "labels")
        found.append(both.where(F.col("from") == F.col("to")).select("vertex", F.col("from").alias("set")))
        open_ = both.where(F.col("from") != F.col("to"))
        d = (
            d.join(open_.toDF("src", "from", "to"), "src")
            .join(open_.toDF("dst", "from", "to"), ["dst", "from", "to"])
            .select("src", "dst")
        )
    members = vertices.withColumn("id", F.xxhash64("vertex")).join(near.withColumnRenamed("vertex", "id"), "id", "left")
    members = members.select("vertex", F.coalesce("hub", "id").alias("key"))
    members = members.join(reduce(DataFrame.unionByName, found).withColumnRenamed("vertex", "key"), "key", "left")
    members = members.select("vertex", F.coalesce("set", "key").alias("set"))
    names = members.groupBy("set").agg(F.min("vertex").alias("component"))
    return members.join(names, "set").select("vertex", "component")


def triangle_groups(edges: DataFrame) -> DataFrame:
    """Groups of directed triangles that hang together by shared edges.

    Returns ``group_src, group_dst, vertex, triangles``: the smallest edge of the
    group names it, and each vertex has its number of triangles there.  Triangles
    that share only a vertex are in different groups.
    """
    t = materialised(list_triangles(edges).withColumn("key", F.xxhash64(F.monotonically_increasing_id())), "triangles")
    sides = t.select(
        "key",
        F.inline(F.array(*(F.struct(F.col(p).alias("src"), F.col(q).alias("dst")) for p, q in ("ab", "bc", "ca")))),
    )
    # All triangles on an edge are linked with the first of them.
    firsts = sides.groupBy("src", "dst").agg(F.min("key").alias("first"))
    links = sides.join(firsts, ["src", "dst"]).select(F.col("key").alias("a"), F.col("first").alias("b"))
    labels = linked_sets(links).withColumnRenamed("vertex", "key")
    grouped = materialised(t.join(labels, "key", "left").select("a", "b", "c", F.coalesce("label", "key").alias("set")), "grouped")
    # ``a`` is the smallest vertex of its triangle, so the smallest edge leaves an ``a``.
    names = grouped.groupBy("set").agg(F.min(F.struct("a", "b")).alias("name"))
    counts = grouped.select("set", F.explode(F.array("a", "b", "c")).alias("vertex")).groupBy("set", "vertex").agg(
        F.count("*").alias("triangles")
    )
    return counts.join(names, "set").select(
        F.col("name.a").alias("group_src"), F.col("name.b").alias("group_dst"), "vertex", "triangles"
    )
