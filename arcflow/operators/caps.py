"""Id caps: how many edges, paths, closed paths and triangles each cap keeps.

A path or triangle survives cap c exactly when its largest id is below c.  So
instead of recomputing per cap, every item is tagged once with the bucket of
its largest id (how many caps are at or below it) and the per-cap figures are
running sums over buckets.  Two-hop paths are counted per middle vertex from
cumulative in/out counts over its own buckets, so a hub contributes at most one
row per cap, never one row per edge to a single task.

The cap list is a small parameter table: it is read to the driver (checked to
be at most ``MAX_CAPS_PER_PASS`` values per pass, larger lists run in several
exact passes) and turned into a binary-search CASE expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions.checked import checked_product, checked_sum
from arcflow.functions.ids import INT64_MAX

# Larger CASE trees outgrow whole-stage code generation; more caps run in
# further exact passes.
MAX_CAPS_PER_PASS = 64


def cap_bucket(key: Column, caps: list[int]) -> Column:
    """Number of caps (sorted, distinct) that are <= key, as a balanced CASE tree."""

    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < F.lit(caps[mid]).cast("bigint"), build(lo, mid)).otherwise(
            build(mid + 1, hi)
        )

    return build(0, len(caps)).cast("int")


def _edge_buckets(edges: DataFrame, caps: list[int]) -> DataFrame:
    """Per bucket: edge rows whose largest id falls there (``d_edges``) and the
    increase in two-hop paths (``d_paths``)."""
    n = len(caps)
    key = F.greatest("src", "dst")
    tagged = edges.select("src", "dst", cap_bucket(key, caps).alias("r")).where(F.col("r") < n)
    edge_part = tagged.groupBy("r").agg(
        F.count(F.lit(1)).alias("d_edges"), F.lit(0).cast("bigint").alias("d_paths")
    )
    ends = tagged.select(
        "r",
        F.inline(
            F.array(
                F.struct(F.col("dst").alias("vertex"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("vertex"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ),
    )
    per = ends.groupBy("vertex", "r").agg(
        F.sum("i").cast("bigint").alias("i"), F.sum("o").cast("bigint").alias("o")
    )
    w = Window.partitionBy("vertex").orderBy("r").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select(
        "vertex",
        "r",
        checked_product(F.sum("i").over(w), F.sum("o").over(w)).alias("prod"),
    )
    delta = cum.select(
        "r",
        (F.col("prod") - F.lag("prod", 1, 0).over(Window.partitionBy("vertex").orderBy("r"))).alias(
            "d"
        ),
    )
    path_part = delta.groupBy("r").agg(
        F.lit(0).cast("bigint").alias("d_edges"), checked_sum(F.col("d")).alias("d_paths")
    )
    return edge_part.unionByName(path_part)


def _per_cap(caps_df: DataFrame, caps: list[int], buckets: DataFrame, measures: list[str]) -> DataFrame:
    """Running sums: cap number j (1-based) collects every bucket r < j.

    The bucket index runs over 0..len(caps)-1 (at most MAX_CAPS_PER_PASS rows),
    so the running sum is a window over a tiny table and each cap picks its
    value with an equi-join.
    """
    spark = buckets.sparkSession
    b = buckets.groupBy("r").agg(*[F.sum(m).alias(m) for m in measures])
    index = spark.range(len(caps)).select(F.col("id").cast("int").alias("r"))
    upto = Window.orderBy("r").rowsBetween(Window.unboundedPreceding, 0)
    running = index.join(F.broadcast(b), "r", "left").select(
        (F.col("r") + 1).alias("j"),
        *[F.coalesce(F.sum(F.coalesce(F.col(m), F.lit(0))).over(upto), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )
    j = caps_df.where(F.col("cap").isin(caps)).select("cap").distinct().select("cap", cap_bucket(F.col("cap"), caps).alias("j"))
    return j.join(F.broadcast(running), "j").select("cap", *measures)


def _cap_list(caps_df: DataFrame) -> list[int]:
    """Sorted distinct caps (a bounded parameter table, checked)."""
    distinct = caps_df.select("cap").where(F.col("cap").isNotNull()).distinct()
    limit = 1_000_000
    rows = distinct.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} candidate caps")
    return sorted(int(r["cap"]) for r in rows)


def _chunks(caps: list[int]):
    for i in range(0, len(caps), MAX_CAPS_PER_PASS):
        yield caps[i : i + MAX_CAPS_PER_PASS]


def cap_sweep(edges: DataFrame, caps_df: DataFrame) -> DataFrame:
    """Per distinct cap: edge rows and two-hop paths of the capped graph."""
    caps = _cap_list(caps_df)
    parts = []
    for chunk in _chunks(caps):
        parts.append(_per_cap(caps_df, chunk, _edge_buckets(edges, chunk), ["d_edges", "d_paths"]))
    return _union(parts, caps_df).select(
        "cap", F.col("d_edges").alias("edges"), F.col("d_paths").alias("two_hop_paths")
    )


def _union(parts: list[DataFrame], caps_df: DataFrame) -> DataFrame:
    if not parts:
        return caps_df.limit(0).select("cap").withColumn("d_edges", F.lit(0).cast("bigint")).withColumn(
            "d_paths", F.lit(0).cast("bigint")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def feasibility_report(edges: DataFrame, caps_df: DataFrame) -> DataFrame:
    """Per distinct cap: edges, two-hop paths, closed paths and distinct triangles.

    Triangles are enumerated once on the whole graph and bucketed by their
    largest id; a triangle lies in the capped graph exactly when that id is
    below the cap, and its edge multiplicities are the same there.
    """
    from arcflow.operators.triangles import (
        closed_weight,
        directed_count,
        loop_closures,
        triangle_units,
    )

    caps = _cap_list(caps_df)
    units = triangle_units(edges, directed=True).select(
        F.greatest("v", "u", "w").alias("k"),
        closed_weight().alias("c"),
        directed_count().alias("t"),
    )
    loops = loop_closures(edges).select(F.greatest("a", "b").alias("k"), F.col("p").alias("c"), F.lit(0).cast("bigint").alias("t"))
    items = units.unionByName(loops)
    measures = ["d_edges", "d_paths", "d_closed", "d_tri"]
    parts = []
    for chunk in _chunks(caps):
        # What no cap here keeps has a bucket of its own, which no running sum takes.  Left out
        # sooner, it would keep loops and triangles from sharing one shuffle of the pairs.
        tri = (
            items.select(cap_bucket(F.col("k"), chunk).alias("r"), "c", "t")
            .groupBy("r")
            .agg(checked_sum(F.col("c")).alias("d_closed"), checked_sum(F.col("t")).alias("d_tri"))
        )
        b = _edge_buckets(edges, chunk).unionByName(tri, allowMissingColumns=True).fillna(0)
        parts.append(_per_cap(caps_df, chunk, b, measures))
    return _union(parts, caps_df).select(
        "cap",
        F.col("d_edges").alias("edges"),
        F.col("d_paths").alias("two_hop_paths"),
        F.col("d_closed").alias("closed_paths"),
        F.col("d_tri").alias("triangles"),
    )


def id_bucket(k: Column) -> Column:
    """A non-decreasing function of a bigint id with at most 2^17 values.

    Non-negative ids map to 1024 x (bit length) + (top ten bits), negative ids
    mirror below; a bucket spans at most 2^(bits - 10) consecutive ids.  Used
    to split running sums over ids into bounded pieces.
    """

    def positive(v: Column) -> Column:
        e = F.length(F.bin(v))
        return e * 1024 + F.call_function("shiftright", v, F.greatest(e - 10, F.lit(0)).cast("int"))

    return F.when(k >= 0, positive(k)).otherwise(-1 - positive(-1 - k)).cast("bigint")


def path_increments(edges: DataFrame) -> DataFrame:
    """``k, d``: the number of two-hop paths whose largest id is exactly ``k``.

    For each middle vertex y its in- and out-edges are ordered by their larger
    id; the paths through y below a cap are the product of the two running
    counts, and d is how much that product grows at k.  The running counts are
    taken in two levels (per id bucket, then within a bucket), so a hub's
    edges never have to sit in one window.
    """
    key = F.greatest("src", "dst")
    inc = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("dst").alias("y"), key.alias("k"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("y"), key.alias("k"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        )
    )
    per = inc.groupBy("y", "k").agg(
        F.sum("i").cast("bigint").alias("i"), F.sum("o").cast("bigint").alias("o")
    ).withColumn("b", id_bucket(F.col("k")))
    before = Window.partitionBy("y").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        per.groupBy("y", "b")
        .agg(F.sum("i").alias("bi"), F.sum("o").alias("bo"))
        .select(
            "y",
            "b",
            F.coalesce(F.sum("bi").over(before), F.lit(0)).alias("oi"),
            F.coalesce(F.sum("bo").over(before), F.lit(0)).alias("oo"),
        )
    )
    inside = Window.partitionBy("y", "b").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    j = per.join(offsets, ["y", "b"])
    prev_i = F.col("oi") + F.coalesce(F.sum("i").over(inside), F.lit(0))
    prev_o = F.col("oo") + F.coalesce(F.sum("o").over(inside), F.lit(0))
    steps = j.select("k", prev_i.alias("pi"), prev_o.alias("po"), "i", "o").select(
        "k",
        (
            checked_product(F.col("pi") + F.col("i"), F.col("po") + F.col("o"))
            - checked_product(F.col("pi"), F.col("po"))
        ).alias("d"),
    )
    return steps.groupBy("k").agg(checked_sum(F.col("d")).alias("d")).where(F.col("d") > 0)


def cap_for_path_budget(edges: DataFrame, budget: int = 10_000_000) -> DataFrame:
    """Largest cap c whose capped graph keeps at most ``budget`` two-hop paths.

    P(c), the paths with every id below c, is the running sum of
    ``path_increments`` over ids below c and never falls.  The answer is the
    first id k where the running sum passes the budget (P(k) <= budget <
    P(k + 1)), or the largest bigint when it never does.  The running sum is
    found in two levels: totals per id bucket (at most 2^17 rows) locate the
    one bucket where the budget is crossed, and only that bucket's ids are
    summed in order.  One lazy plan; returns one row ``cap, two_hop_paths``.
    """
    dp = path_increments(edges).withColumn("g", id_bucket(F.col("k")))
    per_bucket = dp.groupBy("g").agg(F.sum("d").alias("gd"))
    ahead = Window.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    located = per_bucket.select(
        "g", "gd", F.coalesce(F.sum("gd").over(ahead), F.lit(0)).alias("before")
    ).where((F.col("before") <= F.lit(budget)) & (F.col("before") + F.col("gd") > F.lit(budget)))
    upto = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    crossing = (
        dp.join(F.broadcast(located.select("g", "before")), "g")
        .select("k", "d", (F.col("before") + F.sum("d").over(upto)).alias("cum"))
        .where(F.col("cum") > F.lit(budget))
        .select(
            F.col("k").alias("cap"),
            (F.col("cum") - F.col("d")).alias("two_hop_paths"),
            F.lit(0).alias("pick"),
        )
    )
    everything = dp.where(F.col("k") < F.lit(INT64_MAX)).agg(
        F.lit(INT64_MAX).cast("bigint").alias("cap"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("two_hop_paths"),
        F.lit(1).alias("pick"),
    )
    return (
        crossing.unionByName(everything)
        .orderBy("pick", "cap")
        .limit(1)
        .select(F.col("cap").cast("bigint"), F.col("two_hop_paths").cast("bigint"))
    )
