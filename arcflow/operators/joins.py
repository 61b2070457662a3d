"""Join helpers that hold up on hubs: a replicated join for triangles, a grid join
for paths, and a sampled join.

None of them looks at the data before it is planned.  Where a table may or may
not be small enough to broadcast, Spark decides that from its size at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A vertex with more than CELL x CELL pairs of an incoming and an outgoing row is
# cut into a grid of cells with at most about that many pairs each.
CELL = 2048


def vertex_groups(spark: SparkSession) -> int:
    """The fewest groups that give every core three cells.

    Every further group is one more copy of all edges, so there are no more than that.
    """
    cells, groups = 3 * spark.sparkContext.defaultParallelism, 1
    while groups * (groups + 1) * (groups + 2) // 6 < cells:
        groups += 1
    return groups


def _group(vertex: Column | str, groups: int) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(groups)).cast("int")


def _cell(a: Column, b: Column, c: Column) -> Column:
    """Number of the cell for three groups, whatever their order."""
    low, high = F.least(a, b, c), F.greatest(a, b, c)
    mid = a + b + c - low - high
    return (high * (high + 1) * (high + 2) / 6 + mid * (mid + 1) / 2 + low).cast("int")


def cell_of(a: str, b: str, c: str, groups: int) -> Column:
    """The one cell that a triangle of three vertices belongs to."""
    return _cell(*(_group(v, groups) for v in (a, b, c)))


def replicate_to_cells(edges: DataFrame, a: str, b: str, groups: int) -> DataFrame:
    """Copy each edge ``(a, b)`` to every ``cell`` whose triangles can need it.

    Vertices are hashed into ``groups``, and there is a cell for every three
    groups.  The third vertex of a triangle may be in any group, so an edge has
    ``groups`` copies, and the edges between three vertices all meet in
    ``cell_of`` these.  Each cell is a partition, so joins on ``cell`` and further
    columns shuffle nothing.  Even a vertex with a large part of all rows spreads
    over all the cells that hold its group.
    """
    copies = edges.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    placed = copies.withColumn("cell", _cell(_group(a, groups), _group(b, groups), F.col("cell")))
    return placed.repartitionById(groups * (groups + 1) * (groups + 2) // 6, "cell")


def join_on_middle(left: DataFrame, right: DataFrame, cell: int = CELL) -> DataFrame:
    """All pairs of a ``left`` row (..., y) and a ``right`` row (y, ...), hub-safe.

    The numbers of rows on both sides of each vertex give it a grid: a left row
    takes one grid row by hash and is copied to every column, a right row takes one
    column and is copied to every grid row.  Each (y, row, column) then has a
    bounded share of the vertex's pairs, and copies are few beside the output.
    Vertices with few pairs have one cell and no copies.
    """
    ends = left.select("y", F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        right.select("y", F.lit(0).alias("i"), F.lit(1).alias("o"))
    )
    grids = (
        ends.groupBy("y")
        .agg(*(F.sum(c).cast("double").alias(c) for c in ("i", "o")))
        .where(F.col("i") * F.col("o") > cell * cell)
        .select("y", F.ceil(F.col("i") / cell).cast("int").alias("rows"), F.ceil(F.col("o") / cell).cast("int").alias("cols"))
    )

    def placed(side: DataFrame, own: str, other: str, at: str, every: str) -> DataFrame:
        taken = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return side.join(grids, "y", "left").select(*side.columns, taken.alias(at), copies.alias(every))

    cells = placed(left, "rows", "cols", "gr", "gc").join(placed(right, "cols", "rows", "gc", "gr"), ["y", "gr", "gc"])
    return cells.drop("gr", "gc")


# Resolution of the sampling hashes: uniform integers in [0, 2^40).
HASH_RANGE = 1 << 40


def _hash_uniform(seed: int, cols) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(HASH_RANGE))


def sampled_join_on_middle(
    left: DataFrame, right: DataFrame, rate: float, seed: int, left_key, right_key
) -> DataFrame:
    """Join on ``y`` keeping each (left row, right row) pair with probability ``rate``.

    Every left row gets a hash a and every right row a hash b (uniform on
    [0, R)); a pair is kept when (a + b) mod R < rate x R.  For a fixed pair a
    and b are independent, so the chance is exactly ``rate``, and two pairs
    sharing a row are still independent (pairwise independence).  Right rows
    are bucketed by b in buckets of width rate x R; a left row only meets the
    two or three buckets its window can hit, so the join is an equi-join on
    (y, bucket) whose output is about ``rate`` of the full pair count, and a
    hub's pairs spread over 1/rate buckets.  ``left_key``/``right_key`` name
    columns that identify a row.
    """
    if rate >= 1.0:
        return left.join(right, "y")
    width = max(1, int(rate * HASH_RANGE))
    buckets = -(-HASH_RANGE // width)
    a, b = F.col("_a"), F.col("_b")
    lt = left.withColumn("_a", _hash_uniform(seed, left_key))
    start = F.pmod(F.lit(HASH_RANGE) - a, F.lit(HASH_RANGE))
    first = F.floor(start / width).cast("bigint")
    cand = F.array(
        first,
        F.when(first + 1 < buckets, first + 1),
        F.when(start + width > HASH_RANGE, F.lit(0).cast("bigint")),
    )
    lt = lt.withColumn("_c", F.explode(F.array_distinct(F.filter(cand, lambda c: c.isNotNull()))))
    rt = right.withColumn("_b", _hash_uniform(seed + 1, right_key)).withColumn(
        "_c", F.floor(F.col("_b") / width).cast("bigint")
    )
    joined = lt.join(rt, ["y", "_c"]).where(F.pmod(a + b, F.lit(HASH_RANGE)) < width)
    return joined.drop("_a", "_b", "_c")
