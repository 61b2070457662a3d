"""Random multigraphs against a brute-force model."""

import random
from collections import Counter

import pytest

from arcflow.operators import caps as C
from arcflow.operators import edges as E
from arcflow.operators import paths as P
from arcflow.operators import triangles as T
from tests.conftest import edges_df


def model(rows):
    out_ = {}
    for s, d in rows:
        out_.setdefault(s, []).append(d)
    paths = [(x, y, z) for x, y in rows for z in out_.get(y, [])]
    es = set(rows)
    closed = sum(1 for x, y, z in paths if x != z and (z, x) in es)
    d = {(s, t) for s, t in rows if s != t}
    tri = sum(1 for a, b in d for c in {t for s, t in d if s == b} if (c, a) in d and a < b and a < c)
    return len(paths), sum(1 for x, y, z in paths if x != z), closed, tri


def random_graph(seed, n=12, m=60):
    rng = random.Random(seed)
    # A hub (vertex 0) and a few repeats and self-loops.
    rows = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    rows += [(rng.randrange(n), 0) for _ in range(m // 3)]
    rows += rows[: m // 10]
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_counts_match_model(spark, seed):
    rows = random_graph(seed)
    two_hop, n_open, closed, tri = model(rows)
    e = edges_df(spark, rows)
    assert P.count_two_hop(e).first()[0] == two_hop
    assert P.count_open_paths(e).first()[0] == n_open
    for replicated in (False, True):
        assert T.count_closed_paths(e, replicated).first()[0] == closed
        assert T.count_triangles(e, replicated).first()[0] == tri
    # Sum over closed endpoint pairs equals the closed-path count.
    ec = T.endpoint_counts(e)
    assert (ec.where("closed").groupBy().sum("paths").first()[0] or 0) == closed
    # Per-vertex and per-edge triangle counts sum to three times the total.
    assert (T.triangles_per_vertex(e).groupBy().sum("triangles").first()[0] or 0) == 3 * tri
    assert (T.triangles_per_edge(e).groupBy().sum("triangles").first()[0] or 0) == 3 * tri


@pytest.mark.parametrize("seed", range(2))
def test_relabel_and_reverse_keep_triangles(spark, seed):
    rows = random_graph(seed)
    tri = model(rows)[3]
    perm = list(range(12))
    random.Random(seed).shuffle(perm)
    relabelled = [(perm[s] * 1000 - 7, perm[d] * 1000 - 7) for s, d in rows]
    reversed_ = [(d, s) for s, d in rows]
    assert T.count_triangles(edges_df(spark, relabelled)).first()[0] == tri
    assert T.count_triangles(edges_df(spark, reversed_)).first()[0] == tri


def test_closed_is_three_times_triangles_on_simple_graphs(spark):
    rows = sorted({(s, d) for s, d in random_graph(7) if s != d})
    e = edges_df(spark, rows)
    assert T.count_closed_paths(e).first()[0] == 3 * T.count_triangles(e).first()[0]


def test_grid_join_splits_hubs_exactly(spark):
    from arcflow.operators import joins

    rows = random_graph(3, n=30, m=400)
    e = edges_df(spark, rows)
    left = e.selectExpr("src AS x", "dst AS y")
    right = e.selectExpr("src AS y", "dst AS z")
    got = Counter(tuple(r) for r in joins.join_on_middle(left, right, cell=3).select("x", "y", "z").collect())
    out_ = {}
    for s, d in rows:
        out_.setdefault(s, []).append(d)
    exp = Counter((x, y, z) for x, y in rows for z in out_.get(y, []))
    assert got == exp


def test_cap_sweep_and_feasibility_match_recounts(spark):
    rows = random_graph(5, n=40, m=200)
    e = edges_df(spark, rows)
    caps_list = [0, 3, 10, 25, 39, 40, 2**63 - 1]
    caps_df = spark.createDataFrame([(c,) for c in caps_list], "cap bigint")
    sweep = {r["cap"]: r for r in C.feasibility_report(e, caps_df).collect()}
    prev = (0, 0)
    for c in caps_list:
        sub = [(s, d) for s, d in rows if s < c and d < c]
        two_hop, _, closed, tri = model(sub)
        r = sweep[c]
        assert (r["edges"], r["two_hop_paths"], r["closed_paths"], r["triangles"]) == (len(sub), two_hop, closed, tri)
        assert (r["edges"], r["two_hop_paths"]) >= prev
        prev = (r["edges"], r["two_hop_paths"])


def test_cap_sweep_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(C, "MAX_CAPS_PER_PASS", 2)
    rows = random_graph(6, n=20, m=100)
    e = edges_df(spark, rows)
    caps_list = [1, 5, 9, 13, 17, 30]
    got = {r["cap"]: r["two_hop_paths"] for r in C.cap_sweep(e, spark.createDataFrame([(c,) for c in caps_list], "cap bigint")).collect()}
    assert got == {c: model([(s, d) for s, d in rows if s < c and d < c])[0] for c in caps_list}


@pytest.mark.parametrize("budget", [0, 5, 50, 400, 10**9])
@pytest.mark.parametrize("spread", [1, 10**9])
def test_cap_for_path_budget(spark, budget, spread):
    # Spread ids far apart (and below zero) so they fall in many id buckets.
    rows = [(s * spread - 7 * spread, d * spread - 7 * spread) for s, d in random_graph(8, n=25, m=120)]
    e = edges_df(spark, rows)
    cap, paths = tuple(C.cap_for_path_budget(e, budget).first())

    def p(c):
        return model([(s, d) for s, d in rows if s < c and d < c])[0]

    assert paths == p(cap) and paths <= budget
    if cap < 2**63 - 1:
        assert p(cap + 1) > budget


@pytest.mark.parametrize("partitions", [1, 8, 60])
def test_replicated_join_with_any_number_of_cells(spark, partitions):
    rows = random_graph(9, n=30, m=400)
    _, _, closed, tri = model(rows)
    e = edges_df(spark, rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert T.count_triangles(e, replicated=True).first()[0] == tri
        assert T.count_closed_paths(e, replicated=True).first()[0] == closed
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("rate", [0.5, 0.1, 0.013, 0.9])
def test_sampled_join_is_exactly_the_hash_rule(spark, rate):
    from pyspark.sql import functions as F

    from arcflow.operators import joins

    rows = sorted(set(random_graph(11, n=40, m=900)))
    e = edges_df(spark, rows)
    left = e.selectExpr("src AS x", "dst AS y")
    right = e.selectExpr("src AS y", "dst AS z")
    got = sorted(tuple(r) for r in joins.sampled_join_on_middle(left, right, rate, 5, ["x", "y"], ["y", "z"]).select("x", "y", "z").collect())
    width = max(1, int(rate * joins.HASH_RANGE))
    full = left.join(right, "y").where(
        F.pmod(
            joins._hash_uniform(5, ["x", "y"]) + joins._hash_uniform(6, ["y", "z"]), F.lit(joins.HASH_RANGE)
        )
        < width
    )
    exp = sorted(tuple(r) for r in full.select("x", "y", "z").collect())
    assert got == exp
    total = left.join(right, "y").count()
    assert abs(len(got) - rate * total) < 5 * (rate * total) ** 0.5 + 2


def test_id_bucket_never_decreases(spark):
    from pyspark.sql import functions as F

    vals = {-(2**63), 2**63 - 1, 0, 1, -1, 1023, 1024, 1025, -1024, -1025}
    for e in range(1, 63):
        vals |= {2**e - 1, 2**e, 2**e + 1, -(2**e), -(2**e) - 1, 3 * 2**e // 2}
    rng = random.Random(3)
    vals |= {rng.randrange(-(2**63), 2**63) for _ in range(2000)}
    vals = sorted(v for v in vals if -(2**63) <= v < 2**63)
    df = spark.createDataFrame([(v,) for v in vals], "k bigint")
    got = [(r["k"], r["b"]) for r in df.select("k", C.id_bucket(F.col("k")).alias("b")).collect()]
    got.sort()
    buckets = [b for _, b in got]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) <= 2**17
