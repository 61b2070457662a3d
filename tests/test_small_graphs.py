"""Hand-made graphs with answers worked out by hand."""

import pytest

from arcflow.operators import edges as E
from arcflow.operators import paths as P
from arcflow.operators import triangles as T
from tests.conftest import edges_df


def g(s):
    return [tuple(int(x) for x in e.split(",")) for e in s.split()]


# name: edges, cap, edge rows, two-hop, open paths, closed paths, triangles
CASES = {
    "empty": ("", None, 0, 0, 0, 0, 0),
    "chain": ("1,2 2,3 3,4", None, 3, 2, 2, 0, 0),
    "cycle": ("1,2 2,3 3,1", None, 3, 3, 3, 3, 1),
    "transitive": ("1,2 2,3 1,3", None, 3, 1, 1, 0, 0),
    "mutual": ("1,2 2,1", None, 2, 2, 0, 0, 0),
    "loop": ("1,1", None, 1, 1, 0, 0, 0),
    "loop_mutual": ("1,1 1,2 2,1", None, 3, 5, 2, 2, 0),
    "dup": ("1,2 1,2 2,3 3,1", None, 4, 5, 5, 5, 1),
    "both": ("1,2 2,3 3,1 2,1 3,2 1,3", None, 6, 12, 6, 6, 2),
    "shared": ("1,2 2,3 3,1 2,4 4,1", None, 5, 6, 6, 6, 2),
    "square": ("1,2 2,3 3,4 4,1", None, 4, 4, 4, 0, 0),
    "hub": ("1,0 2,0 3,0 0,4 0,5", None, 5, 6, 6, 0, 0),
    "negative": ("-1,0 0,1 1,-1", 2, 3, 3, 3, 3, 1),
    "at_cap": ("1,2 2,29999 29999,1 2,30000 30000,1", 30000, 3, 3, 3, 3, 1),
    "under_cap": ("1,2 2,29999 29999,1 2,30000 30000,1", 30001, 5, 6, 6, 6, 2),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("replicated", [False, True])
def test_small_graph(spark, name, replicated):
    text, cap, n_edges, two_hop, n_open, closed, tri = CASES[name]
    e = E.cap_edges(edges_df(spark, g(text)), cap)
    assert E.count_edges(e).first()["edges"] == n_edges
    assert P.count_two_hop(e).first()["two_hop_paths"] == two_hop
    assert P.count_open_paths(e).first()["open_paths"] == n_open
    assert P.open_paths(e).count() == n_open
    assert P.two_hop_paths(e).count() == two_hop
    assert T.count_closed_paths(e, replicated).first()["closed_paths"] == closed
    assert T.closed_paths(e).count() == closed
    assert T.count_triangles(e, replicated).first()["triangles"] == tri
    assert T.list_triangles(e).count() == tri


def test_list_triangles_rotation(spark):
    e = edges_df(spark, g("5,2 2,9 9,5 2,5 9,2 5,9"))
    got = sorted(tuple(r) for r in T.list_triangles(e).collect())
    assert got == [(2, 5, 9), (2, 9, 5)]


def test_two_hop_does_not_wrap_at_32_bits(spark):
    # One vertex with 46,341 followers and 46,341 followees: a 32-bit product
    # would wrap; the exact answer is 46,341 squared.
    n = 46341
    rows = spark.range(n).selectExpr("id + 1 AS src", "CAST(0 AS BIGINT) AS dst").unionByName(
        spark.range(n).selectExpr("CAST(0 AS BIGINT) AS src", "id + 50000 AS dst")
    )
    assert P.count_two_hop(rows).first()["two_hop_paths"] == 2_147_488_281
    assert P.count_two_hop(E.cap_edges(rows, 100000)).first()["two_hop_paths"] == 2_147_488_281


def test_overflow_is_an_error(spark):
    big = 2**62
    rows = spark.createDataFrame([(1, 2, big, big)], "vertex bigint, x bigint, a bigint, b bigint")
    from arcflow.functions.checked import checked_product

    with pytest.raises(Exception):
        rows.select(checked_product(rows["a"], rows["b"])).collect()


def test_degrees_and_adjacency(spark):
    e = edges_df(spark, g("1,1 1,2 1,2 3,1"))
    deg = {r["vertex"]: (r["in_degree"], r["out_degree"]) for r in E.degrees(e).collect()}
    assert deg == {1: (2, 3), 2: (2, 0), 3: (0, 1)}
    adj = {r["vertex"]: (r["followers"], r["following"]) for r in E.adjacency(e).collect()}
    assert adj[1] == ([1, 3], [1, 2, 2])
    assert adj[2] == ([1, 1], [])
    assert adj[3] == ([], [1])


def test_reciprocity_and_mutual(spark):
    e = edges_df(spark, g("1,2 2,1 2,1 1,3 4,4"))
    r = E.reciprocity(e).first()
    assert (r["distinct_edges"], r["reciprocated_edges"]) == (3, 2)
    assert [tuple(x) for x in E.mutual_pairs(e).collect()] == [(1, 2)]
    empty = E.reciprocity(edges_df(spark, [])).first()
    assert empty["reciprocity"] is None and empty["distinct_edges"] == 0


def test_wide_ids(spark):
    e = edges_df(spark, [(3_000_000_000, 1), (1, 2), (-(2**31) - 1, 3_000_000_000)])
    r = E.wide_id_edges(e).first()
    assert (r["edges"], r["wide_edges"], r["wide_vertices"]) == (3, 2, 2)


def test_extreme_ids(spark):
    lo, hi = -(2**63), 2**63 - 1
    rows = [(lo, 0), (0, hi), (hi, lo), (hi, hi), (lo, 0)]
    e = edges_df(spark, rows)
    assert T.count_triangles(e).first()[0] == 1
    assert sorted(tuple(r) for r in T.list_triangles(e).collect()) == [(lo, 0, hi)]
    # The doubled lo->0 edge counts twice in the two paths it starts or ends.
    assert T.count_closed_paths(e).first()[0] == 5
    # Plus 0->hi->hi and hi->hi->lo through the self-loop, which nothing closes.
    assert P.count_open_paths(e).first()[0] == 7


def test_budget_search_with_extreme_ids(spark):
    from arcflow.operators import caps as C

    lo, hi = -(2**63), 2**63 - 1
    e = edges_df(spark, [(lo, 0), (0, hi), (hi, lo), (hi, hi)])
    # Every path runs through 0 -> hi or hi -> ..., so no cap up to hi keeps one.
    assert tuple(C.cap_for_path_budget(e, 0).first()) == (hi, 0)
    assert tuple(C.cap_for_path_budget(e, 10**6).first()) == (hi, 0)


def test_triangles_without_a_path_through_their_lowest_vertex_are_dropped_early(spark):
    # 1 follows 2 and 3 only, so nothing passes through it; 4, 5 and 6 form a cycle.
    edges = [(1, 2), (1, 3), (2, 3), (2, 3), (4, 5), (5, 6), (6, 4)]
    g = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert T.triangle_units(g).count() == 2
    assert [r["v"] for r in T.triangle_units(g, directed=True).collect()] == [4]
    assert [r["v"] for r in T.triangle_units(g, replicated=True, directed=True).collect()] == [4]
