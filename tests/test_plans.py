"""Physical plans: no join where none is needed, pushdown, join strategies."""

import pytest

from arcflow.operators import caps, chance
from arcflow.operators import edges as E
from arcflow.operators import paths as P
from arcflow.operators import triangles as T
from arcflow.sources.tables import load_follow_edges


import contextlib
import io


def plan(df):
    """The extended plan text that ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_count_two_hop_has_no_join(spark, data_root):
    g = load_follow_edges(spark, f"{data_root}/sf0.001/follow_edges.parquet")
    p = plan(P.count_two_hop(g))
    assert "Join" not in p


def test_cap_and_null_filter_reach_the_scan(spark, data_root):
    g = E.cap_edges(load_follow_edges(spark, f"{data_root}/sf0.001/follow_edges.parquet"), 30000)
    p = plan(E.count_edges(g))
    assert "PushedFilters" in p and "LessThan(src,30000)" in p and "IsNotNull(dst)" in p
    assert "crawled_at" not in p


def test_replicated_join_shuffles_no_path(spark, data_root):
    g = load_follow_edges(spark, f"{data_root}/sf0.001/follow_edges.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        physical = plan(T.triangle_units(g, replicated=True)).split("== Physical Plan ==")[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = [line for line in physical.splitlines() if "Join" in line or "Exchange" in line]
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    # Below the join that closes paths, each way down meets the join that forms them
    # or the exchange that deals cells, and nothing is shuffled above that exchange.
    assert "Join" in lines[0] and "Join" in lines[1] and depth[1] > depth[0]
    assert "direct_shuffle_partition_id(cell" in lines[2]
    assert physical.count("direct_shuffle_partition_id(cell") == 3


def test_only_paths_are_shuffled_to_close_triangles(spark, data_root):
    g = load_follow_edges(spark, f"{data_root}/sf0.001/follow_edges.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        physical = plan(T.triangle_units(g)).split("== Physical Plan ==")[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert physical.count("Exchange hashpartitioning(u#") == 1


def _report(g):
    return caps.feasibility_report(g, g.sparkSession.createDataFrame([(100,), (5000,)], "cap bigint"))


def _by_chance(g):
    """What is collected to compare triangles with chance."""
    return chance.degree_classes(g).unionByName(T.count_triangles(g), allowMissingColumns=True)


@pytest.mark.parametrize("query", [T.closed_fraction, T.count_closed_paths, _report, _by_chance])
def test_edges_are_shuffled_to_their_pairs_once(spark, data_root, query):
    g = load_follow_edges(spark, f"{data_root}/sf0.001/follow_edges.parquet")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        physical = plan(query(g)).split("== Physical Plan ==")[1]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    scans = [line for line in physical.splitlines() if "FileScan" in line and "src" in line]
    # Self-loops are counted from the edges themselves, and so are the report's edges and paths.
    assert len(scans) == (4 if query is _report else 2 if query is T.count_closed_paths else 1)
