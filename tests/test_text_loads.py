"""Folders of edge text, handles, and triangles per folder."""

import re

import pytest

from arcflow.plans import jobs as J
from arcflow.sources import handles
from arcflow.sources.edge_text import LINE_TABLE_SCHEMA


def test_handles_are_resolved_or_quarantined(spark, scratch):
    # Made-up handles and tokens.
    accounts = [(1, "Ann"), (2, "bob"), (3, "BOB"), (4, None), (5, "Émil"), (6, "hub"), (6, "HUB")]
    tokens = {
        "@ann,7": (1, 7), "+08,@ANN": (8, 1), "@hub,@Hub,x": (6, 6), "@Émil,1": (5, 1),
        "@émil,1": "unknown_handle", "@bob,1": "ambiguous_handle", "1,@nobody": "unknown_handle", "@,1": "not_integer",
        "ann,1": "not_integer", "@ann": "too_few_fields", "@ann,": "not_integer", "1,9999999999999999999": "out_of_range",
    }
    lines = spark.createDataFrame([(9, "f", 3, " \t".join(tokens)), (10, "f", 4, "")], LINE_TABLE_SCHEMA)
    table = spark.createDataFrame(accounts, "account_id bigint, handle string")
    got = {r["token"]: (r["src"], r["dst"]) if r["reason"] is None else r["reason"] for r in handles.resolve_edges(lines, table).collect()}
    assert got == tokens
    common = handles.resolve_edges(lines, table, common=1).collect()
    assert {r["token"]: (r["src"], r["dst"]) if r["reason"] is None else r["reason"] for r in common} == tokens
    edges = handles.load_handle_edges(lines, table, f"{scratch}/table").collect()
    assert sorted(map(tuple, edges)) == [(9, "f", 1, 1, 7), (9, "f", 2, 8, 1), (9, "f", 3, 6, 6), (9, "f", 4, 5, 1)]


def test_each_folder_is_a_graph(spark, scratch):
    lines = [("x/a/1", "1,2 2,3"), ("x/a/2", "3,1 3,1 bad"), ("x/b/1", "1,2 2,3"), ("x/c", "3,1 1,3 3,2 2,1 1,2 2,3 1,1"), ("top", ""), ("/r", "x y")]
    rows = [(i, file, 1, line) for i, (file, line) in enumerate(lines)]
    got = J.triangles_by_folder(spark, spark.createDataFrame(rows, LINE_TABLE_SCHEMA), f"{scratch}/out").collect()
    assert sorted(map(tuple, got)) == [("", 0, 2, 0), ("x", 7, 0, 2), ("x/a", 4, 1, 1), ("x/b", 2, 0, 0)]
