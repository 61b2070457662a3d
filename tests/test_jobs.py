"""Whole jobs: output folders, restarts, exactly-once loading, streams."""

import os
import random

import pytest
from pyspark.sql import functions as F

from arcflow.plans import jobs as J
from arcflow.sources import edge_text as X
from arcflow.sources import incremental as I
from arcflow.operators import triangles as T

LINES = ["1,2 2,3", "3,1", "", "bad", "2,1 1,3 3,2", "3,1", "40000,1"]


def lines_df(spark, texts, file="f.txt"):
    return spark.createDataFrame([(i + 1, file, i + 1, t) for i, t in enumerate(texts)], X.LINE_TABLE_SCHEMA)


def closed(r):
    return r.first()["closed_paths"]


def test_triangle_jobs_agree_and_refuse_existing_folder(spark, scratch):
    df = lines_df(spark, LINES)
    a = closed(J.triangle_job(spark, df, f"{scratch}/a"))
    b = closed(J.triangle_replicated_job(spark, df, f"{scratch}/b"))
    # 1->2->3->1 with 3->1 twice gives 1 + 2 + 2 weighted rotations; 1->3->2->1 gives 3.
    assert a == b == 8
    assert os.path.exists(f"{scratch}/a/Intermediate/_SUCCESS")
    with pytest.raises(FileExistsError):
        J.triangle_job(spark, df, f"{scratch}/a")


def test_triangle_job_resume_rebuilds_partial_stage(spark, scratch):
    df = lines_df(spark, LINES)
    out = f"{scratch}/r"
    # A stage-1 folder without its commit marker, as a stop mid-write leaves it
    # (its content is made up for the test).
    os.makedirs(f"{out}/Intermediate")
    with open(f"{out}/Intermediate/part-00000.txt", "w") as f:
        f.write("1,2,3\n1,2,3\n")
    first = closed(J.triangle_job(spark, df, out, resume=True))
    again = closed(J.triangle_job(spark, df, out, resume=True))
    assert first == again == closed(J.triangle_job(spark, df, f"{scratch}/fresh"))


def test_capped_two_hop_job_reports_count(spark, scratch):
    n, written = J.capped_two_hop_job(spark, lines_df(spark, LINES), f"{scratch}/p")
    edges = [tuple(int(x) for x in t.split(",")) for line in LINES for t in line.split() if t != "bad"]
    expected = sum(1 for _, y in edges for s, _ in edges if s == y)
    assert n == written.count() == expected == 18
    assert written.where(~F.col("value").startswith("2HopPaths\t")).count() == 0


def test_exact_two_hop_job_keeps_ids_as_text(spark, scratch):
    # Made-up tokens: 07, +7 and 7 are three vertices; '12', '12,' and '12,,' are no edges.
    text = ["07,1 1,7", "1,+7 7,2", "@a,@b @b,src", "12 12, 12,,", ",5 5, x,,9"]
    out = f"{scratch}/text"
    # 07->1->7, 07->1->+7, 1->7->2, @a->@b->src, and x->''->5.
    assert J.exact_two_hop_job(spark, lines_df(spark, text), out).first()["two_hop_paths"] == 5
    bad = spark.read.parquet(f"{out}/tokens").where("kind = 'bad'")
    assert sorted((r["line_no"], r["token_no"], r["token"]) for r in bad.collect()) == [
        (4, 1, "12"), (4, 2, "12,"), (4, 3, "12,,"), (5, 2, "5,")
    ]


def test_merged_crawls_show_what_each_missed(spark, scratch):
    typed = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (4, 5)], "src bigint, dst bigint")
    merged = J.merge_crawls(spark, typed, lines_df(spark, ["1,2 6,7 6,7", "bad 3,3"]), f"{scratch}/m")
    assert sorted(map(tuple, merged.collect())) == [(1, 2, 2, 1), (4, 5, 1, 0), (6, 7, 0, 2)]
    assert [r["token"] for r in X.quarantine(spark, f"{scratch}/m/tokens").collect()] == ["bad"]


def test_append_loads_each_file_once(spark, scratch):
    a = lines_df(spark, ["1,2", "x"], file="a.txt")
    b = lines_df(spark, ["3,4 5,6"], file="b.txt")
    c = lines_df(spark, [""], file="c.txt")
    table = f"{scratch}/t"
    I.append_new_files(spark, a, table)
    I.append_new_files(spark, a.unionByName(b).unionByName(c), table)
    I.append_new_files(spark, a.unionByName(b).unionByName(c), table)
    got = sorted((r["file"], r["src"], r["dst"]) for r in I.appended_edges(spark, table).collect())
    assert got == [("a.txt", 1, 2), ("b.txt", 3, 4), ("b.txt", 5, 6)]
    assert I.appended_quarantine(spark, table).count() == 1
    assert sorted(r["file"] for r in I.loaded_files(spark, table).collect()) == ["a.txt", "b.txt", "c.txt"]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, "src bigint, dst bigint").withColumn(
        "crawled_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(landing)
