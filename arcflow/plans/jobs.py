"""Whole jobs over raw edge text: parse once, quarantine, compute, write, report.

Every job first ingests the raw lines into a typed token table (edges and
malformed tokens side by side, one pass) under its output folder, then runs the
graph operators on that typed table, so later stages never re-parse text.
Errors propagate to the caller; nothing is swallowed.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.ids import EDGE_JOB_CAP, TRIANGLE_JOB_CAP, TWO_HOP_JOB_CAP
from arcflow.operators.accounts import number_accounts
from arcflow.operators.edges import cap_edges, count_edges
from arcflow.operators.paths import count_two_hop, open_paths, two_hop_paths
from arcflow.operators.triangles import count_closed_paths, count_triangles, count_triangles_by
from arcflow.plans import fs
from arcflow.sources.edge_text import ingest_edge_lines, ingest_text_edges, quarantine, text_edges, typed_edges
from arcflow.sources.paths_text import read_paths, write_labelled_paths, write_paths

log = logging.getLogger(__name__)


def _reusable_or_new(spark: SparkSession, base: str) -> tuple[str, bool]:
    """A committed folder from an earlier attempt, or a fresh one to write.

    Attempts are ``base`` and ``base-retry-<id>``; one whose Spark write
    committed (``_SUCCESS``) is reused.  A partial attempt is left untouched
    and ignored, and the rebuild goes to a new retry folder.
    """
    parent, name = base.rstrip("/").rsplit("/", 1)
    attempts = [base] + [d for d in fs.list_dirs(spark, parent) if d.rsplit("/", 1)[-1].startswith(name + "-retry-")]
    for a in attempts:
        if fs.exists(spark, a) and fs.is_complete(spark, a):
            return a, True
    if not fs.exists(spark, base):
        return base, False
    return f"{base}-retry-{uuid.uuid4().hex}", False


def _require_new(spark: SparkSession, out_dir: str) -> None:
    if fs.exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")


def ingest_graph(spark: SparkSession, lines: DataFrame, out_dir: str, resume: bool = False) -> DataFrame:
    """Parse ``lines`` into ``<out_dir>/tokens`` (edges and quarantine) once and
    return the typed graph ``src, dst`` read back from it."""
    folder, done = _reusable_or_new(spark, f"{out_dir}/tokens") if resume else (f"{out_dir}/tokens", False)
    if not done:
        ingest_edge_lines(lines, folder)
    return typed_edges(spark, folder).select("src", "dst")


def exact_two_hop_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Count every two-hop path of the whole text (no cap, no listing).

    Ids are text and match only when exactly equal, so handles and numbers of any
    length are vertices, and ``07`` is another one than ``7``.
    """
    _require_new(spark, out_dir)
    ingest_text_edges(lines, f"{out_dir}/tokens")
    return count_two_hop(text_edges(spark, f"{out_dir}/tokens"))


def capped_edges_job(spark: SparkSession, lines: DataFrame, out_dir: str, cap: int = EDGE_JOB_CAP) -> DataFrame:
    """Count edge tokens with both ids below ``cap``."""
    _require_new(spark, out_dir)
    return count_edges(ingest_graph(spark, lines, out_dir), cap)


def capped_two_hop_job(
    spark: SparkSession, lines: DataFrame, out_dir: str, cap: int = TWO_HOP_JOB_CAP
) -> tuple[int, DataFrame]:
    """List every two-hop path below ``cap`` as labelled lines in ``<out_dir>/paths``.

    Returns the number of lines (counted while writing) and the written lines.
    """
    _require_new(spark, out_dir)
    g = cap_edges(ingest_graph(spark, lines, out_dir), cap)
    n = write_labelled_paths(two_hop_paths(g), f"{out_dir}/paths")
    log.info("2HopPaths: %d", n)
    return n, spark.read.schema("value string").text(f"{out_dir}/paths")


def triangle_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    cap: int = TRIANGLE_JOB_CAP,
    resume: bool = False,
) -> DataFrame:
    """Closed-path count of the two-stage triangle job.

    Stage 1 writes the open paths x->y->z (x != z) of the capped graph to
    ``<out_dir>/Intermediate``; stage 2 reads them back and keeps those closed
    by some edge z->x.  Without ``resume`` the output folder must be new.  With
    ``resume`` a committed token table and stage-1 folder from an earlier run
    are reused and a partial one is rebuilt beside it, so a restart gives the
    same count as an uninterrupted run.
    """
    if not resume:
        _require_new(spark, out_dir)
    g = cap_edges(ingest_graph(spark, lines, out_dir, resume=resume), cap)
    if resume:
        stage1, done = _reusable_or_new(spark, f"{out_dir}/Intermediate")
    else:
        stage1, done = f"{out_dir}/Intermediate", False
    if not done:
        write_paths(open_paths(g), stage1)
    back = g.select(F.col("src").alias("z"), F.col("dst").alias("x"))
    closed = read_paths(spark, stage1).join(back, ["z", "x"], "left_semi")
    return closed.agg(F.count(F.lit(1)).alias("closed_paths"))


def triangle_replicated_job(
    spark: SparkSession, lines: DataFrame, out_dir: str, cap: int = TRIANGLE_JOB_CAP
) -> DataFrame:
    """Same count as ``triangle_job`` with edges replicated to all tasks that can
    close a path through them; no path is written or shuffled."""
    _require_new(spark, out_dir)
    g = cap_edges(ingest_graph(spark, lines, out_dir), cap)
    return count_closed_paths(g, replicated=True)


def exact_triangle_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Distinct directed triangles of the whole parsed graph."""
    _require_new(spark, out_dir)
    return count_triangles(ingest_graph(spark, lines, out_dir))


def triangles_by_folder(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Per input folder its edge tokens, malformed tokens and distinct directed triangles.

    A folder is what comes before the last slash of a line's ``file``.  Each is a graph
    of its own; all are parsed, quarantined and counted in one run.
    """
    _require_new(spark, out_dir)
    folder = F.regexp_extract("file", "(?s)^(.*)/", 1)
    ingest_edge_lines(lines, f"{out_dir}/tokens")
    edges = typed_edges(spark, f"{out_dir}/tokens").select(folder.alias("folder"), "src", "dst")
    bad = quarantine(spark, f"{out_dir}/tokens").select(folder.alias("folder"))
    count = F.lit(1).cast("bigint")
    none = F.lit(0).cast("bigint")
    parts = [
        lines.select(folder.alias("folder")).distinct().select("folder", none.alias("edges"), none.alias("bad_tokens"), none.alias("triangles")),
        edges.select("folder", count.alias("edges"), none.alias("bad_tokens"), none.alias("triangles")),
        bad.select("folder", none.alias("edges"), count.alias("bad_tokens"), none.alias("triangles")),
        count_triangles_by(edges, ["folder"]).select("folder", none.alias("edges"), none.alias("bad_tokens"), "triangles"),
    ]
    measures = [F.sum(c).alias(c) for c in ("edges", "bad_tokens", "triangles")]
    return reduce(DataFrame.unionByName, parts).groupBy("folder").agg(*measures)


def merge_crawls(spark: SparkSession, typed: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """One simple graph from a typed crawl and a raw text crawl over the same ids.

    Writes and returns ``<out_dir>/merged``: a row per distinct edge without self-loops,
    with the number of ``typed_rows`` and ``text_tokens`` that have it, so that 0 shows
    what a crawl missed.  Malformed tokens stay in the quarantine of ``<out_dir>/tokens``.
    """
    _require_new(spark, out_dir)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = typed.select("src", "dst", one.alias("typed_rows"), none.alias("text_tokens")).unionByName(
        ingest_graph(spark, lines, out_dir).select("src", "dst", none.alias("typed_rows"), one.alias("text_tokens"))
    )
    counts = [F.sum(c).alias(c) for c in ("typed_rows", "text_tokens")]
    both.where("src <> dst").groupBy("src", "dst").agg(*counts).write.parquet(f"{out_dir}/merged")
    return spark.read.schema("src bigint, dst bigint, typed_rows bigint, text_tokens bigint").parquet(f"{out_dir}/merged")


def renumber_accounts(spark: SparkSession, edges: DataFrame, out_dir: str) -> DataFrame:
    """Write the graph as edge text in which accounts have consecutive numbers from 0.

    Writes ``<out_dir>/accounts``, a table ``account_id, number`` in the order of ids, and
    ``<out_dir>/edges.csv``, a folder of headerless ``src,dst`` lines with a line for every
    row of ``edges``.  Returns the lines read back, as ``src, dst``.
    """
    _require_new(spark, out_dir)
    number_accounts(edges).withColumnRenamed("vertex", "account_id").write.parquet(f"{out_dir}/accounts")
    numbers = spark.read.schema("account_id bigint, number bigint").parquet(f"{out_dir}/accounts")
    renumbered = edges.join(numbers.toDF("src", "s"), "src").join(numbers.toDF("dst", "d"), "dst")
    renumbered.select(F.concat_ws(",", "s", "d").alias("value")).write.text(f"{out_dir}/edges.csv")
    return spark.read.schema("src bigint, dst bigint").csv(f"{out_dir}/edges.csv")
