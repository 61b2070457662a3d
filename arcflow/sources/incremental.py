"""Load newly arrived edge files into the typed edge table, each exactly once.

The table at ``table_dir`` is a set of committed load batches.  A batch holds
the token rows of the files it loaded (edges and quarantined tokens) plus one
``kind='file'`` manifest row per file, written in a single Spark commit.  So a
file is recorded as loaded exactly when its rows are: a run stopped before its
commit leaves nothing visible and the next run loads those files again, a run
stopped after it is never repeated.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.sources.edge_text import TOKEN_TABLE_SCHEMA, tokens
from arcflow.streaming.batches import commit_batch, committed, read_batches


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files already in the table."""
    return (
        read_batches(spark, table_dir, TOKEN_TABLE_SCHEMA)
        .where(F.col("kind") == "file")
        .select("file")
        .distinct()
    )


def append_new_files(spark: SparkSession, lines: DataFrame, table_dir: str) -> int:
    """Append the files of ``lines`` not loaded before; returns the batch id used."""
    new_lines = lines.join(loaded_files(spark, table_dir), "file", "left_anti")
    toks = tokens(new_lines).withColumn(
        "kind", F.when(F.col("reason").isNull(), F.lit("edge")).otherwise(F.lit("bad"))
    )
    manifest = new_lines.select("file").distinct().select(
        F.lit(None).cast("bigint").alias("line_id"),
        "file",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("line_no", "bigint"), ("token_no", "int"), ("token", "string"),
            ("src", "bigint"), ("dst", "bigint"), ("reason", "string"),
        ]],
        F.lit("file").alias("kind"),
    )
    done = committed(spark, table_dir)
    batch_id = max([int(time.time() * 1000)] + [b + 1 for b in done])
    commit_batch(toks.unionByName(manifest), table_dir, batch_id)
    return batch_id


def appended_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed edge table built by ``append_new_files``."""
    return (
        read_batches(spark, table_dir, TOKEN_TABLE_SCHEMA)
        .where(F.col("kind") == "edge")
        .select("line_id", "token_no", "file", "line_no", "src", "dst")
    )


def appended_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        read_batches(spark, table_dir, TOKEN_TABLE_SCHEMA)
        .where(F.col("kind") == "bad")
        .select("line_id", "file", "line_no", "token_no", "token", "reason")
    )
