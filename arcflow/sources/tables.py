"""Typed Parquet tables: the follow edge table and the candidate cap table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Only the columns the graph needs are declared, so the scan reads no others.
EDGE_TABLE_SCHEMA = "src bigint, dst bigint"
CAP_TABLE_SCHEMA = "cap bigint"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def edges_from(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Adapt any table to the graph: two bigint columns, rows with a null end dropped."""
    return df.select(
        F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def load_follow_edges(spark: SparkSession, path: str) -> DataFrame:
    """The follow graph G: one row per edge row with both ends present.

    Repeated rows stay repeated (the graph is a bag) and self-loops stay.  The
    schema is declared, never inferred, and ``crawled_at`` is not read at all.
    """
    return edges_from(spark.read.schema(EDGE_TABLE_SCHEMA).parquet(path))


def load_dated_edges(spark: SparkSession, path: str) -> DataFrame:
    """``src, dst, day``: every edge row with both ends and the UTC day it was seen, if known."""
    rows = spark.read.schema("src bigint, dst bigint, crawled_at timestamp").parquet(path).where("dst IS NOT NULL")
    micros, day = F.unix_micros("crawled_at"), 86_400_000_000
    return rows.select("src", "dst", F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int")).alias("day"))


def load_caps(spark: SparkSession, path: str) -> DataFrame:
    """Distinct candidate caps."""
    return spark.read.schema(CAP_TABLE_SCHEMA).parquet(path).where(F.col("cap").isNotNull()).distinct()
