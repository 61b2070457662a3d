"""Raw edge text: strict and tolerant readers, ingest with a quarantine, checks.

Input is a DataFrame of lines (``line`` and, for the location-aware operators,
``line_id, file, line_no``), such as a table of crawled text or the output of
``lines_from_files``.  Parsing is all built-in column expressions; a line with
hundreds of edges is exploded in place and never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.tokens import (
    CSV_EDGE_LINE,
    REASON_TOO_FEW,
    has_second_field,
    line_tokens,
    token_fields,
    token_dst,
    token_reason,
    token_src,
)

LINE_TABLE_SCHEMA = "line_id bigint, file string, line_no bigint, line string"
# The ingest output: token rows of both kinds, partitioned by ``kind``.
TOKEN_TABLE_SCHEMA = (
    "line_id bigint, file string, line_no bigint, token_no int, token string, "
    "src bigint, dst bigint, reason string, kind string"
)


def load_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of raw lines with a declared schema."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files (a file, folder or glob) as ``file, line`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def tokens(lines: DataFrame, keep=("line_id", "file", "line_no")) -> DataFrame:
    """One row per token: the kept location columns, ``token_no`` (1-based),
    ``token``, ``src``, ``dst`` (null when malformed) and ``reason``."""
    keep = [c for c in keep if c in lines.columns]
    exploded = lines.select(*keep, F.posexplode(line_tokens(F.col("line"))).alias("pos", "token"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("token_no"),
        "token",
        F.when(token_reason(F.col("token")).isNull(), token_src(F.col("token"))).alias("src"),
        F.when(token_reason(F.col("token")).isNull(), token_dst(F.col("token"))).alias("dst"),
        token_reason(F.col("token")).alias("reason"),
    )


def _fail_on(bad: F.Column, message: F.Column) -> F.Column:
    """A filter predicate that is true for good rows and raises on the first bad one.

    It sits in a filter, so column pruning (for example under ``count()``)
    cannot skip the check.
    """
    return F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))


def parse_edge_text(lines: DataFrame) -> DataFrame:
    """Tolerant-layout, strict-content read: many edges per line, blank lines
    allowed, and any malformed token fails the whole read."""
    t = tokens(lines, keep=("file", "line_no"))
    where = F.concat_ws(
        "", F.lit("malformed edge token '"), F.col("token"), F.lit("' ("), F.col("reason"), F.lit(")")
    )
    return t.where(_fail_on(F.col("reason").isNotNull(), where)).select("src", "dst")


def parse_edge_csv(lines: DataFrame) -> DataFrame:
    """Strict one-edge-per-line read: exactly 'src,dst'; any other line fails."""
    line = F.col("line")
    parts = F.split(line, ",", -1)
    src = F.element_at(parts, 1).try_cast("bigint")
    dst = F.element_at(parts, 2).try_cast("bigint")
    bad = ~line.rlike(CSV_EDGE_LINE) | src.isNull() | dst.isNull()
    msg = F.concat(F.lit("malformed edge line '"), line, F.lit("'"))
    return lines.where(_fail_on(bad, msg)).select(src.alias("src"), dst.alias("dst"))


def csv_lines(lines: DataFrame) -> DataFrame:
    """Rows of files whose name ends in '.csv'."""
    return lines.where(F.col("file").endswith(".csv"))


def read_edge_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw edge text files, failing on any malformed token."""
    return parse_edge_text(lines_from_files(spark, path))


def read_edge_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read strict 'src,dst' files, failing on any other line."""
    return parse_edge_csv(lines_from_files(spark, path))



def malformed_tokens(lines: DataFrame) -> DataFrame:
    """The quarantine: every malformed token with its location and reason."""
    t = tokens(lines)
    return t.where(F.col("reason").isNotNull()).select(
        "line_id", "file", "line_no", "token_no", "token", "reason"
    )


def edges_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, valid edge tokens and malformed tokens."""
    toks = line_tokens(F.col("line"))
    per_line = lines.select(
        "file",
        F.size(toks).alias("n"),
        F.size(F.filter(toks, lambda t: token_reason(t).isNull())).alias("ok"),
    )
    return per_line.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n") == 0).cast("bigint").alias("blank_lines"),
        F.sum("ok").cast("bigint").alias("edges"),
        F.sum(F.col("n") - F.col("ok")).cast("bigint").alias("bad_tokens"),
    )


def ingest_edge_lines(lines: DataFrame, out_dir: str) -> None:
    """Parse once and write the typed edge table and the quarantine together.

    One pass writes ``out_dir`` partitioned by ``kind`` ('edge' or 'bad');
    ``typed_edges`` and ``quarantine`` read the two halves back.  The folder
    must not exist yet.
    """
    t = tokens(lines).withColumn(
        "kind", F.when(F.col("reason").isNull(), F.lit("edge")).otherwise(F.lit("bad"))
    )
    t.write.partitionBy("kind").mode("errorifexists").parquet(out_dir)


def typed_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed edge table written by ``ingest_edge_lines``."""
    return (
        spark.read.schema(TOKEN_TABLE_SCHEMA)
        .parquet(out_dir)
        .where(F.col("kind") == "edge")
        .select("line_id", "token_no", "file", "line_no", "src", "dst")
    )


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The malformed tokens written by ``ingest_edge_lines``."""
    return (
        spark.read.schema(TOKEN_TABLE_SCHEMA)
        .parquet(out_dir)
        .where(F.col("kind") == "bad")
        .select("line_id", "file", "line_no", "token_no", "token", "reason")
    )


def ingest_text_edges(lines: DataFrame, out_dir: str) -> None:
    """Like ``ingest_edge_lines`` for ids that are text and stay as they are.

    A token is an edge between its first two fields, which may be empty; one
    without a second field goes to the quarantine.
    """
    fields, edge = token_fields(F.col("token")), has_second_field(F.col("token"))
    t = tokens(lines).select(
        "line_id",
        "file",
        "line_no",
        "token_no",
        "token",
        F.when(edge, F.element_at(fields, 1)).alias("src"),
        F.when(edge, F.element_at(fields, 2)).alias("dst"),
        F.when(~edge, F.lit(REASON_TOO_FEW)).alias("reason"),
        F.when(edge, F.lit("edge")).otherwise(F.lit("bad")).alias("kind"),
    )
    t.write.partitionBy("kind").mode("errorifexists").parquet(out_dir)


def text_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """The edges ``src, dst`` between text ids written by ``ingest_text_edges``."""
    return spark.read.schema("src string, dst string, kind string").parquet(out_dir).where("kind = 'edge'").select("src", "dst")
