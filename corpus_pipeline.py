"""Turn the raw documents into packed training sequences.

Each stage is written as Parquet and the next one reads it, so a run can be
inspected between stages and continues from complete tables only.

A document is its id together with its text: different texts that share an id are
judged apart, and rows that repeat both are one document.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.llm import decontaminate, minhash, packing, pii, quality
from arcflow.llm.idfilter import IdFilter
from arcflow.llm.scratch import materialised
from arcflow.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Documents without words belong to no group and stay.
    """
    rows = minhash.near_duplicates(_told_apart(docs), minhash.MinHash(words=5))
    found = materialised(rows.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("times")), "kept-documents")
    once = _joined(docs, found.where("NOT kept OR times > 1"), "left_anti")
    repeated = _joined(docs, found.where("kept AND times > 1"), "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least 5% are passages of benchmark items."""
    found = decontaminate.benchmark_overlap(_told_apart(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _joined(docs, found.where("contaminated"), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in every text, and count characters anew."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs)


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def _told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with an id of its own for every pair of an id and a text."""
    return docs.select(_document().alias("doc_id"), "text")


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` that are, or are not, among the ids of ``_told_apart``.

    Only texts that a filter of fixed size takes for found are shuffled to be looked up.
    """
    found = materialised(found.select(F.col("doc_id").alias("found")).distinct(), "found-documents")
    wanted = IdFilter(found.select(F.col("found").alias("id")))

    @F.pandas_udf("boolean")
    def may_hold(ids: pd.Series) -> pd.Series:
        return pd.Series(wanted.may_hold(ids.to_numpy()))

    checked = docs.where(may_hold(_document())).join(found, _document() == F.col("found"), how)
    return checked if how == "left_semi" else checked.unionByName(docs.where(~may_hold(_document())))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
