"""The operators on whole tables with production parameters.

Each function takes ``(spark, tables_dir)``, the folder of the Parquet tables
``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.llm import curriculum, decontaminate, language, minhash, packing, pii, quality, topk, warc, whitening, wrappers
from arcflow.session import fresh_output_dir
from arcflow.sources.tables import table_path


# Over a whole run the sources weigh 3, 1 and 2 in turn: the first fade out, the next come in.
SCHEDULES = ([(0, 4), (1, 2)], [(0, 0.5), (1, 1.5)], [(0, 2), (1, 2)])


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    folder = fresh_output_dir(spark, "warc")
    manifest = warc.write_warc(_table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(manifest, folder, payloads=False).drop("payload")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return topk.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 13-word passages of benchmark items."""
    found = decontaminate.benchmark_overlap(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document and whether the classifier accepts it."""
    docs = _table(spark, tables_dir, "documents")
    return quality.grade(docs, quality.fit(docs)).select("doc_id", "quality", "accepted")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or secrets."""
    return pii.find_personal_data(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_text(_table(spark, tables_dir, "pages"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four leading components, each scaled to variance 1."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When training takes each document of a mix of 1.5 times all words, none more than twice."""
    return curriculum.mix(_table(spark, tables_dir, "documents"), SCHEDULES, share=1.5, repeats=2)
