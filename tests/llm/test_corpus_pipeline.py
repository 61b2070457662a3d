"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline
from arcflow.llm import pii, quality

DOCS = "doc_id bigint, text string, base string, quality string, accepted string"
WORDS = "the river runs past old mills and quiet fields where people still meet on market days to trade bread wool and news".split()


def prose(start, n=60):
    return " ".join(WORDS[(start * 7 + i * (start % 5 + 1)) % len(WORDS)] + str(start) * (i % 3 == 0) for i in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "b", "q", "a") for i, t in rows], DOCS)


def test_one_document_of_each_group_stays(spark):
    # Ids 1 and 2 have equal texts; two texts share id 2; one row of id 5 is repeated.
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (5, prose(3)), (5, prose(3)), (6, None), (7, ""), (None, prose(4)), (8, prose(4) + " end")]
    got = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "").collect()
    texts = [r["text"] for r in got]
    assert sorted(t for t in texts if t in (prose(1), prose(2), prose(3))) == sorted([prose(1), prose(2), prose(3)])
    assert sum(bool(t) and t.startswith(prose(4)) for t in texts) == 1 and {6, 7} <= {r["doc_id"] for r in got} and len(got) == 6


def test_only_the_contaminated_text_of_an_id_goes(spark, tmp_path):
    item = prose(9, 30)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(1, prose(1)), (1, "see " + item), (2, None)])
    got = corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == [(1, prose(1)), (2, "")]


def test_other_columns_stay(spark):
    docs = table(spark, [(1, "write to ann@example.org today"), (2, None)])
    got = pii.redact(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == sorted([(1, "write to [email] today", "b", "q", "a"), (2, None, "b", "q", "a")])
    assert sorted(map(tuple, quality.keep_good(docs, quality.fit(docs), least=0.0).collect())) == sorted(map(tuple, docs.collect()))


def test_texts_that_cannot_be_found_are_not_shuffled(spark, capsys):
    docs = spark.range(1000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    found = corpus_pipeline._told_apart(docs.where("doc_id < 100"))
    left = corpus_pipeline._joined(docs, found, "left_anti")
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(100, 1000))
    assert corpus_pipeline._joined(docs, found, "left_semi").count() == 100
    left.explain()
    # One part is looked up, and the other only filtered.
    part = capsys.readouterr().out.split("Union")[1].split("\n+- ")[-1].split("\n   +- ")[-1]
    assert "Join" not in part and "Exchange" not in part
