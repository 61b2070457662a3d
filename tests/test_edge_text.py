"""Raw edge text: tokens, reasons, strict and tolerant readers."""

import pytest

from arcflow.sources import edge_text as X


def lines_df(spark, texts, file="crawl/a.txt"):
    rows = [(i + 1, file, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, X.LINE_TABLE_SCHEMA)


def test_tokens_and_reasons(spark):
    # Edge text made up for the test, well-formed and deliberately malformed.
    texts = [
        "",
        "   \t ",
        "1,2 2,3",
        " 1,2\r",
        "1,2,9",
        "src,dst",
        "12",
        "1,",
        ",12",
        "07,7",
        "+5,-6",
        "1;2",
        "1 , 2",
        "99999999999999999999,1",
        "-9223372036854775808,9223372036854775807",
        "１,2",  # full-width digit one
        "1,2\u000b",
    ]
    df = lines_df(spark, texts)
    toks = X.tokens(df).orderBy("line_id", "token_no").collect()
    got = [(r["line_no"], r["token_no"], r["token"], r["src"], r["dst"], r["reason"]) for r in toks]
    assert got == [
        (3, 1, "1,2", 1, 2, None),
        (3, 2, "2,3", 2, 3, None),
        (4, 1, "1,2", 1, 2, None),
        (5, 1, "1,2,9", 1, 2, None),
        (6, 1, "src,dst", None, None, "not_integer"),
        (7, 1, "12", None, None, "too_few_fields"),
        (8, 1, "1,", None, None, "not_integer"),
        (9, 1, ",12", None, None, "not_integer"),
        (10, 1, "07,7", 7, 7, None),
        (11, 1, "+5,-6", 5, -6, None),
        (12, 1, "1;2", None, None, "too_few_fields"),
        (13, 1, "1", None, None, "too_few_fields"),
        (13, 2, ",", None, None, "not_integer"),
        (13, 3, "2", None, None, "too_few_fields"),
        (14, 1, "99999999999999999999,1", None, None, "out_of_range"),
        (15, 1, "-9223372036854775808,9223372036854775807", -(2**63), 2**63 - 1, None),
        (16, 1, "１,2", None, None, "not_integer"),
        (17, 1, "1,2\u000b", None, None, "not_integer"),
    ]


def test_edges_per_file(spark):
    df = lines_df(spark, ["1,2 x", "", "3,4"], file="f.txt").unionByName(
        lines_df(spark, ["5,6"], file="g.csv")
    )
    got = sorted(tuple(r) for r in X.edges_per_file(df).collect())
    assert got == [("f.txt", 3, 1, 2, 1), ("g.csv", 1, 0, 1, 0)]


def test_read_edge_text_tolerant_layout(spark):
    df = lines_df(spark, ["", "1,2   2,3", "\t07,7 1,2,9 "])
    assert sorted(tuple(r) for r in X.parse_edge_text(df).collect()) == [(1, 2), (1, 2), (2, 3), (7, 7)]


# Malformed tokens made up for the test.
@pytest.mark.parametrize("bad", ["src,dst", "1", "1,", ";", "１,2", "12345678901234567890,1"])
def test_read_edge_text_fails_on_bad_token(spark, bad):
    df = lines_df(spark, ["1,2", "3,4 " + bad])
    with pytest.raises(Exception, match="malformed"):
        X.parse_edge_text(df).collect()
    with pytest.raises(Exception, match="malformed"):
        X.parse_edge_text(df).count()


def test_read_edge_csv(spark):
    ok = lines_df(spark, ["1,2", "07,7", "-3,+4"], file="e.csv")
    assert sorted(tuple(r) for r in X.parse_edge_csv(ok).collect()) == [(-3, 4), (1, 2), (7, 7)]


# Lines that break the strict one-edge form, made up for the test.
@pytest.mark.parametrize("bad", ["", "1,2 2,3", "1,2 ", "1,2,9", "src,dst", "1", "1,", "1,2\r"])
def test_read_edge_csv_fails(spark, bad):
    df = lines_df(spark, ["1,2", bad], file="e.csv")
    with pytest.raises(Exception, match="malformed"):
        X.parse_edge_csv(df).collect()
    with pytest.raises(Exception, match="malformed"):
        X.parse_edge_csv(df).count()


def test_csv_lines_selects_csv_files_only(spark):
    df = lines_df(spark, ["junk"], file="a.txt").unionByName(lines_df(spark, ["1,2"], file="b.csv"))
    assert [tuple(r) for r in X.parse_edge_csv(X.csv_lines(df)).collect()] == [(1, 2)]


def test_read_text_files(spark, scratch):
    path = f"{scratch}/in"
    import os

    os.makedirs(path)
    with open(f"{path}/part.txt", "w") as f:
        f.write("1,2 2,3\n\n3,1\n")
    assert sorted(tuple(r) for r in X.read_edge_text(spark, path).collect()) == [(1, 2), (2, 3), (3, 1)]


def test_ingest_and_quarantine(spark, scratch):
    df = lines_df(spark, ["1,2 x", "3,4"])
    out = f"{scratch}/t"
    X.ingest_edge_lines(df, out)
    assert sorted((r["src"], r["dst"]) for r in X.typed_edges(spark, out).collect()) == [(1, 2), (3, 4)]
    q = X.quarantine(spark, out).collect()
    assert [(r["token"], r["reason"], r["token_no"]) for r in q] == [("x", "too_few_fields", 2)]
    with pytest.raises(Exception):
        X.ingest_edge_lines(df, out)
