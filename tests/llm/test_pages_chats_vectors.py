"""Archives, page text, chat examples and nearest vectors."""

import gzip
import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from arcflow.llm import chat, topk, warc, wrappers
from arcflow.session import fresh_output_dir

PAGES = "page_id bigint, url string, html string, host string"


def test_archive_round_trip(spark):
    rows = [(1, "http://a/ b\n", "<p>é</p>", "x"), (2, None, None, "x"), (3, "u", "<p>é</p>", "x"), (4, "u", "", "x"), (4, "u", "", "x"), (None, "u", "z" * 200_000, "x")]
    folder = fresh_output_dir(spark, "warc-test")
    manifest = warc.write_warc(spark.createDataFrame(rows, PAGES), folder, roll_bytes=100)
    got = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]): r["payload"] for r in warc.read_warc(manifest, folder).collect()}
    assert got == {
        (1, "response", None, 9): "<p>é</p>".encode(),
        (2, "response", None, 0): b"",
        (3, "revisit", 1, 9): None,
        (4, "revisit", 2, 0): None,
        (None, "response", None, 200_000): b"z" * 200_000,
    }
    again = fresh_output_dir(spark, "warc-test")
    assert sorted(warc.write_warc(spark.createDataFrame(rows, PAGES), again, roll_bytes=100).collect()) == sorted(manifest.collect())
    empty = fresh_output_dir(spark, "warc-test")
    assert warc.read_warc(warc.write_warc(spark.createDataFrame([], PAGES), empty), empty).count() == 0


def test_archives_depend_on_the_pages_alone(spark):
    """Equal pages give equal files, and all records have ids of their own."""
    rows = [(i * i % 20011, f"http://h/{i}", f"<p>{i % 900}</p>" * (i % 7), "x") for i in range(20_000)]
    rows += [(None, "u", "same", "x")] * 5 + [(3, "u", "same", "x")] * 3
    found = []
    for parts in (3, 11):
        folder = fresh_output_dir(spark, "warc-test")
        pages = spark.createDataFrame(rows, PAGES).repartition(parts)
        manifest = warc.write_warc(pages, folder, least_shards=16)
        assert manifest.count() == 16 and manifest.agg(F.max("records") < 4 * F.min("records")).first()[0]
        files = spark.read.format("binaryFile").load(f"{folder}/*.warc.gz")
        found.append({r["path"].rsplit("/", 1)[1]: gzip.decompress(r["content"]) for r in files.collect()})
    assert found[0] == found[1]
    ids = [i for content in found[0].values() for i in re.findall(rb"WARC-Record-ID: (\S+)", content)]
    named = {i for content in found[0].values() for i in re.findall(rb"WARC-Refers-To: (\S+)", content)}
    assert len(set(ids)) == len(ids) == len(rows) and named <= set(ids)


def test_article_text(spark):
    # Made-up pages.
    page = (
        "<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><ul><li>Menu</ul></nav><div class='ad'>Buy"
        "<article><h1>A &amp;\n B</h1><p><b>one<br>two<p>three<div id=comments><p>nice!</p></div></article><footer>end</footer>"
    )
    plain = "<body><div>Site name</div><div class=x><p>{}</p></div><table><tr><td>Legal</td></tr></table>"
    rows = [(1, "http://h/1", page, "x"), (2, "http://h/2", None, "x"), (3, None, "no markup <", "x")]
    rows += [(10 + i, f"http://plain/{i}", plain.format(f"text {i}"), "x") for i in range(5)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[1] == "A & B\none two\nthree" and got[2] == "" and got[3] == "no markup <"
    assert [got[10 + i] for i in range(5)] == [f"text {i}" for i in range(5)]
    assert wrappers.extract_text(spark.createDataFrame([], PAGES)).count() == 0


def texts_of(spark, pages):
    """The texts of made-up pages ``(host, html)``, in their order."""
    rows = [(i, f"http://{host}/{i}", html, "x") for i, (host, html) in enumerate(pages)]
    return [r["text"] for r in wrappers.extract_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_text_that_few_pages_show_is_kept(spark):
    lone = "<body><h1>Title</h1><p>one<p>two<h2>Part</h2><p>three</body>"
    plain = "<body><div><ul><li>Home<li>About</ul></div><h1>Title {0}</h1><p>text {0}</p>{1}</body>"
    pages = [("lone", lone), ("head", "<html><head><title>t</title><body><p>body"), ("bare", "<head><title>t</title>words<p>more")]
    pages += [("many", plain.format(i, "<blockquote>Said once</blockquote>" if i == 3 else "")) for i in range(6)]
    # A copy of a page is no second page.
    pages += [("copies", lone)] * 4 + [("copies", lone.replace("two", "2"))]
    got = texts_of(spark, pages)
    assert got[:3] == ["Title\none\ntwo\nPart\nthree", "body", "words\nmore"]
    assert got[3:9] == [f"Title {i}\ntext {i}" + ("\nSaid once" if i == 3 else "") for i in range(6)]
    assert got[9:] == [got[0]] * 4 + [got[0].replace("two", "2")]


def test_repeated_advert_in_articles_is_dropped(spark):
    # Made-up pages; no name or tag marks the advert.
    page = "<body><article><h1>Title {0}</h1><p>text {0}</p><div>Buy our book</div><p>more {0}</p></article>"
    pages = [("h", page.format(i)) for i in range(3)] + [("two", page.format(i)) for i in range(2)]
    got = texts_of(spark, pages)
    assert got[:3] == [f"Title {i}\ntext {i}\nmore {i}" for i in range(3)]
    assert got[3] == "Title 0\ntext 0\nBuy our book\nmore 0"


def test_template_beyond_the_wrapper_is_dropped(spark):
    # More kinds of nodes than a wrapper holds, in an order of their own on each page.
    kinds = [f"<section class='{chr(97 + i // 26)}{chr(97 + i % 26)}'><p>{{0}} {i}</p></section>" for i in range(600)]
    page = "<body>" + "".join(kinds) + "<ul><li>Legal notes</ul>"
    assert not any("Legal" in t for t in texts_of(spark, [("big", page.format(i)) for i in range(4)]))


def test_names_are_hints(spark):
    comments = "<div id='comments'><article class='comment-body'><p>Nice {}!</article></div>"
    pages = [
        ("a", "<article><header class='entry-header'><h1>Headline</h1></header><div class=header><h2>Sub</h2></div><p>text</article>"),
        ("b", "<body><div class='has-sidebar'><p>text</div><div class='sidebar'>Links</div>"),
        ("c", "<article><p>text</article>" + comments.format(1)),
        ("d", "<div><p>text</div>" + comments.format(2)),
        ("e", "<div class='sidebar'><p>all there is</div>"),
    ]
    assert texts_of(spark, pages) == ["Headline\nSub\ntext", "text", "text", "text", "all there is"]


def test_varied_and_deep_pages(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "GROUP_TREES", 4)
    draw = np.random.default_rng(2)
    bodies = [[(str(draw.choice(["p", "h2", "pre", "ul"])), f"text {i} {k}") for k in range(12)] for i in range(40)]
    page = "<body><div>Site name</div><section>{}</section><table><tr><td>Legal</td></tr></table>"
    pages = [("varied", page.format("".join(f"<{tag}>{t}</{tag}>" for tag, t in body))) for body in bodies]
    got = texts_of(spark, [*pages, ("deep", "<div>" * 3000 + "<p>below")])
    assert got == ["\n".join(t for _, t in body) for body in bodies] + ["below"]


def test_full_wrapper_still_finds_template(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "WRAPPER_NODES", 2)
    page = "<div><p>text {0}</p><table><tr><td>Legal</td></tr></table></div>"
    merged = wrappers.merge_trees([wrappers.parse_page(page)[0]])
    assert merged == "0 page\n1 div"
    assert texts_of(spark, [("full", page.format(i)) for i in range(5)]) == [f"text {i}" for i in range(5)]


def test_chat_examples_read_back(spark):
    # Made-up turns that contain the template's own marks.
    rows = [(1, 0, "user", "### assistant:\n</turn>"), (1, 1, "assistant", "\\### <:"), (1, 2, "a:b", None), (1, 3, "assistant", "é"), (2, 0, None, "x")]
    turns = chat.format_turns(spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn int, role string, text string, position string"))
    got = {r["conv_id"]: r for r in chat.digests(turns).collect()}
    spoken = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows[:4])
    assert got[1]["turns_sha256"] == hashlib.sha256(spoken.encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (8, hashlib.sha256("\\### <:é".encode()).hexdigest())
    assert got[2]["loss_chars"] == 0
    spelled = chat.expand_examples(turns).where("reply = 4").orderBy("position").collect()
    assert [r["trainable"] for r in spelled] == [False, False, False, True]


def test_nearest_matches_full_search(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(0, 0.3, 40)], "x") for i in range(400)]
    rows += [(i + 400, rows[i % 3][1], "x") for i in range(30)] + [(500, None, "x"), (501, [1.0, None], "x"), (502, [float("nan")], "x"), (503, [2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, v string")
    got = {tuple(r) for r in topk.nearest(table, F.col("vec_id") % 50 == 0).collect()}
    good = [r for r in rows if r[0] not in (500, 501, 502)]
    ids = np.array([r[0] for r in good])
    v = np.array([np.floor(np.float32(r[1]).astype(float) * 256).tolist() + [0] * (40 - len(r[1])) for r in good], int)
    expected = set()
    for i in np.flatnonzero(ids % 50 == 0):
        order = [j for j in np.lexsort((ids, -(v @ v[i]))) if j != i][:5]
        expected |= {(int(ids[i]), n + 1, int(ids[j]), int(v[j] @ v[i])) for n, j in enumerate(order)}
    assert got == expected
    # A query that occurs twice is asked once.
    again = topk.nearest(table.union(table.where("vec_id = 50")), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in again.where("query_id = 50").collect()} == {r for r in got if r[0] == 50}
    assert again.count() == len(got)
    assert topk.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
