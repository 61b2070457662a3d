"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  Each page is reduced to the tree of
its block elements; the distinct trees of a host are aligned by simple tree
matching into one wrapper, group by group and then the groups' wrappers.  A wrapper slot whose text never changes is template,
one whose text varies or that few pages have is content.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|<[!?][^>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))", re.I)
# Elements that carry text of the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Anything else ends a head that was left open.
HEAD_CONTENT = frozenset("head title base link meta".split())
PAGE_FURNITURE = frozenset("nav footer aside form head title button select option menu dialog".split())
LANDMARKS = frozenset(("article", "main"))
# Sections of reader comments; an article in one is a comment.
DISCUSSION_NAMES = frozenset("comment comments comment-list commentlist comments-area disqus disqus_thread respond".split())
# Whole class names, ids and roles that hint at page furniture.
FURNITURE_NAMES = DISCUSSION_NAMES | frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookie-banner cookie-notice cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo related share sharing sidebar site-footer site-header social sponsor sponsored "
    "subscribe widget".split()
)
# A start tag of the key closes an open element of these names.
CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
# Text is template if at least so many different pages of a host show it in one slot.
SEVERAL_PAGES = 3
# Log2 of the registers of a page count.  Up to eight pages are listed, so few are counted exactly.
PAGE_SKETCH = 4
# Ends the labels of elements whose names hint at furniture.
HINT = "*"
# So many trees are aligned in one go, and a wrapper grows no larger than so many nodes.
GROUP_TREES = 256
WRAPPER_NODES = 512
_WORD = re.compile(r"[A-Za-z][a-z]*")


class _Tree:
    """Block elements of a page; neighbours with equal labels share one node."""

    def __init__(self):
        self.labels, self.depths, self.children = ["page"], [0], [{}]

    def child(self, parent: int, label: str) -> int:
        last = self.children[parent].get("last")
        if last is not None and self.labels[last] == label:
            return last
        self.labels.append(label)
        self.depths.append(self.depths[parent] + 1)
        self.children.append({})
        self.children[parent]["last"] = node = len(self.labels) - 1
        self.children[parent].setdefault("all", []).append(node)
        return node

    def skeleton(self) -> tuple[str, list[int]]:
        """The tree in preorder as text, and each node's place in it."""
        out, place, stack = [], [0] * len(self.labels), [0]
        while stack:
            node = stack.pop()
            place[node] = len(out)
            out.append(f"{self.depths[node]} {self.labels[node]}")
            stack.extend(reversed(self.children[node].get("all", ())))
        return "\n".join(out), place


def parse_page(html: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The page's skeleton and its text blocks as ``(place in skeleton, text)``.

    Scripts, styles, forms and other furniture elements are left out with all they
    hold.  Elements that only their names call furniture stay, with ``HINT``.
    """
    tree, blocks, text = _Tree(), [], []
    # Open elements: name, node, and whether they are or lie in furniture, in an
    # element named like furniture, in reader comments, and in an article.
    stack: list[tuple[str, int, bool, bool, bool, bool]] = [("", 0, False, False, False, False)]

    def flush() -> None:
        if text:
            joined = " ".join(entities.unescape("".join(text)).split())
            if joined and stack[-1][0] == "head":
                stack.pop()
            if joined and not stack[-1][2]:
                blocks.append((stack[-1][1], joined))
            text.clear()

    at, html = 0, html or ""
    for m in TOKEN.finditer(html):
        if m.start() > at:
            text.append(html[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if not name:
            continue
        flush()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name in VOID:
            continue
        if name not in HEAD_CONTENT:
            for i, (opened, *_) in enumerate(stack[:3]):
                if opened == "head":
                    del stack[i:]
                    break
        if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ()):
            stack.pop()
        names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])) if m[4] else ""
        words = {w.lower() for w in _WORD.findall(names)} if names else set()
        if name in LANDMARKS and not stack[-1][4]:
            # The article is never part of a menu or notice that was left open.
            while stack[-1][2] or stack[-1][3]:
                stack.pop()
        _, parent, furniture, hinted, discussion, in_article = stack[-1]
        whole = set(names.lower().split()) if name not in LANDMARKS and name not in ("html", "body") else set()
        if in_article:
            # There a header holds the headline.
            whole.discard("header")
        furniture = furniture or name in PAGE_FURNITURE or (name == "header" and not in_article)
        hint = not whole.isdisjoint(FURNITURE_NAMES)
        label = name + "".join(f".{w}" for w in sorted(words)) + HINT * hint
        stack.append(
            (
                name,
                parent if furniture else tree.child(parent, label),
                furniture,
                hinted or hint,
                discussion or not whole.isdisjoint(DISCUSSION_NAMES),
                in_article or name in LANDMARKS,
            )
        )
    text.append(html[at:])
    flush()
    skeleton, place = tree.skeleton()
    return skeleton, [(place[node], t) for node, t in blocks]


@dataclass
class _Nodes:
    """Labels of a tree's nodes, the root first, and the children of each in page order."""

    labels: list[str]
    children: list[list[int]]

    @classmethod
    def read(cls, skeleton: str) -> _Nodes:
        out, path = cls([], []), []
        for i, line in enumerate(skeleton.split("\n")):
            depth, label = line.split(" ", 1)
            del path[int(depth) :]
            if path:
                out.children[path[-1]].append(i)
            out.labels.append(label)
            out.children.append([])
            path.append(i)
        return out

    def skeleton(self) -> str:
        out, stack = [], [(0, 0)]
        while stack:
            node, depth = stack.pop()
            out.append(f"{depth} {self.labels[node]}")
            stack.extend((k, depth + 1) for k in reversed(self.children[node]))
        return "\n".join(out)


def align(wrapper: _Nodes, tree: _Nodes) -> list[int]:
    """Simple tree matching: each tree node's partner in the wrapper, or -1."""

    def table(a: int, b: int) -> np.ndarray:
        """Sizes of the best alignments of the first children of either node."""
        own, kids = wrapper.children[a], tree.children[b]
        best = np.zeros((len(own) + 1, len(kids) + 1), np.int64)
        for row, x in enumerate(own):
            gain = [size.get((x, y), 1) if wrapper.labels[x] == tree.labels[y] else 0 for y in kids]
            best[row + 1, 1:] = np.maximum.accumulate(np.maximum(best[row, 1:], best[row, :-1] + gain))
        return best

    # Pairs that may meet and have children on both sides, parents first.
    pairs, size = [(0, 0)], {}
    for a, b in pairs:
        kids = [y for y in tree.children[b] if tree.children[y]]
        for x in wrapper.children[a] if kids else ():
            if wrapper.children[x]:
                pairs.extend((x, y) for y in kids if wrapper.labels[x] == tree.labels[y])
    for a, b in reversed(pairs):
        size[a, b] = int(table(a, b)[-1, -1]) + 1
    partner, open_pairs = [-1] * len(tree.labels), [(0, 0)]
    while open_pairs:
        a, b = open_pairs.pop()
        partner[b] = a
        own, kids = wrapper.children[a], tree.children[b]
        if not own or not kids:
            continue
        best, i, j = table(a, b), len(own), len(kids)
        while i and j:
            x, y = own[i - 1], kids[j - 1]
            if wrapper.labels[x] == tree.labels[y] and best[i, j] == best[i - 1, j - 1] + size.get((x, y), 1):
                open_pairs.append((x, y))
                i, j = i - 1, j - 1
            elif best[i, j] == best[i - 1, j]:
                i -= 1
            else:
                j -= 1
    return partner


def merge_trees(skeletons: list[str]) -> str:
    """One wrapper for several trees or wrappers, small ones first.

    Nodes without a partner become new slots while there is room.
    """
    wrapper = _Nodes(["page"], [[]])
    for skeleton in sorted(skeletons, key=lambda s: (len(s), s)):
        tree = _Nodes.read(skeleton)
        partner = align(wrapper, tree)
        stack = [0]
        while stack:
            node = stack.pop()
            slots, at = wrapper.children[partner[node]], 0
            for kid in tree.children[node]:
                if partner[kid] < 0:
                    if len(wrapper.labels) >= WRAPPER_NODES:
                        continue
                    partner[kid] = len(wrapper.labels)
                    wrapper.labels.append(tree.labels[kid])
                    wrapper.children.append([])
                    slots.insert(at, partner[kid])
                at = slots.index(partner[kid]) + 1
                stack.append(kid)
    return wrapper.skeleton()


def slots_of(wrapper: _Nodes, tree: _Nodes) -> list[tuple[int, bool, bool]]:
    """Each tree node's slot, whether it lies in the article, and in an element named like furniture.

    A node that the wrapper has no room for shares its slot with those of the same
    label below the same slot.  Such slots have negative numbers.
    """
    out = [(0, False, False)] * len(tree.labels)
    partner = align(wrapper, tree)
    # Nodes stand in preorder, so parents come first.
    for i, kids in enumerate(tree.children):
        slot, marked, hinted = out[i]
        for k in kids:
            label = tree.labels[k]
            hint = hinted or label.endswith(HINT)
            place = partner[k] if partner[k] >= 0 else -1 - (xxhash.xxh3_64_intdigest(f"{slot} {label}") >> 1)
            out[k] = place, marked or (not hint and label.split(".")[0] in LANDMARKS), hint
    return out


def _host_wrappers(trees: DataFrame) -> DataFrame:
    """``(host, wrapper)`` from the distinct ``trees (host, tree_id, tree)``.

    Each round merges groups of about ``GROUP_TREES`` trees of a host, so no task
    ever holds all trees of a large one.
    """

    def merge(table: pa.Table) -> pa.Table:
        merged = merge_trees(table["tree"].to_pylist())
        return pa.table({"host": table["host"][:1], "part": table["part"][:1], "tree": pa.array([merged], pa.string())})

    parts = trees.count() // GROUP_TREES + 1
    level = trees.select("host", F.pmod(F.xxhash64("tree_id"), F.lit(parts)).alias("part"), "tree")
    while True:
        level = level.groupBy("host", "part").applyInArrow(merge, "host string, part bigint, tree string")
        if parts == 1:
            return level.select("host", F.col("tree").alias("wrapper"))
        parts = parts // GROUP_TREES + 1
        level = level.withColumn("part", F.pmod("part", F.lit(parts)))


def _placed(trees: DataFrame) -> DataFrame:
    """The nodes of the distinct trees as ``host, tree_id, place`` with what ``slots_of`` tells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, None
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch.slice(start, 64)
                row, places, found = [], [], []
                for i, (tree, text) in enumerate(zip(some.column(2).to_pylist(), some.column(3).to_pylist(), strict=True)):
                    if text != last:
                        last, wrapper = text, _Nodes.read(text)
                    slots = slots_of(wrapper, _Nodes.read(tree))
                    row += [i] * len(slots)
                    places += range(len(slots))
                    found += slots
                slot, marked, hinted = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(some.column(c).take(pa.array(row)) for c in (0, 1)),
                        pa.array(places, pa.int32()),
                        pa.array(slot, pa.int64()),
                        pa.array(marked, pa.bool_()),
                        pa.array(hinted, pa.bool_()),
                    ],
                    names=["host", "tree_id", "place", "slot", "marked", "hinted"],
                )

    return (
        trees.join(_host_wrappers(trees), "host")
        .select("host", "tree_id", "tree", "wrapper")
        .mapInArrow(run, "host string, tree_id binary, place int, slot bigint, marked boolean, hinted boolean")
    )


def _content_places(parsed: DataFrame) -> DataFrame:
    """``(host, tree_id, kept)``: for each distinct tree of a host the places that hold content.

    Those are the places whose slot is no template, or all of them if the page has
    nothing else.  Where a page marks its article, only places in it count.  Of these,
    places in elements named like furniture are left out unless the page has no others.

    A slot is template if several different pages show one and the same text there.
    In slots that the wrapper has no room for, that is judged for each text.
    """
    trees = materialised(parsed.select("host", "tree_id", "tree").distinct(), "page-trees")
    seen = (
        parsed.select("host", "tree_id", "page", F.explode("slots").alias("s"))
        .groupBy("host", "tree_id", F.col("s.place").alias("place"))
        .agg(F.min("s.hash").alias("low"), F.max("s.hash").alias("high"), F.hll_sketch_agg("page", PAGE_SKETCH).alias("pages"))
    )
    shared = F.when(F.col("slot") < 0, F.col("low")).otherwise(F.lit(0)).alias("shared")
    located = materialised(seen.join(_placed(trees), ["host", "tree_id", "place"]).select("*", shared), "page-slots")
    # Written out, so that the join with it can split a host with most pages.
    template = materialised(
        located.groupBy("host", "slot", "shared")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.hll_union_agg("pages").alias("pages"))
        .where((F.col("low") == F.col("high")) & (F.hll_sketch_estimate("pages") >= SEVERAL_PAGES))
        .select("host", "slot", "shared", F.lit(True).alias("template")),
        "template-slots",
    )
    judged = F.struct("place", "marked", "hinted", F.coalesce("template", F.lit(False)).alias("template"))

    def unless_empty(places: Column, test: Callable[[Column], Column], otherwise: Column) -> Column:
        some = F.filter(places, test)
        return F.when(F.size(some) > 0, some).otherwise(otherwise)

    every = F.col("every")
    article = unless_empty(every, lambda p: p["marked"], every)
    return materialised(
        located.join(template, ["host", "slot", "shared"], "left")
        .groupBy("host", "tree_id")
        .agg(F.collect_list(judged).alias("every"))
        .select("host", "tree_id", article.alias("article"))
        .select("host", "tree_id", unless_empty(F.col("article"), lambda p: ~p["template"], F.col("article")).alias("content"))
        .select("host", "tree_id", unless_empty(F.col("content"), lambda p: ~p["hinted"], F.col("content"))["place"].alias("kept")),
        "content-places",
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages (page_id, url, html)``: ``page_id, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by a newline in
    page order.  Null and empty pages give an empty text; a null or odd url counts
    as a host of its own; repeated rows stay; further columns are not read.

    Every page takes part in its host's wrapper.  Trees are aligned in groups of
    bounded size and texts compared by slot, so a host with most pages is no hot
    spot, whether its pages share trees or not.
    """
    block = pa.struct([("place", pa.int32()), ("text", pa.string())])
    slot = pa.struct([("place", pa.int32()), ("hash", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, ids, texts, slots, whole_pages = [], [], [], [], []
            for page in batch.column(3):
                skeleton, blocks = parse_page(page.as_py())
                trees.append(skeleton)
                ids.append(xxhash.xxh3_128_digest(skeleton))
                texts.append([{"place": p, "text": t} for p, t in blocks])
                whole, hashes = 0, {}
                for p, t in blocks:
                    hashes[p] = xxhash.xxh3_64_intdigest(t, hashes.get(p, 0))
                    whole = xxhash.xxh3_64_intdigest(t, whole)
                slots.append([{"place": p, "hash": h >> 1} for p, h in hashes.items()])
                # Copies of a page count as one.
                whole_pages.append(whole >> 1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array(trees, pa.string()),
                    pa.array(ids, pa.binary()),
                    pa.array(texts, pa.list_(block)),
                    pa.array(slots, pa.list_(slot)),
                    pa.array(whole_pages, pa.int64()),
                ],
                names=["page_id", "url", "host", "tree", "tree_id", "blocks", "slots", "page"],
            )

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    parsed = materialised(
        pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", host.alias("host"), "html").mapInArrow(
            parse,
            "page_id bigint, url string, host string, tree string, tree_id binary, blocks array<struct<place:int,text:string>>, "
            "slots array<struct<place:int,hash:bigint>>, page bigint",
        ),
        "parsed-pages",
    )
    kept = F.filter("blocks", lambda b: F.array_contains("kept", b["place"]))
    text = F.coalesce(F.array_join(F.transform(kept, lambda b: b["text"]), "\n"), F.lit(""))
    return (
        parsed.join(_content_places(parsed), ["host", "tree_id"], "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )
