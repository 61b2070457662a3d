"""Benchmark passages inside documents, found through their rarest words.

A passage is a window of consecutive item words, and it occurs only where all of
its words do.  So one word per window has to be looked up, and the rarest one,
by its count over all documents, meets the fewest places.  Around each meeting
the texts are compared as far as a window can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised
from arcflow.llm.words import LETTERS_DIGITS, word_hashes

# Items are looked up in blocks of about this many characters, so what a task
# holds of them is bounded however many there are.
BLOCK_CHARS = 32_000_000


class _Lookup:
    """Positions of sorted distinct hashes in an array, most misses found by one table."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.table = np.zeros(1 << 20, bool)
        self.table[(keys >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(places in hashes, matching places in keys)``."""
        places = np.flatnonzero(self.table[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(places):
            return places, places
        found = np.minimum(np.searchsorted(self.keys, hashes[places]), len(self.keys) - 1)
        same = self.keys[found] == hashes[places]
        return places[same], found[same]


class PassageIndex:
    """Windows of items, reachable through the rarest word of each."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], counts: dict[int, int], window: int):
        self.window = window
        self.items = [(i, h) for i, h in items if len(h)]
        anchors: dict[int, list[tuple[int, int]]] = {}
        for k, (_, h) in enumerate(self.items):
            rarity = np.array([counts.get(x, 0) for x in h.tolist()], np.int64)
            width = min(window, len(h))
            views = np.lib.stride_tricks.sliding_window_view(rarity, width)
            for at in np.unique(views.argmin(axis=1) + np.arange(len(views))).tolist():
                anchors.setdefault(int(h[at]), []).append((k, at))
        keys = np.array(sorted(anchors), np.uint64)
        self.places = [anchors[x] for x in keys.tolist()]
        self.lookup = _Lookup(keys) if len(keys) else None

    def search(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges ``[start, end)`` and the ids of the items found."""
        if self.lookup is None or not len(words):
            return [], set()
        spans, ids = set(), set()
        for p, found in zip(*(x.tolist() for x in self.lookup.find(words)), strict=True):
            for k, at in self.places[found]:
                name, item = self.items[k]
                before = min(at, p, self.window - 1)
                after = min(len(item) - at, len(words) - p, self.window)
                same = item[at - before : at + after] == words[p - before : p + after]
                # The longest run of equal words around the meeting.
                unequal = np.flatnonzero(~same)
                cut = int(np.searchsorted(unequal, before))
                left = int(unequal[cut - 1]) + 1 if cut else 0
                right = int(unequal[cut]) if cut < len(unequal) else len(same)
                if right - left >= min(self.window, len(item)):
                    spans.add((p - before + left, p - before + right))
                    if name is not None:
                        ids.add(name)
        return sorted(spans), ids


def _survey(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Words per document, and the count of each vocabulary word in each batch."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(shared.value) if len(shared.value) else None
        for batch in batches:
            counts, n = np.zeros(len(shared.value), np.int64), []
            for text in batch.column(2):
                words = word_hashes(text.as_py(), LETTERS_DIGITS)
                n.append(len(words))
                if lookup is not None and len(words):
                    np.add.at(counts, lookup.find(words)[1], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.int64())],
                names=["id", "version", "n_words", "word", "count"],
            )
            seen = np.flatnonzero(counts)
            none = pa.nulls(len(seen), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.array(shared.value[seen].view(np.int64)), pa.array(counts[seen])],
                names=["id", "version", "n_words", "word", "count"],
            )

    return docs.mapInArrow(run, "id bigint, version bigint, n_words bigint, word bigint, count bigint")


def _hits(docs: DataFrame, index: PassageIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spans, items = [], [], []
            for row, text in enumerate(batch.column(2)):
                found, ids = shared.value.search(word_hashes(text.as_py(), LETTERS_DIGITS))
                if found:
                    rows.append(row)
                    spans.append([{"start": a, "end": b} for a, b in found])
                    items.append(sorted(ids))
            took = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [took.column(0), took.column(1), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))],
                names=["id", "version", "spans", "items"],
            )

    return docs.mapInArrow(
        run, "id bigint, version bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    )


def _covered(spans: str):
    """Words covered by ranges that may overlap."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("n"),
        F.greatest(acc["upto"], s["end"]).alias("upto"),
    )
    return F.aggregate(F.array_sort(spans), start, step, lambda acc: acc["n"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, least_percent: int = 5) -> DataFrame:
    """Per document how many of its words lie in passages of ``items``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  Words are
    runs of letters and digits, A-Z in lower case.  A passage is ``window``
    consecutive item words, or the whole of a shorter item.  Returns ``doc_id,
    n_words, n_hit, items, contaminated``: the hit words, the sorted ids of the
    items whose passages occur, and whether at least ``least_percent`` of the
    words are hit.

    Null and empty texts have no words, so they hit nothing and are never
    contaminated.  Rows that repeat a ``doc_id`` are judged each by its own text.
    An item without an id counts for hits but is not listed.  Further columns are
    not read, and either table may be empty.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("text"),
    )
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = int(total) // BLOCK_CHARS + 1
    lengths = matches = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        hashed = [(r["item_id"], word_hashes(bytes(r["text"] or b""), LETTERS_DIGITS)) for r in rows]
        vocabulary = np.unique(np.concatenate([h for _, h in hashed] or [np.empty(0, np.uint64)]))
        survey = materialised(_survey(docs, vocabulary), "word-counts")
        counts = survey.where("word IS NOT NULL").groupBy("word").agg(F.sum("count").alias("n")).collect()
        index = PassageIndex(hashed, {r["word"] % (1 << 64): r["n"] for r in counts}, window)
        found = _hits(docs, index)
        lengths = survey.where("n_words IS NOT NULL").select("id", "version", "n_words") if lengths is None else lengths
        matches = found if matches is None else matches.union(found)
    hits = (
        matches.groupBy("id", "version")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
        .select(
            F.col("id").alias("hit_id"),
            F.col("version").alias("hit_version"),
            _covered("spans").alias("n_hit"),
            F.array_sort(F.array_distinct("items")).alias("items"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return lengths.join(
        hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")), "left"
    ).select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"),
    )
