"""Packing tokenised documents into fixed windows with little padding.

Whole windows of a document stand alone.  What is left of each document is
shorter than a window, so a histogram with one entry per length describes all
of it: combinations of a few lengths that fill a window are counted against that
histogram by non-negative least squares, rounded down, and the rest is packed
greedily.  The plan is small whatever the corpus size; Spark ranks the pieces
of each length and looks their places up.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised

# How the vocabulary's byte-level tokeniser splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern above knows it.  Runs from this length on are cut out
# first, because looking for their end takes the pattern too many steps.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# Padding accepted where pieces are joined without cutting them, in tokens.
SLACK = 8
ROWS_PER_BUCKET = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in plain)}


@lru_cache(maxsize=4)
def load_encoding(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    Its ids rise with the merges, so they serve as merge ranks; the tests compare
    the resulting ids with those of the ``tokenizers`` library.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text, however long its runs of white space are."""
    encoding, ids, at = load_encoding(path), [], 0
    for run in LONG_SPACE.finditer(text):
        # The last space before other text belongs to that text.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode(text[at : run.start()], allowed_special="all")
        ids += load_encoding(path, "(?s).+").encode(text[run.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def _tokenise(docs: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """Per document its token count, checksums of whole windows, and the ids left over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, whole, tails = [], [], []
            for text in batch.column(1):
                ids = token_ids(text.as_py() or "", vocabulary)
                ids.append(end_id)
                data = np.array(ids, "<u4").tobytes()
                cut = len(ids) // window * window * 4
                n.append(len(ids))
                whole.append([zlib.crc32(data[i : i + 4 * window]) for i in range(0, cut, 4 * window)])
                tails.append(data[cut:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(whole, pa.list_(pa.int64())), pa.array(tails, pa.binary())],
                names=["doc_id", "doc_tokens", "whole", "tail"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, doc_tokens bigint, whole array<bigint>, tail binary"
    )


def combinations(window: int) -> np.ndarray:
    """Up to four lengths that add up to ``window``, as rows padded with zeros."""
    rows = {(a, window - a, 0, 0) for a in range(1, window // 2 + 1)}
    for a in range(1, window - 1):
        half = (window - a) // 2
        rows.add((a, half, window - a - half, 0))
        if 2 * a < window:
            rows.add((a, a, window - 2 * a, 0))
        if 3 * a < window:
            rows.add((a, a, a, window - 3 * a))
    return np.array(sorted({tuple(sorted(r, reverse=True)) for r in rows}))


def repeat_counts(counts: np.ndarray, combos: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Non-negative repeats ``x`` whose lengths come closest to ``counts`` in squares.

    Accelerated projected gradient; the matrix has at most four ones in a column,
    so both products are gathers.  Index 0 of ``counts`` stands for no piece.
    """
    size = len(counts)

    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(c, x, size) for c in combos.T)
        out[0] = 0
        return out

    uses = sum(np.bincount(c, minlength=size) for c in combos.T)
    uses[0] = 0
    x = y = np.zeros(len(combos))
    rate, t = 1 / (4 * max(1, uses.max())), 1.0
    for _ in range(steps):
        gap = used(y) - counts
        gap[0] = 0
        nxt = np.maximum(0, y - rate * gap[combos].sum(axis=1))
        t2 = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = nxt + (t - 1) / t2 * (nxt - x), nxt, t2
    return x


def plan(counts: np.ndarray, window: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Places for every piece, and the number of windows they take.

    ``counts[n]`` is the number of pieces of length ``n``.  Each place is
    ``(length, first_rank, last_rank, per_window, start)``: of the pieces of that
    length, those with ranks in ``[first_rank, last_rank)`` go ``per_window`` at a
    time into consecutive windows, from position ``start`` of the line of windows.
    """
    left, done = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    places: list[tuple[int, int, int, int, int]] = []
    windows = 0

    def put(lengths: dict[int, int], repeats: int) -> None:
        nonlocal windows
        at = windows * window
        for length, m in lengths.items():
            places.append((length, int(done[length]), int(done[length]) + m * repeats, m, at))
            done[length] += m * repeats
            left[length] -= m * repeats
            at += m * length
        windows += repeats

    combos = combinations(window)
    solved = repeat_counts(counts.astype(float), combos)
    for k in np.argsort(-solved, kind="stable"):
        lengths, times = np.unique(combos[k][combos[k] > 0], return_counts=True)
        repeats = int(min(solved[k], (left[lengths] // times).min()))
        if solved[k] < 1:
            break
        if repeats:
            put(dict(zip(lengths.tolist(), times.tolist(), strict=True)), repeats)

    # Greedy: the longest piece first, then always the longest that still fits.
    for length in range(window - 1, 0, -1):
        while left[length]:
            lengths, space = {length: 1}, window - length
            while space:
                free = left[: space + 1].copy()
                for n, m in lengths.items():
                    if n <= space:
                        free[n] -= m
                fits = np.flatnonzero(free[1:] > 0)
                if not len(fits):
                    break
                n = int(fits[-1]) + 1
                m = int(min(space // n, free[n]))
                lengths[n] = lengths.get(n, 0) + m
                space -= m * n
            if space > SLACK:
                break
            put(lengths, int(min(left[n] // m for n, m in lengths.items())))

    # What fits nowhere follows on in one line and is cut at the window ends.
    at = windows * window
    for length in np.flatnonzero(left).tolist():
        rest = int(left[length])
        places.append((length, int(done[length]), int(done[length]) + rest, 1 << 60, at))
        at += rest * length
    return places, -(-at // window)


def pack(docs: DataFrame, vocabulary: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack ``docs (doc_id, text)`` into sequences of at most ``window`` tokens.

    Every document is tokenised whole and ends with ``end_id``.  Returns a row per
    piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    ``start`` counts the document's ids before the piece and ``offset`` those of
    the sequence; ``ids_crc32`` is taken over the ids as little-endian 32-bit
    numbers.  ``vocabulary`` is a ``tokenizers`` JSON file that every executor can
    read, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.

    A null or empty text is the end id alone.  Null and repeated ids are packed
    like any other row, further columns are not read, and an empty table gives no
    pieces.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = materialised(_tokenise(docs, vocabulary, window, end_id), "tokens")
    n_tail = (F.col("doc_tokens") % window).cast("int")
    sizes = {r["n"]: r["count"] for r in tokens.groupBy(n_tail.alias("n")).count().collect()}
    counts = np.array([0, *(sizes.get(n, 0) for n in range(1, window))], np.int64)
    places, windows = plan(counts, window)

    whole = tokens.select("doc_id", "doc_tokens", F.posexplode("whole").alias("k", "ids_crc32")).select(
        "doc_id",
        (F.col("k") * F.lit(window).cast("bigint")).alias("start"),
        F.lit(window).cast("bigint").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (F.monotonically_increasing_id() + windows).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    return whole.union(_tails(tokens.where(n_tail > 0).withColumn("length", n_tail), places, int(counts.sum()), window))


def _tails(tails: DataFrame, places: list[tuple[int, int, int, int, int]], rows: int, window: int) -> DataFrame:
    """Rank the pieces of each length and put them where the plan says."""
    spark = tails.sparkSession
    # One length may hold most rows, so ranks are counted in buckets of it.
    buckets = rows // ROWS_PER_BUCKET + 1
    tails = tails.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "tail"), F.lit(buckets)).cast("int"))
    before = (
        tails.groupBy("length", "bucket")
        .count()
        .select(
            "length",
            "bucket",
            (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"),
        )
    )
    by_length: dict[int, list] = {}
    for length, *rest in places:
        by_length.setdefault(length, []).append(tuple(rest))
    table = spark.createDataFrame(
        list(by_length.items()) or [],
        "length int, places array<struct<first:bigint,last:bigint,per:bigint,at:bigint>>",
    )
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "tail")
    ranked = (
        tails.withColumn("nth", F.row_number().over(order) - 1)
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("nth") + F.col("before"))
        .join(F.broadcast(table), "length")  # fewer rows than a window has tokens
        .withColumn("place", F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["last"]))[0])
    )
    i, per = F.col("rank") - F.col("place.first"), F.col("place.per")
    at = F.col("place.at") + F.expr("(rank - place.first) div place.per") * window + (i % per) * F.col("length")
    fits = F.least(F.col("length").cast("bigint"), window - F.col("at") % window)
    zero = F.lit(0).cast("bigint")
    # A piece that crosses the end of its window becomes two.
    parts = F.array(
        F.struct(zero.alias("skip"), fits.alias("n")), F.struct(fits.alias("skip"), (F.col("length") - fits).alias("n"))
    )
    part_ids = F.expr("substring(tail, cast(4 * part.skip + 1 as int), cast(4 * part.n as int))")
    place = F.col("at") + F.col("part.skip")
    return (
        ranked.withColumn("at", at)
        .withColumn("part", F.explode(parts))
        .where("part.n > 0")
        .select(
            "doc_id",
            (F.col("doc_tokens") - F.col("length") + F.col("part.skip")).alias("start"),
            F.col("part.n").alias("length"),
            F.crc32(part_ids).alias("ids_crc32"),
            "doc_tokens",
            ((place - place % window) / window).cast("bigint").alias("sequence_id"),
            (place % window).alias("offset"),
        )
    )
