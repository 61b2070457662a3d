"""Near-duplicate documents: MinHash candidates, checked links, connected groups.

Every document becomes the set of its distinct k-word shingles.  Many universal
hash minima form a signature; bands of it are bucket keys, so documents that
agree on a band meet.  Candidates are filtered by signature and confirmed on
the full sets, and confirmed links are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.llm.components import connected_components
from arcflow.llm.idfilter import IdFilter
from arcflow.llm.scratch import materialised
from arcflow.llm.words import mixed, word_hashes

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sets are compared in blocks of about so many shingles, half a megabyte.
BLOCK_SHINGLES = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """How documents are compared.

    At the default 32 bands of 4 minima, two documents of similarity 0.8 miss
    each other in every band with a chance of 5 in 100 million.
    """

    words: int = 2
    percent: int = 80
    bands: int = 32
    rows: int = 4
    seed: int = 1

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Odd multipliers and offsets of the universal hash functions."""
        draw = np.random.default_rng(self.seed)
        n = (self.bands * self.rows, 1)
        return (
            draw.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            draw.integers(0, 2**32, n, dtype=np.uint32),
        )

    def least_agreement(self) -> int:
        """Equal minima that a linked pair has but for a chance below one in a million."""
        n, s = self.bands * self.rows, self.percent / 100
        return max(0, int(n * s - 5 * (n * s * (1 - s)) ** 0.5))


def shingle_set(text: bytes | None, k: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``k``-word shingles of UTF-8 ``text``.

    Words are split at ASCII white space and A-Z is lower-cased.  A shorter text
    is one shingle; one without words gives an empty set.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    k = min(k, len(h))
    out = np.full(len(h) - k + 1, k, np.uint64)
    for i in range(k):
        out = out * _MULTIPLIER + h[i : i + len(out)]
    out = np.sort(mixed(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def signature(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(a * x[i : i + 1024] + b).min(axis=1) for i in range(0, len(x), 1024)]
    return parts[0] if len(parts) == 1 else np.minimum.reduce(parts)


def _band_keys(sig: np.ndarray, bands: int) -> np.ndarray:
    key = np.arange(bands, dtype=np.uint64)
    for column in sig.reshape(bands, -1).T:
        key = mixed(key * _MULTIPLIER + column)
    return key.view(np.int64)


def _signatures(docs: DataFrame, how: MinHash) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = how.coefficients()
        for batch in batches:
            n, digests, sigs, keys = [], [], [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), how.words)
                n.append(len(s))
                if len(s):
                    sig = signature(s, a, b)
                    digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                    # One byte per minimum is enough to see that most differ.
                    sigs.append(sig.astype(np.uint8).tobytes())
                    keys.append(_band_keys(sig, how.bands))
                else:
                    digests.append(None)
                    sigs.append(None)
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(sigs, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "n", "digest", "sig", "keys"],
            )

    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "id bigint, n bigint, digest binary, sig binary, keys array<bigint>"
    )


def _full_sets(docs: DataFrame, ids: DataFrame, how: MinHash) -> DataFrame:
    """``(id, shingles)`` of the documents that ``ids`` names, and perhaps of some more."""
    wanted = IdFilter(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column(0).to_numpy())))
            sets = [shingle_set(t.as_py(), how.words).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "id bigint, shingles binary")


def _with_pivots(buckets: DataFrame) -> DataFrame:
    """Every ``(key, id, n)`` of the buckets with the pivot of its bucket.

    The pivot is the document that meets the most others over all its buckets.
    In a group of edited copies that is the one closest to their original, to
    which most of them are similar.
    """
    scored = buckets.join(buckets.groupBy("id").agg(F.sum("size").alias("score")), "id")
    # The complement reverses the order of ids: among equals the smallest wins.
    pivots = scored.groupBy("key").agg(F.max(F.struct("score", F.bitwise_not("id").alias("not_id"), "n")).alias("top"))
    return materialised(
        scored.join(pivots, "key").select(
            "key", "id", "n", F.bitwise_not("top.not_id").alias("pivot"), F.col("top.n").alias("pivot_n")
        ),
        "pivots",
    )


def _shared_keys(signed: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(id, n, key)`` for the band keys that ``sizes`` names, and perhaps for some more.

    Most keys occur in one document only.  Left out here, they are not shuffled.
    """
    wanted = IdFilter(sizes.select(F.col("key").alias("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2)
            flat = keys.flatten()
            row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
            shared = wanted.may_hold(flat.to_numpy())
            row = pa.array(row[shared])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), flat.filter(pa.array(shared))],
                names=["id", "n", "key"],
            )

    return signed.select("id", "n", "keys").mapInArrow(run, "id bigint, n bigint, key bigint")


def _both_sides(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """``pairs (a, b)`` with the value of ``name`` for either end."""
    side = lambda c: values.select(F.col("id").alias(c), F.col(name).alias(f"{name}_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _keep_pairs(pairs: DataFrame, name: str, test) -> DataFrame:
    """Pairs whose two binary values of ``name`` pass ``test``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column(2), batch.column(3)
            kept = [test(p.as_buffer(), q.as_buffer()) for p, q in zip(x, y, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    return pairs.select("a", "b", f"{name}_a", f"{name}_b").mapInArrow(run, "a bigint, b bigint")


def _links(pairs: DataFrame, signed: DataFrame, docs: DataFrame, how: MinHash) -> DataFrame:
    """The pairs that are truly similar: by signature first, then on full sets."""
    least, percent = how.least_agreement(), how.percent

    def agree(p, q) -> bool:
        return np.count_nonzero(np.frombuffer(p, np.uint8) == np.frombuffer(q, np.uint8)) >= least

    def similar(p, q) -> bool:
        x, y = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
        both = np.sort(np.concatenate((x, y)), kind="stable")
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= percent * (len(x) + len(y) - common)

    close = materialised(_keep_pairs(_both_sides(pairs, signed, "sig"), "sig", agree), "close-pairs")
    ends = close.select(F.col("a").alias("id")).union(close.select("b")).distinct()
    sets = materialised(_full_sets(docs, ends, how), "full-sets")
    return materialised(_keep_pairs(_both_sides(close, sets, "shingles"), "shingles", similar), "links")


def _sizes_fit(a: str, b: str, how: MinHash):
    """Sets of such sizes can reach the similarity at all."""
    return 100 * F.least(a, b) >= how.percent * F.greatest(a, b)


def near_duplicates(docs: DataFrame, how: MinHash = MinHash(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Two documents are linked when their shingle sets reach ``how.percent``;
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the document that carries it.

    * Texts with equal sets form one class and only its smallest id is compared.
    * Inside a bucket every document is first compared with one pivot, the same
      one in all buckets of a group, so a group of any size gives about one pair
      per document.  Documents that stay outside the largest group around
      a pivot are then compared with all others there, block by block, so no link
      between groups is lost and no pair inside a group is listed.

    A text that is null, empty or white space has no shingles, is linked with
    nothing and is kept.  A null id stays null and takes no part; rows that
    repeat an id are reported as often as they occur.  Other columns are not
    read; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = materialised(_signatures(docs, how), "signatures")
    usable = signed.where("n > 0 AND id IS NOT NULL")
    classes = materialised(usable.groupBy("digest").agg(F.min("id").alias("first")), "classes")
    # As many ids as there are different texts: too many to broadcast.
    firsts = classes.select(F.col("first").alias("id")).hint("merge")
    chosen = usable.join(firsts, "id", "left_semi")

    sizes = materialised(
        chosen.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("size")).where("size > 1"),
        "bucket-sizes",
    )
    met = _with_pivots(
        materialised(_shared_keys(usable, sizes).join(firsts, "id", "left_semi").join(sizes, "key"), "buckets")
    )
    texts = docs.where("id IS NOT NULL")
    pairs = (
        met.where(F.col("id") != F.col("pivot"))
        .where(_sizes_fit("n", "pivot_n", how))
        .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        .distinct()
    )
    links = _links(pairs, chosen, texts, how)
    groups = connected_components(links)

    more = _links_between_groups(met, groups, texts, how)
    groups = materialised(connected_components(links.union(more)), "groups")

    label = classes.join(groups, classes["first"] == groups["id"], "left").select(
        "digest", F.coalesce("component", "first").alias("component")
    )
    return (
        signed.select("id", "n", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest"))
        .join(label, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def _links_between_groups(met: DataFrame, groups: DataFrame, docs: DataFrame, how: MinHash) -> DataFrame:
    """Links ``(a, b)`` between groups whose documents share a bucket.

    Documents that share a bucket share its pivot.  Around every pivot the
    documents outside the largest group are compared with all others, as blocks
    of whole sets of like size, so no pair is ever a row.  ``a`` and ``b`` name
    the groups.
    """
    placed = materialised(
        met.select("pivot", "id", "n")
        .distinct()
        .join(groups, "id", "left")
        .select("pivot", "id", "n", F.coalesce("component", "id").alias("component")),
        "placed",
    )
    mixed = (
        placed.groupBy("pivot", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("pivot")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("pivot", F.col("top.component").alias("largest"))
    )
    # Linked sets differ in size by less than the base, so by one class at most.
    base = F.lit(max(2.0, 101 / how.percent))
    here = placed.join(mixed, "pivot").withColumn("class", F.floor(F.log("n") / F.log(base)).cast("int"))
    parts = here.groupBy("pivot", "class").agg(F.ceil(F.sum(F.col("n") + 64) / BLOCK_SHINGLES).alias("parts"))
    here = materialised(
        here.join(parts, ["pivot", "class"]).select(
            "pivot", "class", "parts", F.pmod(F.xxhash64("id"), "parts").alias("part"),
            "id", "component", (F.col("component") != F.col("largest")).alias("outside"),
        ),
        "blocks",
    )
    sets = materialised(_full_sets(docs, here.select("id").distinct(), how), "block-sets").dropDuplicates(["id"])
    block = F.collect_list(F.struct("component", "shingles"))
    members = here.join(sets, "id")
    blocks = members.groupBy("pivot", "class", "part").agg(block.alias("others"))
    asking = members.where("outside").groupBy("pivot", "class", "part").agg(block.alias("asking"))
    near = F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1)).alias("class")
    met_blocks = (
        asking.select("pivot", near, "asking")
        .join(here.select("pivot", "class", "parts").distinct(), ["pivot", "class"])
        .select("pivot", "class", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "asking")
        .join(blocks, ["pivot", "class", "part"])
        .select("asking", "others")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, others in zip(*batch.columns, strict=True):
                (u, x), (v, y) = _block(asking), _block(others)
                common = _common_sizes(x, y)
                union = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y]) - common
                i, j = np.nonzero((100 * common >= how.percent * union) & (u[:, None] != v))
                found = np.unique(np.stack((u[i], v[j])), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    return materialised(met_blocks.mapInArrow(run, "a bigint, b bigint").distinct(), "links-between-groups")


def _block(block: pa.ListScalar) -> tuple[np.ndarray, list[np.ndarray]]:
    """The group ids and shingle sets of a block."""
    rows = block.values
    return rows.field("component").to_numpy(), [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.field("shingles")]


def _common_sizes(x: list[np.ndarray], y: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements every set of ``x`` has in common with every set of ``y``."""
    both = np.intersect1d(np.concatenate(x), np.concatenate(y))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Set number and position in ``both`` of all common elements, by position."""
        values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(both, values)
        hit = both[np.minimum(at, len(both) - 1)] == values
        order = np.argsort(at[hit], kind="stable")
        return row[hit][order], at[hit][order]

    out = np.zeros((len(x), len(y)))
    if not len(both):
        return out
    sides = [(len(s), *places(s)) for s in (x, y)]
    for start in range(0, len(both), width):
        tables = []
        for n, row, at in sides:
            lo, hi = np.searchsorted(at, (start, start + width))
            table = np.zeros((n, width))
            table[row[lo:hi], at[lo:hi] - start] = 1
            tables.append(table)
        out += tables[0] @ tables[1].T
    return out
