"""Text quality without labels: heuristic labellers, their accuracies, and a scorer.

Several rough labellers vote on every document or abstain.  Expectation
maximisation over the counts of all vote patterns estimates how reliable each of
them is, and so how likely each pattern means a good document.  These posteriors
train a linear scorer on hashed shape features, which also grades what the
thresholds of single labellers miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised
from arcflow.llm.words import word_hashes

TRAINING_DOCUMENTS = 12_000
# Hashed sequences of three byte classes, the signals themselves, and a constant.
SHAPES = 1 << 10
DIMENSIONS = SHAPES + 16

# A labeller reads one signal: up to the first bound it votes good, from the
# second on bad, and between them it abstains.  Labellers of a single fault never
# vote good, as its absence says nothing about the others.
LABELLERS = {
    "shouting": (-1.0, 0.20),
    "exclamations": (-1.0, 0.20),
    "clutter": (-1.0, 0.20),
    "separators": (-1.0, 0.10),
    "repetition": (-1.0, 0.12),
    "long_words": (-1.0, 0.30),
    "prose": (0.05, 0.30),
}
GOOD, ABSTAIN, BAD = 0, 1, 2

_CLUTTER = b"#$%&*<>=^~\\{}[]_@"
# Classes of bytes whose sequences describe the shape of a text.
_CLASSES = np.full(256, 15, np.uint16)
for _code, _members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?", b"!", b"|", b"'\"-()/", _CLUTTER)
):
    _CLASSES[list(_members)] = _code
# Sends each sequence to its place among the hashed shapes.
_SHUFFLED = np.arange(4096) * 2731 % 4096
_UPPER, _MARK, _PIPE, _CLUTTERED = 1, 6, 7, 9


def signals(classes: np.ndarray, text: bytes) -> np.ndarray:
    """The labellers' signals of a non-empty text and its byte classes."""
    words = word_hashes(text)
    counts = np.bincount(classes, minlength=16).astype(float)
    n = max(1, len(words))
    capital = classes == _UPPER
    shouted = np.count_nonzero(capital[1:] & capital[:-1]) / max(1.0, counts[0] + counts[_UPPER])
    repeated = np.count_nonzero(words[1:] == words[:-1]) / n
    marks, clutter, pipes = counts[_MARK] / n, counts[_CLUTTERED] / n, counts[_PIPE] / n
    return np.array(
        [shouted, marks, clutter, pipes, repeated, max(0.0, len(text) / n - 20) / 100, marks + clutter + pipes + shouted + repeated]
    )


def byte_classes(text: bytes) -> np.ndarray:
    return _CLASSES[np.frombuffer(text, np.uint8)]


def features(text: bytes) -> np.ndarray:
    """What the scorer sees of a non-empty text."""
    classes = byte_classes(text)
    measured = signals(classes, text)
    three = classes[:-2] * 256 + classes[1:-1] * 16 + classes[2:] if len(classes) > 2 else classes[:0]
    shape = np.bincount(three, minlength=4096)[_SHUFFLED].reshape(4, SHAPES).sum(axis=0)
    out = np.zeros(DIMENSIONS, np.float32)
    out[:SHAPES] = np.sqrt(shape / max(1, len(three)))
    out[SHAPES + np.arange(len(measured))] = np.minimum(1, np.sqrt(measured))
    out[-1] = 1
    return out


def votes(measured: np.ndarray) -> int:
    """The labellers' votes as one number in base three, the first labeller last."""
    low, high = np.array(list(LABELLERS.values())).T
    vote = np.where(measured <= low, GOOD, np.where(measured >= high, BAD, ABSTAIN))
    return int((vote * 3 ** np.arange(len(vote))).sum())


def label_model(patterns: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """The chance that a document with each vote pattern is good.

    Votes are taken as independent given the quality, and an abstention as no
    evidence.  The start is that any bad vote means a bad document.
    """
    keys = np.array(sorted(patterns))
    weight = np.array([patterns[k] for k in keys.tolist()], float)
    vote = keys[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((vote == BAD).any(axis=1), 0.02, 0.98)
    one_hot = np.eye(3)[vote]
    spoken = one_hot * (np.arange(3) != ABSTAIN)
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            mass = weight * share
            table = np.einsum("p,plv->lv", mass, one_hot) + 0.1
            table /= table.sum(axis=1, keepdims=True)
            logs.append(np.log(mass.sum() + 1) + (spoken * np.log(table)).sum(axis=(1, 2)))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(keys.tolist(), good.tolist(), strict=True))


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray

    def score(self, x: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))))


def train(x: np.ndarray, target: np.ndarray, passes: int = 300, rate: float = 2.0) -> Scorer:
    """Logistic regression on soft targets; both sides weigh the same."""
    mass = np.array([max(1e-9, (1 - target).sum()), max(1e-9, target.sum())])
    weight = (target / mass[1] + (1 - target) / mass[0]) / 2
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(passes if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed + x.T @ ((target - p) * weight).astype(np.float32) - 1e-5 * w
        w = w + rate * speed
    return Scorer(w)


def fit(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> Scorer:
    """Estimate the labellers over all of ``docs`` and train the scorer.

    The scorer is fitted on at most ``sample`` different texts, half of them with a
    bad vote, chosen by a hash of the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(signals(byte_classes(t.as_py()), t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["key", "votes"])

    texts = docs.select(F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text")).where("length(text) > 0")
    voted = materialised(texts.mapInArrow(run, "key bigint, votes bigint"), "votes")
    patterns = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}
    if not patterns:
        return Scorer(np.zeros(DIMENSIONS, np.float32))
    posterior = label_model(patterns)
    doubted = [k for k, v in posterior.items() if v < 0.5]
    sides = [voted.where(F.col("votes").isin(doubted)), voted.where(~F.col("votes").isin(doubted))]
    chosen = {r["key"]: posterior[r["votes"]] for side in sides for r in side.distinct().orderBy("key").limit(sample // 2).collect()}
    wanted = docs.sparkSession.sparkContext.broadcast(chosen)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = set(wanted.value)
        for batch in batches:
            keys, packed = [], []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if k in left:
                    left.remove(k)
                    keys.append(k)
                    packed.append(features(t.as_py()).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())], names=["key", "x"])

    # Copies of a text have equal features, and the order of rows does not count.
    rows = sorted(texts.mapInArrow(examples, "key bigint, x binary").distinct().collect())
    x = np.stack([np.frombuffer(r["x"], np.float16) for r in rows]).astype(np.float32)
    return train(x, np.array([chosen[r["key"]] for r in rows]))


def _quality(docs: DataFrame, scorer: Scorer) -> Column:
    """The score of each text, from 0 to 1; 0 if it is null or empty."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def quality(texts):
        return texts.map(lambda t: shared.value.score(features(t)) if t else 0.0)

    return quality(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))


def grade(docs: DataFrame, scorer: Scorer, least: float = 0.5) -> DataFrame:
    """``docs`` with ``quality``, from 0 to 1, and ``accepted``, whether it reaches ``least``.

    A null or empty text has quality 0.  Rows, also repeated ones, and their other
    columns stay as they are, but columns of these two names are replaced.
    """
    return docs.withColumn("quality", _quality(docs, scorer)).withColumn("accepted", F.col("quality") >= least)


def keep_good(docs: DataFrame, scorer: Scorer, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text reaches ``least``, with all their columns as they are."""
    return docs.where(_quality(docs, scorer) >= least)
