"""Language of a text from a bidirectional recurrent network over its bytes.

The network reads runs of letters, gives every byte a distribution over the
languages, and a document gets the mean of them.  Its state starts anew with each
run, so equal runs have equal results and are computed once per block of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.llm.words import mixed

# Longer runs of letters are read in parts of this many bytes.
RUN = 16
BLOCK_BYTES = 8 << 20
# Runs labelled at a time, so that their states stay in the processor's cache.
RUNS_AT_ONCE = 4096
DOCUMENTS_PER_LANGUAGE = 500
UNKNOWN = "und"

_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
_FILLED = np.tri(RUN + 1, RUN, -1, dtype=np.uint8)
_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each run of letters, and its bytes in lower case padded with zeros."""
    turns = np.flatnonzero(np.diff(_LETTER[data], prepend=False, append=False))
    start, size = turns[::2], turns[1::2] - turns[::2]
    while len(size) and size.max() > RUN:
        # Cut the first part off every run that is too long.
        long = size > RUN
        start = np.concatenate((start, start[long] + RUN))
        size = np.concatenate((np.minimum(size, RUN), size[long] - RUN))
    padded = np.concatenate((_LOWER[data], np.zeros(RUN, np.uint8)))
    return start, size, np.lib.stride_tricks.sliding_window_view(padded, RUN)[start] * _FILLED[size]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(gates: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple:
    """One step of a gated recurrent unit; ``gates`` is what the byte adds."""
    n = h.shape[1]
    inner = h @ u
    zr = _sigmoid(gates[:, : 2 * n] + inner[:, : 2 * n])
    z, r = zr[:, :n], zr[:, n:]
    c = np.tanh(gates[:, 2 * n :] + r * inner[:, 2 * n :])
    return c + z * (h - c), z, r, c, inner[:, 2 * n :]


def _reversed(x: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Rows with their first ``size`` entries in reverse order."""
    at = np.arange(x.shape[1])
    place = np.where(at < size[:, None], size[:, None] - 1 - at, at)
    return np.take_along_axis(x, place if x.ndim == 2 else place[:, :, None], 1)


@dataclass
class ByteTagger:
    """Weights per direction: what each byte adds, the recurrence, and the output."""

    languages: list[str]
    gates: list[np.ndarray]
    recurrence: list[np.ndarray]
    output: list[np.ndarray]
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], units: int, seed: int = 3) -> ByteTagger:
        draw = np.random.default_rng(seed)
        shape = lambda *s: draw.normal(0, 0.3, s).astype(np.float32)
        return cls(
            languages,
            [shape(256, 3 * units) for _ in "fb"],
            [shape(units, 3 * units) for _ in "fb"],
            [shape(units, len(languages)) for _ in "fb"],
            np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.gates, *self.recurrence, *self.output, self.bias]

    def label(self, runs: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The distributions of every byte, summed over each run."""
        order = np.argsort(-size, kind="stable")
        size, logits = size[order], None
        for d, x in enumerate((runs[order], _reversed(runs[order], size))):
            h = np.zeros((len(x), self.recurrence[d].shape[0]), np.float32)
            side = np.zeros((*x.shape, len(self.languages)), np.float32)
            for t in range(int(size.max(initial=0))):
                n = int(np.searchsorted(-size, -t, side="left"))
                h[:n] = _step(self.gates[d][x[:n, t]], h[:n], self.recurrence[d])[0]
                side[:n, t] = h[:n] @ self.output[d]
            logits = side if d == 0 else logits + _reversed(side, size)
        p = np.exp(logits + self.bias)
        p /= p.sum(axis=2, keepdims=True)
        p[np.arange(x.shape[1]) >= size[:, None]] = 0
        out = np.empty((len(x), len(self.languages)), np.float32)
        out[order] = p.sum(axis=1)
        return out

    def gradients(self, runs: np.ndarray, size: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean log loss over all bytes."""
        steps, kept, logits = int(size.max()), [], self.bias
        for d, x in enumerate((runs, _reversed(runs, size))):
            h, states = np.zeros((len(x), self.recurrence[d].shape[0]), np.float32), []
            for t in range(steps):
                before = h
                h, *inner = _step(self.gates[d][x[:, t]], h, self.recurrence[d])
                states.append((before, h, *inner))
            kept.append((x, states))
            side = np.stack([s[1] @ self.output[d] for s in states], axis=1)
            logits = logits + (side if d == 0 else _reversed(side, size))
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        p[np.arange(len(p)), :, target] -= 1
        p[np.arange(steps) >= size[:, None]] = 0
        p /= size.sum()
        found = []
        for d, (x, states) in enumerate(kept):
            error = p if d == 0 else _reversed(p, size)
            gates, u, out = (np.zeros_like(w[d]) for w in (self.gates, self.recurrence, self.output))
            back = np.zeros_like(states[0][0])
            for t in range(steps - 1, -1, -1):
                before, h, z, r, c, inner = states[t]
                out += h.T @ error[:, t]
                back = back + error[:, t] @ self.output[d].T
                dc = back * (1 - z) * (1 - c * c)
                dz, dr = back * (before - c) * z * (1 - z), dc * inner * r * (1 - r)
                np.add.at(gates, x[:, t], np.concatenate((dz, dr, dc), axis=1))
                through = np.concatenate((dz, dr, dc * r), axis=1)
                u += before.T @ through
                back = back * z + through @ self.recurrence[d].T
            found.append((gates, u, out))
        return [*(f[i] for i in range(3) for f in found), p.sum(axis=(0, 1))]


def train(texts: list[tuple[bytes, str]], units: int = 8, steps: int = 800, batch: int = 512, seed: int = 5) -> ByteTagger:
    """Fit the network with Adam on the letter runs of labelled texts."""
    languages = sorted({lang for _, lang in texts})
    runs, size, target = [], [], []
    for text, lang in texts:
        _, n, r = letter_runs(np.frombuffer(text, np.uint8))
        runs.append(r)
        size.append(n)
        target.append(np.full(len(n), languages.index(lang)))
    model = ByteTagger.start(languages, units)
    if not texts or not sum(map(len, size)):
        return model
    runs, size, target = map(np.concatenate, (runs, size, target))
    # Every language is drawn equally often.
    places = [np.flatnonzero(target == k) for k in range(len(languages))]
    places = [p for p in places if len(p)]
    draw, rate = np.random.default_rng(seed), 0.01
    first = [np.zeros_like(w) for w in model.parameters()]
    second = [np.zeros_like(w) for w in model.parameters()]
    for step in range(1, steps + 1):
        rows = np.concatenate([draw.choice(p, batch // len(places) + 1) for p in places])
        now = rate * (1 - step / (steps + 1))
        for w, g, m, v in zip(model.parameters(), model.gradients(runs[rows], size[rows], target[rows]), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (now * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def fit(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteTagger:
    """Train on at most ``per_language`` documents of each non-null ``lang``."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND length(text) > 0")
        .select("doc_id", "lang")
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= per_language)
        .select("doc_id")
        .distinct()
    )
    # The sample is bounded, so its ids can go to every task.
    rows = docs.join(F.broadcast(chosen), "doc_id").where("lang IS NOT NULL AND length(text) > 0").select("text", "lang").collect()
    return train(sorted((r["text"].encode(), r["lang"]) for r in rows))


def predict_texts(model: ByteTagger, texts: list[bytes]) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    sizes = np.array([len(t) + 1 for t in texts])
    start, size, runs = letter_runs(np.frombuffer(b"\n".join(texts), np.uint8))
    words = runs.view(np.uint64)
    _, first, where = np.unique(mixed(mixed(words[:, 0]) + words[:, 1]), return_index=True, return_inverse=True)
    parts = [first[i : i + RUNS_AT_ONCE] for i in range(0, len(first), RUNS_AT_ONCE)] or [first]
    found = np.concatenate([model.label(runs[p], size[p]) for p in parts])[where]
    doc = np.searchsorted(np.cumsum(sizes), start, side="right")
    total = np.maximum(1, np.bincount(doc, size, len(texts)))
    mean = np.stack([np.bincount(doc, column, len(texts)) for column in found.T], axis=1) / total[:, None]
    best = mean.argmax(axis=1)
    languages, scores = [], []
    for text, k, row in zip(texts, best, mean, strict=True):
        known = row[k] > 0 and (text.isascii() or any(map(str.isalpha, text.decode())))
        languages.append(model.languages[k] if known else UNKNOWN)
        scores.append(float(min(1.0, row[k])) if known else 0.0)
    return languages, scores


def predict(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """``docs (doc_id, text)`` with ``lang_pred`` and ``score``, from 0 to 1.

    The whole text counts.  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if the model knows no language.  Repeated rows
    are predicted each; further columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, block, size = [], [], [], 0
            for text in batch.column(1):
                block.append(text.as_py() or b"")
                size += len(block[-1])
                if size > BLOCK_BYTES:
                    for out, new in zip((languages, scores), predict_texts(shared.value, block), strict=True):
                        out.extend(new)
                    block, size = [], 0
            if block:
                for out, new in zip((languages, scores), predict_texts(shared.value, block), strict=True):
                    out.extend(new)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
