"""Personal data in text: exact formats, and secrets found by boosted trees.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
formats with checks.  Around them, generators propose further spans freely, also
overlapping ones; boosted trees judge each by its format and context, and a
calibrated threshold selects what is redacted.  All of it is DataFrame
expressions; the trees become one too.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.llm.scratch import materialised

# Quantifiers are possessive and matches start at run starts, so that very long
# runs of digits or letters cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
# Items, or characters, that are handled together in long texts.
GROUP = 1024
# Without one of these characters a text has no such match.
NEEDS = {"email": "@", "phone": "+"}

# What may be a secret: a value given to a telling name, and any long token.
PROPOSALS = (
    r"(?i)(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\x20?[=:]\x20?[\"']?[^\s\"']{8,}",
    r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,}+",
)
TELLING_NAME = r"(?i)(password|passwd|pwd|secret|token|key)\W*$"
# Issuer prefixes of access keys: certain positives to learn from.
KNOWN_KEY = r"^(AKIA|ASIA|ghp_|gho_|xox[bp]-|AIza)"

FEATURES = {
    "digit": lambda s, before: s.rlike("[0-9]"),
    "upper": lambda s, before: s.rlike("[A-Z]"),
    "lower": lambda s, before: s.rlike("[a-z]"),
    "mixed": lambda s, before: s.rlike("[0-9][A-Za-z]+[0-9]"),
    "hex": lambda s, before: s.rlike("^[0-9a-fA-F]+$"),
    "long": lambda s, before: F.length(s) >= 32,
    "named": lambda s, before: before.rlike(TELLING_NAME) | s.rlike("[=:]"),
    "joined": lambda s, before: s.rlike("[/_-]"),
}


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,match:string>>")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once for all that happens inside."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_turn(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step(at, item)`` gives for each item, as one array.

    ``step`` returns ``at``, handed on to the next item, and ``out``.  Results are put
    together in two levels, so that long arrays are not copied for every item.
    """
    none = F.transform(F.slice(items, 1, 0), lambda item: step(start, item)["out"])

    def one(acc: Column, item: Column) -> Column:
        done = step(acc["at"], item)
        return F.struct(done["at"].alias("at"), F.concat(acc["outs"], F.array(done["out"])).alias("outs"))

    def many(acc: Column, first: Column) -> Column:
        group = F.aggregate(F.slice(items, first, GROUP), F.struct(acc["at"].alias("at"), none.alias("outs")), one)
        return F.struct(group["at"].alias("at"), F.concat(acc["outs"], F.array(group["outs"])).alias("outs"))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(GROUP))
    empty = F.struct(start.alias("at"), F.slice(F.array(none), 1, 0).alias("outs"))
    return F.aggregate(firsts, empty, many, lambda acc: F.flatten(acc["outs"]))


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{GROUP}}}"), F.lit(0))


def _part(chunks: Column, start: Column, length: Column) -> Column:
    """Characters of a text, found without counting from its beginning."""
    first = F.floor(start / GROUP).cast("int")
    last = F.floor((start + length) / GROUP).cast("int")
    return F.substring(F.array_join(F.slice(chunks, first + 1, last - first + 1), ""), start - first * GROUP + 1, length)


def _located(text: Column, pattern: str) -> Column:
    """All matches as ``start, end, match`` in characters, leftmost and not overlapping."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The pieces between matches give their places; there is one more of them.
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")), lambda p: p["match"].isNotNull())

    def step(at: Column, p: Column) -> Column:
        start = at + F.length(p["gap"])
        end = start + F.length(p["match"])
        return F.struct(end.alias("at"), F.struct(start.alias("start"), end.alias("end"), p["match"].alias("match")).alias("out"))

    return F.when(text.rlike(pattern), _with(pairs, lambda p: _in_turn(p, F.lit(0), step))).otherwise(_no_spans())


def _luhn(digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 0, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    return {
        "email": F.lit(True),
        "ip": match.rlike(IP_PARTS),
        "card": F.when(n.between(16, 19), _luhn(digits)).otherwise(False),
        "phone": n.between(8, 15),
    }[kind]


def _certain(match: Column, before: Column) -> Column:
    """A key of a known issuer, or a value of letters and digits given to a telling name."""
    named = before.rlike(TELLING_NAME) | match.rlike("[=:]")
    return match.rlike(KNOWN_KEY) | (named & match.rlike("[0-9]") & match.rlike("[A-Za-z]"))


def _fixed_format(text: Column, kind: str) -> Column:
    """Valid spans of one kind as ``kind, start, end``."""
    spans = _located(text, PATTERNS[kind])
    if kind in NEEDS:
        spans = F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(_no_spans())
    return F.transform(
        F.filter(spans, lambda s: _valid(kind, s["match"])),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )


def _count_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def propose(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base``, the spans of fixed format, and ``proposals``, possible secrets."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    def judged(s: Column, chunks: Column) -> Column:
        before = _part(chunks, F.greatest(F.lit(0), s["start"] - 16), F.least(F.lit(16), s["start"]))
        bits = [test(s["match"], before).cast("int").alias(name) for name, test in FEATURES.items()]
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), _certain(s["match"], before).alias("known"), *bits)

    found = F.concat(*(_located(text, p) for p in PROPOSALS))
    offers = _with(_chunks(text), lambda chunks: F.transform(found, lambda s: judged(s, chunks)))
    return docs.withColumn("base", F.concat(*(_fixed_format(text, kind) for kind in PATTERNS))).withColumn("proposals", offers)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of two splits each, and the score from which a span is redacted.

    Spans that are known to be secrets need no score.
    """

    trees: tuple[tuple[str, str, tuple[float, float, float, float]], ...]
    threshold: float

    def accepts(self, span: Column) -> Column:
        score = F.lit(0.0)
        for a, b, leaves in self.trees:
            score = score + F.element_at(F.array(*map(F.lit, leaves)), 2 * span[a] + span[b] + 1)
        return span["known"] | (score >= self.threshold)


def fit(proposed: DataFrame, rounds: int = 12, rate: float = 0.5, precision: float = 0.95) -> BoostedTrees:
    """Learn from all proposals which of them look like secrets.

    Access keys with a known issuer prefix and values given to a telling name are
    positive, tokens of letters or digits alone negative, the rest unlabelled.  The features are yes or no, so counts per
    combination, a few hundred rows at any corpus size, hold all that boosting
    needs.  The threshold is the lowest score whose labelled spans reach
    ``precision``.
    """
    names = list(FEATURES)
    plain = (F.col("p.digit") == 0) | (F.col("p.upper") + F.col("p.lower") == 0)
    rows = (
        proposed.select(F.explode("proposals").alias("p"))
        .groupBy(*(F.col(f"p.{n}").alias(n) for n in names))
        .agg(F.count_if("p.known").alias("yes"), F.count_if(~F.col("p.known") & plain).alias("no"))
        .collect()
    )
    x = np.array([[r[n] for n in names] for r in rows], int).reshape(-1, len(names))
    yes, no = (np.array([r[k] for r in rows], float) for k in ("yes", "no"))
    score, trees = np.zeros(len(rows)), []
    weight = yes / max(1.0, yes.sum()), no / max(1.0, no.sum())
    for _ in range(rounds if yes.sum() and no.sum() else 0):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = weight[0] * (1 - p) - weight[1] * p, (weight[0] + weight[1]) * p * (1 - p)
        best = None
        for a, b in itertools.combinations(range(len(names)), 2):
            leaf = 2 * x[:, a] + x[:, b]
            g, h = np.bincount(leaf, gradient, 4), np.bincount(leaf, curve, 4) + 0.01
            gain = float((g * g / h).sum())
            if best is None or gain > best[0] + 1e-12:
                best = gain, a, b, rate * g / h, leaf
        _, a, b, leaves, leaf = best
        trees.append((names[a], names[b], tuple(float(v) for v in leaves)))
        score += leaves[leaf]
    threshold = float("inf")
    for s in sorted(set(score[yes > 0]) if trees else (), reverse=True):
        above = score >= s - 1e-9
        if yes[above].sum() < precision * (yes[above].sum() + no[above].sum()):
            break
        threshold = float(s) - 1e-9
    # Spans that look no different from ordinary tokens stay.
    return BoostedTrees(tuple(trees), max(threshold, 0.0))


def personal_spans(proposed: DataFrame, model: BoostedTrees) -> Column:
    """All spans to redact as ``kind, start, end``: fixed formats by kind, then secrets."""
    accepted = F.filter("proposals", model.accepts)
    secrets = F.transform(accepted, lambda s: F.struct(F.lit("secret").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.concat("base", F.array_sort(F.array_distinct(secrets)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of ``docs (doc_id, text)``, a row per document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.  Spans
    are written ``kind:start:end`` in characters, end exclusive, ordered by kind
    and start; ``base_sha256`` covers those of the four fixed formats.  Null and
    empty texts have none, repeated rows are reported each, further columns are
    not read, and without any proposals no secrets are reported.
    """
    found = materialised(propose(docs.select("doc_id", "text")).drop("text"), "personal-data")
    counts = [_count_of(kind) for kind in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(personal_spans(found, fit(found))).alias("spans")
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in brackets.

    Of overlapping spans the first names the replacement and all are covered.
    A null text stays null.  Other columns stay as they are, whatever their names.
    """
    names = [c if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)]
    found = materialised(propose(docs.toDF(*names)), "proposed")
    spans = F.array_sort(
        F.transform(personal_spans(found, fit(found)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def cleaned(chunks: Column, spans: Column) -> Column:
        def step(at: Column, s: Column) -> Column:
            kept = F.concat(_part(chunks, at, s["start"] - at), F.lit("["), s["kind"], F.lit("]"))
            out = F.when(s["start"] < at, F.lit("")).otherwise(kept)
            return F.struct(F.greatest(at, s["end"]).alias("at"), out.alias("out"))

        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(_in_turn(spans, F.lit(0), step), ""), _part(chunks, last, F.length("text") - last))

    clean = _with(spans, lambda spans: _with(_chunks(F.col("text")), lambda chunks: cleaned(chunks, spans)))
    return found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))).select(*names).toDF(*docs.columns)
