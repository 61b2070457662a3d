"""Source mixes, whitened vectors and hard negatives beside plain versions of them."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arcflow.llm import curriculum, hard_negatives, whitening

SCHEDULES = [[(0, 4), (0.5, 4), (1, 0)], [(0, 1), (1, 1)]]


def filled(sizes, weights, total, repeats):
    """Share ``total`` by weight, again and again, until no source has too much."""
    targets, open_ = {}, set(sizes)
    while open_:
        left = total - sum(targets.values())
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * level > repeats * sizes[s]}
        if not over:
            return targets | {s: weights[s] * level for s in open_}
        targets |= {s: repeats * sizes[s] for s in over}
        open_ -= over
    return targets


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(curriculum, "BUCKET_ROWS", 40)
    draw = np.random.default_rng(5)
    rows = [(i, "hot" if i % 3 else None if i % 2 else f"s{i % 5}", "word \t" * int(draw.integers(0, 50))) for i in range(600)]
    rows += [(1000, "empty", None), (1001, "empty", "  "), (7, "hot", "one two"), (7, "hot", "one two")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, source string, text string, taken int")
    mixed = curriculum.mix(docs, SCHEDULES, share=1.5).collect()
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in mixed) == Counter((i, s, len((t or "").split())) for i, s, t in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] >= r["size"]
        assert len(r["positions"]) == -(-r["taken"] // max(r["size"], 1))
    turns = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3.0, 1.0)[i % 2] for i, s in enumerate(turns)}
    expected = filled(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for r in mixed:
        assert r["target"] == pytest.approx(expected[r["source"]])
    assert all(abs(taken[s] - expected[s]) <= 0.5 + 1e-6 for s in sizes)
    again = curriculum.mix(docs.repartition(7), SCHEDULES, share=1.5).collect()
    assert again == mixed
    firsts = [r["positions"][0] if r["positions"] else 2 for r in mixed]
    assert firsts == sorted(firsts)


def test_positions_follow_the_schedule(spark):
    docs = spark.createDataFrame([(i, "a", "w") for i in range(2000)], "doc_id bigint, source string, text string")
    order = curriculum.training_order(curriculum.mix(docs, [SCHEDULES[0]]))
    at = np.array([r["position"] for r in order.collect()])
    # The weight is 2 in the first half, and 0.75 and 0.25 in the quarters after it.
    for progress, part in ((0.5, 2 / 3), (0.75, 2 / 3 + 1 / 4), (1.0, 1.0)):
        assert (at <= progress).mean() == pytest.approx(part, abs=0.001)
    assert order.agg(F.sum("words")).first()[0] == 2000


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, text string")
    assert curriculum.mix(empty, SCHEDULES).count() == 0
    silent = spark.createDataFrame([(1, None, None), (2, "a", "")], empty.schema)
    assert [(r["target"], r["taken"], r["positions"]) for r in curriculum.mix(silent, SCHEDULES).collect()] == [(0, 0, [])] * 2
    with pytest.raises(ValueError):
        curriculum.mix(silent, [[(0, 0), (1, 0)]])


ODD_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]


def whole(rows, width):
    return np.array([np.floor(np.float32(v).astype(float) * 256).tolist() + [0] * (width - len(v)) for v in rows])


def test_whitening_matches_full_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(300, 12)) * np.linspace(0.1, 1, 12)]
    vectors += [vectors[0]] * 40 + [[0.5]]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *ODD_VECTORS])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n int")).collect()
    x = whole(vectors, 12)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / values[::-1][:4] ** 0.5
    found = np.zeros_like(expected)
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == int(((len(fit) * x[r["vec_id"]] - fit.sum(axis=0)) ** 2).sum())
    assert len(got) == 4 * len(vectors) and {r["n"] for r in got} == {len(fit)}
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-10
    assert [got[i]["explained"] for i in range(4)] == pytest.approx(values[::-1][:4] / values.sum())
    assert max(r["identity_error"] for r in got) < 1e-12


def test_whitening_of_few_directions(spark):
    schema = "vec_id bigint, embedding array<float>"
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)]
    got = whitening.whiten(spark.createDataFrame(line, schema)).collect()
    assert len(got) == 9 and {r["component"] for r in got} == {1}
    assert np.var([r["whitened"] for r in got]) == pytest.approx(1)
    for rows in ([], line[:1] * 3, [(1, None)], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0


def test_hard_negatives_match_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(6, 10))
    rows = [(i, [float(x) for x in centres[i % 6] + draw.normal(0, 0.5, 10)], int(i % 6 if i % 5 else i % 4)) for i in range(500)]
    rows += [(500 + i, rows[i % 2][1], i % 3) for i in range(60)] + [(600, [2.0], 1)]
    odd = [(700 + 20 * i, v, 1) for i, v in enumerate(ODD_VECTORS)] + [(800, [1.0], None), (None, [1.0], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<float>, label int, rank string")
    got = sorted(tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 20 == 0).collect())
    ids, labels, x = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), whole([r[1] for r in rows], 10).astype(int)
    expected = []
    for a in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[a]
        order = [j for j in np.lexsort((ids, -scores)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            near = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            expected += [tuple(map(int, (ids[a], ids[p], n + 1, ids[j], scores[p], scores[j]))) for n, j in enumerate(near)]
    assert got == sorted(expected) and len(got) > 100
    twice = table.union(table.where("vec_id = 40"))
    assert [tuple(r) for r in hard_negatives.mine(twice, F.col("vec_id") == 40).orderBy("positive_id", "rank").collect()] == [r for r in got if r[0] == 40]
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_packed_tree_bounds_hold():
    draw = np.random.default_rng(8)
    rows, anchors = draw.normal(size=(300, 5)), draw.normal(size=(7, 5))
    tree = hard_negatives.PackedTree(rows, leaf=10)
    assert sorted(np.concatenate(tree.leaves)) == list(range(300)) and max(map(len, tree.leaves)) <= 10
    least, most = tree.products(anchors)
    for node, part in enumerate(tree.leaves):
        scores = anchors @ rows[part].T
        assert (least[:, node] <= scores.min(axis=1) + 1e-9).all() and (most[:, node] >= scores.max(axis=1) - 1e-9).all()
    assert (most[:, -1] >= most.max(axis=1)).all()
