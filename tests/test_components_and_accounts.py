"""Components, triangle groups, influence and suggestions beside plain versions."""

import random
from collections import Counter

import numpy as np
import pytest

from arcflow.operators import components
from arcflow.operators import triangles as T
from tests.conftest import edges_df


def graph(seed, n=60, m=110):
    rng = random.Random(seed)
    rows = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
    return rows + [(rng.randrange(n), 0) for _ in range(n // 2)] + rows[:9] + [(5, 5), (99, 99), (-7, 5_000_000_000)]


def reached(rows):
    """All that each vertex reaches, itself included."""
    after = {v: {v} for e in rows for v in e}
    grown = True
    while grown:
        grown = False
        for a, b in rows:
            if not after[b] <= after[a]:
                after[a] |= after[b]
                grown = True
    return after


@pytest.mark.parametrize("seed", [1, 2])
def test_strong_components(spark, seed):
    rows = graph(seed)
    after = reached(rows)
    expected = {v: min(w for w in after[v] if v in after[w]) for v in after}
    assert len(set(expected.values())) < len(expected) - 5
    for turned in (rows, [(b, a) for a, b in rows]):
        assert dict(map(tuple, components.strong_components(edges_df(spark, turned)).collect())) == expected


def test_strong_components_of_long_cycle_and_chain(spark):
    cycle = [(i + 1, i) for i in range(1, 60)] + [(1, 60)]
    chain = [(i, i + 1) for i in range(60, 100)]
    got = dict(map(tuple, components.strong_components(edges_df(spark, cycle + chain)).collect()))
    assert got == {v: 1 if v <= 60 else v for v in range(1, 101)}
    assert components.strong_components(edges_df(spark, [])).count() == 0


def test_few_edges_are_left_around_a_hub(spark):
    ring = [(i, 0) for i in range(1, 9)] + [(0, i) for i in range(1, 9)] + [(1, 2), (2, 3)]
    near, left = components._around_hub(edges_df(spark, [*ring, (8, 20), (20, 21), (30, 1), (40, 41)]))
    assert {tuple(r) for r in near.collect()} == {(i, 0) for i in range(9)}
    assert sorted(map(tuple, left.collect())) == [(0, 20), (20, 21), (30, 0), (40, 41)]


def test_triangle_groups(spark):
    e = edges_df(spark, graph(3, n=25, m=160))
    triangles = [tuple(r) for r in T.list_triangles(e).collect()]
    groups = [({(a, b), (b, c), (c, a)}, [(a, b, c)]) for a, b, c in triangles]
    merged = []
    for sides, members in groups:
        for other in [g for g in merged if g[0] & sides]:
            merged.remove(other)
            sides, members = sides | other[0], members + other[1]
        merged.append((sides, members))
    expected = Counter((*min(sides), v) for sides, members in merged for t in members for v in t)
    got = components.triangle_groups(e).collect()
    assert {tuple(r)[:3]: r["triangles"] for r in got} == expected and len(merged) > 2
    per_vertex = Counter()
    for r in got:
        per_vertex[r["vertex"]] += r["triangles"]
    assert per_vertex == {r["vertex"]: r["triangles"] for r in T.triangles_per_vertex(e).collect()}
    assert components.triangle_groups(edges_df(spark, [(1, 2), (2, 1)])).count() == 0


def test_linked_sets_take_few_links_after_the_first_steps(spark, monkeypatch):
    rng = np.random.default_rng(3)
    ids = rng.permutation(4000).tolist()
    chain = list(zip(ids[:3000], ids[1:3001], strict=True)) + [(ids[3500], i) for i in ids[3501:]] + [(ids[3200], ids[3200])]
    sizes, write = [], components.materialised
    monkeypatch.setattr(components, "materialised", lambda df, name: sizes.append(write(df, name)) or sizes[-1])
    label = {r["vertex"]: r["label"] for r in components.linked_sets(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    sets = [{label.get(v, v) for v in part} for part in (ids[:3001], ids[3500:], [ids[3200]])]
    assert all(len(s) == 1 for s in sets) and len(set.union(*sets)) == 3
    assert sum(df.count() for df in sizes) < 10 * len(chain)
