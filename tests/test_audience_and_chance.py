"""Audiences and chance triangles against plain loops over small random graphs."""

import itertools

import numpy as np

from arcflow.operators import chance
from tests.conftest import edges_df


def _simple(pairs):
    return {(a, b) for a, b in pairs if a != b}


def _triangles(edges, n):
    a = np.zeros((n, n))
    a[tuple(np.array(sorted(edges)).T)] = 1
    return np.trace(a @ a @ a) / 3


def test_chance_triangles_of_tiny_graphs(spark):
    """All graphs with the same degrees are listed."""
    rng = np.random.default_rng(2)
    n, places = 5, list(itertools.permutations(range(5), 2))
    for size in (3, 8, 11, 14, 20):
        edges = [places[i] for i in rng.choice(len(places), size, replace=False)]
        degrees = np.bincount([a for a, _ in edges], minlength=n).tolist(), np.bincount([b for _, b in edges], minlength=n).tolist()
        counts = []
        for other in itertools.combinations(places, size):
            if [sum(a == v for a, _ in other) for v in range(n)] == degrees[0] and [sum(b == v for _, b in other) for v in range(n)] == degrees[1]:
                counts.append(_triangles(other, n))
        row = chance.triangles_by_chance(edges_df(spark, edges + edges[:1] + [(0, 0)])).first()
        assert row["triangles"] == _triangles(edges, n)
        mean = float(np.mean(counts))
        assert abs(row["chance_triangles"] - mean) < max(1.0, 0.1 * mean)
    assert tuple(chance.triangles_by_chance(edges_df(spark, [])).first()) == (0, 0.0)


def test_chance_triangles_with_hubs(spark):
    """The mean over graphs that random exchanges of edge ends give."""
    rng = np.random.default_rng(3)
    n = 400
    weight = 1 / np.arange(1, n + 1) ** 0.8
    ends = rng.choice(n, (4000, 2), p=weight / weight.sum())
    # Nearly everyone follows vertex 0, which follows many.
    edges = sorted(_simple(ends.tolist()) | {(v, 0) for v in range(1, 350)} | {(0, v) for v in range(100, 180)})
    row = chance.triangles_by_chance(edges_df(spark, edges)).first()
    now, present, counts = list(edges), set(edges), []
    for step in range(1, 400_001):
        i, j = rng.integers(0, len(now), 2) if step % 1000 == 1 else picks[step % 1000]
        if step % 1000 == 1:
            picks = rng.integers(0, len(now), (1000, 2)).tolist()
        (a, b), (c, d) = now[i], now[j]
        if a != d and c != b and (a, d) not in present and (c, b) not in present:
            present -= {(a, b), (c, d)}
            present |= {(a, d), (c, b)}
            now[i], now[j] = (a, d), (c, b)
        if step > 100_000 and step % 10_000 == 0:
            counts.append(_triangles(present, n))
    assert abs(row["chance_triangles"] - np.mean(counts)) < 0.05 * np.mean(counts)
