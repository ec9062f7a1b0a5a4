"""Best matches and hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest

from tessera.llm import best_matches, hard_negatives, vector_scores
from tests.rowsets import rows


def whole(vectors):
    """Usable (vec_id, label, whole-number vector) rows, each once."""
    return {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in vectors
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}


def product(a, b):
    return min(max(sum(x * y for x, y in zip(a, b)), 1 - 2**63), 2**63 - 1)


def once(found, k):
    """The first k (id, score) by score and id, each id once."""
    top = {}
    for i, s in found:
        top[i] = max(s, top.get(i, s))
    return sorted(top.items(), key=lambda r: (-r[1], r[0]))[:k]


def expected_matches(vectors, step, k):
    usable = whole(vectors)
    return sorted((q, rank, i, s) for q, _, x in usable if q % step == 0 for rank, (i, s) in enumerate(
        once([(i, product(x, y)) for i, _, y in usable if i != q and len(x) == len(y)], k), 1))


def expected_negatives(vectors, step, k):
    usable, out = whole(vectors), []
    for a, label, x in usable:
        if a % step == 0:
            scored = [(i, other, product(x, y)) for i, other, y in usable if len(x) == len(y)]
            for p, high in once([(i, s) for i, other, s in scored if other == label and i != a], k):
                near = [(i, s) for i, other, s in scored if other != label and 80 * high <= 100 * s <= 100 * high]
                out += [(a, p, rank, i, high, s) for rank, (i, s) in enumerate(once(near, k), 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Groups around centres, coarse values with many ties, repeated rows, odd rows and other lengths."""
    rng, out = np.random.default_rng(8), []
    for centre in rng.standard_normal((12, 6)):
        for _ in range(30):
            out.append((len(out), int(rng.integers(4)), (centre + 0.2 * rng.standard_normal(6)).tolist()))
    out += [(len(out) + i, int(rng.integers(4)), rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(200)]
    out += [(5000 + i, i % 2, rng.standard_normal(3).tolist()) for i in range(30)]
    out += out[:40] * 3
    out += [(6000, 1, None), (6020, 1, [None] * 6), (6040, 1, [float("nan")] + [1.0] * 5), (6060, 2, []),
            (6061, 2, []), (6080, 1, [float("inf")] * 6), (6100, 0, [0.0] * 6), (None, 1, [1.0] * 6),
            (6120, 1, [1e15, 1.0, 0.0, 0.0, 0.0, 0.0])]
    return out


def table(spark, vectors):
    return spark.createDataFrame([(i, None, v, label) for i, label, v in vectors],
                                 "vec_id long, score string, embedding array<double>, label int").repartition(5)


@pytest.mark.parametrize("queries,pairs", [(1024, 4_000_000), (7, 900)])
def test_both_equal_brute_force(spark, monkeypatch, vectors, queries, pairs):
    monkeypatch.setattr(vector_scores, "QUERIES", queries)
    monkeypatch.setattr(vector_scores, "PAIRS_PER_CELL", pairs)
    monkeypatch.setattr(vector_scores, "SLICE", 64)
    df = table(spark, vectors)
    some = df.filter("vec_id % 20 = 0")
    assert rows(best_matches.best_matches(some, df)) == expected_matches(vectors, 20, 5)
    assert rows(hard_negatives.hard_negatives(some, df)) == expected_negatives(vectors, 20, 5)


def test_bounds_spare_most_scores(spark, monkeypatch):
    """Where vectors lie in groups, pivots and the tree rule out most of them."""
    rng, scored = np.random.default_rng(2), []
    x = np.floor(256 * (rng.standard_normal((40, 8)).repeat(50, axis=0) + 0.01 * rng.standard_normal((2000, 8))))
    asked = vector_scores.Vectors(np.arange(0, 2000, 50), np.arange(40), [[]] * 40, x[::50])
    far = vector_scores.distances(x, asked.x[:32])
    bounds = best_matches._bounds(asked.x, x, far[::50], far)
    exact = vector_scores.scores(asked.x, x)
    assert (bounds >= exact).all()
    fifth = np.sort(exact, axis=1)[:, -5]
    assert (bounds >= fifth[:, None]).mean() < 0.2

    others = vector_scores.Vectors(np.arange(2000), np.zeros(2000), [], x)

    def wanted(i, low, high):
        assert (low <= exact[i]).all() and (high >= exact[i]).all()
        return high >= fifth[i]

    for i, places, score in hard_negatives._scored(asked, hard_negatives.spanning_tree(asked.x), others, wanted):
        assert (score == exact[i, places]).all()
        scored.append(len(places))
    assert sum(scored) < 0.7 * 40 * 2000


def test_no_vectors(spark):
    none = table(spark, [])
    assert rows(best_matches.best_matches(none, none)) == []
    assert rows(hard_negatives.hard_negatives(none, none)) == []
    one = table(spark, [(0, 1, [1.0, 2.0])])
    assert rows(best_matches.best_matches(one, one)) == []


def test_stored_matches_cover_every_query(spark, data_root):
    found = best_matches.stored_best_matches(spark, f"{data_root}/sf0.001").collect()
    stored = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()
    assert sorted(tuple(r) for r in found) == expected_matches([(r.vec_id, 0, r.embedding) for r in stored], 50, 5)
