"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tessera.llm import vectors


def brute_force(rows):
    usable = {i: np.array(v, float) for i, v in rows
              if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(list(usable))
    x = np.stack([usable[i].astype(np.float32).astype(float) for i in ids])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= vectors.MIN_COSINE
    np.fill_diagonal(linked, False)
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(linked, label, label.max()).min(axis=1))
        if (new == label).all():
            break
        label = new
    out = {i: (0, i) for i, _ in rows}
    return out | {int(i): (int(n), int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}


@pytest.mark.parametrize("block,cell", [(vectors.BLOCK, vectors.CELL), (40, 32)])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, block, cell):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "CELL", cell)
    rng, rows = np.random.default_rng(4), []
    for group in range(60):
        centre = rng.standard_normal(16)
        for _ in range([1, 2, 5, 150][group % 4 if group < 8 else group % 3]):
            noise = rng.choice([0, 0.05, 0.12])
            rows.append((int(rng.integers(10**12)), (centre + noise * rng.standard_normal(16)).tolist()))
    rows += [(1, None), (2, []), (3, [0.0] * 16), (4, [1.0] * 15 + [None]), (5, [float("nan")] * 16),
             (6, [float("inf")] + [1.0] * 15), (7, [1.0] * 3), (8, rows[0][1]), (9, rows[0][1])]
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows],
                               "vec_id long, embedding array<float>, key int, component string").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(df).collect()}
    expected = brute_force(rows)
    assert set(got) == set(expected)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in expected.values()) > 0
    assert sum(got[i] == expected[i] for i in got) >= 0.97 * len(got)
    assert all(got[i][0] <= expected[i][0] for i in got)


def test_lone_pairs_are_found_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 8)  # as many planes as a large table has
    rng, pairs = np.random.default_rng(5), 2000
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = unit(rng.standard_normal((pairs, 64))), rng.standard_normal((pairs, 64))
    b = 0.91 * a + np.sqrt(1 - 0.91 ** 2) * unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    group = rng.standard_normal(64) + 0.05 * rng.standard_normal((1500, 64))
    rows = list(enumerate(np.concatenate([a, b, group]).tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(8)
    got = {r.vec_id: r.component_id for r in vectors.near_duplicates(df).collect()}
    assert sum(got[i + pairs] == i for i in range(pairs)) >= 0.97 * pairs


def test_rarer_lengths_and_repeated_rows(spark):
    rows = [(i, [float(i), 1.0, 0.0]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [1.0] * 4)]
    rows += [(1, [1.0, 1.0, 0.0])] * 2 + [(11, [2.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in vectors.near_duplicates(df).collect())
    # 1, 2, 3 and 4 lie 18.4, 8.1 and 4.4 degrees apart; 0.9 is the cosine of 25.8 degrees.
    assert got == sorted([(0, 0, 0, True), (1, 1, 1, True), (2, 3, 1, False), (3, 2, 1, False), (4, 2, 1, False),
                          (10, 1, 10, True), (11, 1, 10, False), (12, 0, 12, True)]
                         + [(1, 1, 1, True)] * 2 + [(11, 1, 10, False)])


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicates(none).count() == 0
    assert [tuple(r) for r in vectors.near_duplicates(
        spark.createDataFrame([(3, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()] == [(3, 0, 3, True)]
