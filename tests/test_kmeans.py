from rowsets import rows
from tessera.operators import kmeans as km
from test_neighbors import SAMPLE


def _points(spark, pts):
    return spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double")


def test_ties_empty_clusters_and_duplicate_seeds(spark):
    p = _points(spark, [(0, 0), (2, 0), (4, 0)])
    model = km.kmeans(p, [(0, 1.0, 0.0), (1, 3.0, 0.0), (2, 100.0, 100.0), (3, 1.0, 0.0)])
    assert model.history[0] == [(0, 1.0, 0.0, 2), (1, 4.0, 0.0, 1)]
    assert model.centroids == [(0, 1.0, 0.0), (1, 4.0, 0.0)]
    assert model.converged and model.steps == 2


def _sums(model):
    return {c: (round(x * n), round(y * n), n) for c, x, y, n in model.history[-1]}


def test_sample_point_runs(spark):
    p = _points(spark, SAMPLE)
    m = km.kmeans(p, [(0, 14.0, 20.0), (1, 194.0, 180.0)])
    assert _sums(m) == {0: (700, 643, 15), 1: (1332, 1364, 10)} and m.steps == 3
    m = km.kmeans(p, [(0, 14.0, 20.0), (1, 20.0, 2.0), (2, 30.0, 20.0)])
    assert _sums(m) == {0: (286, 409, 9), 1: (414, 234, 6), 2: (1332, 1364, 10)} and m.steps == 5
    m = km.kmeans(p, [(0, -100.0, -100.0), (1, -100.0, 100.0), (2, 100.0, -100.0),
                      (3, 100.0, 100.0)])
    assert _sums(m) == {3: (2032, 2007, 25)} and m.steps == 2


def test_models_in_lock_step_equal_single_runs(spark):
    p = _points(spark, SAMPLE)
    seeds = {"a": [(0, 14.0, 20.0), (1, 194.0, 180.0)], "b": [(0, 14.0, 20.0), (1, 20.0, 2.0),
                                                               (2, 30.0, 20.0)]}
    together = km.kmeans_models(p, seeds)
    for m in together:
        alone = km.kmeans(p, seeds[m.name])
        assert (m.history, m.steps, m.converged) == (alone.history, alone.steps, alone.converged)


def test_cost_never_rises_and_fixed_steps_run_to_the_end(spark):
    p = _points(spark, SAMPLE)
    seeds = [(0, 14.0, 20.0), (1, 20.0, 2.0), (2, 30.0, 20.0)]
    m = km.kmeans(p, seeds)
    costs = km.costs(p, [seeds] + [[(c, a, b) for c, a, b, _ in s] for s in m.history])
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    fixed = km.kmeans(p, seeds, max_steps=6, tol=None)
    assert fixed.steps == 6 and not fixed.converged


def test_nearest_centroid_matches_brute_force(spark):
    pts = SAMPLE
    cents = [(0, 50.0, 50.0), (1, 150.0, 150.0), (2, 100.0, 100.0), (3, 50.0, 50.0)]
    got = rows(km.nearest_centroid(_points(spark, pts), cents), "x", "y", "cluster_id")
    expect = sorted((float(a), float(b), min(cents, key=lambda c: (((a - c[1]) ** 2 + (b - c[2]) ** 2) ** 0.5, c[0]))[0])
                    for a, b in pts)
    assert got == expect


def test_many_centroids_use_the_array_form(spark):
    import random
    rnd = random.Random(2)
    cents = [(i, float(rnd.randint(0, 300)), float(rnd.randint(0, 300))) for i in range(90)]
    cents.append((90, cents[5][1], cents[5][2]))                 # a tie with centroid 5
    pts = [(float(rnd.randint(0, 300)), float(rnd.randint(0, 300))) for _ in range(300)]
    pts.append((cents[5][1], cents[5][2]))
    got = rows(km.nearest_centroid(_points(spark, pts), cents), "x", "y", "cluster_id")
    expect = sorted((a, b, min(cents, key=lambda c: (((a - c[1]) ** 2 + (b - c[2]) ** 2) ** 0.5, c[0]))[0])
                    for a, b in pts)
    assert got == expect
