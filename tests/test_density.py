import math
import random

import pytest

from rowsets import rows
from tessera.operators import crowds, density


def brute_force(pts, r, k):
    near = {i: [j for j, a, b in pts if j != i and math.sqrt((x - a) * (x - a) + (y - b) * (y - b)) < r]
            for i, x, y in pts}
    core = {i for i in near if len(near[i]) >= k}
    cluster = {}
    for i in sorted(core):
        todo = [i] if i not in cluster else []
        while todo:
            j = todo.pop()
            if j not in cluster:
                cluster[j] = i
                todo += [n for n in near[j] if n in core]
    beside = {i: min(cluster[j] for j in near[i] if j in core) for i in near if i not in core and core & set(near[i])}
    return sorted([(i, c, True) for i, c in cluster.items()] + [(i, c, False) for i, c in beside.items()])


@pytest.mark.parametrize("compared", [4096, 3])
def test_clusters_equal_brute_force(spark, monkeypatch, compared):
    """Clumps, a long chain, a ring around a clump, shared places, and groups so far out that doubles are coarse."""
    monkeypatch.setattr(crowds, "MAX_COMPARED", compared)
    rnd = random.Random(9)
    xy = [(rnd.uniform(0, 400), rnd.uniform(0, 400)) for _ in range(350)]
    xy += [(600 + rnd.gauss(0, 4), rnd.gauss(0, 4)) for _ in range(200)]
    xy += [(600 + 60 * math.cos(i / 10), 60 * math.sin(i / 10)) for i in range(63)]
    xy += [(1000.0 + 3 * i, 5.0 * (i % 2)) for i in range(150)]
    xy += [(900.0, 900.0)] * 5 + [(900.0, 910.0), (900.0, 909.99)]
    xy += [(9e13 + 3 * i, 7.0) for i in range(9)] + [(1e16 + 4 * i, 0.0) for i in range(3)] + [(1e300, 1e300)]
    ids = rnd.sample(range(10**6), len(xy))
    pts = [(i, x, y) for i, (x, y) in zip(ids, xy)]
    df = spark.createDataFrame(pts + [(-1, None, 0.0)], "point_id long, x double, y double").repartition(6)
    assert rows(density.density_clusters(df, 10.0, 3)) == brute_force(pts, 10.0, 3)


def test_no_clusters(spark):
    few = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0)], "point_id long, x double, y double")
    assert rows(density.density_clusters(few, 10.0, 3)) == []
    assert rows(density.density_clusters(few.limit(0), 10.0, 3)) == []
