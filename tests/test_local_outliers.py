import math
import random

import pytest

from rowsets import rows
from tessera.operators.local_outliers import local_outlier_factor


def brute_force(pts, k):
    apart = {i: {j: math.sqrt((x - a) * (x - a) + (y - b) * (y - b)) for j, a, b in pts if j != i} for i, x, y in pts}
    span = {i: sorted(d.values())[k - 1] for i, d in apart.items()}
    near = {i: [j for j in d if d[j] <= span[i]] for i, d in apart.items()}
    reach = {i: sum(max(apart[i][j], span[j]) for j in near[i]) / len(near[i]) for i in near}
    density = {i: 1 / r if r else math.inf for i, r in reach.items()}
    return {i: (len(near[i]), 1.0 if density[i] == math.inf
                else sum(density[j] for j in near[i]) / len(near[i]) / density[i]) for i in near}


def test_factors_equal_brute_force(spark):
    """A tight clump, loose points, a lattice with many ties, shared places and points far away."""
    rnd = random.Random(4)
    xy = [(rnd.gauss(50, 1e-3), rnd.gauss(50, 1e-3)) for _ in range(150)]
    xy += [(rnd.uniform(-500, 500), rnd.uniform(-500, 500)) for _ in range(150)]
    xy += [(float(i % 12), float(i // 12)) for i in range(140)]
    xy += [(700.0, 300.0)] * 40 + [(700.5, 300.0), (5.0, 5.0), (5.0, 5.0), (1e7, 0.0), (-1e7, 1e7), (1e16, 3.0)]
    pts = [(i * 7 % 1009, x, y) for i, (x, y) in enumerate(xy)]
    df = spark.createDataFrame([(*p, 1) for p in pts] + [(5000, None, 1.0, 1), (5001, float("nan"), 1.0, 1)],
                               "point_id long, x double, y double, n int")
    got = {i: (n, f) for i, n, f in rows(local_outlier_factor(df, 3))}
    want = brute_force(pts, 3)
    assert got.keys() == want.keys()
    for i in want:
        assert got[i][0] == want[i][0] and got[i][1] == pytest.approx(want[i][1], rel=1e-9), i


def test_too_few_points_have_no_factor(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 0.0, 0.0)], "point_id long, x double, y double")
    assert rows(local_outlier_factor(df, 3)) == rows(local_outlier_factor(df.limit(0), 3)) == []
    assert rows(local_outlier_factor(df, 2)) == [(1, 2, 1.0), (2, 2, 1.0), (3, 2, 1.0)]
