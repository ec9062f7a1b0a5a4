import math
import random

import pytest

from rowsets import rows
from tessera.operators import nearest


def brute_force(pts, k):
    out = []
    for i, x, y in pts:
        others = sorted((math.sqrt((x - a) * (x - a) + (y - b) * (y - b)), j) for j, a, b in pts if j != i)
        out += [(i, rank, j, d) for rank, (d, j) in enumerate(others[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("crowd,last", [(32, 100), (4, 30)])
def test_nearest_equal_brute_force(spark, monkeypatch, crowd, last):
    """A tight clump, a loose one with a point just beside it, shared places, and points far away."""
    monkeypatch.setattr(nearest, "CROWD", crowd)
    monkeypatch.setattr(nearest, "LAST", last)
    rnd = random.Random(6)
    xy = [(rnd.gauss(50, 1e-3), rnd.gauss(50, 1e-3)) for _ in range(150)]
    xy += [(rnd.uniform(0, 1000), rnd.uniform(0, 1000)) for _ in range(250)]
    xy += [(float(rnd.randrange(12)), float(rnd.randrange(12))) for _ in range(150)]
    xy += [(700.0, 300.0)] * 40 + [(52.0, 50.0), (1e7, 0.0), (-1e7, 1e7), (1e16, 3.0), (1e7, 0.5), (-3e4, 9.0)]
    pts = [(i * 7 % 1009, x, y) for i, (x, y) in enumerate(xy)]
    df = spark.createDataFrame([(*p, "clash") for p in pts] + [(5000, None, 1.0, ""), (5001, float("nan"), 1.0, "")],
                               "point_id long, x double, y double, near string")
    assert rows(nearest.nearest_points(df, 3)) == brute_force(pts, 3)


def test_few_points(spark):
    schema = "point_id long, x double, y double"
    assert rows(nearest.nearest_points(spark.createDataFrame([], schema), 3)) == []
    assert rows(nearest.nearest_points(spark.createDataFrame([(1, 0.0, 0.0)], schema), 3)) == []
    two = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0)], schema)
    assert rows(nearest.nearest_points(two, 3)) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    with pytest.raises(ValueError):
        nearest.nearest_points(two, 0)


def test_zeros_of_either_sign_are_one_place(spark):
    """A point without a key has no rows and is nobody's neighbour."""
    pts = [(1, 0.0, 0.0), (2, -0.0, 0.0), (3, 0.0, -0.0), (None, 0.0, 0.0), (4, 3.0, 4.0), (None, 6.0, 8.0)]
    found = nearest.nearest_points(spark.createDataFrame(pts, "point_id long, x double, y double"), 2, with_place=True)
    assert rows(found, "point_id", "rank", "other_point_id", "distance") == brute_force([p for p in pts if p[0]], 2)
    assert rows(found.filter("point_id = 4"), "x", "y") == [(3.0, 4.0)] * 2


def test_pairs_of_searching_places_are_not_shuffled(spark):
    """Only the two sides of the join move; the nearest are chosen where the pairs were made."""
    places = spark.createDataFrame([(float(i), 0.0, [i]) for i in range(50)], "nx double, ny double, keys array<long>")
    searching = places.withColumnsRenamed({"nx": "hx", "ny": "hy", "keys": "own"})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = nearest._within(searching, places, 10.0, 3, few=False)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2
        assert found.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
