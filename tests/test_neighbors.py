import math
import random

import pytest

from rowsets import rows
from tessera.operators import neighbors as nb

# A sample of 25 points with integer coordinates.
SAMPLE = [(14, 20), (20, 2), (30, 20), (46, 44), (11, 18), (76, 49), (78, 61), (64, 50), (62, 20),
          (34, 84), (41, 68), (40, 80), (65, 12), (50, 73), (69, 42), (106, 133), (126, 116),
          (150, 129), (95, 106), (131, 104), (194, 180), (122, 103), (166, 149), (114, 174),
          (128, 170)]
# Outliers of the sample for (r, k), computed by hand-checked brute force.
SAMPLE_OUTLIERS = {
    (20, 1): {(95, 106), (106, 133), (150, 129), (166, 149), (194, 180)},
    (30, 2): {(65, 12), (114, 174), (128, 170), (166, 149), (194, 180)},
    (50, 3): {(114, 174), (194, 180)},
}
# Edge cases at r = 5: exactly r apart, coincident rows, a pair across zero, an isolated row.
EDGE = [(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 50.0, 50.0), (4, 50.0, 50.0), (5, -1.0, 100.0),
        (6, 1.0, 100.0), (7, 200.0, 200.0)]


def _points(spark, pts):
    return spark.createDataFrame(pts, "point_id long, x double, y double")


def _sample(spark):
    return _points(spark, [(i, float(a), float(b)) for i, (a, b) in enumerate(SAMPLE)])


def brute_counts(pts, r):
    return {a: sum(1 for b, bx, by in pts if b != a and math.sqrt((ax - bx) ** 2 + (ay - by) ** 2) < r)
            for a, ax, ay in pts}


def test_edge_counts_and_k(spark):
    p = _points(spark, EDGE)
    counts = dict(rows(nb.neighbor_counts(p, 5.0), "point_id", "neighbors"))
    assert counts == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1, 7: 0}
    assert nb.distance_outliers(p, 5.0, 0).count() == 0
    assert {t[0] for t in rows(nb.distance_outliers(p, 5.0, 1), "point_id")} == {1, 2, 7}
    assert nb.distance_outliers(p, 5.0, 2).count() == 7


def test_sample_points_known_answers(spark):
    p = _sample(spark)
    assert nb.distance_outliers(p, 10.0, 3).count() == 25
    for (r, k), expected in SAMPLE_OUTLIERS.items():
        got = {(int(x), int(y)) for x, y in rows(nb.distance_outliers(p, float(r), k), "x", "y")}
        assert got == expected, (r, k)


def _random_points(seed, n=500):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i % 10 == 0 and pts:
            _, x, y = pts[rnd.randrange(len(pts))]           # coincident with an earlier point
        elif i % 3 == 0:
            x, y = rnd.uniform(-30, 30), rnd.uniform(-30, 30)  # dense, across zero
        else:
            x, y = float(rnd.randint(-200, 200)), float(rnd.randint(-200, 200))
        pts.append((i, x, y))
    return pts


@pytest.mark.parametrize("hint", [None, 20])
def test_counts_pairs_and_outliers_equal_brute_force(spark, hint):
    pts = _random_points(3)
    p = _points(spark, pts)
    expected = brute_counts(pts, 7.5)
    got = dict(rows(nb.neighbor_counts(p, 7.5, rows_per_task_hint=hint), "point_id", "neighbors"))
    assert got == expected
    pairs = rows(nb.radius_self_join(p, 7.5, rows_per_task_hint=hint), "point_id", "other_point_id")
    assert len(pairs) == sum(expected.values())
    assert set(pairs) == {(b, a) for a, b in pairs}                       # symmetric
    for k in (1, 3, 6):
        out = {t[0] for t in rows(nb.distance_outliers(p, 7.5, k, rows_per_task_hint=hint), "point_id")}
        assert out == {a for a, c in expected.items() if c < k}


def test_outliers_shrink_with_radius_and_grow_with_k(spark):
    p = _points(spark, _random_points(5, 300))
    n = {(r, k): nb.distance_outliers(p, r, k).count() for r in (3.0, 10.0) for k in (1, 4)}
    assert n[(10.0, 1)] <= n[(3.0, 1)] and n[(10.0, 4)] <= n[(3.0, 4)]
    assert n[(3.0, 1)] <= n[(3.0, 4)] and n[(10.0, 1)] <= n[(10.0, 4)]


def test_approximate_counts_stay_inside_the_slack(spark):
    pts = _random_points(11)
    p = _points(spark, pts)
    low, high = brute_counts(pts, 7.5), brute_counts(pts, 7.5 * 1.05)
    got = dict(rows(nb.approx_neighbor_counts(p, 7.5, 0.05), "point_id", "neighbors"))
    assert set(got) == set(low)
    for pid, c in got.items():
        assert low[pid] <= c <= high[pid]
        if high[pid] == 0:
            assert c == 0


def test_bad_parameters_are_rejected(spark):
    p = _points(spark, EDGE)
    for r in (0.0, -1.0, float("inf"), float("nan")):
        with pytest.raises(ValueError):
            nb.distance_outliers(p, r, 3)
    with pytest.raises(ValueError):
        nb.distance_outliers(p, 5.0, -1)


def test_far_away_coordinates_do_not_overflow_cells(spark):
    p = _points(spark, [(1, 1e300, 0.0), (2, 1e300, 1.0), (3, -1e300, 0.0), (4, 0.0, 0.0)])
    counts = dict(rows(nb.neighbor_counts(p, 5.0), "point_id", "neighbors"))
    assert counts == {1: 1, 2: 1, 3: 0, 4: 0}
    assert len(rows(nb.radius_self_join(p, 5.0), "point_id")) == 2


@pytest.mark.parametrize("hint", [None, 20])
def test_outliers_from_rows_with_copies(spark, hint):
    pts = _random_points(9, 400)
    with_copies = pts + [pts[i] for i in range(0, 400, 7)] + [pts[3]] * 5
    expected = brute_counts(pts, 7.5)
    p = _points(spark, with_copies)
    for k in (1, 3):
        got = rows(nb.distance_outliers(p, 7.5, k, copies=True, rows_per_task_hint=hint),
                   "point_id", "neighbors")
        assert got == sorted((a, c) for a, c in expected.items() if c < k)


def test_a_third_of_the_points_on_one_spot(spark):
    # One coordinate holds a third of the rows: its cell is dropped before the
    # candidate join and split in the counting join.
    rnd = random.Random(4)
    pts = [(i, 40.0 + rnd.random() * 0.01, 40.0) for i in range(150)]
    pts += [(150 + i, float(rnd.randint(0, 200)), float(rnd.randint(0, 200))) for i in range(300)]
    p = _points(spark, pts)
    expected = brute_counts(pts, 6.0)
    out = {t[0] for t in rows(nb.distance_outliers(p, 6.0, 3, rows_per_task_hint=20), "point_id")}
    assert out == {a for a, c in expected.items() if c < 3}
    got = dict(rows(nb.neighbor_counts(p, 6.0, rows_per_task_hint=20), "point_id", "neighbors"))
    assert got == expected
    approx = dict(rows(nb.approx_neighbor_counts(p, 6.0, 0.05, rows_per_task_hint=20),
                       "point_id", "neighbors"))
    high = brute_counts(pts, 6.0 * 1.05)
    assert all(expected[k] <= v <= high[k] for k, v in approx.items())


def test_isolated_points_far_out_are_outliers(spark):
    pts = spark.createDataFrame([(i, i * 1e20, -i * 1e20) for i in range(1, 6)] + [(9, 1e300, 5.0), (10, 1e300, 5.0)],
                                "point_id long, x double, y double")
    assert rows(nb.distance_outliers(pts, 10.0, 1, "point_id"), "point_id", "neighbors") == [(i, 0) for i in range(1, 6)]
    assert rows(nb.approx_neighbor_counts(pts, 10.0, 0.05, "point_id"), "point_id", "neighbors") == [
        *((i, 0) for i in range(1, 6)), (9, 1), (10, 1)]


@pytest.mark.parametrize("crowd,compared", [(5, 4), (40, 100)])
def test_counts_in_crowds_equal_brute_force(spark, monkeypatch, crowd, compared):
    """Clumps of several sizes, a line, repeated coordinates and far points, counted by whole cells."""
    monkeypatch.setattr(nb, "CROWD", crowd)
    monkeypatch.setattr(nb.crowds, "MAX_COMPARED", compared)
    rnd, pts = random.Random(4), []
    for cx, cy, spread, n in ((0, 0, 0.01, 200), (3, 9, 4, 300), (-50, 20, 12, 300), (1e15, 5, 3, 60)):
        pts += [(cx + rnd.uniform(-spread, spread), cy + rnd.uniform(-spread, spread)) for _ in range(n)]
    pts += [(i * 0.5, 100.0) for i in range(100)] + pts[:40] + [(500.0, 500.0)] * 30
    pts = [(i, x, y) for i, (x, y) in enumerate(pts)]
    got = dict(rows(nb.neighbor_counts(_points(spark, pts), 10.0, rows_per_task_hint=50), "point_id", "neighbors"))
    assert got == brute_counts(pts, 10.0)


def test_approximate_counts_search_once(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0), (3, 90.0, 0.0)], "point_id long, x double, y double")
    found = nb.approx_neighbor_counts(pts, 10.0, 0.05)
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (3, 0)]
    # What is left to plan is the search for points too far out for cells.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1


def test_searches_may_share_coordinates(spark):
    """Crowds, shared places, cell borders and points too far out for exact cells; few and many candidates."""
    xy = [(i % 20 * 5.0, i // 20 * 5.0) for i in range(400)] + [(i * 0.01, 200.0) for i in range(300)]
    xy += [(7.0, 7.0)] * 30 + [(1e16, 3.0), (1e16, 3.0), (-1e300, 1e300), (1e300, 0.0), (-0.0, 0.0)]
    pts = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(xy)] + [(9000, None, 1.0), (9001, float("nan"), 1.0)],
                                "point_id long, x double, y double")
    coords = nb.weighted_coordinates(pts.filter("x < double('inf') AND y < double('inf')"))
    for r, k in ((5.0, 3), (5.000001, 5), (12.0, 10), (60.0, 2)):
        assert rows(nb.distance_outliers(pts, r, k, coords=coords)) == rows(nb.distance_outliers(pts, r, k)), (r, k)


def test_sums_in_wide_cells_are_not_shuffled(spark):
    pts = spark.createDataFrame([(i, i * 1.5, 0.0) for i in range(40)], "point_id long, x double, y double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        coords = pts.selectExpr("x AS nx", "y AS ny", "1L AS w")
        sums = nb.weighted_sums(pts, ["point_id"], coords, 4.0, wide=True)
        assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert rows(sums) == rows(nb.weighted_sums(pts, ["point_id"], coords, 4.0))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
