import random

import pytest

from rowsets import rows
from tessera.operators import spatial as sp
from tessera.plans import geometry

# Rectangles as id: (x, y, height, width), and the points that test each containment rule.
RECTS = [(1, 10.0, 10.0, 5.0, 5.0), (2, 100.0, 10.0, 5.0, 5.0), (3, 3330.0, 5000.0, 10.0, 5.0),
         (4, -5.0, -5.0, 10.0, 10.0), (5, 12.0, 12.0, 20.0, 2.0)]
POINTS = [(1, 12.0, 900.0), (2, 102.0, 12.0), (3, 3331.0, 5005.0), (4, 3334.0, 5005.0),
          (5, 15.0, 15.0), (6, 13.0, 13.0), (7, 13.0, 13.0), (8, -1.0, -1.0),
          (9, 13.0, 30.0), (10, 30.0, 13.0)]
EXPECTED = {(2, 2), (3, 3), (3, 4), (1, 5), (1, 6), (5, 6), (1, 7), (5, 7), (4, 8), (5, 9)}


def _frames(spark, points, rects):
    p = spark.createDataFrame(points, "point_id long, x double, y double")
    r = spark.createDataFrame(rects, "rect_id long, x double, y double, height double, width double")
    return p, r


def brute(points, rects):
    return {(rid, pid) for pid, px, py in points for rid, x, y, h, w in rects
            if x <= px <= x + w and y <= py <= y + h}


def test_edge_cases_match_the_containment_rules(spark):
    p, r = _frames(spark, POINTS, RECTS)
    got = sp.spatial_join(p, r, "point_id", "rect_id").select("rect_id", "point_id")
    assert set(rows(got)) == EXPECTED
    assert len(rows(got)) == 10


@pytest.mark.parametrize("cell", [None, 0.5, 3.0, 50.0, 5000.0])
def test_answer_does_not_depend_on_cell_size(spark, cell):
    rnd = random.Random(7)
    pts = [(i, float(rnd.randint(-50, 300)), float(rnd.randint(-50, 300))) for i in range(400)]
    pts += [(1000 + i, pts[i][1], pts[i][2]) for i in range(40)]           # coincident points
    rects = [(i, float(rnd.randint(-60, 300)), float(rnd.randint(-60, 300)),
              float(rnd.choice([0, 1, 5, 20, 150, -3])), float(rnd.choice([0, 2, 6, 90, -1])))
             for i in range(150)]
    p, r = _frames(spark, pts, rects)
    got = sp.spatial_join(p, r, "point_id", "rect_id", cell_size=cell).select("rect_id", "point_id")
    assert set(rows(got)) == brute(pts, rects)


def test_hot_cells_are_split_without_changing_the_answer(spark):
    # A third of the points on one spot, and a small task budget to force splitting.
    pts = [(i, 50.0, 50.0) for i in range(300)] + [(300 + i, float(i % 97), float(i % 89))
                                                   for i in range(600)]
    rects = [(1, 49.0, 49.0, 2.0, 2.0), (2, 40.0, 40.0, 20.0, 20.0)] + [
        (10 + i, float(i), float(i), 3.0, 3.0) for i in range(60)]
    p, r = _frames(spark, pts, rects)
    got = sp.spatial_join(p, r, "point_id", "rect_id", rows_per_task=50) \
        .select("rect_id", "point_id")
    assert sorted(rows(got)) == sorted(brute(pts, rects))


def test_zero_size_rectangle_holds_only_its_corner(spark):
    p, r = _frames(spark, [(1, 5.0, 5.0), (2, 5.0, 5.000001)], [(1, 5.0, 5.0, 0.0, 0.0)])
    assert rows(sp.spatial_join(p, r, "point_id", "rect_id").select("rect_id", "point_id")) \
        == [(1, 1)]


def test_range_join_plans_as_an_equi_join(spark):
    p, r = _frames(spark, POINTS, RECTS)
    plan = sp.spatial_join(p, r, "point_id", "rect_id")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "Python" not in plan


def test_windows_and_grid_cells(spark):
    p, r = _frames(spark, POINTS + [(11, 9999.0, 10000.0), (12, -3.0, 12000.0)], RECTS)
    w = sp.Window(10.0, 10.0, 5.0, 5.0)
    assert [t[0] for t in rows(sp.points_in_window(p, w), "point_id")] == [5, 6, 7]
    assert [t[0] for t in rows(sp.rectangles_in_window(r, sp.Window(0, 0, 40, 40)), "rect_id")] \
        == [1, 5]
    cells = dict(rows(sp.assign_point_cells(p), "point_id", "cell_id"))
    assert cells[11] == 3 * 2 + 2 and cells[12] == 2 and cells[8] == 0
    assert cells[3] == 3 * 0 + 1 and cells[4] == 3 * 1 + 1     # 3333.33 splits columns 0 and 1
    rc = rows(sp.assign_rectangle_cells(r), "rect_id", "cell_id")
    assert (3, 1) in rc and (3, 4) in rc                         # a rectangle over a cell border


def test_negative_extent_within_one_cell_still_covers_it(spark):
    r = spark.createDataFrame([(1, 5000.0, 5000.0, -1.0, -1.0), (2, 3400.0, 100.0, 1.0, -100.0)],
                              "rect_id long, x double, y double, height double, width double")
    assert rows(sp.assign_rectangle_cells(r), "rect_id", "cell_id") == [(1, 4)]


def test_with_distance(spark):
    p = spark.createDataFrame([(1, 2500.0, 7500.0), (2, 2503.0, 7504.0)], "point_id long, x double, y double")
    got = dict(rows(sp.with_distance(p, to=(2500.0, 7500.0)), "point_id", "distance"))
    assert got == {1: 0.0, 2: 5.0}


@pytest.mark.parametrize("cell", [None, 2.0, 400.0])
def test_rectangle_overlaps_equal_brute_force(spark, cell):
    rnd = random.Random(5)
    rects = [(i, float(rnd.randint(-40, 90)), float(rnd.randint(-40, 90)), float(rnd.choice([0, 1, 3, 9, 120])),
              float(rnd.choice([0, 1, 3, 9, 120]))) for i in range(150)]
    rects += [(900, 0.0, 0.0, 1e9, 1e9), (901, 0.0, 0.0, 1.0, -1.0), (902, 5.0, 5.0, 0.0, 0.0)]
    _, r = _frames(spark, POINTS, rects)
    expect = set()
    for a, ax, ay, ah, aw in rects:
        for b, bx, by, bh, bw in rects:
            w, h = min(ax + aw, bx + bw) - max(ax, bx), min(ay + ah, by + bh) - max(ay, by)
            if a < b and w >= 0 and h >= 0 and min(aw, bw) >= 0:
                expect.add((a, b, w * h))
    got = rows(sp.rectangle_overlaps(r, cell_size=cell))
    assert len(got) == len(expect) and set(got) == expect


def test_rectangles_among_many_points_use_smaller_cells(spark):
    many = [(i, float(i % 200), float(i // 200)) for i in range(40000)]
    p, r = _frames(spark, many, [(1, 10.0, 10.0, 100.0, 100.0), (2, 50.5, 20.5, 60.0, 90.0)])
    few = sp.few_points_side(p)
    assert 4 < few < 7
    assert sp._with_cells(sp._with_level(r, 25.0, few), 25.0).count() > 2 * 9
    assert set(rows(sp.spatial_join(p, r, "point_id", "rect_id").select("rect_id", "point_id"))) == brute(
        many, [(1, 10.0, 10.0, 100.0, 100.0), (2, 50.5, 20.5, 60.0, 90.0)])


def test_copies_go_before_pairs_are_made(spark, scratch):
    p, r = _frames(spark, POINTS * 2, RECTS * 2)
    p.write.parquet(f"{scratch}/geo_points.parquet")
    r.write.parquet(f"{scratch}/geo_rects.parquet")
    found = geometry.spatial_join(spark, scratch)
    assert sorted(rows(found)) == sorted(EXPECTED)
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
