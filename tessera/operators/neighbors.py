"""Fixed-radius neighbours: self-join, counts and distance-based outliers.

A neighbour of a point is another point strictly closer than the radius ``r``.
Spark cannot plan a distance condition as anything but a nested loop, so every
operator here puts points on a grid of cells slightly wider than ``r``: a true
pair then lies in the same or an adjacent cell, one side is copied to the
3 x 3 block around its cell, and the two sides meet in a hash equi-join on the
cell with the distance test as residual condition.  Hot cells are split by
``salted_join``.

Counting does not need pairs of ids.  Points are collapsed to distinct
coordinates with a weight first, so repeated and coincident points cost one
comparison, and a point's count is the summed weight of the coordinates within
``r`` minus itself.  Coordinates in crowded cells are counted by whole cells (see
``crowds``), so the work does not grow with the square of a crowd.  Outlier detection prunes before any comparison, after
Knorr and Ng: in a cell of side ``r / 1.5`` (diagonal below ``r``) every pair
is a neighbour pair, so a cell holding more than ``k`` points has no outlier.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import all_finite, distance
from tessera.operators import crowds
from tessera.operators.cleaning import materialize
from tessera.operators.skew import salted_join

# Cells are this much wider than the radius, so that rounding in x / side can
# never put a true pair two cells apart (safe for cell indices up to ~1e9).
CELL_MARGIN = 1e-6
# Side of the pruning cells relative to the radius; their diagonal is 0.94 r.
PRUNE_DIVISOR = 1.5
# Side relative to the radius of cells that coordinates are copied to only as far as they reach.
WIDE = 2.0
# Different coordinates in a cell from which they are counted by whole cells.
CROWD = 1000

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _check_radius(radius: float) -> float:
    r = float(radius)
    if not math.isfinite(r) or r <= 0:
        raise ValueError(f"radius must be finite and positive, got {radius!r}")
    return r


# Cell indices are clamped well inside the long range, so that the neighbour
# offsets below cannot overflow; far-away points share edge cells, which only
# adds candidates that the distance test then rejects.
_CELL_LIMIT = 1 << 60
# Up to this index, rounding moves a cell's border by less than a thousandth of the cell.
# Points beyond are never judged by their cell, only by distances.
_EXACT_CELLS = float(1 << 40)


def beyond_exact_cells(x: str, y: str, side: float):
    return F.greatest(F.abs(x), F.abs(y)) >= F.lit(side * _EXACT_CELLS)


def _cell(v, side: float):
    idx = F.floor((F.col(v) if isinstance(v, str) else v) / F.lit(side))
    return F.least(F.greatest(idx, F.lit(-_CELL_LIMIT)), F.lit(_CELL_LIMIT))


def with_cell(df: DataFrame, x: str, y: str, side: float) -> DataFrame:
    return df.withColumn("_cx", _cell(x, side)).withColumn("_cy", _cell(y, side))


def with_block_copies(df: DataFrame, x: str, y: str, side: float, reach: float | None = None) -> DataFrame:
    """One copy of each row for every cell of the 3 x 3 block around its own cell.

    With ``reach``, at most half of ``side``, only for the one to four cells that lie so near.
    """
    if reach:
        def near(v):
            return F.explode(F.sequence(_cell(F.col(v) - F.lit(reach), side), _cell(F.col(v) + F.lit(reach), side)))
        return df.withColumn("_cx", near(x)).withColumn("_cy", near(y))
    offsets = F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"),
                                 F.lit(dy).cast("long").alias("dy")) for dx, dy in _OFFSETS])
    return (df.withColumn("_o", F.explode(offsets))
              .withColumn("_cx", _cell(x, side) + F.col("_o.dx"))
              .withColumn("_cy", _cell(y, side) + F.col("_o.dy"))
              .drop("_o"))


def weighted_coordinates(points: DataFrame, x: str = "x", y: str = "y",
                         distinct_keys: list[str] | None = None) -> DataFrame:
    """Distinct coordinates with their weight (``nx``, ``ny``, ``w``).

    The weight is the number of rows at the coordinate, or, with
    ``distinct_keys``, the number of distinct keys (copies of a row count
    once).  Either way it is one shuffle by coordinate with a map-side
    partial step, so a coordinate repeated a million times leaves each map
    task as one row.
    """
    w = F.count_distinct(*distinct_keys) if distinct_keys else F.count(F.lit(1))
    return points.groupBy(F.col(x).alias("nx"), F.col(y).alias("ny")).agg(w.alias("w"))


def weighted_sums(home: DataFrame, home_key: list[str], coords: DataFrame, radius: float,
                  copy_home: bool = False, rows_per_task_hint: int | None = None,
                  hx: str = "x", hy: str = "y", wide: bool = False) -> DataFrame:
    """For each home row, the summed weight of coordinates strictly closer than ``radius``.

    ``coords`` holds ``nx``, ``ny`` and ``w``.  The side with fewer rows
    should be the one copied to the 3 x 3 block (``copy_home``).  Home rows
    with no coordinate in range do not appear.  ``wide`` cells need fewer copies
    of the coordinates, and hold all that a home row is compared with, so its sum
    is made where they meet.  They cost more comparisons.
    """
    reach = radius * (1.0 + CELL_MARGIN)
    side = WIDE * reach if wide else reach
    h = home.select(*home_key, F.col(hx).alias("_hx"), F.col(hy).alias("_hy"))
    if copy_home:
        h = with_block_copies(h, "_hx", "_hy", side)
        c = with_cell(coords, "nx", "ny", side)
    else:
        h = with_cell(h, "_hx", "_hy", side)
        c = with_block_copies(coords, "nx", "ny", side, reach if wide else None)
    joined = salted_join(h, c, ["_cx", "_cy"], home_key, ["nx", "ny"], rows_per_task_hint)
    close = distance(F.col("_hx"), F.col("_hy"), F.col("nx"), F.col("ny")) < F.lit(radius)
    cell = ["_cx", "_cy"] if wide else []
    return (joined.filter(close).groupBy(*cell, *home_key, "_hx", "_hy")
            .agg(F.sum("w").alias("_sum")).drop(*cell)
            .withColumnRenamed("_hx", hx).withColumnRenamed("_hy", hy))


def radius_self_join(points: DataFrame, radius: float, key="point_id", x: str = "x",
                     y: str = "y", rows_per_task_hint: int | None = None) -> DataFrame:
    """Ordered pairs of different rows strictly closer than ``radius``.

    Returns the key columns, the same columns prefixed ``other_``, and
    ``distance``.  Coincident rows pair at distance 0.  The result is
    symmetric.  Rows must be unique by key.
    """
    r = _check_radius(radius)
    keys = _keys(key)
    side = r * (1.0 + CELL_MARGIN)
    pts = points.filter(all_finite(x, y)).select(*keys, F.col(x).alias("_ax"), F.col(y).alias("_ay"))
    other = [f"other_{k}" for k in keys]
    home = with_cell(pts, "_ax", "_ay", side)
    nb = with_block_copies(
        pts.select(*[F.col(k).alias(o) for k, o in zip(keys, other)],
                   F.col("_ax").alias("_bx"), F.col("_ay").alias("_by")), "_bx", "_by", side)
    joined = salted_join(home, nb, ["_cx", "_cy"], keys, other, rows_per_task_hint)
    d = distance(F.col("_ax"), F.col("_ay"), F.col("_bx"), F.col("_by"))
    different = None
    for k, o in zip(keys, other):
        e = F.col(k) != F.col(o)
        different = e if different is None else (different | e)
    return (joined.withColumn("distance", d)
            .filter((F.col("distance") < F.lit(r)) & different)
            .select(*keys, *other, "distance"))


def neighbor_counts(points: DataFrame, radius: float, key="point_id", x: str = "x",
                    y: str = "y", rows_per_task_hint: int | None = None) -> DataFrame:
    """Every row with ``neighbors``: the other rows strictly closer than ``radius``.

    Rows must be unique by key.  Zero counts are included: a row always
    finds its own coordinate at distance 0, which is then taken off.
    """
    r = _check_radius(radius)
    keys = _keys(key)
    pts = points.filter(all_finite(x, y)).select(*keys, x, y)
    coords = weighted_coordinates(pts, x, y)
    side = r * (1.0 + CELL_MARGIN)
    crowded = materialize(crowds.crowded_cells(coords, side, CROWD))
    if crowded.isEmpty():
        sums = weighted_sums(pts, keys, coords, r, rows_per_task_hint=rows_per_task_hint, hx=x, hy=y)
    else:
        sparse = (with_cell(coords, "nx", "ny", side)
                  .join(crowded.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy")), ["_cx", "_cy"], "left_anti")
                  .select("nx", "ny", "w"))
        home = sparse.select("nx", "ny", F.col("nx").alias("_kx"), F.col("ny").alias("_ky"))
        sums = weighted_sums(home, ["_kx", "_ky"], sparse, r, rows_per_task_hint=rows_per_task_hint,
                             hx="nx", hy="ny")
        sums = (sums.select("nx", "ny", F.col("_sum").alias("sum"))
                .unionByName(crowds.crowded_sums(coords, crowded, r, side))
                .groupBy(F.col("nx").alias(x), F.col("ny").alias(y)).agg(F.sum("sum").alias("_sum")))
        sums = salted_join(pts, sums, [x, y], keys, [x, y], rows_per_task_hint)
    return sums.select(*keys, x, y, (F.col("_sum") - 1).cast("long").alias("neighbors"))


def outlier_candidates(points: DataFrame, radius: float, k: int, keys: list[str],
                       x: str, y: str, copies: bool = False) -> DataFrame:
    """Rows that may have fewer than ``k`` neighbours: those in pruning cells of at most ``k`` points."""
    side = radius / PRUNE_DIVISOR
    far = beyond_exact_cells(x, y, side)
    fine = (points.filter(~far).withColumn("_fx", F.floor(F.col(x) / F.lit(side)))
                  .withColumn("_fy", F.floor(F.col(y) / F.lit(side))))
    n = F.count_distinct(*keys) if copies else F.count(F.lit(1))
    sparse = fine.groupBy("_fx", "_fy").agg(n.alias("_n")).filter(F.col("_n") <= k)
    # A crowded cell has no row on the right, so Spark may split its rows freely.
    near = fine.join(sparse.select("_fx", "_fy"), ["_fx", "_fy"], "left_semi").drop("_fx", "_fy")
    return near.unionByName(points.filter(far))


def distance_outliers(points: DataFrame, radius: float, k: int, key="point_id",
                      x: str = "x", y: str = "y",
                      rows_per_task_hint: int | None = None, copies: bool = False,
                      coords: DataFrame | None = None) -> DataFrame:
    """Rows with strictly fewer than ``k`` other rows strictly closer than ``radius``.

    Returns the key columns, ``x``, ``y`` and ``neighbors``.  Coincident rows
    with different keys are neighbours of each other.  Rows must be unique by
    key unless ``copies`` is set: then rows sharing a key must be equal
    copies, neighbours are counted by distinct key, and only the candidates
    left after pruning are de-duplicated, so the input never needs a shuffle
    by key.  Several searches of the same points can share their
    ``weighted_coordinates`` as ``coords``.
    """
    r = _check_radius(radius)
    if int(k) < 0:
        raise ValueError(f"k must be at least 0, got {k!r}")
    k = int(k)
    keys = _keys(key)
    pts = points.filter(all_finite(x, y)).select(*keys, x, y)
    if k == 0:
        return pts.withColumn("neighbors", F.lit(0).cast("long")).filter(F.lit(False))
    cand = outlier_candidates(pts, r, k, keys, x, y, copies)
    if copies:
        # Candidates sit in sparse cells: de-duplicating them is cheap, and a
        # home row must be counted once.
        cand = cand.distinct()
    counts = neighbor_counts_for(cand, pts, r, keys, x, y, rows_per_task_hint, copies, coords)
    return counts.filter(F.col("neighbors") < k)


def neighbor_counts_for(home: DataFrame, points: DataFrame, radius: float, keys: list[str],
                        x: str, y: str, rows_per_task_hint: int | None = None,
                        copies: bool = False, coords: DataFrame | None = None) -> DataFrame:
    """Neighbour counts of the ``home`` rows among all ``points`` (home rows are among them).

    With the written ``coords`` of the points, the side to copy is chosen by its size.
    """
    few = True
    if coords is None:
        coords = weighted_coordinates(points, x, y, keys if copies else None)
    else:
        home = materialize(home)
        few = home.count() * 3 < coords.count()
    sums = weighted_sums(home, keys, coords, radius, copy_home=few, wide=not few,
                         rows_per_task_hint=rows_per_task_hint, hx=x, hy=y)
    return sums.select(*keys, x, y, (F.col("_sum") - 1).cast("long").alias("neighbors"))


def approx_neighbor_counts(points: DataFrame, radius: float, slack: float, key="point_id",
                           x: str = "x", y: str = "y",
                           rows_per_task_hint: int | None = None) -> DataFrame:
    """Neighbour counts that may include points up to ``radius * (1 + slack)`` away.

    Points are snapped to the centres of cells of side ``s = slack * r /
    (2 sqrt 2)``, which moves each by at most ``s / sqrt 2``.  Counting
    snapped cells (with weights) whose centres are closer than ``r + s sqrt 2``
    catches every true neighbour and nothing beyond ``r (1 + slack)``.  Dense
    regions collapse to few cells, so the work stays near linear where an
    exact count is quadratic.  Points too far out for exact cells are counted
    exactly.
    """
    r = _check_radius(radius)
    if not (slack > 0 and math.isfinite(slack)):
        raise ValueError("slack must be finite and positive")
    keys = _keys(key)
    s = slack * r / (2.0 * math.sqrt(2.0))
    valid = points.filter(all_finite(x, y)).select(*keys, x, y)
    far = beyond_exact_cells(x, y, s)
    exact = neighbor_counts_for(valid.filter(far), valid, r, keys, x, y, rows_per_task_hint)
    # Points a little farther out than those counted here may still be their neighbours.
    pts = (valid.filter(~beyond_exact_cells(x, y, 2 * s))
           .withColumn("_sx", F.floor(F.col(x) / F.lit(s)))
           .withColumn("_sy", F.floor(F.col(y) / F.lit(s))))
    cells = (materialize(pts.groupBy("_sx", "_sy").agg(F.count(F.lit(1)).alias("w")))
             .withColumn("_mx", (F.col("_sx") + 0.5) * F.lit(s))
             .withColumn("_my", (F.col("_sy") + 0.5) * F.lit(s)))
    coords = cells.select(F.col("_mx").alias("nx"), F.col("_my").alias("ny"), "w")
    sums = weighted_sums(cells.select("_sx", "_sy", "_mx", "_my"), ["_sx", "_sy"], coords,
                         r + s * math.sqrt(2.0), copy_home=False,
                         rows_per_task_hint=rows_per_task_hint, hx="_mx", hy="_my")
    # Written once, as the join reads its inputs twice.
    joined = salted_join(pts, materialize(sums.select("_sx", "_sy", "_sum")), ["_sx", "_sy"], keys,
                         ["_sx", "_sy"], rows_per_task_hint)
    return (joined.filter(~far).select(*keys, (F.col("_sum") - 1).cast("long").alias("neighbors"))
            .unionByName(exact.select(*keys, "neighbors")))
