"""Window filters, grid binning and the two-dimensional range join.

Rectangles are ``(x, y, height, width)``: the lower-left corner, then the
extent along y, then the extent along x.  Containment is closed on all four
edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import all_finite, contains_point, distance, rect_within
from tessera.operators.skew import salted_join


@dataclass(frozen=True)
class Window:
    """An axis-aligned query rectangle."""
    x: float
    y: float
    height: float
    width: float

    @classmethod
    def from_row(cls, row) -> "Window":
        return cls(float(row["x"]), float(row["y"]), float(row["height"]), float(row["width"]))


@dataclass(frozen=True)
class Grid:
    """A bounded regular grid of ``cols`` by ``rows`` half-open cells.

    The cell index of ``v`` is ``floor((v - min) * cols / (max - min))``, or
    ``floor((v - min) / side)`` when a cell ``side`` is given, clamped to the
    grid.  The two forms can round differently at cell borders, so each grid
    states which one defines it.
    """
    min_x: float = 0.0
    min_y: float = 0.0
    max_x: float = 10000.0
    max_y: float = 10000.0
    cols: int = 3
    rows: int = 3
    side: float | None = None

    def _index(self, v, lo, hi, n):
        v = F.col(v) if isinstance(v, str) else v
        if self.side:
            idx = F.floor((v - F.lit(float(lo))) / F.lit(float(self.side)))
        else:
            idx = F.floor((v - F.lit(float(lo))) * F.lit(float(n)) / F.lit(float(hi - lo)))
        return F.least(F.greatest(idx, F.lit(0)), F.lit(n - 1)).cast("int")

    def col_of(self, v):
        return self._index(v, self.min_x, self.max_x, self.cols)

    def row_of(self, v):
        return self._index(v, self.min_y, self.max_y, self.rows)

    def cell_id(self, c, r):
        return (c * F.lit(self.rows) + r).cast("int")


def with_distance(df: DataFrame, x: str = "x", y: str = "y", to=(0.0, 0.0),
                  name: str = "distance") -> DataFrame:
    """Add the Euclidean distance from ``(x, y)`` to a fixed site or to two other columns."""
    return df.withColumn(name, distance(F.col(x), F.col(y), to[0], to[1]))


def points_in_window(points: DataFrame, window: Window, x: str = "x", y: str = "y") -> DataFrame:
    """Points inside the window, edges included.  The bounds reach the Parquet scan as filters."""
    return points.filter(all_finite(x, y) & contains_point(
        window.x, window.y, window.height, window.width, F.col(x), F.col(y)))


def rectangles_in_window(rects: DataFrame, window: Window) -> DataFrame:
    """Rectangles wholly inside the window: four comparisons, edges included."""
    return rects.filter(all_finite("x", "y", "height", "width") & rect_within(
        "x", "y", "height", "width", window.x, window.y, window.height, window.width))


def assign_point_cells(points: DataFrame, grid: Grid = Grid(), x: str = "x",
                       y: str = "y") -> DataFrame:
    """Add ``cell_id`` of the bounded grid; values outside are clamped into edge cells."""
    return (points.filter(all_finite(x, y))
            .withColumn("cell_id", grid.cell_id(grid.col_of(F.col(x)), grid.row_of(F.col(y)))))


def _index_range(lo, hi):
    """Indices lo..hi inclusive, empty when hi < lo (``sequence`` would count down)."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def assign_rectangle_cells(rects: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """One row per rectangle and bounded-grid cell it overlaps.

    Columns run from the cell of ``x`` to the cell of ``x + width`` and rows
    from the cell of ``y`` to that of ``y + height``; a range that runs
    backwards (a negative extent crossing a cell border) is empty and gives
    no row.  The ranges are at most ``cols`` and
    ``rows`` long, so a huge rectangle still makes few copies.
    """
    r = rects.filter(all_finite("x", "y", "height", "width"))
    c0, c1 = grid.col_of(F.col("x")), grid.col_of(F.col("x") + F.col("width"))
    r0, r1 = grid.row_of(F.col("y")), grid.row_of(F.col("y") + F.col("height"))
    r = (r.withColumn("_c", F.explode(_index_range(c0, c1)))
          .withColumn("_r", F.explode(_index_range(r0, r1))))
    return r.withColumn("cell_id", grid.cell_id(F.col("_c"), F.col("_r"))).drop("_c", "_r")


# --- the range join -------------------------------------------------------

LEVEL_FACTOR = 4.0
FEW_POINTS = 32   # in a cell; smaller cells would save few comparisons
MAX_ACROSS = 8.0  # cells along the larger extent of a rectangle among many points


def default_cell_size(rects: DataFrame) -> float:
    """Median of the larger extent of the rectangles, which a few huge ones do not move."""
    row = (rects.filter(all_finite("x", "y", "height", "width")
                        & (F.col("height") >= 0) & (F.col("width") >= 0))
           .agg(F.percentile_approx(F.greatest("height", "width"), 0.5).alias("m")).collect()[0])
    m = row["m"]
    if m is None or not math.isfinite(m) or m <= 0:
        return 1.0
    return float(m)


def few_points_side(points: DataFrame) -> float:
    """Side of a square that holds few points where most of them lie; infinite without points."""
    row = (points.filter(all_finite("x", "y"))
           .agg(F.count("*").alias("n"), *(F.percentile_approx(c, [0.05, 0.95], 1000).alias(c) for c in "xy")).first())
    if not row["n"]:
        return math.inf
    width, height = (row[c][1] - row[c][0] for c in "xy")
    return math.sqrt(width) * math.sqrt(height) * math.sqrt(FEW_POINTS / row["n"]) or math.inf


def _level_size(base: float, level) -> F.Column:
    return F.lit(base) * F.pow(F.lit(LEVEL_FACTOR), level)


def _with_level(rects: DataFrame, base: float, few: float = math.inf) -> DataFrame:
    """Valid rectangles with the lowest grid level on which they span at most two cells a side.

    Those much larger than ``few``, the side of a square with few points, may span more.
    """
    extent = F.greatest("height", "width")
    across = F.least(F.greatest(extent / F.lit(few), F.lit(2.0)), F.lit(MAX_ACROSS))
    ratio = extent / (across * F.lit(base))
    level = F.when(ratio <= 1.0, F.lit(0)).otherwise(F.ceil(F.log(LEVEL_FACTOR, ratio))).cast("int")
    return (rects.filter(all_finite("x", "y", "height", "width")
                         & (F.col("height") >= 0) & (F.col("width") >= 0)).withColumn("_level", level))


def _with_cells(rects: DataFrame, base: float) -> DataFrame:
    """One row per cell of level ``_level`` that a rectangle touches."""
    size = _level_size(base, F.col("_level"))
    return (rects.withColumn("_cx", F.explode(F.sequence(
                F.floor(F.col("x") / size), F.floor((F.col("x") + F.col("width")) / size))))
            .withColumn("_cy", F.explode(F.sequence(
                F.floor(F.col("y") / size), F.floor((F.col("y") + F.col("height")) / size)))))


def rectangle_overlaps(rects: DataFrame, key: str = "rect_id", cell_size: float | None = None,
                       rows_per_task: int | None = None) -> DataFrame:
    """Pairs of rectangles that share at least one point, with the area they share.

    The larger one of a pair (by grid level) waits in the cells of its level, and the
    other visits them.  A pair counts in the one cell that holds the lower left corner
    of the shared part.  Returns ``key``, ``other_id`` (the higher key) and ``area``.
    """
    base = float(cell_size) if cell_size else default_cell_size(rects)
    own = _with_level(rects.select(key, "x", "y", "height", "width"), base)
    levels = [row["_level"] for row in own.select("_level").distinct().collect()]
    visits = (own.withColumnRenamed("_level", "own").withColumn(
        "_level", F.explode(F.array(*[F.lit(v) for v in levels]).cast("array<int>"))).filter("_level >= own"))
    waiting = _with_cells(own, base).select("_level", "_cx", "_cy", *(
        F.col(c).alias(f"a_{c}") for c in (key, "x", "y", "height", "width")))
    visits = _with_cells(visits, base).select("_level", "_cx", "_cy", "own", *(
        F.col(c).alias(f"b_{c}") for c in (key, "x", "y", "height", "width")))
    met = salted_join(waiting, visits, ["_level", "_cx", "_cy"], [f"a_{key}"], [f"b_{key}"], rows_per_task)
    left, low = F.greatest("a_x", "b_x"), F.greatest("a_y", "b_y")
    width = F.least(F.expr("a_x + a_width"), F.expr("b_x + b_width")) - left
    height = F.least(F.expr("a_y + a_height"), F.expr("b_y + b_height")) - low
    size = _level_size(base, F.col("_level"))
    first = (F.floor(left / size) == F.col("_cx")) & (F.floor(low / size) == F.col("_cy"))
    once = (F.col("own") < F.col("_level")) | (F.col(f"a_{key}") < F.col(f"b_{key}"))
    return (met.filter((width >= 0) & (height >= 0) & first & once & (F.col(f"a_{key}") != F.col(f"b_{key}")))
            .select(F.least(f"a_{key}", f"b_{key}").alias(key), F.greatest(f"a_{key}", f"b_{key}").alias("other_id"),
                    (width * height).alias("area")))


def spatial_join(points: DataFrame, rects: DataFrame, point_key, rect_key,
                 cell_size: float | None = None, rows_per_task: int | None = None,
                 rects_together: int | None = None) -> DataFrame:
    """Inner range join: one row per rectangle and point inside it, edges included.

    ``points`` has ``x`` and ``y``; ``rects`` has ``x``, ``y``, ``height`` and
    ``width``.  The result holds every rectangle column and every point
    column, with the point's ``x`` and ``y`` renamed ``px`` and ``py``.

    Spark cannot turn a range condition into anything better than a nested
    loop, so both sides get explicit grid keys and meet in a hash equi-join
    with the containment test as its residual condition.  Rectangles sit on a
    hierarchy of grids whose cell side grows by four at each level: a
    rectangle goes to the lowest level where its larger extent is at most two
    cells, so it is copied to at most nine cells however large it is.  Where
    such cells would hold many points, it may span eight smaller ones, so that
    most points it meets are inside.  Each point gets one cell on every level that holds a rectangle.  A pair thus
    meets exactly once, no ``distinct`` is needed, and the answer does not
    depend on the cell size.  Hot cells are split across tasks by
    ``salted_join``.  With ``rects_together``, pairs come out cell by cell,
    for about so many rectangles at a time.
    """
    point_key = [point_key] if isinstance(point_key, str) else list(point_key)
    rect_key = [rect_key] if isinstance(rect_key, str) else list(rect_key)
    few = math.inf
    if cell_size:
        base = float(cell_size)
    else:
        base, few = default_cell_size(rects), few_points_side(points)
        base *= 2.0 / min(max(base / few, 2.0), MAX_ACROSS)

    r = _with_level(rects, base, few)
    levels = sorted(row["_level"] for row in r.select("_level").distinct().collect())
    if not levels:
        levels = [0]
    r = _with_cells(r, base)

    p = (points.filter(all_finite("x", "y"))
         .withColumnRenamed("x", "px").withColumnRenamed("y", "py")
         .withColumn("_level", F.explode(F.array(*[F.lit(v) for v in levels]))))
    psize = _level_size(base, F.col("_level"))
    p = (p.withColumn("_cx", F.floor(F.col("px") / psize))
          .withColumn("_cy", F.floor(F.col("py") / psize)))

    keys = ["_level", "_cx", "_cy"]
    joined = salted_join(p, r, keys, point_key, rect_key, rows_per_task, right_together=rects_together)
    inside = contains_point(F.col("x"), F.col("y"), F.col("height"), F.col("width"),
                            F.col("px"), F.col("py"))
    return joined.filter(inside).drop(*keys)
