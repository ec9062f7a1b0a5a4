"""Geometry analyses over the ``geo_points``, ``geo_rects`` and ``search_windows`` tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Points
and rectangles are cleaned the same way everywhere: rows with null, NaN or
infinite coordinates are left out and each id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import rect_within
from tessera.operators import spatial as sp
from tessera.operators.cleaning import (clean_points, clean_rectangles, materialize,
                                       valid_points, valid_rectangles)
from tessera.sources.tables import read_table

# The fixed site that ``with_distance`` measures from: the centre of the dense spot.
DENSE_SITE = (2500.0, 7500.0)
# Side and count of the fine density grid over the main square.
DENSITY_CELL = 100.0
DENSITY_CELLS = 100


def points(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    """Valid points, one per point_id; with ``reuse`` written once for several scans."""
    pts = clean_points(read_table(spark, tables_dir, "geo_points"))
    return materialize(pts) if reuse else pts


def rectangles(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    """Valid rectangles, one per rect_id; with ``reuse`` written once for several scans."""
    rects = clean_rectangles(read_table(spark, tables_dir, "geo_rects"))
    return materialize(rects) if reuse else rects


def named_window(spark: SparkSession, tables_dir: str, label: str) -> sp.Window:
    rows = (read_table(spark, tables_dir, "search_windows")
            .filter(F.col("label") == label).limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"expected one search window labelled {label!r}, found {len(rows)}")
    return sp.Window.from_row(rows[0])


def raw_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid point rows as stored, copies included."""
    return valid_points(read_table(spark, tables_dir, "geo_points")).select("point_id", "x", "y")


def raw_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rectangle rows as stored, copies included."""
    return valid_rectangles(read_table(spark, tables_dir, "geo_rects")).select(
        "rect_id", "x", "y", "height", "width")


PAIR_COLUMNS = ["rect_id", "x", "y", "height", "width", "point_id", "px", "py"]


def pair_rows(spark: SparkSession, tables_dir: str,
              columns: list[str] = PAIR_COLUMNS, rects_together: int | None = None) -> DataFrame:
    """Distinct (rectangle, point) pairs, keeping the given columns of both rows.

    Copies go before the join: there can be far more pairs than points and rectangles, and
    pairs of distinct rows need no shuffle of their own.  With ``rects_together``, pairs of near
    points and rectangles come out close together.
    """
    pairs = sp.spatial_join(materialize(raw_points(spark, tables_dir).distinct()),
                            materialize(raw_rectangles(spark, tables_dir).distinct()), "point_id", "rect_id",
                            rects_together=rects_together)
    return pairs.select(*columns)


def spatial_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (rectangle, point) pair with the point inside the rectangle, edges included."""
    return pair_rows(spark, tables_dir, ["rect_id", "point_id"])


def rect_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of rectangles that overlap or touch, with the area they share."""
    return sp.rectangle_overlaps(rectangles(spark, tables_dir, reuse=True))


def points_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points inside the window labelled ``center``."""
    w = named_window(spark, tables_dir, "center")
    raw = read_table(spark, tables_dir, "geo_points")
    # Filter first so the bounds are pushed into the scan, then keep one row per id.
    return sp.points_in_window(raw, w).select("point_id", "x", "y").dropDuplicates(["point_id"])


def rectangles_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rectangles wholly inside the window labelled ``center``."""
    w = named_window(spark, tables_dir, "center")
    raw = read_table(spark, tables_dir, "geo_rects")
    return (sp.rectangles_in_window(raw, w)
            .select("rect_id", "x", "y", "height", "width").dropDuplicates(["rect_id"]))


def _per_window(windows: DataFrame, matches: DataFrame, out: str) -> DataFrame:
    """Rows of ``matches`` per window, zero included; counted in each task before the shuffle."""
    counts = matches.groupBy("window_id").agg(F.count(F.lit(1)).alias(out))
    return (windows.select("window_id", "label").join(counts, "window_id", "left")
            .select("window_id", "label", F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out)))


def window_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points inside every search window, zero included."""
    windows = read_table(spark, tables_dir, "search_windows")
    inside = sp.spatial_join(points(spark, tables_dir), windows.select("window_id", "x", "y", "height", "width"),
                             "point_id", "window_id")
    return _per_window(windows, inside, "points")


def window_rect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rectangles wholly inside every search window, zero included."""
    rects = rectangles(spark, tables_dir)
    windows = read_table(spark, tables_dir, "search_windows")

    def inside(some: DataFrame, grow_h: float = 0.0, grow_w: float = 0.0) -> DataFrame:
        corners = some.select("rect_id", "x", "y", F.col("height").alias("rh"), F.col("width").alias("rw"))
        w = windows.select("window_id", "x", "y", (F.col("height") + grow_h).alias("height"),
                           (F.col("width") + grow_w).alias("width"),
                           F.col("height").alias("wh"), F.col("width").alias("ww"))
        return (sp.spatial_join(corners, w, "rect_id", "window_id")
                .filter(rect_within("px", "py", "rh", "rw", "x", "y", "wh", "ww")).select("window_id"))

    # A rectangle's corner lies in its window, except that a negative extent may keep it
    # outside by that much: only the few such rectangles meet widened windows.
    negative = (F.col("height") < 0) | (F.col("width") < 0)
    odd = rects.filter(negative)
    least = odd.agg(F.min("height").alias("h"), F.min("width").alias("w")).first()
    matches = inside(rects.filter(~negative)).unionByName(
        inside(odd, max(0.0, -(least["h"] or 0.0)), max(0.0, -(least["w"] or 0.0))))
    return _per_window(windows, matches, "rects")


def assign_point_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell of the 3 x 3 grid over [0, 10000]^2 for every valid point."""
    return sp.assign_point_cells(points(spark, tables_dir)).select("point_id", "cell_id")


def assign_rectangle_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 3 x 3 grid cell that each valid rectangle overlaps."""
    return sp.assign_rectangle_cells(rectangles(spark, tables_dir)).select("rect_id", "cell_id")


def grid_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density map: distinct points per cell of a 100 x 100 grid of side 100."""
    grid = sp.Grid(0.0, 0.0, DENSITY_CELL * DENSITY_CELLS, DENSITY_CELL * DENSITY_CELLS,
                   DENSITY_CELLS, DENSITY_CELLS, side=DENSITY_CELL)
    return (sp.assign_point_cells(points(spark, tables_dir), grid)
            .groupBy("cell_id").agg(F.count(F.lit(1)).alias("points")))


def with_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every valid point from the dense site (2500, 7500)."""
    return sp.with_distance(points(spark, tables_dir), to=DENSE_SITE).select("point_id", "distance")


def _with_zero_counts(counts: DataFrame, base: DataFrame, key: str, out: str) -> DataFrame:
    """Add a zero row for every base key, then sum: one shuffle instead of an outer join."""
    zeros = base.select(key, F.lit(0).cast("long").alias(out))
    return counts.unionByName(zeros).groupBy(key).agg(F.sum(out).alias(out))


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each point in each rectangle, once; counted where they are made, so pairs are never moved."""
    return sp.spatial_join(points(spark, tables_dir), rectangles(spark, tables_dir), "point_id", "rect_id")


def rect_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct points inside every valid rectangle, zero included."""
    counts = _matches(spark, tables_dir).groupBy("rect_id").agg(
        F.count(F.lit(1)).alias("points"))
    # Copies of a rectangle add zeros, which leave the sums unchanged.
    return _with_zero_counts(counts, raw_rectangles(spark, tables_dir), "rect_id", "points")


def point_rect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rectangles containing every valid point, zero included."""
    counts = _matches(spark, tables_dir).groupBy("point_id").agg(
        F.count(F.lit(1)).alias("rects"))
    return _with_zero_counts(counts, raw_points(spark, tables_dir), "point_id", "rects")




# --- DuckDB SQL stating what each analysis returns ---------------

VALID_POINTS_SQL = ("SELECT DISTINCT point_id, x, y FROM geo_points "
                    "WHERE isfinite(x) AND isfinite(y)")
VALID_RECTANGLES_SQL = ("SELECT DISTINCT rect_id, x, y, height, width FROM geo_rects "
                        "WHERE isfinite(x) AND isfinite(y) AND isfinite(height) "
                        "AND isfinite(width)")
_WITH = f"WITH vp AS ({VALID_POINTS_SQL}), vr AS ({VALID_RECTANGLES_SQL}) "
_INSIDE = ("p.x BETWEEN r.x AND r.x + r.width AND p.y BETWEEN r.y AND r.y + r.height")
_WITHIN = ("r.x >= w.x AND r.y >= w.y AND r.x + r.width <= w.x + w.width "
           "AND r.y + r.height <= w.y + w.height")

POINT_RECTANGLE_PAIRS_SQL = _WITH + f"SELECT r.rect_id, p.point_id FROM vp p JOIN vr r ON {_INSIDE}"

POINTS_IN_CENTER_WINDOW_SQL = _WITH + (
    "SELECT p.point_id, p.x, p.y FROM vp p, search_windows r "
    f"WHERE r.label = 'center' AND {_INSIDE}")

RECTANGLES_IN_CENTER_WINDOW_SQL = _WITH + (
    "SELECT r.rect_id, r.x, r.y, r.height, r.width FROM vr r, search_windows w "
    f"WHERE w.label = 'center' AND {_WITHIN}")

POINTS_PER_WINDOW_SQL = _WITH + (
    "SELECT r.window_id, r.label, COUNT(p.point_id) AS points "
    f"FROM search_windows r LEFT JOIN vp p ON {_INSIDE} GROUP BY r.window_id, r.label")

RECTANGLES_PER_WINDOW_SQL = _WITH + (
    "SELECT w.window_id, w.label, COUNT(r.rect_id) AS rects "
    f"FROM search_windows w LEFT JOIN vr r ON {_WITHIN} GROUP BY w.window_id, w.label")

_IDX3 = "LEAST(GREATEST(FLOOR(3 * {v} / 10000), 0), 2)"
POINT_CELLS_3X3_SQL = _WITH + (
    f"SELECT point_id, CAST(3 * {_IDX3.format(v='x')} + {_IDX3.format(v='y')} AS INTEGER) "
    "AS cell_id FROM vp")

RECTANGLE_CELLS_3X3_SQL = _WITH + (
    "SELECT r.rect_id, CAST(3 * c.c + g.g AS INTEGER) AS cell_id "
    "FROM vr r, range(3) c(c), range(3) g(g) "
    f"WHERE c.c BETWEEN {_IDX3.format(v='r.x')} AND {_IDX3.format(v='(r.x + r.width)')} "
    f"AND g.g BETWEEN {_IDX3.format(v='r.y')} AND {_IDX3.format(v='(r.y + r.height)')}")

_IDX100 = "LEAST(GREATEST(FLOOR({v} / 100), 0), 99)"
POINTS_PER_DENSITY_CELL_SQL = _WITH + (
    f"SELECT CAST(100 * {_IDX100.format(v='x')} + {_IDX100.format(v='y')} AS INTEGER) "
    "AS cell_id, COUNT(*) AS points FROM vp GROUP BY 1")

DISTANCE_FROM_DENSE_SITE_SQL = _WITH + (
    "SELECT point_id, SQRT((x - 2500) * (x - 2500) + (y - 7500) * (y - 7500)) AS distance "
    "FROM vp")

POINTS_PER_RECTANGLE_SQL = _WITH + (
    f"SELECT r.rect_id, COUNT(p.point_id) AS points FROM vr r LEFT JOIN vp p ON {_INSIDE} "
    "GROUP BY r.rect_id")

RECTANGLES_PER_POINT_SQL = _WITH + (
    f"SELECT p.point_id, COUNT(r.rect_id) AS rects FROM vp p LEFT JOIN vr r ON {_INSIDE} "
    "GROUP BY p.point_id")

RECTANGLE_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM geo_rects WHERE isfinite(x) AND isfinite(y) AND isfinite(height)
           AND isfinite(width) AND height >= 0 AND width >= 0)
SELECT a.rect_id, b.rect_id AS other_id,
       (least(a.x + a.width, b.x + b.width) - greatest(a.x, b.x))
       * (least(a.y + a.height, b.y + b.height) - greatest(a.y, b.y)) AS area
FROM r a JOIN r b ON a.rect_id < b.rect_id AND a.x <= b.x + b.width AND b.x <= a.x + a.width
  AND a.y <= b.y + b.height AND b.y <= a.y + a.height
"""
