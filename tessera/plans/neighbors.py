"""Fixed-radius analyses over ``geo_points``: pairs, counts and distance outliers.

Valid points have non-null, finite coordinates, and each point_id counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import neighbors as nb
from tessera.operators import density, local_outliers, nearest
from tessera.operators import spatial as sp
from tessera.operators.cleaning import clean_points, materialize
from tessera.plans.geometry import named_window, points
from tessera.sources.tables import read_table

PAIR_RADIUS = 5.0
COUNT_RADIUS = 10.0
OUTLIER_RADIUS = 10.0
OUTLIER_K = 3
APPROX_SLACK = 0.05
NEAREST_K = 3
# The parameter grid of the outlier sweep.
SWEEP_RADII = (5.0, 10.0, 20.0, 50.0)
SWEEP_KS = (1, 3, 10)


def radius_self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of different points closer than 5, with their distance."""
    pairs = nb.radius_self_join(points(spark, tables_dir, reuse=True), PAIR_RADIUS, "point_id")
    return pairs.select("point_id", "other_point_id", "distance") \
        .withColumnRenamed("other_point_id", "other_id")


def neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid point, the other points closer than 10."""
    return nb.neighbor_counts(points(spark, tables_dir, reuse=True), COUNT_RADIUS, "point_id") \
        .select("point_id", "neighbors")


def distance_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points with fewer than 3 other points closer than 10."""
    return nb.distance_outliers(points(spark, tables_dir, reuse=True), OUTLIER_RADIUS, OUTLIER_K,
                                "point_id").select("point_id", "x", "y", "neighbors")


def approx_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour counts within 10, allowing points up to 5 percent farther to count."""
    return nb.approx_neighbor_counts(points(spark, tables_dir, reuse=True), COUNT_RADIUS, APPROX_SLACK,
                                     "point_id")


def nearest_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest other points of every valid point, however far away."""
    found = nearest.nearest_points(points(spark, tables_dir, reuse=True), NEAREST_K)
    return found.withColumnRenamed("other_point_id", "other_id")


def local_outlier_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much sparser the surroundings of every valid point are than those of its neighbours, for k = 3."""
    return local_outliers.local_outlier_factor(points(spark, tables_dir, reuse=True), NEAREST_K)


def density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense clusters of any shape: points with 3 others closer than 10, and what lies beside them."""
    return density.density_clusters(points(spark, tables_dir, reuse=True), OUTLIER_RADIUS, OUTLIER_K)


def outlier_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier counts for every radius and k of the grid, to choose parameters.

    For each radius the candidates are pruned for the largest k, their counts
    computed once, and every k read off the same counts.
    """
    pts = points(spark, tables_dir, reuse=True)
    coords = materialize(nb.weighted_coordinates(pts))
    k_max = max(SWEEP_KS)
    parts = []
    for r in SWEEP_RADII:
        counts = nb.distance_outliers(pts, r, k_max, "point_id", coords=coords)
        row = counts.agg(*[F.sum(F.when(F.col("neighbors") < k, 1).otherwise(0)).alias(f"k{k}")
                           for k in SWEEP_KS])
        parts.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(r).alias("radius"), F.lit(k).alias("k"),
                     F.coalesce(F.col(f"k{k}"), F.lit(0)).cast("long").alias("outliers"))
            for k in SWEEP_KS]))))
    return reduce(DataFrame.unionByName, parts)


def outliers_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance outliers (r = 10, k = 3) among only the points inside the ``hotspot`` window."""
    w = named_window(spark, tables_dir, "hotspot")
    # The window filter reaches the Parquet scan; only the points inside are
    # de-duplicated and written once for the several passes of the search.
    raw = read_table(spark, tables_dir, "geo_points")
    inside = materialize(clean_points(sp.points_in_window(raw, w)))
    return nb.distance_outliers(inside, OUTLIER_RADIUS, OUTLIER_K, "point_id") \
        .select("point_id", "neighbors")


# --- DuckDB SQL stating what each analysis returns ---------------

_VP = ("WITH vp AS (SELECT DISTINCT point_id, x, y FROM geo_points "
       "WHERE isfinite(x) AND isfinite(y)) ")


def _close(r: str) -> str:
    return (f"b.x > a.x - {r} AND b.x < a.x + {r} AND b.y > a.y - {r} AND b.y < a.y + {r} "
            f"AND a.point_id <> b.point_id "
            f"AND SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < {r}")


PAIRS_WITHIN_5_SQL = _VP + (
    "SELECT a.point_id, b.point_id AS other_id, "
    "SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance "
    f"FROM vp a JOIN vp b ON {_close('5')}")

NEIGHBORS_WITHIN_10_SQL = _VP + (
    "SELECT a.point_id, COUNT(b.point_id) AS neighbors "
    f"FROM vp a LEFT JOIN vp b ON {_close('10')} GROUP BY a.point_id")

OUTLIERS_R10_K3_SQL = _VP + (
    "SELECT a.point_id, a.x, a.y, COUNT(b.point_id) AS neighbors "
    f"FROM vp a LEFT JOIN vp b ON {_close('10')} GROUP BY a.point_id, a.x, a.y "
    "HAVING COUNT(b.point_id) < 3")

OUTLIER_COUNTS_BY_RADIUS_AND_K_SQL = _VP + (
    ", radii AS (SELECT * FROM (VALUES (5.0), (10.0), (20.0), (50.0)) t(radius)), "
    "ks AS (SELECT * FROM (VALUES (1), (3), (10)) t(k)), "
    "counts AS (SELECT r.radius, a.point_id, COUNT(b.point_id) AS n "
    "FROM vp a CROSS JOIN radii r LEFT JOIN vp b ON b.x > a.x - r.radius AND b.x < a.x + r.radius "
    "AND b.y > a.y - r.radius AND b.y < a.y + r.radius AND a.point_id <> b.point_id "
    "AND SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < r.radius "
    "GROUP BY r.radius, a.point_id) "
    "SELECT c.radius, CAST(ks.k AS INTEGER) AS k, COUNT(*) FILTER (WHERE c.n < ks.k) AS outliers "
    "FROM counts c CROSS JOIN ks GROUP BY c.radius, ks.k")

HOTSPOT_OUTLIERS_SQL = (
    "WITH w AS (SELECT * FROM search_windows WHERE label = 'hotspot'), "
    "vp AS (SELECT DISTINCT p.point_id, p.x, p.y FROM geo_points p, w "
    "WHERE isfinite(p.x) AND isfinite(p.y) AND p.x BETWEEN w.x AND w.x + w.width "
    "AND p.y BETWEEN w.y AND w.y + w.height) "
    "SELECT a.point_id, COUNT(b.point_id) AS neighbors "
    f"FROM vp a LEFT JOIN vp b ON {_close('10')} GROUP BY a.point_id "
    "HAVING COUNT(b.point_id) < 3")
