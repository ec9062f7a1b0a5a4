"""k-means analyses over ``geo_points`` seeded from ``seed_sets``, and shopper segments.

Points are the valid rows of geo_points, each point_id once.  A seed set's
rows, ordered by ``ordinal``, give the starting centroids, and the ordinal is
the cluster id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import kmeans as km
from tessera.operators.cleaning import one_per_key
from tessera.plans.geometry import points
from tessera.sources.tables import read_table

SEED_SET = "grid9"
MAX_STEPS = 6
TOLERANCE = 1e-6
# Fixed starting centroids of the shopper segments, as (age, salary).
SHOPPER_SEEDS = [(0, 20.0, 2000.0), (1, 40.0, 5000.0), (2, 60.0, 8000.0)]


def seed_list(spark: SparkSession, tables_dir: str, seed_set: str = SEED_SET) -> km.Centroids:
    rows = (read_table(spark, tables_dir, "seed_sets").filter(F.col("seed_set") == seed_set)
            .select("ordinal", "x", "y").collect())
    if not rows:
        raise ValueError(f"seed set {seed_set!r} has no rows")
    return sorted((int(r["ordinal"]), float(r["x"]), float(r["y"])) for r in rows)


def _run(spark: SparkSession, tables_dir: str) -> km.Model:
    return km.kmeans(points(spark, tables_dir), seed_list(spark, tables_dir),
                     MAX_STEPS, TOLERANCE)


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid point with its nearest grid9 seed and the distance to it."""
    return km.nearest_centroid(points(spark, tables_dir), seed_list(spark, tables_dir)) \
        .select("point_id", "cluster_id", "distance")


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Lloyd step from the grid9 seeds: each cluster's mean position and size."""
    return km.step_frame(points(spark, tables_dir), seed_list(spark, tables_dir))


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centroids of at most six steps from grid9, with step count and convergence."""
    return km.final_frame(spark, _run(spark, tables_dir))


def kmeans_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids after every step of the grid9 run."""
    return km.history_frame(spark, _run(spark, tables_dir))


def kmeans_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid point labelled with its nearest final centroid of the grid9 run."""
    model = _run(spark, tables_dir)
    return km.nearest_centroid(points(spark, tables_dir), model.centroids) \
        .select("point_id", "cluster_id", "distance")


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances for the seeds and after every step."""
    seeds = seed_list(spark, tables_dir)
    pts = points(spark, tables_dir)
    model = km.kmeans(pts, seeds, MAX_STEPS, TOLERANCE)
    sets = [seeds] + [[(c, a, b) for c, a, b, _ in step] for step in model.history]
    values = km.costs(pts, sets)
    schema = T.StructType([T.StructField("iteration", T.IntegerType(), False),
                           T.StructField("cost", T.DoubleType(), False)])
    return spark.createDataFrame(list(enumerate(values)), schema)


def kmeans_seed_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run k-means from every stored seed set and compare survivors, steps and final cost.

    All runs advance together, one scan of the points per step, and one
    more scan computes every final cost.
    """
    rows = read_table(spark, tables_dir, "seed_sets").select("seed_set", "ordinal", "x", "y") \
        .collect()
    seeds: dict = {}
    for r in rows:
        seeds.setdefault(r["seed_set"], []).append((int(r["ordinal"]), float(r["x"]), float(r["y"])))
    pts = points(spark, tables_dir)
    models = km.kmeans_models(pts, seeds, MAX_STEPS, TOLERANCE)
    final_costs = km.costs(pts, [m.centroids for m in models])
    schema = T.StructType([
        T.StructField("seed_set", T.StringType(), False),
        T.StructField("clusters", T.IntegerType(), False),
        T.StructField("steps", T.IntegerType(), False),
        T.StructField("converged", T.BooleanType(), False),
        T.StructField("cost", T.DoubleType(), False)])
    out = [(m.name, len(m.centroids), m.steps, m.converged, c)
           for m, c in zip(models, final_costs)]
    return spark.createDataFrame(out, schema)


def shopper_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means of shoppers on (age, salary) from three fixed seeds, at most six steps."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    pts = one_per_key(
        shoppers.filter(F.col("age").isNotNull() & F.col("salary").isNotNull())
        .select("shopper_id", F.col("age").cast("double").alias("x"),
                F.col("salary").cast("double").alias("y")), "shopper_id")
    model = km.kmeans(pts, SHOPPER_SEEDS, MAX_STEPS, TOLERANCE)
    return (km.final_frame(spark, model)
            .select("cluster_id", F.col("x").alias("age"), F.col("y").alias("salary"), "n"))


# --- DuckDB SQL stating what each analysis returns ---------------

_POINTS_AND_SEEDS = (
    "WITH vp AS (SELECT DISTINCT point_id, x, y FROM geo_points "
    "WHERE isfinite(x) AND isfinite(y)), "
    "seeds AS (SELECT ordinal AS cluster_id, x, y FROM seed_sets WHERE seed_set = 'grid9'), "
    "ranked AS (SELECT p.point_id, p.x, p.y, c.cluster_id, "
    "SQRT((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS distance, "
    "ROW_NUMBER() OVER (PARTITION BY p.point_id ORDER BY "
    "SQRT((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)), c.cluster_id) AS rn "
    "FROM vp p, seeds c) ")

NEAREST_GRID9_SEED_SQL = _POINTS_AND_SEEDS + (
    "SELECT point_id, CAST(cluster_id AS INTEGER) AS cluster_id, distance "
    "FROM ranked WHERE rn = 1")

ONE_STEP_FROM_GRID9_SQL = _POINTS_AND_SEEDS + (
    "SELECT CAST(cluster_id AS INTEGER) AS cluster_id, SUM(x) / COUNT(*) AS x, "
    "SUM(y) / COUNT(*) AS y, COUNT(*) AS n FROM ranked WHERE rn = 1 GROUP BY cluster_id")
