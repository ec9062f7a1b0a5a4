"""Lloyd k-means from given seeds, and nearest-centroid assignment.

Centroid lists are small (bounded by the number of seeds), so they travel as
literals inside the expression: assigning a point to its nearest centroid is a
projection with no shuffle, and a step is one aggregation with map-side
partial sums.  Only the new centroids (one row per cluster) come back to the
Spark driver after each step.

Several models can run in lock-step over one scan per step
(``kmeans_models``), which is how a seed sweep avoids re-reading the points
once per model.

Rules: ties go to the lowest cluster id; a cluster that wins no point
vanishes for good; a run stops after ``max_steps`` or after the first step in
which no surviving centroid moved more than ``tol``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import all_finite

Centroids = list  # list of (cluster_id, x, y)


def _nearest(centroids: Centroids, x: Column, y: Column) -> Column:
    """Struct (d, id) of the nearest centroid; ``array_min`` breaks ties by the lower id."""
    listed = F.array(*[F.struct(F.lit(int(c)).alias("id"), F.lit(float(a)).alias("cx"),
                                F.lit(float(b)).alias("cy")) for c, a, b in centroids])
    return F.array_min(F.transform(listed, lambda c: F.struct(
        F.sqrt((x - c["cx"]) * (x - c["cx"]) + (y - c["cy"]) * (y - c["cy"])).alias("d"),
        c["id"].alias("id"))))


def nearest_centroid(points: DataFrame, centroids: Centroids, x: str = "x",
                     y: str = "y") -> DataFrame:
    """Add ``cluster_id`` and ``distance`` of the nearest centroid (ties to the lowest id)."""
    if not centroids:
        raise ValueError("at least one centroid is needed")
    best = _nearest(centroids, F.col(x), F.col(y))
    return (points.filter(all_finite(x, y)).withColumn("_best", best)
            .withColumn("cluster_id", F.col("_best.id").cast("int"))
            .withColumn("distance", F.col("_best.d")).drop("_best"))


def collect_centroids(df: DataFrame, id_col: str = "cluster_id", x: str = "x",
                      y: str = "y") -> Centroids:
    """Read a small centroid table into a list ordered by cluster id."""
    rows = df.select(id_col, x, y).collect()
    return sorted((int(r[0]), float(r[1]), float(r[2])) for r in rows)


@dataclass
class Model:
    """State of one k-means run."""
    name: str
    centroids: Centroids
    history: list = field(default_factory=list)   # per step: list of (id, x, y, n)
    steps: int = 0
    converged: bool = False
    done: bool = False


def _step_all(points: DataFrame, models: list[Model], x: str, y: str) -> dict:
    """One Lloyd step for every active model in a single aggregation."""
    px, py = F.col(x), F.col(y)
    per_model = F.array(*[F.struct(F.lit(i).alias("m"),
                                   _nearest(m.centroids, px, py)["id"].alias("id"))
                          for i, m in enumerate(models)])
    sums = (points.select(px.alias("_x"), py.alias("_y"), F.explode(per_model).alias("_a"))
            .groupBy(F.col("_a.m").alias("m"), F.col("_a.id").alias("id"))
            .agg(F.sum("_x").alias("sx"), F.sum("_y").alias("sy"),
                 F.count(F.lit(1)).alias("n"))
            .collect())
    out: dict = {i: [] for i in range(len(models))}
    for r in sums:
        n = int(r["n"])
        out[int(r["m"])].append((int(r["id"]), r["sx"] / n, r["sy"] / n, n))
    for v in out.values():
        v.sort()
    return out


def moved(old: Centroids, new: list) -> float:
    """How far the centroid that moved most is from its place before."""
    prev = {c: (a, b) for c, a, b in old}
    worst = 0.0
    for cid, nx, ny, _ in new:
        ox, oy = prev[cid]
        worst = max(worst, math.hypot(nx - ox, ny - oy))
    return worst


def kmeans_models(points: DataFrame, seeds: dict, max_steps: int = 6, tol: float | None = 1e-6,
                  x: str = "x", y: str = "y", start_step: int = 0,
                  after_step: Callable[[Model], None] | None = None) -> list[Model]:
    """Run one k-means model per seed list, all sharing one scan per step.

    ``seeds`` maps a model name to a list of ``(cluster_id, x, y)``.  With
    ``tol=None`` every model runs exactly ``max_steps`` steps.  ``after_step`` is
    called with each model after each of its steps, before the next.  The points are
    persisted for the run (memory and disk); a lost executor recomputes its
    blocks from the short lineage.
    """
    models = []
    for name, cents in seeds.items():
        cents = sorted((int(c), float(a), float(b)) for c, a, b in cents)
        if not cents:
            raise ValueError(f"seed list {name!r} is empty")
        models.append(Model(name, cents, steps=start_step))
    pts = points.filter(all_finite(x, y)).select(x, y).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            active = [m for m in models if not m.done and m.steps < max_steps]
            if not active:
                break
            result = _step_all(pts, active, x, y)
            for i, m in enumerate(active):
                new = result[i]
                m.steps += 1
                m.history.append(new)
                distance = moved(m.centroids, new) if new else 0.0
                m.centroids = [(c, a, b) for c, a, b, _ in new]
                if not new:
                    m.done = True
                elif tol is not None and distance <= tol:
                    m.converged = True
                    m.done = True
                if after_step:
                    after_step(m)
    finally:
        pts.unpersist()
    return models


def kmeans(points: DataFrame, seeds: Centroids, max_steps: int = 6, tol: float | None = 1e-6,
           x: str = "x", y: str = "y") -> Model:
    """Lloyd k-means from ordered seeds; see the module notes for the rules."""
    return kmeans_models(points, {"model": seeds}, max_steps, tol, x, y)[0]


HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("x", T.DoubleType(), False),
    T.StructField("y", T.DoubleType(), False),
    T.StructField("n", T.LongType(), False),
])


def history_frame(spark: SparkSession, model: Model, first_iteration: int = 1) -> DataFrame:
    """The per-step centroids of a run: iteration (from 1), cluster_id, x, y, n."""
    rows = [(first_iteration + i, c, a, b, n)
            for i, step in enumerate(model.history) for c, a, b, n in step]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def final_frame(spark: SparkSession, model: Model) -> DataFrame:
    """Surviving clusters after the last step, with the step count and convergence flag."""
    last = model.history[-1] if model.history else []
    rows = [(c, a, b, n, model.steps, model.converged) for c, a, b, n in last]
    schema = T.StructType([
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("x", T.DoubleType(), False),
        T.StructField("y", T.DoubleType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("steps", T.IntegerType(), False),
        T.StructField("converged", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def kmeans_fixed_steps(points: DataFrame, seeds: DataFrame, steps: int = 6,
                       x: str = "x", y: str = "y") -> DataFrame:
    """Exactly ``steps`` Lloyd steps from a seed table (cluster_id, x, y), no early stop."""
    model = kmeans(points, collect_centroids(seeds), max_steps=steps, tol=None, x=x, y=y)
    return final_frame(points.sparkSession, model).select("cluster_id", "x", "y", "n")


def update_centroids(assigned: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Mean position and size of each cluster of points labelled with ``cluster_id``.

    Sums and counts are partial aggregates, so only one row per cluster and
    task is shuffled; a cluster without points gives no row.
    """
    return (assigned.groupBy("cluster_id")
            .agg(F.sum(x).alias("_sx"), F.sum(y).alias("_sy"), F.count(F.lit(1)).alias("n"))
            .select("cluster_id", (F.col("_sx") / F.col("n")).alias("x"),
                    (F.col("_sy") / F.col("n")).alias("y"), "n"))


def step_frame(points: DataFrame, centroids: Centroids, x: str = "x", y: str = "y") -> DataFrame:
    """One Lloyd step as a DataFrame: each cluster's mean position and size (lazy)."""
    return update_centroids(nearest_centroid(points, centroids, x, y), x, y)


def costs(points: DataFrame, centroid_sets: list[Centroids], x: str = "x",
          y: str = "y") -> list[float]:
    """Sum of squared distances to the nearest centroid, for several centroid sets in one scan."""
    best = [_nearest(cents, F.col(x), F.col(y))["d"] for cents in centroid_sets]
    row = points.filter(all_finite(x, y)).agg(
        *[F.sum(d * d).alias(f"c{i}") for i, d in enumerate(best)]).first()
    return [float(row[f"c{i}"] or 0.0) for i in range(len(centroid_sets))]
