"""Well-spread starting centroids for k-means, chosen in a few passes over the points.

After Bahmani et al.: each round draws many points at once, with a chance in proportion to
their squared distance from all drawn before.  The draws, weighted by the points nearest to
them, are a small picture of the table.  It fits on the Spark driver, where ``k`` of them are
chosen: several seeded attempts, each improved by a few k-means steps among the draws, of
which the cheapest counts.

Chance comes from a hash of the seed and the coordinates, and sums are rounded before they
decide, so the choice does not depend on how the points are split over files or tasks.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import all_finite
from tessera.operators.cleaning import materialize
from tessera.operators.kmeans import Centroids, nearest_centroid

ROUNDS = 5
DRAWN_PER_CENTROID = 2      # and round, about
ALL_DRAWN = 500             # with at most so many different coordinates, all are drawn
ATTEMPTS = 8
STEPS = 10


def _chance(*parts) -> Column:
    """A number from 0 to 1 that depends only on the parts."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _draws(places: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    """Different coordinates drawn from ``places`` (x, y, n), at least ``k`` if there are as many."""
    first = places.orderBy(_chance(F.lit(seed), "x", "y"), "x", "y").limit(max(ALL_DRAWN, k) + 1).select("x", "y")
    sample = sorted(tuple(r) for r in first.collect())
    if len(sample) <= max(ALL_DRAWN, k):
        return sample
    drawn = [min(sample, key=lambda p: (random.Random(f"{seed}:{p}").random(), p))]
    turn = 0
    while turn < ROUNDS or len(drawn) < k:
        turn += 1
        far = nearest_centroid(places, [(i, *p) for i, p in enumerate(drawn)]).withColumn(
            "cost", F.col("n") * F.col("distance") * F.col("distance"))
        # Three digits do not depend on the order of the sum.
        total = float(f"{far.agg(F.sum('cost')).first()[0]:.2e}")
        share = F.col("cost") * F.lit(DRAWN_PER_CENTROID * k / total)
        new = far.filter(_chance(F.lit(seed), F.lit(turn), "x", "y") < share).select("x", "y").collect()
        drawn = sorted({*drawn, *map(tuple, new)})
    return drawn


def _square(a: tuple, b: tuple) -> float:
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2


def _attempt(points: list[tuple[float, float]], weights: list[int], k: int, rng: random.Random) -> tuple[float, list]:
    """Cost and places in ``points`` of ``k`` different points, spread and then moved by k-means."""
    chosen = rng.choices(range(len(points)), weights)
    near = [_square(p, points[chosen[0]]) for p in points]
    while len(chosen) < k:
        shares = [w * d for w, d in zip(weights, near)]
        left = [i for i in range(len(points)) if i not in chosen]
        new = rng.choices(range(len(points)), shares)[0] if sum(shares) > 0 else left[0]
        chosen.append(new if new not in chosen else left[0])
        near = [min(d, _square(p, points[chosen[-1]])) for p, d in zip(points, near)]
    best = (math.inf, chosen)
    for _ in range(STEPS):
        groups: list[list[int]] = [[] for _ in chosen]
        cost = 0.0
        for i, p in enumerate(points):
            d, c = min((_square(p, points[c]), j) for j, c in enumerate(chosen))
            groups[c].append(i)
            cost += weights[i] * d
        if cost >= best[0]:
            break
        best = (cost, chosen)
        chosen = []
        for group in groups:  # the member nearest to the mean stands for it
            total = sum(weights[i] for i in group)
            mean = tuple(sum(weights[i] * points[i][a] for i in group) / total for a in (0, 1))
            chosen.append(min(group, key=lambda i: (_square(points[i], mean), i)))
    return best


def choose_seeds(points: DataFrame, k: int, seed: int, x: str = "x", y: str = "y") -> Centroids:
    """``k`` centroids (cluster_id, x, y) at different coordinates of ``points``; fewer if there are fewer.

    Repeated points count separately.  ``k`` is a number of clusters, so a few times as many
    coordinates are held on the Spark driver.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    places = materialize(points.filter(all_finite(x, y)).groupBy(F.col(x).alias("x"), F.col(y).alias("y"))
                         .agg(F.count("*").alias("n")))
    drawn = _draws(places, int(k), seed)
    if len(drawn) > k:
        nearest = nearest_centroid(places, [(i, *p) for i, p in enumerate(drawn)])
        weight = dict(nearest.groupBy("cluster_id").agg(F.sum("n")).collect())
        weights = [weight.get(i, 0) for i in range(len(drawn))]
        best = min(_attempt(drawn, weights, int(k), random.Random(f"{seed}:{i}")) for i in range(ATTEMPTS))
        drawn = sorted(drawn[i] for i in best[1])
    return [(i, *p) for i, p in enumerate(drawn)]
