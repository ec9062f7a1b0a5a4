"""How much sparser the surroundings of a point are than those of its neighbours.

Points at one place have the same surroundings, so places are compared, not points.  The distance
to the k-th nearest point spans a square around each place, and a range join finds all places in
it.  Its grids fit the squares, so a crowd is searched in small cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import all_finite, distance
from tessera.operators.cleaning import materialize
from tessera.operators.nearest import nearest_points
from tessera.operators.skew import salted_join
from tessera.operators.spatial import spatial_join

SMALL_SQUARES = 0.01  # share of squares that may be smaller than the finest cells


def _mean(column: str) -> F.Column:
    return F.sum(F.col("w") * F.col(column)) / F.sum("w")


def _neighbours(places: DataFrame) -> DataFrame:
    """Pairs of places (hx, hy) and (px, py) no farther apart than the span of the first.

    ``w`` counts the points at the second place, a point itself excepted.
    """
    # A little larger than the span, so that rounding loses no place at exactly that distance.
    half = F.col("span") * (1 + 1e-9) + (F.abs("x") + F.abs("y")) * 1e-15
    squares = places.select(F.col("x").alias("hx"), F.col("y").alias("hy"), F.col("span").alias("own"),
                            (F.col("x") - half).alias("x"), (F.col("y") - half).alias("y"),
                            (2 * half).alias("height"), (2 * half).alias("width"))
    cell = places.filter("span > 0").agg(F.percentile_approx(2 * F.col("span"), SMALL_SQUARES, 1000)).first()[0]
    here = (F.col("hx") == F.col("px")) & (F.col("hy") == F.col("py"))
    return (spatial_join(places, squares, ["px", "py"], ["hx", "hy"], cell_size=cell)
            .withColumns({"distance": distance("hx", "hy", "px", "py"), "w": F.col("n") - here.cast("int")})
            .filter("distance <= own AND w > 0")
            .select("hx", "hy", "px", "py", "w", F.greatest("distance", "span").alias("reach")))


def local_outlier_factor(points: DataFrame, k: int, key: str = "point_id", x: str = "x", y: str = "y") -> DataFrame:
    """The local outlier factor of every point with finite coordinates: key, ``neighbors`` and ``factor``.

    The neighbours of a point are all others no farther away than its ``k``-th nearest.  Its density
    is 1 by the mean reach to them, which is the distance or the neighbour's own k-th distance,
    whichever is larger.  The factor compares the neighbours' mean density with its own: about 1 in
    even surroundings, more for outliers, infinite beside ``k`` + 1 points at one place, and 1 at
    such a place.  There are no rows for ``k`` points or fewer.  Rows must be unique by key.
    """
    pts = points.filter(all_finite(x, y)).select(key, F.col(x).alias("x"), F.col(y).alias("y"))
    last = nearest_points(pts, k, key, "x", "y", with_place=True).filter(F.col("rank") == int(k))
    places = materialize(last.groupBy("x", "y").agg(F.max("distance").alias("span"), F.count("*").alias("n")))

    near = materialize(_neighbours(places))
    density = near.groupBy("hx", "hy").agg(F.sum("w").alias("neighbors"), _mean("reach").alias("reach")).withColumn(
        "density", F.when(F.col("reach") > 0, 1 / F.col("reach")).otherwise(math.inf))
    density = materialize(density.drop("reach"))
    around = (near.join(density.select(F.col("hx").alias("px"), F.col("hy").alias("py"), "density"), ["px", "py"])
              .groupBy("hx", "hy").agg(_mean("density").alias("around")))
    factor = F.when(F.col("density") == math.inf, 1.0).otherwise(F.col("around") / F.col("density"))
    scored = materialize(density.join(around, ["hx", "hy"]).select(
        F.col("hx").alias("x"), F.col("hy").alias("y"), "neighbors", factor.alias("factor")))
    return salted_join(pts, scored, ["x", "y"], [key], ["x", "y"]).select(key, "neighbors", "factor")
