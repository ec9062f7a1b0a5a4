"""Dense clusters of points, of any shape and number.

A core point has at least ``k`` other points closer than the radius.  Core points closer than
the radius share a cluster, and so do all that a chain of them connects.  Other points join a
cluster beside them; the rest belong to none.

In cells with a diagonal below the radius, all core points of a cell share a cluster.  So cells
are connected rather than points: each has at most 24 neighbours, whatever the number of its
points.  Whether any two points of neighbouring cells are close enough is decided by finer
cells first (see ``crowds``); a pair of cells is done with the first that are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import all_finite, distance
from tessera.operators import crowds
from tessera.operators.cleaning import materialize
from tessera.operators.components import connected_components
from tessera.operators.neighbors import (CELL_MARGIN, PRUNE_DIVISOR, beyond_exact_cells, distance_outliers,
                                         radius_self_join, with_block_copies, with_cell)
from tessera.operators.skew import salted_join

_AFTER = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]  # half of the 24 neighbours


def _linked_cells(coords: DataFrame, cells: DataFrame, radius: float, side: float) -> DataFrame:
    """Pairs (a, b) of the nodes of cells that hold coordinates closer than the radius."""
    around = F.explode(F.array(*(F.struct((F.col("cx") + dx).alias("bx"), (F.col("cy") + dy).alias("by"))
                                 for dx, dy in _AFTER)))
    pairs = (cells.select(F.col("cx").alias("ax"), F.col("cy").alias("ay"), F.col("node").alias("a"), around.alias("c"))
             .select("ax", "ay", "a", "c.*")
             .join(cells.select(F.col("cx").alias("bx"), F.col("cy").alias("by"), F.col("node").alias("b")), ["bx", "by"]))
    links = []
    for level in range(crowds.LEVELS + 1):
        own = side / crowds.SPLIT**level
        placed = crowds.at_cells(coords, own)
        found = crowds.judge_pairs(placed, pairs, radius, own, level == crowds.LEVELS)
        sure = found.filter("within").select("a", "b").distinct()
        left = found.join(sure, ["a", "b"], "left_anti").select("a", "b", "ax", "ay", "bx", "by", "compared")
        near = crowds.close_coordinates(placed, left.filter("compared").drop("compared"), radius)
        links.append(materialize(sure.unionByName(near.select("a", "b")).distinct()))
        left = left.filter("NOT compared").drop("compared").join(links[-1], ["a", "b"], "left_anti")
        if left.isEmpty():
            break
        pairs = crowds.divide_pairs(left, crowds.at_cells(coords, own / crowds.SPLIT))
    return reduce(DataFrame.unionByName, links)


def density_clusters(points: DataFrame, radius: float, k: int, key: str = "point_id", x: str = "x",
                     y: str = "y") -> DataFrame:
    """The key, ``cluster_id`` and ``core`` of every point in a cluster.

    ``cluster_id`` is the lowest key among the cluster's core points.  A point that is no core
    point joins the lowest of the clusters that have a core point closer than the radius.  Rows
    must be unique by key.
    """
    side = radius / PRUNE_DIVISOR
    pts = points.filter(all_finite(x, y)).select(F.col(key).alias("id"), F.col(x).alias("nx"), F.col(y).alias("ny"))
    lonely = materialize(distance_outliers(pts, radius, k, "id", "nx", "ny").select("id", "nx", "ny"))
    core = crowds.at_cells(pts.join(lonely.select("id"), "id", "left_anti"), side)
    # Cells so far out that their borders are rounded hold one point each.
    far = beyond_exact_cells("nx", "ny", side)
    core = materialize(core.withColumn("own", F.when(far, F.col("id"))))

    cells = materialize(core.filter("own IS NULL").groupBy("cx", "cy").agg(F.min("id").alias("node")))
    coords = materialize(core.filter("own IS NULL").select("nx", "ny").distinct().withColumn("w", F.lit(1)))
    # Out there, and just before, points are linked one by one.
    outer = core.filter(F.greatest(F.abs("nx"), F.abs("ny")) >= F.lit(side * crowds.FAR_INDEX))
    single = radius_self_join(outer, radius, "id", "nx", "ny").select(F.col("id").alias("a"), F.col("other_id").alias("b"))
    named = materialize(salted_join(core, cells, ["cx", "cy"], ["id"], ["node"], how="left").select(
        "id", "nx", "ny", F.coalesce("own", "node").alias("node")))
    members = outer.select("id").join(named, "id").select(F.col("id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(_linked_cells(coords, cells, radius, side).unionByName(single).unionByName(members))
    clusters = materialize(named.join(groups, "node", "left").select(
        "id", "nx", "ny", F.coalesce("component", "node").alias("cluster_id")))

    reach = radius * (1.0 + CELL_MARGIN)
    beside = salted_join(with_cell(clusters.select(F.col("nx").alias("bx"), F.col("ny").alias("by"), "cluster_id"),
                                   "bx", "by", reach),
                         with_block_copies(lonely, "nx", "ny", reach), ["_cx", "_cy"], ["bx", "by"], ["id"])
    joined = (beside.filter(distance("nx", "ny", "bx", "by") < F.lit(radius))
              .groupBy("id").agg(F.min("cluster_id").alias("cluster_id")).withColumn("core", F.lit(False)))
    return (clusters.select("id", "cluster_id", F.lit(True).alias("core")).unionByName(joined)
            .withColumnRenamed("id", key))
