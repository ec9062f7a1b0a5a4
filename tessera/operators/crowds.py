"""Neighbour sums where points crowd, counted by whole cells instead of pair by pair.

A pair of cells is wholly within the radius, wholly beyond it, or undecided.  Within it, all
coordinates of the one cell are neighbours of all of the other, so one addition serves them
all.  Undecided pairs are divided into finer cells until few coordinates are left, which are
then compared.  Only those near the edge of the radius get that far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import distance
from tessera.operators.cleaning import materialize

SPLIT = 4                # cells along a side that a cell is divided into
LEVELS = 6               # divisions, at most; the finest cells are a 4,096th of the first
MAX_COMPARED = 4096      # comparisons between two cells that are not worth a division
# Cell indices up to which the borders of the finest cells are exact enough.
EXACT_INDEX = 1 << 28
FAR_INDEX = 1 << 39      # cells from here on may border on inexact ones
_BORDER = 0.01           # of a cell: more than rounding moves a border
_NEAR = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def crowded_cells(coords: DataFrame, side: float, most: int) -> DataFrame:
    """Cells (cx, cy) of the grid with more than ``most`` coordinates (nx, ny)."""
    return (at_cells(coords, side).groupBy("cx", "cy").count()
            .filter((F.col("count") > most) & F.col("cx").between(-EXACT_INDEX, EXACT_INDEX)
                    & F.col("cy").between(-EXACT_INDEX, EXACT_INDEX))
            .select("cx", "cy"))


def at_cells(coords: DataFrame, side: float) -> DataFrame:
    """Coordinates (nx, ny) with the cell (cx, cy) of a grid that they lie in."""
    return coords.withColumns({"cx": F.floor(F.col("nx") / F.lit(side)), "cy": F.floor(F.col("ny") / F.lit(side))})


def _apart(cells: int) -> Column:
    """Distance between the nearest (-1) or farthest (1) sides of cells a and b, in cells."""
    return F.sqrt(sum(F.pow(F.greatest(F.abs(F.col(f"a{c}") - F.col(f"b{c}")) + cells, F.lit(0)), 2) for c in "xy"))


def judge_pairs(placed: DataFrame, pairs: DataFrame, radius: float, side: float, last: bool) -> DataFrame:
    """Pairs of cells (ax, ay, bx, by) that hold coordinates no farther apart than the radius, perhaps.

    ``within`` tells that all are closer, ``compared`` that few are left to compare.  ``placed``
    holds coordinates with their cell (cx, cy) and weight w.
    """
    cells = placed.groupBy("cx", "cy").agg(F.count("*").alias("n"), F.sum("w").alias("w"))
    found = (pairs.join(_named(cells, "a", "n"), ["ax", "ay"]).join(_named(cells, "b", "n", "w"), ["bx", "by"])
             .filter(_apart(-1) * side <= radius + _BORDER * side)
             .withColumn("within", _apart(1) * side + _BORDER * side < radius)
             .withColumn("compared", (F.col("an") * F.col("bn") <= MAX_COMPARED) | F.lit(last)))
    return materialize(found)


def close_coordinates(placed: DataFrame, pairs: DataFrame, radius: float) -> DataFrame:
    """``pairs`` with each two of their coordinates (anx, any; bnx, bny, bw) closer than the radius."""
    return (pairs.join(_named(placed, "a", "nx", "ny"), ["ax", "ay"])
            .join(_named(placed, "b", "nx", "ny", "w"), ["bx", "by"])
            .filter(distance("anx", "any", "bnx", "bny") < F.lit(radius)))


def divide_pairs(pairs: DataFrame, finer: DataFrame) -> DataFrame:
    """Each pair as the pairs of the finer cells that it holds; other columns stay."""
    cells = finer.select("cx", "cy").distinct()

    def parts(name: str) -> DataFrame:
        return cells.select(*(F.floor(F.col(f"c{c}") / SPLIT).alias(f"{name}{c}") for c in "xy"),
                            *(F.col(f"c{c}").alias(f"{name}{c}_") for c in "xy"))

    return (pairs.join(parts("a"), ["ax", "ay"]).join(parts("b"), ["bx", "by"]).drop("ax", "ay", "bx", "by")
            .withColumnsRenamed({f"{c}_": c for c in ("ax", "ay", "bx", "by")}))


def _named(df: DataFrame, name: str, *columns: str) -> DataFrame:
    return df.select(F.col("cx").alias(f"{name}x"), F.col("cy").alias(f"{name}y"),
                     *(F.col(c).alias(f"{name}{c}") for c in columns))


def crowded_sums(coords: DataFrame, crowded: DataFrame, radius: float, side: float) -> DataFrame:
    """For coordinates (nx, ny, w), the weight closer than ``radius`` that involves a crowded cell.

    That is, of a coordinate in a crowded cell all weight, of others only that of coordinates in
    crowded cells.  ``side`` must exceed the radius.  Returns nx, ny and sum.
    """
    around = F.explode(F.array(*(F.struct((F.col("cx") + dx).alias("bx"), (F.col("cy") + dy).alias("by"))
                                 for dx, dy in _NEAR)))
    pairs = crowded.select(F.col("cx").alias("ax"), F.col("cy").alias("ay"), around.alias("b")).select("ax", "ay", "b.*")
    pairs = pairs.unionByName(pairs.select(F.col("bx").alias("ax"), F.col("by").alias("ay"), F.col("ax").alias("bx"),
                                           F.col("ay").alias("by"))).distinct()
    near = materialize(at_cells(coords, side).join(pairs.select(F.col("ax").alias("cx"), F.col("ay").alias("cy")).distinct(),
                                              ["cx", "cy"], "left_semi").select("nx", "ny", "w"))
    sums = []
    for level in range(LEVELS + 1):
        own = side / SPLIT**level
        placed = at_cells(near, own)
        found = judge_pairs(placed, pairs, radius, own, level == LEVELS)
        bulk = found.filter("within").groupBy(F.col("ax").alias("cx"), F.col("ay").alias("cy")).agg(F.sum("bw").alias("sum"))
        sums.append(placed.join(bulk, ["cx", "cy"]).select("nx", "ny", "sum"))
        few = found.filter("compared AND NOT within").select("ax", "ay", "bx", "by")
        sums.append(close_coordinates(placed, few, radius).select(
            F.col("anx").alias("nx"), F.col("any").alias("ny"), F.col("bw").alias("sum")))
        left = found.filter("NOT compared AND NOT within").select("ax", "ay", "bx", "by")
        if left.isEmpty():
            break
        pairs = divide_pairs(left, at_cells(near, own / SPLIT))
    return reduce(DataFrame.unionByName, sums).groupBy("nx", "ny").agg(F.sum("sum").alias("sum"))
