"""The k nearest other points of every point, however far away they are.

Points search the cell that they lie in on grids that get coarser round by round, and leave
once they have found k others within reach.  Each cell also gets a copy of the places just
outside, so a point finds all that it needs in one cell, and what it finds need not move to
another task.  When few points are left, they visit the cells around their own instead.

A crowd starts on a grid so fine that its cells hold few points.  Whoever is still searching on
a coarser grid has few points nearby, so no cell ever holds many searchers, and a point is
compared with a bounded number of them in a round, however uneven the density.  The last few,
far from everything, are compared with all points.

Points at one place search once for all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geometry import all_finite, distance
from tessera.operators.cleaning import materialize
from tessera.operators.crowds import at_cells, crowded_cells
from tessera.operators.neighbors import with_block_copies, with_cell
from tessera.operators.skew import salted_join

GROWTH = 4              # of the cell side from round to round
USUAL = 25              # places in a cell of the first grid, about
CROWD = 128             # places in a cell that search there together, at most
MAX_DEPTH = 12          # grids finer than the first, at most
LAST = 256              # places that are compared with all others in the end
FEWER = 8               # times as many places as search: then those that search are copied to cells
FEW = 20_000            # rows that are sent to every task instead of moving the other side, at most
REACH = 0.3             # of a cell side: how far a place is searched for
_MARGIN = 0.01          # of a cell side: more than rounding moves a border
_EXACT_INDEX = 1 << 40  # up to which cells are exact enough for that
_BUCKETS = 64


def _places(points: DataFrame, key: str, x: str, y: str, most: int) -> DataFrame:
    """Every place (nx, ny) with its ``most`` lowest keys."""
    low = Window.partitionBy("nx", "ny").orderBy("key")
    return (points.select(F.col(x).alias("nx"), F.col(y).alias("ny"), F.col(key).alias("key")).filter("key IS NOT NULL")
            .withColumn("n", F.row_number().over(low)).filter(F.col("n") <= most)
            .withColumn("keys", F.collect_list("key").over(low.rowsBetween(0, most - 1)))
            .filter("n = 1").select("nx", "ny", "keys"))


def _usual_side(places: DataFrame) -> float:
    """Side of a square that holds ``USUAL`` places where most of them lie."""
    middle = [F.percentile_approx(c, [0.05, 0.95], 1000).alias(c) for c in ("nx", "ny")]
    row = places.agg(F.count("*").alias("n"), *middle).first()
    if not row["n"]:
        return 1.0
    width, height = (row[c][1] - row[c][0] for c in ("nx", "ny"))
    side = math.sqrt(max(width, 1e-9 * height)) * math.sqrt(max(height, 1e-9 * width)) * math.sqrt(USUAL / row["n"])
    return side if 0 < side < math.inf else 1.0


def _is_few(rows: DataFrame) -> bool:
    return rows.limit(FEW + 1).count() <= FEW


def _with_start(places: DataFrame, side: float) -> tuple[DataFrame, int]:
    """``places`` with the depth of the grid that they start on, and the greatest depth."""
    placed = places.withColumn("depth", F.lit(0))
    for depth in range(MAX_DEPTH):
        own = side / GROWTH**depth
        crowded = materialize(crowded_cells(placed.filter(F.col("depth") == depth), own, CROWD))
        if crowded.isEmpty():
            return materialize(placed), depth
        deeper = crowded.withColumn("deeper", F.lit(1))
        placed = (at_cells(placed, own).join(F.broadcast(deeper) if _is_few(deeper) else deeper, ["cx", "cy"], "left")
                  .withColumn("depth", F.col("depth") + F.coalesce("deeper", F.lit(0))).drop("cx", "cy", "deeper"))
    return materialize(placed), MAX_DEPTH


def _with_cells_in_reach(places: DataFrame, side: float) -> DataFrame:
    """A copy of each place for every cell (_cx, _cy) within reach of it: one to four."""
    reach = (REACH + _MARGIN) * side
    for c in "xy":
        first, last = (F.floor((F.col(f"n{c}") + F.lit(d)) / F.lit(side)) for d in (-reach, reach))
        places = places.withColumn(f"_c{c}", F.explode(F.sequence(first, last)))
    return places


def _first(pairs: DataFrame, k: int, *cell: str) -> DataFrame:
    """``near``, the ``k`` nearest (distance, key) of each searching place (hx, hy) in ``pairs``.

    With the columns of the ``cell`` that holds all pairs of a place, they are sorted where they are.
    """
    order = Window.partitionBy(*cell, "hx", "hy").orderBy("distance", "key")
    return (pairs.select(*cell, "hx", "hy", "own", "distance", F.explode("keys").alias("key"))
            .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k)
            .withColumn("near", F.collect_list(F.struct("distance", "key")).over(order.rowsBetween(0, k - 1)))
            .filter("n = 1").select("hx", "hy", "own", "near"))


def _within(searching: DataFrame, places: DataFrame, side: float, k: int, few: bool) -> DataFrame:
    """The ``k`` nearest within reach of each searching place, itself included.

    ``few`` tells that there are far fewer searching places, so that those are copied instead.
    """
    cell = ["_cx", "_cy"]
    near = places.filter(F.greatest(F.abs("nx"), F.abs("ny")) < 2 * side * _EXACT_INDEX)
    home = with_block_copies(searching, "hx", "hy", side) if few else with_cell(searching, "hx", "hy", side)
    near = with_cell(near, "nx", "ny", side) if few else _with_cells_in_reach(near, side)
    pairs = (salted_join(near, home, cell, ["nx", "ny"], ["hx", "hy"]).withColumn("distance", distance("hx", "hy", "nx", "ny"))
             .filter(F.col("distance") < REACH * side))
    return _first(pairs, k) if few else _first(pairs, k, *cell)


def _anywhere(searching: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of a few searching places among all places.

    The nearest of each bucket of places are found first.  The k-th of these is no nearer than
    the k-th of all, and few places are nearer still, so only those need to be sorted.
    """
    pairs = (places.withColumn("all", F.lit(0)).join(F.broadcast(searching.withColumn("all", F.lit(0))), "all")
             .withColumn("distance", distance("hx", "hy", "nx", "ny")))
    least = (pairs.groupBy("hx", "hy", F.pmod(F.xxhash64("nx", "ny"), F.lit(_BUCKETS))).agg(F.min("distance").alias("d"))
             .groupBy("hx", "hy").agg(F.array_sort(F.collect_list("d")).alias("d"))
             .select("hx", "hy", F.coalesce(F.get("d", F.lit(k - 1)), F.lit(math.inf)).alias("most")))
    return _first(pairs.join(F.broadcast(least), ["hx", "hy"]).filter("distance <= most"), k)


def nearest_points(points: DataFrame, k: int, key: str = "point_id", x: str = "x", y: str = "y",
                   with_place: bool = False) -> DataFrame:
    """The ``k`` nearest other points of every point with finite coordinates.

    Returns the key, rank (from 1), ``other_`` key and distance; equal distances rank by the
    lower key.  There are fewer rows where fewer other points exist.  Rows must be unique by key.
    ``with_place`` adds the coordinates of the point itself.
    """
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    wanted = int(k) + 1  # a point also finds itself
    pts = points.filter(all_finite(x, y)).select(key, x, y)
    places = materialize(_places(pts, key, x, y, wanted))
    together = F.size("keys") >= wanted

    side, total = _usual_side(places), places.count()
    start, depth = _with_start(places, side)
    alone = start.filter(~together).select(F.col("nx").alias("hx"), F.col("ny").alias("hy"), F.col("keys").alias("own"), "depth")
    searching = found = None
    while True:
        own = side * float(GROWTH) ** -depth
        if depth >= 0:
            new = alone.filter(F.col("depth") == depth).drop("depth")
            searching = new if searching is None else searching.unionByName(new)
        left = searching.count()
        if depth <= 0 and (left <= LAST or own > 1e300):
            break
        exact = F.greatest(F.abs("hx"), F.abs("hy")) < own * _EXACT_INDEX
        # Every place finds itself at least, so none is lost here.
        near = materialize(_within(searching.filter(exact), places, own, wanted, left * FEWER < total))
        done = near.filter(F.size("near") == wanted)
        found = done if found is None else found.unionByName(done)
        searching = searching.filter(~exact).unionByName(near.filter(F.size("near") < wanted).drop("near"))
        depth -= 1
    last = materialize(_anywhere(searching, places, wanted))
    found = last if found is None else found.unionByName(last)

    # A place that searched lists all its points; only the others have more.
    each = found.select(F.explode("own").alias(key), F.col("hx").alias(x), F.col("hy").alias(y), "near")
    here = F.transform("keys", lambda i: F.struct(F.lit(0.0).alias("distance"), i.alias("key")))
    shared = places.filter(together).select(F.col("nx").alias(x), F.col("ny").alias(y), here.alias("near"))
    crowd = pts.join(F.broadcast(shared), [x, y]) if _is_few(shared) else salted_join(pts, shared, [x, y], [key], [x, y])
    each = each.unionByName(crowd)
    others = F.slice(F.filter("near", lambda n: n["key"] != F.col(key)), 1, int(k))
    place = [x, y] if with_place else []
    return (each.select(key, *place, F.posexplode(others).alias("place", "n"))
            .select(key, (F.col("place") + 1).alias("rank"), F.col("n.key").alias(f"other_{key}"), "n.distance", *place))
