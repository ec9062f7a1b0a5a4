"""Column expressions for planar geometry.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite double.

    Spark orders NaN above +Infinity, so ``abs(v) < inf`` is false for NaN and
    both infinities, and null for null; a filter keeps only finite values.
    """
    return F.abs(col(c)) < F.lit(INF)


def all_finite(*cols) -> Column:
    """True when every column is non-null and finite; null or false otherwise.

    Written as plain comparisons with the infinities (Spark orders NaN above
    +Infinity, so ``v < inf`` is false for NaN), which Parquet scans accept
    as pushed filters.
    """
    cond = None
    for c in cols:
        e = (col(c) > F.lit(-INF)) & (col(c) < F.lit(INF))
        cond = e if cond is None else (cond & e)
    return cond


def distance(ax, ay, bx, by) -> Column:
    """Euclidean distance between two coordinate pairs (columns or numbers)."""
    dx = _lit_or_col(ax) - _lit_or_col(bx)
    dy = _lit_or_col(ay) - _lit_or_col(by)
    return F.sqrt(dx * dx + dy * dy)


def _lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(float(v))


def contains_point(rx, ry, height, width, px, py) -> Column:
    """Closed containment of a point in an axis-aligned rectangle.

    The rectangle is given by its lower-left corner and its extents, height
    (along y) before width (along x).  Far edges are computed in double, the
    same way every caller computes cell ranges, so rounding cannot separate a
    point on an edge from its rectangle.  A negative extent holds nothing.
    """
    rx, ry, height, width, px, py = map(_lit_or_col, (rx, ry, height, width, px, py))
    return (px >= rx) & (px <= rx + width) & (py >= ry) & (py <= ry + height)


def rect_within(rx, ry, height, width, wx, wy, wheight, wwidth) -> Column:
    """A rectangle lies wholly inside a window, edges included.

    Exactly four comparisons decide, so a rectangle with a negative extent is
    inside when its corner and far corner pass them.
    """
    rx, ry, height, width, wx, wy, wheight, wwidth = map(
        _lit_or_col, (rx, ry, height, width, wx, wy, wheight, wwidth))
    return ((rx >= wx) & (ry >= wy)
            & (rx + width <= wx + wwidth) & (ry + height <= wy + wheight))
