"""Keeping valid rows and one row per key.

Input tables may deliver a row twice; rows that share a key are equal copies,
so keeping any one of them is exact.  Rows with null, NaN or infinite
coordinates are left out by every geometric operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.functions.geometry import all_finite


def valid_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows whose coordinates are non-null and finite."""
    return points.filter(all_finite(x, y))


def valid_rectangles(rects: DataFrame, x: str = "x", y: str = "y",
                     height: str = "height", width: str = "width") -> DataFrame:
    """Rows whose corner and extents are non-null and finite."""
    return rects.filter(all_finite(x, y, height, width))


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key.

    Spark plans this as a hash aggregate with a partial (map-side) step, so a
    key delivered many times is collapsed before the shuffle and a hot key
    cannot overload one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Analyses that scan the same cleaned input several times (statistics,
    hot-key counts, the join itself) would otherwise repeat its
    de-duplication shuffle each time.  The reliable checkpoint also cuts the
    lineage, so a lost executor does not send Spark back to the source.
    """
    from tessera.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def clean_points(points: DataFrame, key: str = "point_id", x: str = "x",
                 y: str = "y") -> DataFrame:
    """Valid points, one row per ``key``."""
    return one_per_key(valid_points(points, x, y).select(key, x, y), key)


def clean_rectangles(rects: DataFrame, key: str = "rect_id") -> DataFrame:
    """Valid rectangles, one row per ``key``."""
    cols = [key, "x", "y", "height", "width"]
    return one_per_key(valid_rectangles(rects).select(*cols), key)
