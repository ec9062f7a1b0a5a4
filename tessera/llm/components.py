"""Results kept between the steps of a job, and joins with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df``, to be copied to every task in joins if it has at most ``max_rows`` (short) rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
