"""Equi-joins that split hot keys across many tasks.

A plain shuffle join sends every row of one key to one task, so a key holding
a third of a table would stall the job on one executor.  ``salted_join`` first
estimates the rows per key on both sides from a sample.  A key is split when it
has more than ``T`` rows on a side or more than ``PAIRS_PER_TASK`` pairs, so the
limit is on work, not only on rows.  It gets ``a`` left and ``b`` right salts:
each left row picks one of the ``a`` from a hash of its identity and is copied
to the ``b`` right salts, and symmetrically, so every pair of the key meets in
exactly one of the ``a * b`` tasks.  Other keys join unchanged.

The sample decides only how the work is split, never the result.  All hot keys
are split; there are at most as many as the threshold fits into the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000
PAIRS_PER_TASK = 1_000_000_000
# Sampled rows that a key at the threshold has, about.
SAMPLED_ROWS = 300
# More hot keys than this are joined by a shuffle instead of being sent to every task.
MAX_BROADCAST_KEYS = 1_000_000


def rows_per_task(df: DataFrame, override: int | None = None) -> int:
    """Rows one join task should handle: the argument, the session setting or a default."""
    if override:
        return int(override)
    conf = df.sparkSession.conf.get("spark.tessera.rowsPerTask", None)
    return int(conf) if conf else DEFAULT_ROWS_PER_TASK


def hot_keys(left: DataFrame, right: DataFrame, keys: list[str], threshold: int,
             pairs: int = PAIRS_PER_TASK, right_threshold: int | None = None) -> DataFrame:
    """Rows ``(keys..., _ls, _rs)``: the left and right salts of every key that must be split."""
    right_threshold = min(threshold, right_threshold or threshold)
    side = min(threshold, pairs ** 0.5)  # rows on both sides that make a full task
    part = min(1.0, SAMPLED_ROWS / min(side, right_threshold))
    # Both sides' keys in one partial aggregation: a single shuffle of per-task counts.
    tagged = (left.select(*keys, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    counts = tagged.sample(part, seed=1).groupBy(*keys).agg(
        (F.sum("_l") / part).alias("_ln"), (F.sum("_r") / part).alias("_rn"))
    n, m = F.greatest("_ln", F.lit(1.0)), F.greatest("_rn", F.lit(1.0))

    def salts(own, other, most):
        by_pairs = own * F.least(other, F.lit(float(side))) / F.lit(float(pairs))
        return F.ceil(F.greatest(own / most, by_pairs, F.lit(1.0))).cast("int")

    return (counts.select(*keys, salts(n, m, threshold).alias("_ls"),
                          salts(m, n, right_threshold).alias("_rs"))
            .filter("_ls > 1 OR _rs > 1"))


def salted_join(left: DataFrame, right: DataFrame, keys: list[str],
                left_identity: list[str], right_identity: list[str],
                rows_per_task_hint: int | None = None, how: str = "inner",
                right_together: int | None = None) -> DataFrame:
    """Equi-join on ``keys`` that splits keys with too much work for one task.

    ``left_identity`` and ``right_identity`` name columns that tell rows of one
    key apart (their hash picks the salt).  Filters applied to the result are
    pushed into the join by Catalyst, so a range or distance condition becomes
    the join's residual condition.

    ``how`` may also be ``left``, ``left_semi`` or ``left_anti``.  Then only
    the left side is split and the right rows of a hot key are copied to every
    split, so each left row still meets each right row of its key exactly
    once and unmatched left rows appear once.

    With ``right_together``, rows of one key come out one after another, and those of a key
    with more right rows than that in parts of about so many, so that equal values stay close.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(left, right, keys, rows_per_task(left, rows_per_task_hint), right_threshold=right_together)
    if how != "inner":
        hot = hot.filter("_ls > 1").withColumn("_rs", F.lit(1))
    hot = hot.cache()
    found = hot.count()
    if not found:
        hot.unpersist()
        return left.join(right.hint("merge") if right_together else right, keys, how)
    hot_df = F.broadcast(hot) if found <= MAX_BROADCAST_KEYS else hot

    def salt(df, identity, own, other, own_col, other_col):
        joined = df.join(hot_df, keys, "left")
        own_n = F.coalesce(F.col(own), F.lit(1))
        other_n = F.coalesce(F.col(other), F.lit(1))
        return (joined
                .withColumn(own_col, F.pmod(F.xxhash64(*identity), own_n).cast("int"))
                .withColumn(other_col, F.explode(F.sequence(F.lit(0), other_n - 1)))
                .drop("_ls", "_rs"))

    left_s = salt(left, left_identity, "_ls", "_rs", "_salt_l", "_salt_r")
    right_s = salt(right, right_identity, "_rs", "_ls", "_salt_r", "_salt_l")
    if right_together:
        right_s = right_s.hint("merge")  # sorted by key
    return (left_s.join(right_s, keys + ["_salt_l", "_salt_r"], how)
            .drop("_salt_l", "_salt_r"))
