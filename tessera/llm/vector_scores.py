"""Whole-number scores between a set of query vectors and all vectors of a table.

Every component x counts as ``floor(SCALE * x)``.  Inner products are then whole numbers:
they do not depend on the order of a sum, and ties are real ties.

``visit_all`` deals queries and vectors onto a grid of cells, so that every query meets every
vector in exactly one cell.  A cell holds at most about ``QUERIES`` queries in memory while
its vectors stream past in batches, whatever their number.

Vectors that are null or hold a null or a value that is not finite are left out, as are rows
without an id.  Vectors of different lengths have no inner product and never meet.  Copies of
a row are dealt to different cells, so that no id is too common for a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
QUERIES = 1024
SLICE = 2048                  # vectors that meet the queries at once
PAIRS_PER_CELL = 4_000_000
ROUNDING = 1e-7
LIMIT = 2.0**63               # of scores, either way
MAX_CELLS = 100_000           # beyond, cells grow by their number of vectors; results stay the same


class Vectors(NamedTuple):
    """Vectors of one length: ids, labels, scores to look for (queries only), one row of x each."""

    ids: np.ndarray
    labels: np.ndarray
    goals: list
    x: np.ndarray


def _read(batch: pa.RecordBatch) -> Vectors:
    lists = batch.column("embedding")
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    x = np.floor(SCALE * flat.reshape(len(lists), -1)) if len(flat) else np.zeros((len(lists), 0))
    usable = np.isfinite(x).all(axis=1)
    goals = batch.column("goals").filter(pa.array(usable)).to_pylist()
    return Vectors(*(batch.column(c).to_numpy()[usable] for c in ("vec_id", "label")), goals, x[usable])


def norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=1))


def scores(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``x`` and ``y``, exact; those beyond 64 bits end there."""
    if norms(x).max(initial=0) * norms(y).max(initial=0) < 2**52:
        return (x @ y.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    product = whole(x).astype(object) @ whole(y).astype(object).T
    return np.clip(product, 1 - 2**63, 2**63 - 1).astype(np.int64)


def first_different(ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` different values of ``ids``."""
    n = k
    while True:
        places = np.unique(ids[:n], return_index=True)[1]
        if len(places) >= k or n >= len(ids):
            return np.sort(places)[:k]
        n *= 4


def best(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores with different ids, ties to the smaller id."""
    order = np.lexsort((ids, -score))
    return order[first_different(ids[order], k)]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``x`` and ``y``, right to ``ROUNDING`` times their norms."""
    square = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    return np.sqrt(np.maximum(square, 0))


def ranked(found: DataFrame, groups: list[str], k: int) -> DataFrame:
    """The ``k`` best rows (groups..., vec_id, score) of each group with their ``rank``, each id once."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
    return (found.groupBy(*groups, "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def visit_all(queries: DataFrame, vectors: DataFrame,
              visit: Callable[[Vectors, Iterator[Vectors]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """What ``visit`` makes of each cell's queries and the slices of its vectors.

    Both tables have vec_id, label and embedding, ``queries`` also goals (array<long>).  Of
    queries that share a vec_id, the one with the least values counts.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL"
    queries, vectors = queries.filter(usable), vectors.filter(usable)
    query_count, count = queries.count(), vectors.count()
    down = -(-query_count // QUERIES) or 1
    across = max(1, min(query_count * count // PAIRS_PER_CELL, MAX_CELLS) // down)

    def dealt(df: DataFrame, asked: bool, own: int, copies: int) -> DataFrame:
        group = F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), F.lit(own))
        copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        df = df.select("vec_id", F.col("label").cast("long"), "embedding", "goals",
                       F.size("embedding").alias("size"), group.alias("group"), copy.alias("copy"))
        cell = F.col("group") * across + F.col("copy") if asked else F.col("copy") * across + F.col("group")
        return df.select("vec_id", "label", "embedding", "goals", "size", cell.cast("int").alias("cell"),
                         F.lit(not asked).alias("other"))

    least = F.min(F.struct("label", "embedding", "goals")).alias("q")
    queries = queries.groupBy("vec_id").agg(least).select("vec_id", "q.*")
    rows = dealt(queries, True, down, across).unionByName(
        dealt(vectors.withColumn("goals", F.lit(None).cast("array<long>")), False, across, down))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Rows that belong together, with the cell and length, and whether they are queries."""
        for b in batches:
            keys = np.stack([b.column(c).cast(pa.int64()).to_numpy() for c in ("cell", "size", "other")])
            ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *ends], [*ends, b.num_rows]):
                for at in range(start, end, SLICE):
                    yield tuple(keys[:, at].tolist()), _read(b.slice(at, min(SLICE, end - at)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = asked = None
        for (cell, size, other), found in groupby(pieces(batches), key=itemgetter(0)):
            if not other:
                parts = [v for _, v in found]
                place, asked = (cell, size), Vectors(
                    *(np.concatenate([p[i] for p in parts]) for i in (0, 1)),
                    [g for p in parts for g in p.goals], np.concatenate([p.x for p in parts]))
            elif place == (cell, size) and len(asked.ids):
                yield from visit(asked, (v for _, v in found if len(v.ids)))

    return (rows.repartitionById(down * across, F.col("cell")).sortWithinPartitions("cell", "size", "other")
            .select("vec_id", "label", "embedding", "goals", "cell", "size", "other").mapInArrow(run, schema))
