"""The vectors with the highest inner product to each query vector, exactly.

Distances to many pivots are computed once per vector.  By the triangle inequality a query
and a vector are at least as far apart as their distances to any pivot differ; the largest
such difference, with both lengths, bounds their score from above.  Each query takes its
vectors in the order of these bounds and stops at the first that cannot beat its k-th best
score.  The best of all parts of the table are then merged.

Scores are whole numbers (see ``vector_scores``, also for rows that are left out).  Equal
scores rank by the smaller vec_id.  An id that occurs several times is listed once, with its
best score, and is never a match of itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vector_scores import LIMIT, ROUNDING, Vectors, best, distances, norms, ranked, scores, visit_all
from tessera.sources.tables import read_table

MATCHES = 5
PIVOTS = 32
QUERY_STEP = 50
_STRIP = 128     # queries whose bounds are held at once
_FIRST = 64      # vectors scored before the first look at the bounds


def _bounds(x: np.ndarray, y: np.ndarray, far_x: np.ndarray, far_y: np.ndarray) -> np.ndarray:
    """What the scores of the rows of ``x`` and ``y`` cannot exceed, from their distances to pivots."""
    apart = np.zeros((len(x), len(y)))
    for a, b in zip(far_x.T, far_y.T):
        np.maximum(apart, np.abs(a[:, None] - b), out=apart)
    nx, ny = norms(x)[:, None], norms(y)
    slack = ROUNDING * (nx + ny + far_x.max(axis=1, initial=0)[:, None] + far_y.max(axis=1, initial=0))
    return np.maximum((nx**2 + ny**2 - np.maximum(apart - slack, 0) ** 2) / 2 + slack * (nx + ny) + 1, -LIMIT)


def best_matches(queries: DataFrame, vectors: DataFrame, k: int = MATCHES) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best other vectors of every query.

    Both tables have vec_id and embedding.
    """

    def visit(asked: Vectors, slices: Iterator[Vectors]) -> Iterator[pa.RecordBatch]:
        pivots = asked.x[:PIVOTS]
        far = distances(asked.x, pivots)
        ids = [np.zeros(0, np.int64)] * len(asked.ids)
        found = list(ids)
        for some in slices:
            far_some = distances(some.x, pivots)
            for start in range(0, len(ids), _STRIP):
                strip = slice(start, start + _STRIP)
                bounds = _bounds(asked.x[strip], some.x, far[strip], far_some)
                for i, bound in enumerate(bounds, start):
                    least = found[i][-1] if len(ids[i]) == k else -np.inf
                    order = np.flatnonzero((bound >= least) & (some.ids != asked.ids[i]))
                    order = order[np.argsort(-bound[order])]
                    at, step = 0, _FIRST
                    while at < len(order) and bound[order[at]] >= least:
                        next_ones = order[at:at + step]
                        score = scores(asked.x[i:i + 1], some.x[next_ones])[0]
                        all_ids, all_scores = (np.concatenate(p) for p in (
                            (ids[i], some.ids[next_ones]), (found[i], score)))
                        keep = best(all_ids, all_scores, k)
                        ids[i], found[i] = all_ids[keep], all_scores[keep]
                        least = found[i][-1] if len(keep) == k else -np.inf
                        at, step = at + step, 4 * step
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(asked.ids, [len(x) for x in ids])), pa.array(np.concatenate(ids)),
             pa.array(np.concatenate(found))], ["query_id", "vec_id", "score"])

    def read(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.lit(0).alias("label"), "embedding")

    found = visit_all(read(queries).withColumn("goals", F.lit(None).cast("array<long>")), read(vectors), visit,
                      "query_id long, vec_id long, score long")
    return ranked(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def stored_best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches, among all stored vectors, of those whose id is divisible by ``QUERY_STEP``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return best_matches(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
