"""Hard negatives: for an anchor and a similar vector of its label, almost as similar ones of other labels.

The anchors that a task holds form a spanning tree of short edges, rooted at the zero vector.
If an anchor lies ``e`` from its parent, its score with a vector of norm ``n`` differs from the
parent's score by at most ``e * n``.  So the parent's scores, exact or themselves bounded, bound
those of the child, and only vectors whose bounds reach a window of wanted scores are scored
anew.  The windows are those above the k-th best score so far when looking for positives, and
those just below the positives' scores when looking for negatives.

Scores are whole numbers (see ``vector_scores``, also for rows that are left out).  Higher
scores come first, equal ones by the smaller vec_id.  An id that occurs several times is listed
once, with its best score in the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import saved
from tessera.llm.vector_scores import LIMIT, ROUNDING, Vectors, best, distances, norms, ranked, scores, visit_all

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80      # of the positive's score that a negative's must reach


def spanning_tree(x: np.ndarray) -> list[tuple[int, int, float]]:
    """(row, parent, length) of the shortest tree over the rows of ``x`` and zero (-1), parents first."""
    length, parent = norms(x), np.full(len(x), -1)
    left, tree = np.ones(len(x), bool), []
    for _ in range(len(x)):
        i = int(np.argmin(np.where(left, length, np.inf)))
        tree.append((i, int(parent[i]), float(length[i])))
        left[i] = False
        away = distances(x[i:i + 1], x)[0]
        closer = left & (away < length)
        length[closer], parent[closer] = away[closer], i
    return tree


def _scored(anchors: Vectors, tree: list, some: Vectors, wanted) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places and scores of the vectors that ``wanted(anchor, low, high)`` asks for."""
    low, high = np.zeros((2, len(anchors.ids) + 1, len(some.ids)))  # the last row is the zero vector's
    norm = norms(some.x)
    for i, parent, length in tree:
        reach = (length + ROUNDING * (length + norms(anchors.x[i:i + 1]))) * norm + 1
        low[i], high[i] = low[parent] - reach, high[parent] + reach
        places = np.flatnonzero(wanted(i, *np.clip((low[i], high[i]), -LIMIT, LIMIT)))
        found = scores(anchors.x[i:i + 1], some.x[places])[0]
        exact = np.abs(found.astype(np.float64)) < LIMIT
        low[i, places[exact]] = high[i, places[exact]] = found[exact]
        yield i, places, found


def _positives(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other rows of each anchor's label: anchor_id, rank, vec_id and score."""

    def visit(asked: Vectors, slices: Iterator[Vectors]) -> Iterator[pa.RecordBatch]:
        tree = spanning_tree(asked.x)
        ids = [np.zeros(0, np.int64)] * len(asked.ids)
        found = list(ids)
        for some in slices:
            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                least = found[i][-1] if len(ids[i]) == k else -np.inf
                return (some.labels == asked.labels[i]) & (some.ids != asked.ids[i]) & (high >= least)

            for i, places, score in _scored(asked, tree, some, wanted):
                all_ids, all_scores = np.append(ids[i], some.ids[places]), np.append(found[i], score)
                keep = best(all_ids, all_scores, k)
                ids[i], found[i] = all_ids[keep], all_scores[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(asked.ids, [len(x) for x in ids])), pa.array(np.concatenate(ids)),
             pa.array(np.concatenate(found))], ["anchor_id", "vec_id", "score"])

    return ranked(visit_all(anchors, vectors, visit, "anchor_id long, vec_id long, score long"), ["anchor_id"], k)


def _negatives(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of other labels just below each of the anchor's goals.

    Returns anchor_id, goal (its place, from 1), rank, vec_id and score.
    """

    def visit(asked: Vectors, slices: Iterator[Vectors]) -> Iterator[pa.RecordBatch]:
        tree = spanning_tree(asked.x)
        # The least whole score that is LEAST_PERCENT of the goal.
        windows = [[(-(-LEAST_PERCENT * goal // 100), goal) for goal in goals] for goals in asked.goals]
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for some in slices:
            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                near = np.zeros(len(low), bool)
                for least, most in windows[i]:
                    near |= (high >= least) & (low <= most)
                return near & (some.labels != asked.labels[i])

            for i, places, score in _scored(asked, tree, some, wanted):
                for goal, (least, most) in enumerate(windows[i], 1):
                    within = np.flatnonzero((score >= least) & (score <= most))
                    if len(within):
                        ids, old = found.get((i, goal), (np.zeros(0, np.int64),) * 2)
                        ids, old = np.append(ids, some.ids[places[within]]), np.append(old, score[within])
                        keep = best(ids, old, k)
                        found[i, goal] = ids[keep], old[keep]
        for (i, goal), (ids, score) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), asked.ids[i])), pa.array(np.full(len(ids), goal, np.int32)),
                 pa.array(ids), pa.array(score)], ["anchor_id", "goal", "vec_id", "score"])

    found = visit_all(anchors, vectors, visit, "anchor_id long, goal int, vec_id long, score long")
    return ranked(found, ["anchor_id", "goal"], k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """Negatives for each anchor and each of its ``positives`` best other vectors of the same label.

    Both tables have vec_id, label and embedding.  Listed are the best ``negatives`` vectors of
    other labels that score at most as high as the positive, and at least ``LEAST_PERCENT`` of it.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"]
    anchors, vectors = anchors.select(*columns), vectors.select(*columns)
    near = saved(_positives(anchors.withColumn("goals", F.lit(None).cast("array<long>")), vectors, positives))
    goals = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("goals"))
    found = _negatives(anchors.join(goals, "vec_id"), vectors, negatives)
    near = near.select("anchor_id", F.col("rank").alias("goal"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score"))
    return found.join(near, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
