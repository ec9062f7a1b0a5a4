"""Document quality: gradient-boosted trees over statistics of the text.

Training bins every statistic into a histogram and grows trees of fixed depth from
the binned gradients.  The finished forest is three arrays (statistic, threshold,
leaf value), so a batch of documents walks all trees together in numpy.

A null or empty text has all statistics zero and is scored like any other.  Without
usable labels every document gets the score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hashing import small_batches
from tessera.sources.tables import read_table

#: Labelled documents used for fitting, at most.
MAX_TRAINING_DOCUMENTS = 20_000

#: Documents below this score are rejected.
MIN_SCORE = 0.3

STATISTICS = ("log_bytes", "letters", "capitals", "digits", "symbols", "sentence_marks",
              "lines_per_word", "word_length", "distinct_words", "repeated_neighbours",
              "distinct_lines", "non_ascii")

_KIND = np.full(256, 4, np.uint8)  # 0 a-z, 1 A-Z, 2 digit, 3 .,;:?'"-, 4 symbol, 5 space, 6 other
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 6
_KIND[list(b".,;:?'\"-")] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 5


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values named in ``STATISTICS``."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)
    size = max(1, int(kinds.sum() - kinds[5]))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    return (float(np.log1p(len(data))), kinds[0] / size, kinds[1] / size, kinds[2] / size,
            kinds[4] / size, kinds[3] / size, len(lines) / n, len(text) / n,
            len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines), kinds[6] / size)


@dataclass
class Forest:
    """Trees of equal depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        total = np.full(len(x), self.base)
        if len(self.feature):
            rows, trees = np.arange(len(x))[:, None], np.arange(len(self.feature))[None, :]
            inner = self.feature.shape[1]
            node = np.zeros((len(x), len(self.feature)), np.int64)
            while node[0, 0] < inner if len(x) else False:
                right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total = total + self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
               bins: int = 64, smoothing: float = 1.0) -> Forest:
    """Boost ``trees`` histogram trees on the logistic loss."""
    prior = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(prior / (1 - prior))), 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold, leaf = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Forest(base, feature[:0], threshold[:0], leaf[:0])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    raw = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, e in enumerate(edges):
                cell = (node - first) * bins + binned[f]
                g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1)
                        for v in (gradient, curvature))
                gain = (g**2 / (h + smoothing) - g[:, -1:]**2 / (h[:, -1:] + smoothing)
                        + (g[:, -1:] - g)**2 / (h[:, -1:] - h + smoothing))[:, :len(e)]
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), cut] > best)
                best[better] = gain[better, cut[better]]
                feature[t, first + better], threshold[t, first + better] = f, e[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, curvature))
        leaf[t] = rate * g / (h + smoothing)
        raw += leaf[t, node - inner]
    return Forest(base, feature, threshold, leaf)


def fit_quality(documents: DataFrame, labels: DataFrame,
                max_documents: int = MAX_TRAINING_DOCUMENTS) -> Forest:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1; other values are left out).
    """
    known = (labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.max("quality").alias("quality"))
             .join(documents.select("doc_id"), "doc_id", "left_semi")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [[float(v) for v in text_statistics(t.as_py())] for t in b.column("text")]
            yield pa.RecordBatch.from_arrays(
                [b.column("quality").cast(pa.float64()), pa.array(rows, pa.list_(pa.float64()))],
                ["quality", "x"])

    # The sample has at most max_documents short rows, so it can be sent to every task.
    rows = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("text", "quality").mapInArrow(measure, "quality double, x array<double>")
            .toPandas())
    x = np.array(rows["x"].tolist(), np.float64).reshape(len(rows), len(STATISTICS))
    return fit_forest(x, rows["quality"].to_numpy())


def with_quality_score(documents: DataFrame, forest: Forest) -> DataFrame:
    """``documents`` with a column ``quality_score`` from 0 to 1 (higher is better)."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            x = np.array([text_statistics(t.as_py()) for t in texts], np.float64)
            yield pa.array(forest.score(x.reshape(len(texts), len(STATISTICS))))

    return documents.withColumn("quality_score", score("text"))


def keep_good_documents(documents: DataFrame, labels: DataFrame,
                        min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that score at least ``min_score``, with their own columns."""
    scored = with_quality_score(documents, fit_quality(documents, labels))
    return scored.filter(F.col("quality_score") >= min_score).select(*documents.columns)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of them, chosen by id, is held out of training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    forest = fit_quality(documents, labels.filter(~held_out))
    return with_quality_score(documents, forest).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_SCORE).cast("int").alias("predicted"))
