"""Groups of documents whose sets of word runs have a Jaccard similarity of 0.8 or more.

The join works in the metric space of Jaccard distances, and it is exact.

* Documents with equal sets are one point of the space, so copies are never compared.
* The first pivots are single runs.  A point lies in the region of its rarest runs, and is
  copied into as many regions as it takes for any two points within reach of each other
  to share one.  Rare runs come first, so a passage that many documents share makes no
  region; the order only needs to be the same everywhere, so rough counts will do.
* A region with more than ``REGION`` points is divided among pivots from its own points.
  Distances here are those between 128 counts of each set's runs, which never exceed the
  size of the true difference.  A point goes to its nearest pivot, and by the triangle
  inequality also to every pivot that is farther by no more than twice the reach.  The
  parts are divided again until they are small.
* Regions that do not come apart hold points that are close together.  Their points are
  compared with the most typical one; then only points of different groups are compared.
* Pairs within the reach by their counts are compared by their full sets.

Words are split at spaces and the control characters 9 to 13, with A to Z lower-cased.  A
document with fewer than ``RUN`` words has its whole text as its only run.  One without
words, or with a null text, is similar to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import broadcast_if_small, saved
from tessera.llm.hashing import scramble, sequence_hashes, word_hashes
from tessera.operators.components import connected_components
from tessera.operators.skew import salted_join
from tessera.session import limit_python_batches
from tessera.sources.tables import read_table

RUN = 5
REGION = 64
PIVOTS = 8
MAX_DIVISIONS = 6
_COUNTS = 128
_BUCKET_BITS = 22
_PARTS = 1 << 10
_PAIRS_PER_TASK = 256   # of one set; the text that many others come from is in as many pairs


def runs_of(text: str | None) -> np.ndarray:
    """Hashes of the distinct runs of a text, in order."""
    words = word_hashes((text or "").encode(), lower=True)
    return np.unique(sequence_hashes(words, min(RUN, len(words)))) if len(words) else words


def _bucket(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _commonness(texts: DataFrame) -> np.ndarray:
    """For each of 2**22 buckets of runs, how many runs fell into it, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << _BUCKET_BITS, np.uint32)
        for b in batches:
            for text in b.column("text"):
                np.add.at(n, _bucket(runs_of(text.as_py())), 1)
        if n.any():
            yield pa.RecordBatch.from_pydict({
                "part": np.arange(_PARTS), "n": [part.tobytes() for part in n.reshape(_PARTS, -1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for part, n in zip(b.column("part").to_pylist(), b.column("n")):
                total[part] = total.get(part, 0) + np.frombuffer(n.as_py(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()),
             pa.array([np.round(4 * np.log2(n + 1.0)).astype(np.uint8).tobytes() for n in total.values()],
                      pa.binary())], ["part", "n"])

    found = (texts.select("text").mapInArrow(count, "part long, n binary")
             .repartition("part").mapInArrow(add, "part long, n binary").toArrow())  # 4 MB in all
    level = np.zeros((_PARTS, (1 << _BUCKET_BITS) // _PARTS), np.uint8)
    for part, n in zip(found["part"].to_pylist(), found["n"]):
        level[part] = np.frombuffer(n.as_py(), np.uint8)
    return level.ravel()


def _points(texts: DataFrame) -> DataFrame:
    """What the join needs to know of every document.

    ``key`` is equal for equal sets, ``typical`` tells how common a document's runs are.
    """
    common = texts.sparkSession.sparkContext.broadcast(_commonness(texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, sizes, typical, counts, regions = [], [], [], [], []
            for text in b.column("text"):
                runs = runs_of(text.as_py())
                n = len(runs)
                level = common.value[_bucket(runs)]
                order = np.lexsort((runs, level))
                typical.append(float(level.sum()) / max(1, n))
                keys.append(int(scramble(np.array([scramble(runs).sum() + np.uint64(n)], np.uint64))
                                .view(np.int64)[0]))
                sizes.append(n)
                counts.append(np.minimum(np.bincount((runs & np.uint64(_COUNTS - 1)).astype(np.int64),
                                                     minlength=_COUNTS), 255).astype(np.uint8).tobytes())
                # Two sets of similarity 0.8 share one of their first n - ceil(0.8 n) + 1 runs.
                regions.append(runs[order[:n - -(-4 * n // 5) + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(typical, pa.float64()), pa.array(counts, pa.binary()),
                 pa.array(regions, pa.list_(pa.int64()))],
                ["doc_id", "key", "size", "typical", "counts", "regions"])

    return texts.mapInArrow(describe, "doc_id long, key long, size long, typical double, counts binary, "
                                      "regions array<long>")


def _difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.abs(a.astype(np.int16) - b.astype(np.int16)).sum(axis=-1, dtype=np.int64)


def _reach(size: int) -> int:
    """How many runs may differ between a set of this size and any similar one."""
    return size // 4


def _divide(large: DataFrame) -> DataFrame:
    """Rows (region, key, size, early, counts) with the ``cell`` of each pivot that they go to.

    Counts are left out again.
    """
    pivots = (large.groupBy("region")
              .agg(*(F.min_by(F.struct("key", "counts"), F.xxhash64("key", F.lit(i))).alias(f"p{i}")
                     for i in range(PIVOTS)))
              .select("region", F.array_distinct(F.array(*(f"p{i}" for i in range(PIVOTS)))).alias("p"))
              .select("region", F.col("p.counts").alias("pivots")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, regions = [], []
            sizes = b.column("size").to_numpy()
            for i, (own, pivots) in enumerate(zip(b.column("counts"), b.column("pivots"))):
                far = _difference(np.frombuffer(own.as_py(), np.uint8),
                                  np.frombuffer(b"".join(pivots.as_py()), np.uint8).reshape(-1, _COUNTS))
                cells = np.flatnonzero(far <= far.min() + 2 * _reach(sizes[i]))
                rows.extend([i] * len(cells))
                regions.extend(cells.tolist())
            yield pa.RecordBatch.from_arrays(
                [b.column(c).take(pa.array(rows, pa.int64())) for c in ("region", "key", "size", "early")]
                + [pa.array(regions, pa.int64())], ["region", "key", "size", "early", "cell"])

    return large.join(pivots, "region").select("region", "key", "size", "early", "counts", "pivots").mapInArrow(
        deal, "region long, key long, size long, early boolean, cell long")


def _pairs(left: DataFrame, right: DataFrame, points: DataFrame, different: str) -> DataFrame:
    """Pairs of points (region, key, size, early) that regions, sizes and counts allow to be similar."""

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array, size: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, _COUNTS) for x in (a, b))
        return pa.array(_difference(a, b) <= size.to_numpy() // 9)  # what 0.8 leaves of both sizes

    pairs = (left.alias("l").join(right.alias("r"), "region")
             .filter(f"{different} AND 5 * least(l.size, r.size) >= 4 * greatest(l.size, r.size)"
                     " AND (l.early OR l.size > r.size) AND (r.early OR r.size > l.size)")
             .select(F.least("l.key", "r.key").alias("a"), F.greatest("l.key", "r.key").alias("b"),
                     F.expr("l.size + r.size").alias("sizes")).distinct())
    return (pairs.join(points.select(F.col("key").alias("a"), F.col("counts").alias("x")), "a")
            .join(points.select(F.col("key").alias("b"), F.col("counts").alias("y")), "b")
            .filter(near("x", "y", "sizes")).select("a", "b"))


def _similar(pairs: DataFrame, texts: DataFrame, copies: DataFrame) -> DataFrame:
    """The pairs of keys whose sets have a similarity of 0.8 or more."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), pa.array([runs_of(t.as_py()).view(np.int64).tobytes()
                                            for t in b.column("text")], pa.binary())], ["key", "runs"])

    @F.arrow_udf("boolean")
    def similar(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(x, y):
            a, b = (np.frombuffer(v.as_py(), np.int64) for v in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= 80 * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = broadcast_if_small(saved(copies.select("doc_id", "key").join(keys, "key")))
    sets = saved(texts.join(wanted, "doc_id").select("key", "text").mapInArrow(pack, "key long, runs binary"))
    for key, runs in (("a", "x"), ("b", "y")):
        pairs = salted_join(pairs, sets.select(F.col("key").alias(key), F.col("runs").alias(runs)), [key],
                            ["a", "b"], [key], _PAIRS_PER_TASK)
    return pairs.filter(similar("x", "y")).select("a", "b")


def similar_groups(documents: DataFrame, region: int = REGION) -> DataFrame:
    """Each document's number of runs and group: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that similar documents lead to.  Rows with a null
    doc_id are left out.
    """
    limit_python_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    points = saved(_points(texts))
    rows = points.filter("size > 0").select("key", "size", F.posexplode("regions").alias("place", "region"))
    # A set shares one of its first n - ceil(8 n / 9) + 1 runs with any similar set as large or larger.
    rows = rows.select("region", "key", "size", (F.col("place") <= F.floor(F.col("size") / 9)).alias("early"))
    shared = (rows.groupBy("region").agg(F.min("key").alias("low"), F.max("key").alias("high"),
                                         F.max("early").alias("early"))
              .filter("low < high AND early").select("region"))
    copies = points.filter("size > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("counts").alias("counts"),
        F.first("typical").alias("typical"))
    counts = copies.select("key", "counts")
    now = saved(rows.join(shared, "region").distinct())

    pairs, dense = None, None
    for division in range(MAX_DIVISIONS + 1):
        sizes = now.groupBy("region").agg(F.count("*").alias("n"))
        now = now.join(sizes, "region")
        small, large = now.filter(F.col("n") <= region), now.filter(F.col("n") > region).drop("n")
        found = _pairs(small, small, counts, "l.key < r.key")
        pairs = found if pairs is None else pairs.unionByName(found)
        if large.isEmpty():
            break
        parts = saved(_divide(large.join(counts, "key")))
        # A division that copies most points into most parts leads nowhere.
        copied = parts.groupBy("region").agg(F.count("*").alias("copies")).join(sizes, "region")
        copied = copied.select("region", ((F.col("copies") > 2 * F.col("n"))
                                          | F.lit(division == MAX_DIVISIONS)).alias("close"))
        close = large.join(copied.filter("close"), "region").drop("close")
        dense = close if dense is None else dense.unionByName(close)
        now = saved(parts.join(copied.filter("NOT close"), "region").select(
            F.xxhash64("region", "cell").alias("region"), "key", "size", "early").distinct())

    if dense is not None:
        dense = saved(dense)
        # The text that near copies come from has the most common runs of them all.
        centre = dense.join(copies.select("key", "typical"), "key").groupBy("region").agg(
            F.max_by(F.struct("key", "size", "early"), F.struct("typical", "key")).alias("c"))
        pairs = pairs.unionByName(_pairs(dense, centre.select("region", "c.*"), counts, "l.key <> r.key"))
    pairs = saved(pairs.distinct())
    links = saved(_similar(pairs, texts, copies))
    groups = connected_components(links)
    if dense is not None:
        part = (dense.join(groups.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("component", F.coalesce("component", "key")))
        largest = (part.groupBy("region", "component").agg(F.count("*").alias("n"))
                   .groupBy("region").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
        others = part.join(largest, "region").filter("component <> main")
        more = saved(_pairs(others, part, counts, "l.component <> r.component"))
        groups = connected_components(links.unionByName(_similar(more, texts, copies)))

    named = (points.filter("size > 0").select("doc_id", "key", "size")
             .join(groups.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(first, "component")
            .select("doc_id", F.col("size").alias("n_shingles"), "component_id")
            .unionByName(points.filter("size = 0").select(
                "doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` without those that lead to a similar document with a smaller doc_id."""
    groups = similar_groups(documents)
    others = saved(groups.filter("doc_id <> component_id").select("doc_id").distinct())
    return documents.join(broadcast_if_small(others), "doc_id", "left_anti").select(*documents.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
