"""Near-duplicate vectors: a neighbour graph refined by neighbours of neighbours.

* Equal vectors are one node, with a weight.
* Random planes cut space into cells, so many times over that two nodes at the linking angle
  share a cell with a chance of ``1 - MISSED`` at any table size.  The nearest ``neighbours``
  of each node within its cells start its list.
* Each round brings a node's neighbours, and the nodes that list it, together: whoever is
  near the same node may be near each other.  Every node keeps its best.
* An audit compares samples of nodes with all others, until ``AUDITED`` nodes with links have
  been seen.  Each counts alike, and nodes outside large components have a sample of their
  own, so that a large group cannot hide lost pairs.  While less than ``MIN_RECALL`` of a
  node's links lie within its component on average, lists grow by half and another round
  follows, with new cuts.  Where links are too rare for the samples, rounds go on until one
  finds next to nothing new.  A search that stays below ``MIN_RECALL`` fails.
* In a dense group the best neighbours fill a list and hide the rest.  So links are counted
  anew among all members of a component, in blocks.  Members within half the linking angle
  of a large group's centre are all linked with each other and need no comparison.

Links are decided by the cosine in double precision.  Vectors that are null, zero, or hold
a null or a value that is not finite are linked with nothing.  Vectors of each length are
searched on their own.  Rows that share a vec_id are one vector, the least of theirs, and each
gets its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import broadcast_if_small, saved
from tessera.operators.components import connected_components
from tessera.sources.tables import read_table

MIN_COSINE = 0.9
NEIGHBOURS = 10
CELL = 256          # nodes of a cell, about
MISSED = 0.01       # chance that no cut leaves a pair at the linking angle in one cell
BLOCK = 512         # vectors compared at once, and the size from which a group has a centre
AUDIT = 1024        # nodes of a sample, about
AUDITED = 200       # nodes with links that an audit looks for
MAX_SAMPLES = 8
MIN_RECALL = 0.98
MAX_ROUNDS = 8
_CENTRE_MEMBERS = 16


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Packed vectors as rows of length 1."""
    x = np.frombuffer(b"".join(vectors), np.float32).reshape(len(vectors), -1).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nodes(vectors: DataFrame) -> DataFrame:
    """vec_id, key and packed vector of every usable vector; equal vectors share a key."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, out = [], []
            for i, v in zip(b.column("vec_id"), b.column("embedding")):
                x = np.array(v.as_py() or [], dtype=np.float64)  # null becomes NaN
                size = np.abs(x).max(initial=0)
                if np.isfinite(size) and size > 0:
                    ids.append(i.as_py())
                    out.append(x.astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())],
                                             ["vec_id", "vector"])

    packed = vectors.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, vector binary")
    return packed.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("key", F.xxhash64("vector"))


def _top(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows (node, other, cosine) of every node."""
    best = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return (edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).drop("rank"))


def _grouped(rows: DataFrame, keys: list[str], most: int, turn: int = 0) -> DataFrame:
    """Lists ``members`` of the rows (key, weight, vector) of each group, at most about ``most`` long.

    Large groups are split differently each time, so that no two members stay apart for good.
    """
    parts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias("parts"))
    return (rows.join(parts, keys)
            .groupBy(*keys, F.pmod(F.xxhash64("key", *keys, F.lit(turn)), "parts").alias("part"))
            .agg(F.collect_list(F.struct("key", "weight", "vector")).alias("members")))


def _best_within(groups: DataFrame, k: int) -> DataFrame:
    """For every member of ``members``, its ``k`` nearest others there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for members in b.column("members"):
                keys, first = np.unique(members.values.field("key").to_numpy(), return_index=True)
                if len(keys) < 2:
                    continue
                x = _matrix(members.values.field("vector").take(pa.array(first)).to_pylist())
                cosine = x @ x.T
                np.fill_diagonal(cosine, -2)
                n = min(k, len(keys) - 1)
                near = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys, n)), pa.array(keys[near].ravel()),
                     pa.array(np.take_along_axis(cosine, near, 1).ravel())], ["node", "other", "cosine"])

    return groups.select("members").mapInArrow(compare, "node long, other long, cosine double")


def _cuts(planes: int) -> int:
    """How often space must be cut by ``planes`` planes for the chance ``MISSED``."""
    together = (1 - np.arccos(MIN_COSINE) / np.pi) ** planes
    return int(np.ceil(np.log(MISSED) / np.log1p(-together))) if planes else 1


def _cell_graph(nodes: DataFrame, count: int, size: int, k: int, turn: int) -> DataFrame:
    """The nearest others of every node within its cells; each turn cuts anew."""
    planes = max(0, int(np.ceil(np.log2(max(1, count / CELL)))))
    cuts = _cuts(planes)
    normals = np.random.default_rng(turn + 1).standard_normal((cuts, size, planes))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x = _matrix(b.column("vector").to_pylist())
            for cut in range(cuts):
                code = (x @ normals[cut] > 0) @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(b.column(c) for c in ("key", "weight", "vector")),
                     pa.array(code * cuts + cut, pa.int64())], ["key", "weight", "vector", "cell"])

    dealt = nodes.mapInArrow(cells, "key long, weight long, vector binary, cell long")
    return _top(_best_within(_grouped(dealt, ["cell"], 2 * CELL, turn), k), k)


def _refined(graph: DataFrame, nodes: DataFrame, k: int, turn: int) -> DataFrame:
    """The graph after each node's surroundings have been compared with each other."""
    around = (graph.select(F.col("node").alias("hub"), F.col("other").alias("key"))
              .unionByName(graph.select(F.col("other").alias("hub"), F.col("node").alias("key"))).distinct())
    found = _best_within(_grouped(around.join(nodes, "key"), ["hub"], 4 * k, turn), k)
    return _top(graph.unionByName(found), k)


def _shares(placed: DataFrame, queries: list) -> list[float]:
    """For each of ``queries`` (vector, component) with links, the share that stays in its component."""
    if not queries:
        return []
    x, own = _matrix([bytes(q["vector"]) for q in queries]), np.array([q["component"] for q in queries])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, inside = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        for b in batches:
            if b.num_rows:
                linked = _matrix(b.column("vector").to_pylist()) @ x.T >= MIN_COSINE
                links += linked.sum(axis=0)
                inside += (linked & (b.column("component").to_numpy()[:, None] == own)).sum(axis=0)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(links[some]), pa.array(inside[some])],
                                         ["query", "links", "inside"])

    total = (placed.select("vector", "component").mapInArrow(compare, "query long, links long, inside long")
             .groupBy("query").agg(F.sum("links").alias("links"), F.sum("inside").alias("inside")))
    # Each query finds itself.
    return [(r["inside"] - 1) / (r["links"] - 1) for r in total.filter("links > 1").collect()]


def _audit(placed: DataFrame, count: int) -> tuple[float, bool]:
    """The mean share of links found, and whether enough nodes with links were seen.

    The share is the lower one of two: of all nodes, and of those outside large components.
    """
    large = placed.groupBy("component").count().filter(F.col("count") > BLOCK).select("component")
    outside = placed.join(broadcast_if_small(large), "component", "left_anti")
    samples = -(-count // AUDIT) or 1
    sample = F.pmod(F.xxhash64("key", F.lit(3)), F.lit(samples))
    recall = 1.0
    for some, most in ((placed, 1), (outside, MAX_SAMPLES)):
        shares: list[float] = []
        for i in range(min(samples, most)):
            shares += _shares(placed, some.filter(sample == i).select("vector", "component").collect())
            if len(shares) >= AUDITED:
                break
        recall = min([recall, *([float(np.mean(shares))] if shares else [])])
    return recall, len(shares) >= AUDITED or samples <= MAX_SAMPLES


def _link_counts(placed: DataFrame) -> DataFrame:
    """key and n: the weight of the other nodes linked with each node of (component, ...)."""
    linked_alone = np.cos(np.arccos(MIN_COSINE) / 2 - 1e-9)
    centres = placed.groupBy("component").agg(
        F.count("*").alias("size"), F.array(*(F.min_by("vector", F.xxhash64("key", F.lit(i)))
                                              for i in range(_CENTRE_MEMBERS))).alias("some"))

    @F.arrow_udf("boolean")
    def inner(vector: pa.Array, some: pa.Array) -> pa.Array:
        if not len(vector):
            return pa.array([], pa.bool_())
        centre = _matrix(some.values.to_pylist()).reshape(len(vector), _CENTRE_MEMBERS, -1).sum(axis=1)
        cosine = (_matrix(vector.to_pylist()) * centre).sum(axis=1) / np.linalg.norm(centre, axis=1)
        return pa.array(cosine >= linked_alone)

    large = F.col("size") > BLOCK
    rows = saved(placed.join(centres.select("component", "size", F.when(large, F.col("some")).alias("some")),
                             "component")
                 .select("component", "key", "weight", "vector", large.alias("large"), "some"))
    core = rows.filter("large").withColumn("core", inner("vector", "some")).filter("core").drop("core")
    core = saved(core.select("component", "key", "weight", "vector"))
    rim = rows.select("component", "key", "weight", "vector").join(core.select("key"), "key", "left_anti")
    sums = core.groupBy("component").agg(F.sum("weight").alias("total"))
    alone = core.join(sums, "component").select("key", (F.col("total") - F.col("weight")).alias("n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for mine, others, both in zip(b.column("mine"), b.column("others"), b.column("both")):
                a, c = mine.values, others.values
                ka, kc = a.field("key").to_numpy(), c.field("key").to_numpy()
                linked = ((_matrix(a.field("vector").to_pylist()) @ _matrix(c.field("vector").to_pylist()).T
                           >= MIN_COSINE) & (ka[:, None] != kc))
                keys, n = [ka], [linked @ c.field("weight").to_numpy()]
                if both.as_py():
                    keys, n = keys + [kc], n + [a.field("weight").to_numpy() @ linked]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(n))],
                                                 ["key", "n"])

    mine = saved(_grouped(rim, ["component"], BLOCK))
    others = (mine.select("component", F.col("members").alias("others"), F.lit(False).alias("both"))
              .unionByName(_grouped(core, ["component"], BLOCK).select(
                  "component", F.col("members").alias("others"), F.lit(True).alias("both"))))
    compared = (mine.select("component", F.col("members").alias("mine")).join(others, "component")
                .select("mine", "others", "both").mapInArrow(compare, "key long, n long"))
    return alone.unionByName(compared).groupBy("key").agg(F.sum("n").alias("n"))


def _groups(packed: DataFrame, size: int, neighbours: int) -> DataFrame:
    """vec_id, n_links and component_id of vectors that have ``size`` values each."""
    nodes = saved(packed.groupBy("key").agg(F.count("*").alias("weight"), F.first("vector").alias("vector")))
    count = nodes.count()

    graph = placed = None
    joined = 0  # nodes that are not the first of their component
    for turn in range(MAX_ROUNDS):
        near = _cell_graph(nodes, count, size, neighbours, turn)
        graph = saved(_top(graph.unionByName(near), neighbours) if graph else near)
        graph = saved(_refined(graph, nodes, neighbours, turn))
        links = graph.filter(F.col("cosine") >= MIN_COSINE).select(F.col("node").alias("a"), F.col("other").alias("b"))
        if placed:  # what was joined once stays so, also when lists have no room for the link
            links = links.unionByName(placed.select(F.col("key").alias("a"), F.col("component").alias("b")))
        groups = connected_components(links)
        placed = saved(nodes.join(groups.withColumnRenamed("node", "key"), "key", "left")
                       .withColumn("component", F.coalesce("component", "key")))
        before, joined = joined, placed.filter("key <> component").count()
        recall, enough = _audit(placed, count)
        if recall >= MIN_RECALL and (enough or before >= MIN_RECALL * joined):
            break
        neighbours += neighbours // 2 + 1
    else:
        raise RuntimeError(f"only {recall:.1%} of the links were found in {MAX_ROUNDS} rounds")

    several = placed.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1").select("component")
    links = _link_counts(placed.join(several, "component"))
    named = packed.select("vec_id", "key").join(placed.select("key", "weight", "component"), "key")
    first = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(first, "component").join(links, "key", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")


def near_duplicates(vectors: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    ``component_id`` is the smallest vec_id that links lead to; the row with that id is kept.
    """
    packed = saved(_nodes(vectors))
    lengths = packed.groupBy(F.length("vector").alias("n")).count().filter("count > 1").orderBy("n").collect()
    found = vectors.sparkSession.createDataFrame([], "vec_id long, n_links long, component_id long")
    for n, _ in lengths:
        found = found.unionByName(_groups(packed.filter(F.length("vector") == n), n // 4, neighbours))
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all stored vectors."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
