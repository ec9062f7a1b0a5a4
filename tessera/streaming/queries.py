"""Streaming versions of the join, nearest-centroid, outlier and range analyses.

Each stream reads a table folder as a Structured Streaming file source, keeps
its progress in a checkpoint folder (so a stopped query restarts where it
left off), and writes to an output folder.  Sinks are exactly-once: either
Spark's file sink, or ``foreachBatch`` writing a batch's rows to a folder
named by the batch id with overwrite, so a replayed batch replaces its own
earlier output.  Points delivered twice are removed by Spark's streaming
``dropDuplicates``, whose state is part of the checkpoint.

The ``(spark, tables_dir)`` functions run a stream over the whole table with
an ``availableNow`` trigger into fresh folders under the shared checkpoint
folder, then return the final result read from the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import all_finite
from tessera.operators import kmeans as km
from tessera.operators import neighbors as nb
from tessera.operators import spatial as sp
from tessera.operators.cleaning import materialize
from tessera.operators.records import min_max_by_key
from tessera.plans.clustering import seed_list
from tessera.plans.geometry import rectangles
from tessera.session import scratch_path
from tessera.sources import coords
from tessera.sources.sinks import path_exists
from tessera.sources.tables import read_table

OUTLIER_RADIUS = 10.0
OUTLIER_K = 3
# Batches that the rehearsal of a stopped stream is read in, about.
STOPPED_STREAM_BATCHES = 3


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet table (schema taken from it).

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from its parent folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(output: str, fn):
    """foreachBatch body: write ``fn(batch, id)`` to ``output/batch_id=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fn(batch, batch_id).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def _read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(output)


# --- spatial join -------------------------------------------------------------

def start_spatial_join(points: DataFrame, rects: DataFrame, output: str, checkpoint: str) -> None:
    """Match streaming points against a fixed rectangle table; each pair is written once."""
    fresh = points.filter(all_finite("x", "y")).dropDuplicates(["point_id"])

    def pairs(batch: DataFrame, _bid: int) -> DataFrame:
        return sp.spatial_join(batch.select("point_id", "x", "y"), rects, "point_id",
                               "rect_id").select("rect_id", "point_id")

    _run(fresh.writeStream.foreachBatch(_batch_writer(output, pairs)), checkpoint)


def stream_spatial_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = scratch_path(spark, "stream-join-out"), scratch_path(spark, "stream-join-chk")
    points = table_stream(spark, f"{tables_dir}/geo_points.parquet")
    start_spatial_join(points, rectangles(spark, tables_dir, reuse=True), out, chk)
    return _read_batches(spark, out, "rect_id long, point_id long").select("rect_id", "point_id")


class StoppedEarly(RuntimeError):
    """Ends a run that was to process one batch only."""


def _run_first_batch(stream: DataFrame, write: Callable, progress: str) -> None:
    """Process one batch of a stream and stop as the next one begins."""

    def first(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            raise StoppedEarly(f"before batch {batch_id}")
        write(batch, batch_id)

    try:
        _run(stream.writeStream.foreachBatch(first), progress)
    except StreamingQueryException as error:
        if StoppedEarly.__name__ not in str(error):
            raise


def _deliver(lines: DataFrame, folder: str) -> None:
    """Add every coordinate file in ``lines`` to ``folder``, as one file each."""
    lines.repartition("file_name").write.mode("append").partitionBy("file_name").parquet(folder)


def stream_spatial_join_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match a stream of point files with the rectangle files, stop once, restart, and verify.

    The run stops after its first batch, with files still unread.  Then the last file is
    delivered, and a second run goes on from the saved progress.  Fails if the pairs differ from
    those of the batch join.
    """
    lines = read_table(spark, tables_dir, "coord_lines").select("line_no", "body", "file_name")
    source, out, progress = (scratch_path(spark, f"stream-lines-{n}") for n in ("in", "out", "progress"))
    point_lines = lines.filter(F.col("file_name").startswith("points/"))
    rects = materialize(coords.read_rect_lines(lines).withColumnsRenamed(
        {"file_name": "rect_file", "line_no": "rect_line"}))
    keys = ["rect_file", "rect_line", "point_file", "point_line"]

    def pairs(batch: DataFrame, _bid: int) -> DataFrame:
        # Parsed once, as the join reads its points several times.
        points = materialize(coords.read_point_lines(batch).withColumnsRenamed(
            {"file_name": "point_file", "line_no": "point_line"}))
        return sp.spatial_join(points, rects, ["point_file", "point_line"], ["rect_file", "rect_line"]).select(*keys)

    files = point_lines.agg(F.count_distinct("file_name").alias("n"), F.max("file_name").alias("last")).first()
    late = F.col("file_name") == F.lit(files["last"])
    write = _batch_writer(out, pairs)

    def stream() -> DataFrame:
        per_batch = max(1, files["n"] // STOPPED_STREAM_BATCHES)
        return spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", per_batch).parquet(source)

    _deliver(point_lines.filter(~late), source)
    _run_first_batch(stream(), write, progress)
    _deliver(point_lines.filter(late), source)
    _run(stream().writeStream.foreachBatch(write), progress)

    found = _read_batches(spark, out, "rect_file string, rect_line long, point_file string, point_line long").select(*keys)
    both = found.withColumn("n", F.lit(1)).unionByName(pairs(point_lines, 0).withColumn("n", F.lit(-1)))
    if not both.groupBy(*keys).agg(F.sum("n").alias("n")).filter("n <> 0").isEmpty():
        raise AssertionError("the stream's pairs differ from those of the batch join")
    return found


# --- nearest centroid ----------------------------------------------------------

def start_nearest_centroid(points: DataFrame, centroids: km.Centroids, output: str,
                           checkpoint: str) -> None:
    """Label streaming points with their nearest centroid; Spark's file sink is exactly-once."""
    labelled = km.nearest_centroid(points.dropDuplicates(["point_id"]), centroids) \
        .select("point_id", "cluster_id", "distance")
    _run(labelled.writeStream.format("parquet").option("path", output), checkpoint)


def stream_nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = scratch_path(spark, "stream-nearest-out"), scratch_path(spark, "stream-nearest-chk")
    points = table_stream(spark, f"{tables_dir}/geo_points.parquet")
    start_nearest_centroid(points, seed_list(spark, tables_dir), out, chk)
    return spark.read.parquet(out)


# --- per-shopper range ------------------------------------------------------------

def start_purchase_range(purchases: DataFrame, output: str, checkpoint: str) -> None:
    """Keep each shopper's total range up to date; late rows count, so there is no watermark.

    The running aggregation emits changed shoppers each batch (update mode);
    a minimum or maximum can only move one way, so the newest row per
    shopper is also the extreme over every written row.
    """
    ranges = min_max_by_key(
        purchases.filter(F.col("shopper_id").isNotNull() & F.col("total").isNotNull()),
        "shopper_id", "total", "min_total", "max_total")
    writer = ranges.writeStream.outputMode("update").foreachBatch(
        _batch_writer(output, lambda b, _i: b))
    _run(writer, checkpoint)


def stream_purchase_range_by_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, chk = scratch_path(spark, "stream-range-out"), scratch_path(spark, "stream-range-chk")
    start_purchase_range(table_stream(spark, f"{tables_dir}/purchases.parquet"), out, chk)
    written = _read_batches(spark, out, "shopper_id long, min_total int, max_total int")
    return written.groupBy("shopper_id").agg(F.min("min_total").alias("min_total"),
                                             F.max("max_total").alias("max_total"))


# --- JSON min/max ------------------------------------------------------------------


# --- distance outliers ----------------------------------------------------------------

# Stored points are partitioned by tiles this many radii wide; a batch reads
# only the tiles around its new points.
TILE_RADII = 256
# Tasks that write the new points of one tile, so that a busy tile has many writers.
TILE_WRITERS = 16
STORED_POINTS = "point_id long, x double, y double, batch_id long, tx long, ty long"


def start_distance_outliers(points: DataFrame, state: str, checkpoint: str,
                            radius: float = OUTLIER_RADIUS) -> None:
    """Maintain neighbour counts as points arrive; outliers are read off with ``current_outliers``.

    Per batch, new points (valid ids never seen before, thanks to the
    stream's stateful de-duplication) are stored under ``state/points``,
    partitioned by batch and by coarse tile, and count increments under
    ``state/counts``: each new point's full count among all points so far,
    and +1 for every earlier point per new point within ``radius``.  Only
    stored tiles next to the batch's tiles are read, so a batch costs in
    proportion to its neighbourhood, not to the whole stream.  Both outputs
    are written under the batch id with overwrite, so a replayed batch
    replaces its own rows.
    """
    spark = points.sparkSession
    fresh = points.filter(all_finite("x", "y")).dropDuplicates(["point_id"])
    pts_dir, cnt_dir = f"{state}/points", f"{state}/counts"
    tile = radius * TILE_RADII

    def step(batch: DataFrame, bid: int) -> None:
        if batch.isEmpty():  # only repeated or invalid points
            return
        new = (batch.select("point_id", "x", "y")
               .withColumn("tx", F.floor(F.col("x") / tile))
               .withColumn("ty", F.floor(F.col("y") / tile)))
        (new.repartition("tx", "ty", F.pmod("point_id", F.lit(TILE_WRITERS)))
         .write.mode("overwrite").partitionBy("tx", "ty").parquet(f"{pts_dir}/batch_id={bid}"))
        stored = spark.read.schema(STORED_POINTS).parquet(pts_dir)
        new = stored.filter(F.col("batch_id") == bid)
        # The tiles next to the new points; as partition columns they limit what is read.
        beside = F.array(*[F.lit(d) for d in (-1, 0, 1)])
        tiles = (new.select("tx", "ty").distinct().withColumn("dx", F.explode(beside))
                 .withColumn("dy", F.explode(beside))
                 .select((F.col("tx") + F.col("dx")).alias("tx"), (F.col("ty") + F.col("dy")).alias("ty"))
                 .distinct())
        old = (stored.filter(F.col("batch_id") < bid).join(tiles, ["tx", "ty"], "left_semi")
               .select("point_id", "x", "y"))
        new = new.select("point_id", "x", "y")
        everyone = old.unionByName(new)
        own = nb.neighbor_counts_for(new, everyone, radius, ["point_id"], "x", "y") \
            .select("point_id", F.col("neighbors").alias("inc"))
        newer = nb.weighted_sums(old, ["point_id"], nb.weighted_coordinates(new), radius,
                                 copy_home=False).select("point_id", F.col("_sum").alias("inc"))
        own.unionByName(newer).write.mode("overwrite").parquet(f"{cnt_dir}/batch_id={bid}")

    _run(fresh.writeStream.foreachBatch(step), checkpoint)


def current_outliers(spark: SparkSession, state: str, k: int = OUTLIER_K) -> DataFrame:
    """Points with fewer than ``k`` neighbours, from the stored points and count increments."""
    pts = spark.read.parquet(f"{state}/points").select("point_id", "x", "y")
    counts = (spark.read.parquet(f"{state}/counts").groupBy("point_id")
              .agg(F.sum("inc").cast("long").alias("neighbors")))
    return (pts.join(counts, "point_id").filter(F.col("neighbors") < k)
            .select("point_id", "x", "y", "neighbors"))


def stream_distance_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, chk = scratch_path(spark, "stream-outliers-state"), scratch_path(spark, "stream-outliers-chk")
    start_distance_outliers(table_stream(spark, f"{tables_dir}/geo_points.parquet"), state, chk)
    return current_outliers(spark, state)

