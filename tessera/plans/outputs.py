"""Written outputs: join pairs and outliers as text, and k-means step folders.

Each analysis writes into a new folder under the session's shared checkpoint
folder and returns what was written, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import neighbors as nb
from tessera.plans import clustering
from tessera.plans.geometry import pair_rows, points
from tessera.plans.jobs import run_steps
from tessera.plans.neighbors import OUTLIER_K, OUTLIER_RADIUS
from tessera.session import scratch_path
from tessera.sources.centroid_folders import centroid_line, read_steps, start_steps
from tessera.sources.sinks import write_csv_lines

PAIR_FIELDS = ["x", "y", "height", "width", "px", "py"]
# Rectangles whose lines follow each other for every point of a cell.  Gzip finds repeated text
# only within 32 KB, which is 280 lines with all digits.
RECTANGLES_TOGETHER = 200


def write_pairs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the spatial join pairs as ``x,y,height,width,px,py`` lines into a new folder.

    There can be far more pairs than points and rectangles, and each repeats the numbers of both.
    So the files are compressed, with lines of the same points and rectangles close together.
    """
    out = scratch_path(spark, "pairs-csv")
    pairs = pair_rows(spark, tables_dir, rects_together=RECTANGLES_TOGETHER)
    write_csv_lines(pairs, PAIR_FIELDS, out, mode="errorifexists", compress=True)
    return spark.read.text(out).withColumnRenamed("value", "line")


def write_outliers_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distance outliers (r = 10, k = 3) as ``x,y`` lines into a new folder."""
    out = scratch_path(spark, "outliers-csv")
    outliers = nb.distance_outliers(points(spark, tables_dir, reuse=True), OUTLIER_RADIUS, OUTLIER_K,
                                    "point_id")
    write_csv_lines(outliers, ["x", "y"], out, mode="errorifexists")
    return spark.read.text(out).withColumnRenamed("value", "line")


def write_centroid_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each step of the grid9 k-means run to its own numbered folder, and read it back.

    Returns one row per written line: the folder number, the cluster id that the folder
    keeps for the line, and the line itself.
    """
    root = scratch_path(spark, "centroid-history")
    start_steps(spark, root)
    run_steps(points(spark, tables_dir), clustering.seed_list(spark, tables_dir), root)
    rows = [(i, cluster, centroid_line(x, y))
            for i, step in enumerate(read_steps(spark, root), 1) for cluster, x, y, _ in step]
    return spark.createDataFrame(rows, "iteration int, cluster_id int, line string")
