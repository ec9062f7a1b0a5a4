"""The four end-to-end jobs, on raw text lines.

Each job works on line tables ``(file_name, line_no, body)``; the ``run_*``
functions read them from folders of text files with ``read_text_lines`` and
write their output, and the ``(spark, tables_dir)`` functions run the same
work on the ``coord_lines`` and ``airfield_lines`` tables.
"""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kmeans as km
from tessera.operators import neighbors as nb
from tessera.operators import seeding
from tessera.operators import spatial as sp
from tessera.operators.cleaning import materialize
from tessera.plans.airfields import json_min_max
from tessera.session import scratch_path
from tessera.sources import coords
from tessera.sources.airfields import read_airfield_objects
from tessera.sources.centroid_folders import read_history, read_steps, start_steps, write_seed_file, write_step
from tessera.sources.sinks import path_exists, write_csv_lines, write_keyed_text
from tessera.sources.tables import read_table
from tessera.sources.text_lines import read_text_lines

SEED_FILE = "seeds/four.txt"
MAX_STEPS = 6
TOLERANCE = 1e-6
OUTLIER_RADIUS = 10.0
OUTLIER_K = 3
# Step after which the restart check stops the first run.
RESUME_AFTER = 2
# Centroids that the seeding job chooses, and its source of chance.
CHOSEN_SEEDS = 24
CHANCE_SEED = 42


def _coord_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coord_lines").select("file_name", "line_no", "body")


# --- spatial join ---------------------------------------------------------

def spatial_join_lines(lines: DataFrame) -> DataFrame:
    """Every (rectangle line, point line) with the point inside the rectangle; repeated lines count."""
    # Parsed once and written to the checkpoint folder: the join scans both
    # sides several times (statistics, hot-key counts, the join itself).
    pts = materialize(coords.read_point_lines(lines).select(
        F.col("file_name").alias("point_file"), F.col("line_no").alias("point_line"), "x", "y"))
    rects = materialize(coords.read_rect_lines(lines).select(
        F.col("file_name").alias("rect_file"), F.col("line_no").alias("rect_line"),
        "x", "y", "height", "width"))
    pairs = sp.spatial_join(pts, rects, ["point_file", "point_line"], ["rect_file", "rect_line"])
    return pairs.select("rect_file", "rect_line", "point_file", "point_line",
                        "x", "y", "height", "width", "px", "py")


def set_aside(lines: DataFrame, folder: str, overwrite: bool = False) -> DataFrame:
    """Write the malformed lines with their reasons to ``folder``, and read them from there."""
    coords.coord_line_quarantine(lines).write.mode(
        "overwrite" if overwrite else "errorifexists").parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def spatial_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spatial join job over the ``coord_lines`` table; malformed lines are set aside."""
    lines = _coord_lines(spark, tables_dir)
    set_aside(lines, scratch_path(spark, "malformed-lines"))
    return spatial_join_lines(lines)


def run_spatial_join(spark: SparkSession, inputs: list[str], output: str,
                     overwrite: bool = False, quarantine: str | None = None) -> DataFrame:
    """Read point and rectangle files, write the pairs as ``x,y,height,width,px,py`` lines.

    Malformed lines are set aside in ``quarantine``, by default ``<output>-malformed``.
    """
    refuse_existing(spark, output, overwrite)
    lines = _read_all(spark, inputs)
    set_aside(lines, quarantine or malformed_folder(output), overwrite)
    pairs = spatial_join_lines(lines)
    write_csv_lines(pairs, ["x", "y", "height", "width", "px", "py"], output,
                    mode="overwrite" if overwrite else "errorifexists")
    return pairs


def malformed_folder(output: str) -> str:
    return f"{output.rstrip('/')}-malformed"


def refuse_existing(spark: SparkSession, output: str, overwrite: bool) -> None:
    """Stop before any work if the output is there and must stay."""
    if not overwrite and path_exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")


def _read_all(spark: SparkSession, inputs: list[str]) -> DataFrame:
    frames = [read_text_lines(spark, p) for p in inputs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- k-means ----------------------------------------------------------------

def _job_points(lines: DataFrame) -> DataFrame:
    return coords.read_point_lines(lines).select("x", "y")


def _job_seeds(lines: DataFrame, seed_file: str) -> km.Centroids:
    """The well-formed lines of the seed file in line order; the position is the cluster id.

    A seed file is a centroid list, small by nature, so its lines are read to
    the Spark driver.
    """
    parsed = coords.with_parsed_fields(lines.filter(F.col("file_name") == seed_file), ["x", "y"])
    kept = sorted((r["line_no"], r["x"], r["y"])
                  for r in parsed.filter("_ok").select("line_no", "x", "y").collect())
    if not kept:
        raise ValueError(f"seed list {seed_file!r} is empty")
    return [(i, x, y) for i, (_, x, y) in enumerate(kept)]


def run_steps(points: DataFrame, seeds: km.Centroids, output: str, max_steps: int = MAX_STEPS,
              save: Callable = write_step) -> None:
    """Run k-means from the last complete step under ``output``, or from the seeds without one.

    Each step is written before the next begins, so a crash loses only the step it hits.
    Steps and the stop rule count from the original start.
    """
    spark = points.sparkSession
    steps = [[(c, a, b, 0) for c, a, b in sorted(seeds)], *read_steps(spark, output)]
    current, last = [row[:3] for row in steps[-1]], len(steps) - 1
    if last >= max_steps or last and (
            not current or km.moved([r[:3] for r in steps[-2]], steps[-1]) <= TOLERANCE):
        return
    km.kmeans_models(points, {"run": current}, max_steps, TOLERANCE, start_step=last,
                     after_step=lambda m: save(spark, output, m.steps, m.history[-1]))


def kmeans_lines(lines: DataFrame, output: str, seed_file: str = SEED_FILE,
                 max_steps: int = MAX_STEPS, overwrite: bool = False) -> DataFrame:
    """k-means over the point lines from the seed file; every step is written to ``output/<n>``."""
    seeds = _job_seeds(lines, seed_file)
    start_steps(lines.sparkSession, output, overwrite)
    run_steps(_job_points(lines), seeds, output, max_steps)
    return read_history(lines.sparkSession, output)


def resume_kmeans_lines(lines: DataFrame, output: str, max_steps: int = MAX_STEPS,
                        seed_file: str = SEED_FILE) -> DataFrame:
    """Continue a k-means job that stopped, and return its full history.

    Complete step folders stay as they are; an incomplete one is replaced.  If the stop
    rule already held at the last step, nothing is added.
    """
    run_steps(_job_points(lines), _job_seeds(lines, seed_file), output, max_steps)
    return read_history(lines.sparkSession, output)


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k-means job over ``coord_lines``, seeded from seeds/four.txt, writing each step."""
    return kmeans_lines(_coord_lines(spark, tables_dir), scratch_path(spark, "kmeans-job"))


def kmeans_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the k-means job after step 2, restart it from its folders, and return the full history."""
    lines = _coord_lines(spark, tables_dir)
    out = scratch_path(spark, "kmeans-resume")
    kmeans_lines(lines, out, max_steps=RESUME_AFTER)
    return resume_kmeans_lines(lines, out)


class Crash(RuntimeError):
    """Stands for the loss of the Spark driver in a rehearsal."""


def _crash_in(step: int) -> Callable:
    def save(spark: SparkSession, output: str, number: int, centroids: list) -> None:
        if number == step:  # some lines are there, the cluster ids are not
            spark.createDataFrame([("0.0,0.0",)], "value string").write.text(f"{output}/{number}")
            raise Crash(f"while writing step {number}")
        write_step(spark, output, number, centroids)

    return save


def kmeans_crash_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rehearse a crash while step 3 of a k-means run from grid9 is written, and the restart."""
    grid = (read_table(spark, tables_dir, "seed_sets").filter("seed_set = 'grid9'")
            .select("ordinal", "x", "y").collect())
    folder = scratch_path(spark, "seeds")
    write_seed_file(spark, f"{folder}/grid9.txt", grid)
    seeds = _job_seeds(read_text_lines(spark, folder), "grid9.txt")
    points, out = _job_points(_coord_lines(spark, tables_dir)), scratch_path(spark, "kmeans-crash")
    start_steps(spark, out)
    with contextlib.suppress(Crash):
        run_steps(points, seeds, out, save=_crash_in(step=3))
    run_steps(points, seeds, out)
    return read_history(spark, out)


def choose_seed_lines(lines: DataFrame, output: str, k: int, seed: int) -> DataFrame:
    """Choose ``k`` starting centroids from the point lines and write them as the seed file ``output``."""
    spark = lines.sparkSession
    chosen = seeding.choose_seeds(_job_points(lines), k, seed)
    write_seed_file(spark, output, chosen)
    return spark.createDataFrame(chosen, "cluster_id int, x double, y double")


def choose_seeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose 24 starting centroids from the point files of ``coord_lines`` for the k-means job."""
    output = f"{scratch_path(spark, 'chosen-seeds')}/chosen.txt"
    return choose_seed_lines(_coord_lines(spark, tables_dir), output, CHOSEN_SEEDS, CHANCE_SEED)


# --- outliers -------------------------------------------------------------------

def outlier_lines(lines: DataFrame, radius: float = OUTLIER_RADIUS, k: int = OUTLIER_K) -> DataFrame:
    """Point lines with fewer than ``k`` other lines strictly closer than ``radius``."""
    pts = materialize(coords.read_point_lines(lines))
    out = nb.distance_outliers(pts, radius, k, ["file_name", "line_no"])
    return out.select("file_name", "line_no", "x", "y")


def outlier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier job (r = 10, k = 3) over the point files of ``coord_lines``."""
    return outlier_lines(_coord_lines(spark, tables_dir))


def run_outliers(spark: SparkSession, input_path: str, output: str, radius: float, k: int,
                 overwrite: bool = False) -> DataFrame:
    """Read point files, write the outliers as ``x,y`` lines; set malformed lines aside."""
    if not (math.isfinite(radius) and radius > 0):
        raise ValueError("radius must be finite and positive")
    if k < 0:
        raise ValueError("k must be at least 0")
    refuse_existing(spark, output, overwrite)
    lines = read_text_lines(spark, input_path)
    set_aside(lines, malformed_folder(output), overwrite)
    out = outlier_lines(lines, radius, k)
    write_csv_lines(out, ["x", "y"], output, mode="overwrite" if overwrite else "errorifexists")
    return out


# --- JSON min/max ------------------------------------------------------------------

def run_json_min_max(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Read JSON airfield files, write ``flags<TAB>min,max`` lines, replacing earlier output."""
    ranges = json_min_max(read_airfield_objects(read_text_lines(spark, input_path)))
    write_keyed_text(ranges, "flags", ["min_elevation", "max_elevation"], output,
                     mode="overwrite")
    return ranges


# --- DuckDB SQL stating what the jobs return -------------------------

def _lines_sql():
    from tessera.plans.coords import POINT_LINES_SQL, RECT_LINES_SQL
    return POINT_LINES_SQL, RECT_LINES_SQL


_PL, _RL = _lines_sql()

PAIRED_LINES_SQL = (
    f"WITH pl AS ({_PL}), rl AS ({_RL}) "
    "SELECT r.file_name AS rect_file, r.line_no AS rect_line, p.file_name AS point_file, "
    "p.line_no AS point_line, r.x, r.y, r.height, r.width, p.x AS px, p.y AS py "
    "FROM pl p JOIN rl r ON p.x BETWEEN r.x AND r.x + r.width "
    "AND p.y BETWEEN r.y AND r.y + r.height")

OUTLIER_LINES_SQL = (
    f"WITH pl AS ({_PL}) "
    "SELECT a.file_name, a.line_no, a.x, a.y FROM pl a LEFT JOIN pl b "
    "ON b.x > a.x - 10 AND b.x < a.x + 10 AND b.y > a.y - 10 AND b.y < a.y + 10 "
    "AND (a.file_name <> b.file_name OR a.line_no <> b.line_no) "
    "AND SQRT((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 10 "
    "GROUP BY a.file_name, a.line_no, a.x, a.y HAVING COUNT(b.line_no) < 3")
