import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rowsets import rows
from tessera.plans import jobs, outputs
from tessera.sources import sinks
from tessera.sources.centroid_folders import read_history, read_steps, start_steps, write_step


def test_csv_lines_parse_back_to_the_same_doubles(spark, scratch):
    vals = [(14.0, 1.0e7), (4375.128372918, -0.1), (1.0 / 3.0, 2.0 ** 60), (-0.0, 5e-324)]
    df = spark.createDataFrame(vals, "x double, y double")
    out = f"{scratch}/csv"
    sinks.write_csv_lines(df, ["x", "y"], out)
    back = sorted(tuple(float(v) for v in r.value.split(",")) for r in spark.read.text(out).collect())
    assert back == sorted(vals)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_csv_lines(df, ["x", "y"], out)                 # refuses an existing folder
    sinks.write_csv_lines(df, ["x", "y"], out, mode="overwrite")


def test_pair_lines_take_little_room_where_many_rectangles_hold_a_point(spark, scratch):
    rects, points = 900, 400
    (spark.range(rects).select(F.col("id").alias("rect_id"), (F.rand(1) * 10).alias("x"), (F.rand(2) * 10).alias("y"),
                               (F.rand(3) + 20).alias("height"), (F.rand(4) + 20).alias("width"))
     .write.parquet(f"{scratch}/geo_rects.parquet"))
    (spark.range(points).select(F.col("id").alias("point_id"), (F.rand(5) * 10 + 10).alias("x"),
                                (F.rand(6) * 10 + 10).alias("y")).write.parquet(f"{scratch}/geo_points.parquet"))
    lines = outputs.write_pairs_csv(spark, scratch)
    assert lines.count() == lines.distinct().count() == rects * points
    written = sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in lines.inputFiles())
    assert written < 10 * rects * points  # a line has some 100 characters


def test_keyed_text_replaces_earlier_output(spark, scratch):
    out = f"{scratch}/ranges"
    df = spark.createDataFrame([("7", -20, 100), (" SP", 1, 2)], "flags string, lo int, hi int")
    sinks.write_keyed_text(df.limit(1), "flags", ["lo", "hi"], out)
    sinks.write_keyed_text(df, "flags", ["lo", "hi"], out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == [" SP\t1,2", "7\t-20,100"]


# Made-up raw lines: a point file, a rectangle file and a seed file.
def _job_lines(spark):
    data = [("points/p.csv", i + 1, f"{x},{y}") for i, (x, y) in enumerate(
        [(1, 1), (2, 2), (1, 1), (50, 50), (52, 51), (90, 10), (91, 12), (93, 10), (200, 200)])]
    data += [("points/p.csv", 10, "bad"), ("rects/r.csv", 1, "0,0,3,3"), ("rects/r.csv", 2, "49,49,5,5,x"),
             ("seeds/four.txt", 1, "0,0"), ("seeds/four.txt", 2, "100,0"),
             ("seeds/four.txt", 3, "60,60"), ("seeds/four.txt", 4, "500,500")]
    return spark.createDataFrame(data, "file_name string, line_no long, body string")


def test_spatial_join_and_outlier_jobs_on_lines(spark):
    lines = _job_lines(spark)
    pairs = rows(jobs.spatial_join_lines(lines), "rect_line", "point_line")
    assert pairs == [(1, 1), (1, 2), (1, 3), (2, 4), (2, 5)]
    out = rows(jobs.outlier_lines(lines, 5.0, 2), "line_no")
    assert out == [(4,), (5,), (9,)]


def test_kmeans_resume_equals_an_uninterrupted_run(spark, scratch):
    lines = _job_lines(spark)
    full = rows(jobs.kmeans_lines(lines, f"{scratch}/full"))
    assert full == rows(read_history(spark, f"{scratch}/full"))
    jobs.kmeans_lines(lines, f"{scratch}/cut", max_steps=2)
    before = sorted(os.listdir(f"{scratch}/cut/1"))
    resumed = rows(jobs.resume_kmeans_lines(lines, f"{scratch}/cut"))
    assert [(i, c, n) for i, c, _, _, n in resumed] == [(i, c, n) for i, c, _, _, n in full]
    for a, b in zip(resumed, full):
        assert abs(a[2] - b[2]) < 1e-9 and abs(a[3] - b[3]) < 1e-9
    assert sorted(os.listdir(f"{scratch}/cut/1")) == before
    assert len(read_steps(spark, f"{scratch}/cut")) == len({r[0] for r in full})
    with pytest.raises(FileExistsError, match="already exists"):
        jobs.kmeans_lines(lines, f"{scratch}/full")                 # refuses to overwrite


def test_empty_seed_list_is_rejected(spark, scratch):
    lines = _job_lines(spark)
    with pytest.raises(ValueError):
        jobs.kmeans_lines(lines, f"{scratch}/k", seed_file="seeds/missing.txt")


def test_step_folders_restore_ids_and_overwriting_removes_old_steps(spark, scratch):
    root = f"{scratch}/h"
    start_steps(spark, root)
    for i, step in enumerate([[(0, 1.0, 2.0, 5), (2, 3.5, 4.0, 1)], [(2, 1e-300, 4.0, 6)], [(2, 3.0, 4.0, 6)]], 1):
        write_step(spark, root, i, step)
    assert rows(read_history(spark, root)) == [(1, 0, 1.0, 2.0, 5), (1, 2, 3.5, 4.0, 1),
                                               (2, 2, 1e-300, 4.0, 6), (3, 2, 3.0, 4.0, 6)]
    assert [r.value for r in spark.read.text(f"{root}/1").collect()] == ["1.0,2.0", "3.5,4.0"]
    with pytest.raises(FileExistsError, match="already exists"):
        start_steps(spark, root)
    start_steps(spark, root, overwrite=True)
    write_step(spark, root, 1, [(4, 0.0, 0.0, 2)])
    assert rows(read_history(spark, root)) == [(1, 4, 0.0, 0.0, 2)]


@pytest.mark.parametrize("step", [1, 3])
def test_a_crash_loses_only_the_step_being_written(spark, scratch, step):
    lines, seed_file = _job_lines(spark), "seeds/other.txt"
    lines = lines.withColumn("file_name", F.regexp_replace("file_name", "seeds/four", "seeds/other"))
    full = rows(jobs.kmeans_lines(lines, f"{scratch}/full", seed_file))
    assert max(r[0] for r in full) >= 3
    out = f"{scratch}/crashed"
    start_steps(spark, out)
    with pytest.raises(jobs.Crash, match=f"step {step}"):
        jobs.run_steps(jobs._job_points(lines), jobs._job_seeds(lines, seed_file), out, save=jobs._crash_in(step))
    assert len(read_steps(spark, out)) == step - 1 and os.path.exists(f"{out}/{step}")
    kept = {i: sorted(os.listdir(f"{out}/{i}")) for i in range(1, step)}
    assert rows(jobs.resume_kmeans_lines(lines, out, seed_file=seed_file)) == full
    assert kept == {i: sorted(os.listdir(f"{out}/{i}")) for i in range(1, step)}


def test_job_seeds_skip_malformed_lines_and_number_the_rest(spark, scratch):
    # Made-up lines: a seed file with a malformed line between two good ones.
    lines = _job_lines(spark).filter("file_name <> 'seeds/four.txt'").unionByName(
        spark.createDataFrame([("seeds/four.txt", 1, "0,0"), ("seeds/four.txt", 2, "bad"),
                               ("seeds/four.txt", 3, "100,0")],
                              "file_name string, line_no long, body string"))
    history = rows(jobs.kmeans_lines(lines, f"{scratch}/k", max_steps=1), "iteration", "cluster_id")
    assert history == [(1, 0), (1, 1)]
