from rowsets import rows
from tessera.operators import neighbors as nb
from tessera.operators import spatial as sp
from tessera.streaming import queries as sq

# Two made-up batches of points; point 3 is delivered in both.
FIRST = [(1, 0.0, 0.0), (2, 3.0, 0.0), (3, 50.0, 50.0), (4, float("nan"), 1.0)]
SECOND = [(3, 50.0, 50.0), (5, 52.0, 50.0), (6, 1.0, 1.0), (7, 300.0, 300.0)]
SCHEMA = "point_id long, x double, y double"


def _write(spark, data, path):
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(path)


def test_streams_restart_from_their_checkpoint(spark, scratch):
    src = f"{scratch}/in"
    _write(spark, FIRST, f"{src}/a")
    rects = spark.createDataFrame([(1, -1.0, -1.0, 5.0, 5.0), (2, 45.0, 45.0, 10.0, 10.0)],
                                  "rect_id long, x double, y double, height double, width double")
    # First run sees only the first file; the second run picks up where it stopped.
    # The third run finds only repeated and invalid points.
    for _ in range(3):
        stream = spark.readStream.schema(SCHEMA).parquet(f"{src}/*")
        sq.start_spatial_join(stream, rects, f"{scratch}/pairs", f"{scratch}/pairs_chk")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{src}/*")
        sq.start_distance_outliers(stream, f"{scratch}/state", f"{scratch}/out_chk", radius=5.0)
        stream = spark.readStream.schema(SCHEMA).parquet(f"{src}/*")
        sq.start_nearest_centroid(stream, [(0, 0.0, 0.0), (1, 100.0, 100.0)],
                                  f"{scratch}/near", f"{scratch}/near_chk")
        if _ == 0:
            _write(spark, SECOND, f"{src}/b")
        if _ == 1:
            _write(spark, SECOND[:1] + FIRST[3:], f"{src}/c")
    everything = spark.createDataFrame(FIRST + SECOND, SCHEMA).dropDuplicates(["point_id"])
    valid = everything.filter("not isnan(x)")
    expect_pairs = rows(sp.spatial_join(valid, rects, "point_id", "rect_id")
                        .select("rect_id", "point_id"))
    assert rows(spark.read.parquet(f"{scratch}/pairs").select("rect_id", "point_id")) == expect_pairs
    expect_out = rows(nb.distance_outliers(valid, 5.0, 3), "point_id", "neighbors")
    assert rows(sq.current_outliers(spark, f"{scratch}/state", 3), "point_id", "neighbors") == expect_out
    assert sorted(r[0] for r in rows(spark.read.parquet(f"{scratch}/near"), "point_id")) == [1, 2, 3, 5, 6, 7]


def test_join_stream_restarts_with_all_pairs(spark, scratch, monkeypatch):
    written, batch_writer = [], sq._batch_writer
    joined, spatial_join = [], sp.spatial_join

    def planned(points, *rest):
        joined.append(points._jdf.queryExecution().optimizedPlan().toString())
        return spatial_join(points, *rest)

    def noted(output, fn):
        def write(batch, batch_id):
            written.append((batch_id, {r.file_name for r in batch.select("file_name").distinct().collect()}))
            batch_writer(output, fn)(batch, batch_id)
        return write

    monkeypatch.setattr(sq, "_batch_writer", noted)
    monkeypatch.setattr(sp, "spatial_join", planned)
    # Made-up coordinate files with repeated and malformed lines.
    data = [(f"points/{n}.csv", i + 1, line) for n in range(5)
            for i, line in enumerate([f"{n},{n}", "bad", f"{n},{n}", "50,50"])]
    data += [("rects/r.csv", 1, "0,0,3,3"), ("rects/r.csv", 2, "0,0,3,3"), ("rects/r.csv", 3, "x")]
    spark.createDataFrame(data, "file_name string, line_no long, body string").write.parquet(
        f"{scratch}/coord_lines.parquet")
    assert sq.stream_spatial_join_restart(spark, scratch).count() == 4 * 2 * 2
    # Each file came once, in a batch of its own, and the last one after the stop.
    assert [n for n, _ in written] == list(range(5))
    assert all(len(files) == 1 for _, files in written)
    assert written[-1][1] == {"points/4.csv"}
    # The join reads its points several times; none of these parses lines again.
    assert len(joined) == 6 and not any("body" in plan for plan in joined)
