from rowsets import rows
from tessera.sources import coords
from tessera.sources.text_lines import read_text_lines

# Made-up coordinate file lines covering the accepted and rejected forms.
LINES = [
    ("points/a.csv", 1, "14,20"), ("points/a.csv", 2, "14.0, 20.5"), ("points/a.csv", 3, " 1.0E7 ,-3"),
    ("points/a.csv", 4, "4375.128372918,1,extra"), ("points/a.csv", 5, "2,3\r"),
    ("points/a.csv", 6, ""), ("points/a.csv", 7, "x,y"), ("points/a.csv", 8, "NaN,1"),
    ("points/a.csv", 9, "Infinity,1"), ("points/a.csv", 10, "1;2"), ("points/a.csv", 11, "5"),
    ("points/a.csv", 12, "1e999,2"), ("points/a.csv", 13, ".5,5."), ("points/a.csv", 14, "0x10,1"),
    ("rects/r.csv", 1, "1,2,3,4"), ("rects/r.csv", 2, "1,2,3"), ("rects/r.csv", 3, "1,2,-3,0,z"),
    ("seeds/good.txt", 1, "5,5"), ("seeds/good.txt", 2, "1.0E4,0"), ("seeds/good.txt", 3, "5,5"),
    ("seeds/bad.txt", 1, "100,100"), ("seeds/bad.txt", 2, ""),
    ("other/o.txt", 1, "1,2"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, body string")


def test_point_rect_and_seed_readers(spark):
    lines = _lines(spark)
    pts = rows(coords.read_point_lines(lines), "line_no", "x", "y")
    assert pts == [(1, 14.0, 20.0), (2, 14.0, 20.5), (3, 1.0e7, -3.0), (4, 4375.128372918, 1.0),
                   (5, 2.0, 3.0), (13, 0.5, 5.0)]
    assert rows(coords.read_rect_lines(lines), "line_no", "height", "width") == [(1, 3.0, 4.0),
                                                                                 (3, -3.0, 0.0)]
    assert rows(coords.read_seed_files(lines)) == [
        ("seeds/good.txt", 0, 5.0, 5.0), ("seeds/good.txt", 1, 1.0e4, 0.0),
        ("seeds/good.txt", 2, 5.0, 5.0)]
    assert rows(coords.rejected_seed_files(lines), "file_name") == [("seeds/bad.txt",)]


def test_every_line_is_read_or_quarantined_never_both(spark):
    lines = _lines(spark)
    read = {(r[0], r[1]) for r in rows(coords.read_point_lines(lines), "file_name", "line_no")}
    read |= {(r[0], r[1]) for r in rows(coords.read_rect_lines(lines), "file_name", "line_no")}
    seeds = coords.with_parsed_fields(lines.filter("file_name like 'seeds/%'"), ["x", "y"])
    read |= {(r[0], r[1]) for r in rows(seeds.filter("_ok"), "file_name", "line_no")}
    bad = {(r[0], r[1]) for r in rows(coords.coord_line_quarantine(lines), "file_name", "line_no")}
    assert not (read & bad)
    assert read | bad == {(f, n) for f, n, _ in LINES}
    check = {r[0]: r[1:] for r in rows(coords.coord_file_check(lines),
                                        "file_name", "kind", "lines", "malformed", "accepted")}
    assert check["points/a.csv"] == ("points", 14, 8, False)
    assert check["seeds/good.txt"] == ("seeds", 3, 0, True)


def test_text_files_are_numbered_in_order_at_any_split(spark, scratch):
    import os
    os.makedirs(f"{scratch}/points")
    expected = []
    for name, n in (("points/a.csv", 500), ("points/b.csv", 3)):
        with open(f"{scratch}/{name}", "w") as f:
            for i in range(n):
                f.write(f"{i},{i * 2}\r\n")
                expected.append((name, i + 1, f"{i},{i * 2}"))
    with open(f"{scratch}/_hidden", "w") as f:
        f.write("not data\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        got = rows(read_text_lines(spark, scratch))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(expected)


def test_folder_names_with_spaces_and_quotes(spark, scratch):
    import os
    folder = f"{scratch}/it's a dir"
    os.makedirs(f"{folder}/points")
    with open(f"{folder}/points/p q.csv", "w") as f:
        f.write("1,2\n3,4\n")
    assert rows(read_text_lines(spark, folder)) == [("points/p q.csv", 1, "1,2"),
                                                    ("points/p q.csv", 2, "3,4")]


def test_plus_and_percent_in_file_names_survive(spark, scratch):
    import os
    os.makedirs(f"{scratch}/a+b")
    with open(f"{scratch}/a+b/x%41.csv", "w") as f:
        f.write("1,2\n")
    assert rows(read_text_lines(spark, scratch)) == [("a+b/x%41.csv", 1, "1,2")]


def test_strict_check_stops_on_a_file_with_malformed_lines(spark):
    import pytest
    lines = _lines(spark)
    with pytest.raises(coords.RejectedInput, match="all are listed in") as stopped:
        coords.require_accepted(lines)
    listed = spark.read.parquet(str(stopped.value).rpartition(" ")[2])
    assert rows(listed) == rows(coords.coord_file_check(lines).filter("NOT accepted"))
    coords.require_accepted(lines.filter("file_name = 'seeds/good.txt'"))
