import os

import pytest

from tessera import cli


def test_command_line_jobs_end_to_end(spark, scratch):
    data = f"{scratch}/data"
    assert cli.main(["generate", "points", "--n", "400", "--output", f"{data}/points"]) == 0
    assert cli.main(["generate", "rectangles", "--n", "300", "--output", f"{data}/rects"]) == 0
    os.makedirs(f"{data}/seeds")
    with open(f"{data}/seeds/two.txt", "w") as f:
        f.write("2500,2500\n7500,7500\n")
    assert cli.main(["spatial-join", "--input", data, "--output", f"{scratch}/pairs",
                     "--quarantine", f"{scratch}/bad"]) == 0
    pairs = [r.value.split(",") for r in spark.read.text(f"{scratch}/pairs").collect()]
    assert all(len(p) == 6 for p in pairs)
    assert cli.main(["outliers", "--input", data, "--output", f"{scratch}/out",
                     "--radius", "300", "--k", "3"]) == 0
    with pytest.raises(Exception):                       # refuses an existing output folder
        cli.main(["outliers", "--input", data, "--output", f"{scratch}/out",
                  "--radius", "300", "--k", "3"])
    with pytest.raises(ValueError):
        cli.main(["outliers", "--input", data, "--output", f"{scratch}/out2",
                  "--radius", "-1", "--k", "3"])
    assert cli.main(["kmeans", "--points", data, "--seeds", "seeds/two.txt", "--max-steps", "2",
                     "--output", f"{scratch}/steps"]) == 0
    assert cli.main(["kmeans", "--points", data, "--seeds", "seeds/two.txt", "--resume",
                     "--output", f"{scratch}/steps"]) == 0
    assert os.path.isdir(f"{scratch}/steps/1") and os.path.isdir(f"{scratch}/steps/2")
    chosen = f"{scratch}/chosen/seeds.txt"
    assert cli.main(["choose-seeds", "--points", data, "--output", chosen, "--k", "5"]) == 0
    assert cli.main(["kmeans", "--points", data, "--seed-path", chosen, "--max-steps", "1",
                     "--output", f"{scratch}/chosen-steps"]) == 0
    assert len(open(chosen).read().split()) == 5
    json_dir = f"{scratch}/json"
    os.makedirs(json_dir)
    with open(f"{json_dir}/a.json", "w") as f:
        # Made-up airfield records for the test.
        f.write('[{"ID": "a", "Flags": 7, "Elevation": 100},\n {"ID": "b", "Flags": 7, "Elevation": -20}]\n')
    for _ in range(2):                                   # the second run replaces the first
        assert cli.main(["json-min-max", "--input", json_dir, "--output", f"{scratch}/ranges"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/ranges").collect()] == ["7\t-20,100"]
