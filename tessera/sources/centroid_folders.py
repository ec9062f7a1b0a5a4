"""K-means step folders: one numbered folder per step, written before the next step begins.

``<root>/<step>`` holds the centroids as ``x,y`` lines in cluster order.  A hidden file
``_clusters`` beside them, written last, keeps the cluster ids and point counts, which
line order cannot show once a cluster has vanished.  A step without a whole ``_clusters``
file is incomplete: it is not read, and is replaced when the step runs again.

A step has one line per surviving cluster, at most as many as there are seeds, so steps
are written from and read to the Spark driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.kmeans import HISTORY_SCHEMA
from tessera.sources.sinks import path_exists

_IDS = "_clusters"


def _folder(spark: SparkSession, path: str):
    """The path and its file system, as the JVM sees them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _read_text(spark: SparkSession, path: str) -> list[str]:
    hadoop_path, files = _folder(spark, path)
    stream = files.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()


def centroid_line(x: float, y: float) -> str:
    """``x,y`` with the digits that read back as exactly the same numbers."""
    return f"{float(x)!r},{float(y)!r}"


def start_steps(spark: SparkSession, root: str, overwrite: bool = False) -> None:
    """Make the folder for a run's steps; ``overwrite`` replaces one with all its steps."""
    if path_exists(spark, root) and not overwrite:
        raise FileExistsError(f"output folder already exists: {root}")
    spark.createDataFrame([], "value string").write.mode("overwrite").text(root)


def write_step(spark: SparkSession, root: str, step: int, centroids: list) -> None:
    """Write one step's ``(cluster_id, x, y, n)`` rows, replacing an incomplete folder."""
    folder, rows = f"{root.rstrip('/')}/{step}", sorted(centroids)
    lines = spark.createDataFrame([(centroid_line(x, y),) for _, x, y, _ in rows], "value string")
    lines.coalesce(1).write.mode("overwrite").text(folder)
    ids = [str(len(rows)), *(f"{c},{n}" for c, _, _, n in rows)]
    _write_whole(spark, folder, _IDS, ids)


def _write_whole(spark: SparkSession, folder: str, name: str, lines: list[str]) -> None:
    """Write a new file that appears under its name only once it is complete."""
    path, files = _folder(spark, f"{folder}/{name}")
    unfinished, _ = _folder(spark, f"{folder}/_unfinished-{uuid.uuid4().hex}")
    stream = files.create(unfinished, False)
    try:
        stream.write(bytearray("\n".join(lines).encode()))
    finally:
        stream.close()
    if not files.rename(unfinished, path):
        raise FileExistsError(f"could not write {path}")


def write_seed_file(spark: SparkSession, path: str, centroids: list) -> None:
    """Write ``(cluster_id, x, y)`` as the lines of one new file, in the order of their ids."""
    if path_exists(spark, path):
        raise FileExistsError(f"seed file already exists: {path}")
    folder, _, name = path.rpartition("/")
    _write_whole(spark, folder or ".", name, [centroid_line(x, y) for _, x, y in sorted(centroids)] + [""])


def _ids(spark: SparkSession, root: str, step: int) -> list[list[str]] | None:
    """``[cluster_id, n]`` per line of a complete step, else None."""
    path = f"{root.rstrip('/')}/{step}/{_IDS}"
    if not path_exists(spark, path):
        return None
    count, *ids = _read_text(spark, path)
    ids = [i.split(",") for i in ids]
    whole = count.isdigit() and int(count) == len(ids) and all(len(i) == 2 for i in ids)
    return ids if whole else None


def read_steps(spark: SparkSession, root: str) -> list[list]:
    """The rows ``(cluster_id, x, y, n)`` of steps 1, 2, ... up to the last complete one."""
    steps = []
    while (ids := _ids(spark, root, len(steps) + 1)) is not None:
        folder, files = _folder(spark, f"{root.rstrip('/')}/{len(steps) + 1}")
        names = sorted(f.getPath().toString() for f in files.listStatus(folder)
                       if f.getPath().getName()[0] not in "._")
        lines = [line for name in names for line in _read_text(spark, name) if line]
        if len(lines) != len(ids):
            raise ValueError(f"step folder {folder} is inconsistent")
        steps.append([(int(c), *map(float, line.split(",")[:2]), int(n))
                      for line, (c, n) in zip(lines, ids)])
    return steps


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every complete step folder as ``(iteration, cluster_id, x, y, n)``."""
    steps = read_steps(spark, root)
    if not steps:
        raise FileNotFoundError(f"no complete step folder under {root}")
    return spark.createDataFrame([(i, *row) for i, step in enumerate(steps, 1) for row in step],
                                 HISTORY_SCHEMA)
