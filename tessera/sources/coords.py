"""Headerless comma-separated coordinate files: points, rectangles and seed centroids.

The input is a line table ``(file_name, line_no, body)``, either the
``coord_lines`` table or text files read by ``read_text_lines``.  The kind of
a file is the first part of its name: ``points/`` files hold ``x,y``,
``rects/`` files ``x,y,height,width`` (height before width) and ``seeds/``
files ``x,y``.  A line splits at commas and is well-formed when it has at
least as many fields as its kind needs and each of those, trimmed of white
space, is a finite decimal number.  Extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_decimal
from tessera.session import scratch_path

# Leading numeric fields each kind of file needs, and their names in order.
FIELDS = {
    "points": ["x", "y"],
    "rects": ["x", "y", "height", "width"],
    "seeds": ["x", "y"],
}


def file_kind(file_name) -> F.Column:
    """The first part of the file name: points, rects, seeds or anything else."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def with_parsed_fields(lines: DataFrame, names: list[str]) -> DataFrame:
    """Add one parsed column per name and ``_ok``, true when all are finite numbers."""
    parts = F.split(F.col("body"), ",", -1)
    out = lines.withColumn("_parts", parts)
    ok = F.size("_parts") >= len(names)
    for i, name in enumerate(names):
        out = out.withColumn(name, parse_decimal(F.get(F.col("_parts"), i)))
        ok = ok & F.col(name).isNotNull()
    return out.withColumn("_ok", F.coalesce(ok, F.lit(False))).drop("_parts")


def _of_kind(lines: DataFrame, kind: str) -> DataFrame:
    return with_parsed_fields(lines.filter(F.col("file_name").startswith(f"{kind}/")), FIELDS[kind])


def read_point_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines of ``points/`` files: file_name, line_no, x, y."""
    return _of_kind(lines, "points").filter("_ok").select("file_name", "line_no", "x", "y")


def read_rect_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines of ``rects/`` files: file_name, line_no, x, y, height, width."""
    return (_of_kind(lines, "rects").filter("_ok")
            .select("file_name", "line_no", "x", "y", "height", "width"))


def seed_file_status(lines: DataFrame) -> DataFrame:
    """Per ``seeds/`` file: its line count and malformed line count."""
    return (_of_kind(lines, "seeds").groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(F.col("_ok"), 0).otherwise(1)).alias("malformed")))


def rejected_seed_files(lines: DataFrame) -> DataFrame:
    """Seed files holding at least one malformed line, with how many."""
    return seed_file_status(lines).filter(F.col("malformed") > 0)


def read_seed_files(lines: DataFrame) -> DataFrame:
    """Centroids of every ``seeds/`` file without malformed lines.

    ``cluster_id`` is the 0-based position of the line in line order.  A file
    with any malformed line (an empty one included) is rejected whole; see
    ``rejected_seed_files``.  Seed files are centroid lists, small by nature,
    so numbering them with a per-file window is cheap.
    """
    seeds = _of_kind(lines, "seeds")
    good = seed_file_status(lines).filter(F.col("malformed") == 0).select("file_name")
    order = Window.partitionBy("file_name").orderBy("line_no")
    return (seeds.join(good, "file_name", "left_semi")
            .withColumn("cluster_id", (F.row_number().over(order) - 1).cast("int"))
            .select("file_name", "cluster_id", "x", "y"))


def _classified(lines: DataFrame) -> DataFrame:
    """Every line with its kind, whether it is well-formed and, if not, why."""
    parts = F.split(F.col("body"), ",", -1)
    kind = file_kind("file_name")
    need = (F.when(kind.isin("points", "seeds"), 2).when(kind == "rects", 4))
    parsed = [parse_decimal(F.get(parts, i)).isNotNull() for i in range(4)]
    two_ok = parsed[0] & parsed[1]
    four_ok = two_ok & parsed[2] & parsed[3]
    fields_ok = F.coalesce(F.when(need == 2, two_ok).otherwise(four_ok), F.lit(False))
    reason = (F.when(need.isNull(), F.lit("unknown file kind"))
              .when(F.regexp_replace(F.col("body"), r"\s", "") == "", F.lit("empty line"))
              .when(F.size(parts) < need, F.concat(F.lit("fewer than "), need.cast("string"),
                                                   F.lit(" fields")))
              .when(~fields_ok, F.lit("a leading field is not a finite decimal number")))
    return lines.withColumn("kind", kind).withColumn("reason", reason)


def coord_line_quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed line, exactly as stored, with a short reason."""
    return (_classified(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "body", "reason"))


def coord_file_check(lines: DataFrame) -> DataFrame:
    """Per file: kind, line count, malformed line count, and whether it is accepted."""
    return (_classified(lines).groupBy("file_name", "kind")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(F.col("reason").isNull(), 0).otherwise(1)).cast("long")
                 .alias("malformed"))
            .withColumn("accepted", F.col("malformed") == 0))


class RejectedInput(ValueError):
    """Raised when a job is given a file that fails the line check."""


def require_accepted(lines: DataFrame) -> None:
    """Stop with ``RejectedInput`` if any file holds a malformed line.

    The files that are not accepted are then listed in a table in the shared scratch folder.
    """
    bad = coord_file_check(lines).filter(~F.col("accepted")).cache()
    try:
        first = bad.orderBy("file_name").first()
        if first:
            report = scratch_path(lines.sparkSession, "rejected-files")
            bad.write.parquet(report)
            raise RejectedInput(f"{bad.count()} input files not accepted, such as {first['file_name']} "
                                f"({first['malformed']} malformed lines); all are listed in {report}")
    finally:
        bad.unpersist()


def read_points(spark, path: str) -> DataFrame:
    """Typed points from every ``points/`` file under ``path`` (file_name, line_no, x, y)."""
    from tessera.sources.text_lines import read_text_lines
    return read_point_lines(read_text_lines(spark, path))


def read_rectangles(spark, path: str) -> DataFrame:
    """Typed rectangles from every ``rects/`` file under ``path``."""
    from tessera.sources.text_lines import read_text_lines
    return read_rect_lines(read_text_lines(spark, path))


def read_centroids(spark, path: str) -> DataFrame:
    """Seed centroids of every ``seeds/`` file under ``path``, numbered by line order."""
    from tessera.sources.text_lines import read_text_lines
    return read_seed_files(read_text_lines(spark, path))
