"""Writers: headerless comma-separated lines, key-tab-values lines and pretty JSON.

Doubles are written by Spark's cast to string, which prints the shortest
digits that read back as exactly the same double (``14.0``, ``1.0E7``).
Writers refuse to write into an existing folder unless ``mode`` says
otherwise, except ``write_keyed_text``, which replaces earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _text(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


# Lines in one compressed file, which only one task can read.
COMPRESSED_LINES = 5_000_000


def csv_line(cols: list) -> F.Column:
    """Fields joined by commas, numbers in Spark's round-trip form, no quoting."""
    return F.concat_ws(",", *[_text(c) for c in cols])


def write_csv_lines(df: DataFrame, cols: list, path: str, mode: str = "errorifexists",
                    compress: bool = False) -> None:
    """Write one headerless comma-separated line per row, to gzip files with ``compress``."""
    lines = df.select(csv_line(cols).alias("value")).write.mode(mode)
    if compress:
        lines = lines.option("compression", "gzip").option("maxRecordsPerFile", COMPRESSED_LINES)
    lines.text(path)


def keyed_line(key: str, values: list) -> F.Column:
    """``key<TAB>v1,v2`` with integers in plain decimal."""
    return F.concat(_text(key), F.lit("\t"), F.concat_ws(",", *[_text(v) for v in values]))


def write_keyed_text(df: DataFrame, key: str, values: list, path: str,
                     mode: str = "overwrite") -> None:
    """Write ``key<TAB>v1,v2`` lines, replacing any earlier output at ``path``."""
    df.select(keyed_line(key, values).alias("value")).write.mode(mode).text(path)


def pretty_json(fields: list[str]) -> F.Column:
    """A pretty-printed JSON object of the given columns, leaving out null ones."""
    members = []
    for f in fields:
        member = F.regexp_replace(F.to_json(F.struct(F.col(f))), r"^\{|\}$", "")
        members.append(F.when(F.col(f).isNotNull(),
                              F.concat(F.lit("  "), F.regexp_replace(member, '^("[^"]*"):', "$1: "))))
    return F.concat(F.lit("{\n"), F.concat_ws(",\n", *members), F.lit("\n}"))


def write_json_objects(df: DataFrame, path: str, fields: list[str],
                       mode: str = "errorifexists") -> None:
    """Write rows as pretty-printed JSON objects, one after another, without null fields."""
    df.select(pretty_json(fields).alias("value")).write.mode(mode).text(path)
