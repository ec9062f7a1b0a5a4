"""Reading text files as numbered lines, in parallel.

The line tables the jobs work on have the shape
``(file_name, line_no, body)``: ``file_name`` relative to the folder that was
read, ``line_no`` counted from 1 within the file.  Numbering lines of large
files must not pass a whole file through one task.  Spark splits a file into
blocks; within one read partition its rows keep file order, and
``monotonically_increasing_id`` numbers them consecutively.  So a line's
number is its offset inside its block plus the line count of the file's
earlier blocks, and only the small per-block counts need a window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root`` as ``(file_name, line_no, body)`` rows.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; the separator is not part of
    the body.  Hidden files and folders (starting with ``_`` or ``.``) are
    skipped, as Spark's file sources do.
    """
    root_path = root.rstrip("/")
    marker = os.path.normpath(root_path) if "://" not in root_path else root_path.split("://", 1)[1]
    # File paths come back as percent-encoded URIs: decode them (keeping a
    # literal "+", which URL decoding would turn into a space), then strip
    # everything up to the folder that was read.
    prefix = rf"^.*?\Q{marker}\E/"
    raw = (spark.read.option("recursiveFileLookup", "true").text(root_path)
           .select(F.col("value").alias("body"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_rid")))
    blocks = (raw.groupBy("_path", "_start")
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Both scans must cut files at the same places.  If they did not, because the session
    # changed in between, lines would have no number: stop rather than lose them.
    lines = raw.join(blocks, ["_path", "_start"], "left")
    number = (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long")
    lost = F.raise_error(F.concat(F.lit("files were split differently while numbering lines of "), "_path"))
    decoded = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(decoded, prefix, "")
    return lines.select(
        rel.alias("file_name"),
        F.coalesce(number, lost.cast("long")).alias("line_no"),
        "body")
