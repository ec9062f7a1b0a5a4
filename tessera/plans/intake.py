"""Taking in a delivery of coordinate files, shoppers and purchases.

What is sound is stored for later jobs, everything else is set aside with its reasons, and a
report counts both.  The counts are taken from the tables as written, so they hold for what is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleaning import materialize
from tessera.plans import shopping
from tessera.plans.coords import FILE_ACCEPTANCE_SQL, lines
from tessera.session import scratch_path
from tessera.sources import coords

OTHER_LINE_BROKEN = "another line of the seed file is malformed"
REPORT = ["source", "received", "repeated", "rejected", "accepted"]


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def take_in_files(delivered: DataFrame, output: str) -> DataFrame:
    """Store the sound lines of coordinate files by kind, set the others aside, and count both per file.

    A seed file with a malformed line is set aside whole and listed in ``output/rejected_seed_files``.
    """
    refused = _stored(coords.rejected_seed_files(delivered), f"{output}/rejected_seed_files")
    accepted = [_stored(read(delivered), f"{output}/accepted/{kind}").select("file_name") for kind, read in (
        ("points", coords.read_point_lines), ("rects", coords.read_rect_lines), ("seeds", coords.read_seed_files))]
    seeds = delivered.filter(F.col("file_name").startswith("seeds/")).join(refused.select("file_name"), "file_name")
    others = coords.with_parsed_fields(seeds, coords.FIELDS["seeds"]).filter("_ok").select(
        "file_name", "line_no", "body", F.lit(OTHER_LINE_BROKEN).alias("reason"))
    aside = _stored(coords.coord_line_quarantine(delivered).unionByName(others), f"{output}/quarantine/lines")
    counted = _union([delivered.select("file_name", F.lit("received").alias("what")),
                      aside.select("file_name", F.lit("rejected").alias("what")),
                      _union(accepted).select("file_name", F.lit("accepted").alias("what"))])
    return counted.groupBy(F.col("file_name").alias("source")).agg(
        F.lit(0).cast("long").alias("repeated"),
        *(F.count_if(F.col("what") == what).alias(what) for what in ("received", "rejected", "accepted")))


def take_in_table(delivered: DataFrame, key: str, problems: DataFrame, name: str, output: str) -> DataFrame:
    """Store one row of each key without problems, set the others aside with theirs, and count both."""
    once = materialize(delivered.groupBy(key).agg(
        F.first(F.struct(*delivered.columns)).alias("row"), F.count("*").alias("copies")))
    reasons = problems.groupBy(key).agg(F.array_sort(F.collect_set("problem")).alias("reasons"))
    judged = once.join(reasons, key, "left")
    accepted = _stored(judged.filter("reasons IS NULL").select("row.*"), f"{output}/accepted/{name}")
    aside = _stored(judged.filter("reasons IS NOT NULL").select("row.*", "reasons"), f"{output}/quarantine/{name}")
    counts = [delivered.agg(F.count("*").alias("received")),
              once.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated")),
              aside.agg(F.count("*").alias("rejected")), accepted.agg(F.count("*").alias("accepted"))]
    found = {c: n for df in counts for c, n in df.first().asDict().items()}
    return delivered.sparkSession.createDataFrame(
        [(name, *(found[c] for c in REPORT[1:]))], "source string, " + ", ".join(f"{c} long" for c in REPORT[1:]))


def take_in_delivery(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Take in ``coord_lines``, ``shoppers`` and ``purchases``: one row of counts per file and table.

    Writes ``accepted`` and ``quarantine`` tables and the ``report`` to the new folder ``output``.
    Fails if a row that was received is neither accepted, rejected nor a copy.
    """
    people, bought = shopping.shoppers(spark, tables_dir), shopping.purchases(spark, tables_dir)
    report = _stored(_union([part.select(*REPORT) for part in (
        take_in_files(lines(spark, tables_dir), output),
        take_in_table(people, "shopper_id", shopping.validate_shoppers(
            spark, tables_dir, f"{output}/problems/shoppers"), "shoppers", output),
        take_in_table(bought, "trans_id", shopping.validate_purchases(
            spark, tables_dir, f"{output}/problems/purchases"), "purchases", output))]), f"{output}/report")
    wrong = report.filter("received <> repeated + rejected + accepted").first()
    if wrong:
        raise AssertionError(f"the counts of {wrong['source']} do not add up: {wrong}")
    return report


def delivery_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the whole delivery and report what was received, repeated, rejected and accepted."""
    return take_in_delivery(spark, tables_dir, scratch_path(spark, "delivery"))


def _table_counts(table: str, key: str, problems: str) -> str:
    return (f"SELECT '{table}', received, received - ids, bad, ids - bad FROM "
            f"(SELECT COUNT(*) AS received, COUNT(DISTINCT {key}) AS ids FROM {table}), "
            f"(SELECT COUNT(DISTINCT {key}) AS bad FROM ({problems}))")


# DuckDB SQL stating what the job returns.
DELIVERY_COUNTS_SQL = (
    "SELECT file_name AS source, lines AS received, 0 AS repeated, rejected, lines - rejected AS accepted FROM "
    "(SELECT *, CASE WHEN kind = 'seeds' AND NOT accepted THEN lines ELSE malformed END AS rejected "
    f"FROM ({FILE_ACCEPTANCE_SQL})) UNION ALL "
    + _table_counts("shoppers", "shopper_id", shopping.SHOPPER_PROBLEMS_SQL) + " UNION ALL "
    + _table_counts("purchases", "trans_id", shopping.PURCHASE_PROBLEMS_SQL))
