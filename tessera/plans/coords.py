"""Analyses of the raw coordinate files in the ``coord_lines`` table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path
from tessera.sources import coords
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coord_lines").select("file_name", "line_no", "body")


def read_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points from every well-formed line of the point files."""
    return coords.read_point_lines(lines(spark, tables_dir))


def read_rect_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rectangles from every well-formed line of the rectangle files."""
    return coords.read_rect_lines(lines(spark, tables_dir))


def read_seed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed centroids numbered by line order, from seed files without malformed lines.

    Rejected files are reported in a table in the shared scratch folder and in the log.
    """
    found, report = lines(spark, tables_dir), scratch_path(spark, "rejected-seed-files")
    coords.rejected_seed_files(found).write.parquet(report)
    rejected = spark.read.parquet(report).count()
    if rejected:
        log.warning("%d seed files rejected; see %s", rejected, report)
    return coords.read_seed_files(found)


def coord_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every malformed coordinate line, with a reason, to a table of its own."""
    path = scratch_path(spark, "malformed-lines")
    coords.coord_line_quarantine(lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def coord_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and malformed-line counts per coordinate file, and whether it is accepted."""
    return coords.coord_file_check(lines(spark, tables_dir))


# --- DuckDB SQL stating what each analysis returns ---------------

_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _field(i: int) -> str:
    return f"trim(split_part(body, ',', {i}), ' \t\r\n\x0b\x0c')"


def _num_ok(i: int) -> str:
    f = _field(i)
    return (f"(regexp_full_match({f}, {_NUM}) AND isfinite(TRY_CAST({f} AS DOUBLE)))")


def _well_formed(n: int) -> str:
    return (f"(len(string_split(body, ',')) >= {n} AND "
            + " AND ".join(_num_ok(i) for i in range(1, n + 1)) + ")")


POINT_LINES_SQL = (
    f"SELECT file_name, line_no, CAST({_field(1)} AS DOUBLE) AS x, "
    f"CAST({_field(2)} AS DOUBLE) AS y FROM coord_lines "
    f"WHERE starts_with(file_name, 'points/') AND {_well_formed(2)}")

RECT_LINES_SQL = (
    f"SELECT file_name, line_no, CAST({_field(1)} AS DOUBLE) AS x, "
    f"CAST({_field(2)} AS DOUBLE) AS y, CAST({_field(3)} AS DOUBLE) AS height, "
    f"CAST({_field(4)} AS DOUBLE) AS width FROM coord_lines "
    f"WHERE starts_with(file_name, 'rects/') AND {_well_formed(4)}")

SEEDS_OF_CLEAN_FILES_SQL = (
    f"WITH s AS (SELECT *, {_well_formed(2)} AS ok FROM coord_lines "
    "WHERE starts_with(file_name, 'seeds/')) "
    "SELECT file_name, CAST(ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY line_no) - 1 "
    f"AS INTEGER) AS cluster_id, CAST({_field(1)} AS DOUBLE) AS x, "
    f"CAST({_field(2)} AS DOUBLE) AS y FROM s "
    "WHERE file_name NOT IN (SELECT file_name FROM s WHERE NOT ok)")

_CHECKED = (
    "WITH c AS (SELECT *, split_part(file_name, '/', 1) AS kind, "
    f"CASE WHEN split_part(file_name, '/', 1) IN ('points', 'seeds') THEN {_well_formed(2)} "
    f"WHEN split_part(file_name, '/', 1) = 'rects' THEN {_well_formed(4)} ELSE false END AS ok "
    "FROM coord_lines) ")

MALFORMED_LINE_KEYS_SQL = _CHECKED + "SELECT file_name, line_no, body FROM c WHERE NOT ok"

FILE_ACCEPTANCE_SQL = _CHECKED + (
    "SELECT file_name, kind, COUNT(*) AS lines, "
    "CAST(SUM(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS malformed, "
    "SUM(CASE WHEN ok THEN 0 ELSE 1 END) = 0 AS accepted FROM c GROUP BY file_name, kind")
