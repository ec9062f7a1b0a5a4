"""Synthetic stand-ins for the geometry and shop tables, as large as the tables they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import generate as gen
from tessera.sources.tables import read_table

SEED = 42


def _size(spark: SparkSession, tables_dir: str, table: str, key: str, least: int) -> int:
    """Different keys of a table, or ``least`` if there are fewer."""
    found = read_table(spark, tables_dir, table).select(F.count_distinct(key)).first()[0]
    return max(least, found)


def generate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform points, as many as geo_points has and at least 50,000."""
    return gen.generate_points(spark, _size(spark, tables_dir, "geo_points", "point_id", 50_000), SEED)


def generate_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random rectangles, as many as geo_rects has and at least 10,000."""
    return gen.generate_rectangles(spark, _size(spark, tables_dir, "geo_rects", "rect_id", 10_000), SEED)


def generate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, as many as there are shoppers and at least 50,000."""
    return gen.generate_customers(spark, _size(spark, tables_dir, "shoppers", "shopper_id", 50_000), SEED)


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of the generated customers, as many as there are purchases and at least 5,000,000."""
    customers = _size(spark, tables_dir, "shoppers", "shopper_id", 50_000)
    return gen.generate_transactions(
        spark, _size(spark, tables_dir, "purchases", "trans_id", 5_000_000), customers, SEED)
