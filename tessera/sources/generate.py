"""Seeded synthetic tables of any size: points, rectangles, customers, transactions.

Every value is a function of ``(seed, tag, row id)`` only, through Spark's
64-bit xxHash, so the same parameters give the same rows however the range
is partitioned, and the generators scale to any cluster.  ``uniform`` maps
the hash to a double in [0, 1); the ranges below are the ones the generated
tables promise (names use the letters a to y; z never occurs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)

# Ranges of the generated values; integer ranges are (lowest value, number of values).
COORD_SPAN = 10001.0          # x and y in [0, 10001)
HEIGHT_RANGE = (1.0, 20.0)    # height in [1, 21)
WIDTH_RANGE = (1.0, 5.0)      # width in [1, 6)
WORD_LENGTH = (10, 10)        # 10 to 19 letters
LETTERS = 25                  # a to y
AGE = (10, 60)                # 10 to 69
COUNTRY = (1, 10)             # 1 to 10
SALARY = (100, 9900)          # 100 to 9999
TOTAL = (10, 990)             # 10 to 999
ITEMS = (1, 10)               # 1 to 10


def uniform(seed: int, tag: str, row_id: Column) -> Column:
    """A uniform double in [0, 1) from the seed, a tag naming the value and the row id.

    Tags name the table as well as the column, so tables generated with one
    seed are independent of each other.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), row_id)
    return F.pmod(h, F.lit(1 << 53).cast("long")).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, tag: str, row_id: Column, low: int, count: int) -> Column:
    """An integer uniform over ``low .. low + count - 1``."""
    return (F.lit(low) + F.floor(uniform(seed, tag, row_id) * count)).cast("int")


def word(seed: int, tag: str, row_id: Column) -> Column:
    """A word of 10 to 19 letters drawn uniformly from a to y."""
    length = uniform_int(seed, f"{tag}.len", row_id, *WORD_LENGTH)
    max_len = WORD_LENGTH[0] + WORD_LENGTH[1] - 1
    letters = [F.char(F.lit(97) + F.floor(uniform(seed, f"{tag}.{i}", row_id) * LETTERS))
               for i in range(max_len)]
    return F.substring(F.concat(*letters), F.lit(1), length)


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    if n < 0:
        raise ValueError("n must not be negative")
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def generate_points(spark: SparkSession, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Points 1..n with x and y uniform in [0, 10001)."""
    ids = _ids(spark, n, "point_id")
    pid = F.col("point_id")
    return ids.select("point_id", (uniform(seed, "points.x", pid) * COORD_SPAN).alias("x"),
                      (uniform(seed, "points.y", pid) * COORD_SPAN).alias("y"))


def generate_rectangles(spark: SparkSession, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Rectangles 1..n: corner uniform in [0, 10001), height in [1, 21), width in [1, 6)."""
    ids = _ids(spark, n, "rect_id")
    rid = F.col("rect_id")
    return ids.select(
        "rect_id", (uniform(seed, "rects.x", rid) * COORD_SPAN).alias("x"),
        (uniform(seed, "rects.y", rid) * COORD_SPAN).alias("y"),
        (F.lit(HEIGHT_RANGE[0]) + uniform(seed, "rects.height", rid) * HEIGHT_RANGE[1])
        .alias("height"),
        (F.lit(WIDTH_RANGE[0]) + uniform(seed, "rects.width", rid) * WIDTH_RANGE[1])
        .alias("width"))


def generate_customers(spark: SparkSession, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Customers 1..n: name, age, gender, country code and salary, each uniform over its range."""
    ids = _ids(spark, n, "id")
    cid = F.col("id")
    gender = F.when(uniform(seed, "customers.gender", cid) < 0.5, F.lit("male")).otherwise(F.lit("female"))
    return ids.select("id", word(seed, "customers.name", cid).alias("name"),
                      uniform_int(seed, "customers.age", cid, *AGE).alias("age"), gender.alias("gender"),
                      uniform_int(seed, "customers.country", cid, *COUNTRY).alias("country_code"),
                      uniform_int(seed, "customers.salary", cid, *SALARY).alias("salary"))


def generate_transactions(spark: SparkSession, n: int = 5_000_000, customers: int = 50_000,
                          seed: int = 42) -> DataFrame:
    """Transactions 1..n referring to customers 1..customers, with total, items and description."""
    ids = _ids(spark, n, "trans_id")
    tid = F.col("trans_id")
    return ids.select(
        "trans_id",
        uniform_int(seed, "transactions.customer", tid, 1, customers).cast("long").alias("cust_id"),
        uniform_int(seed, "transactions.total", tid, *TOTAL).alias("total"),
        uniform_int(seed, "transactions.items", tid, *ITEMS).alias("num_items"),
        word(seed, "transactions.description", tid).alias("description"))
