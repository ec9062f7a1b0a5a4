from pyspark.sql import functions as F

from tessera.sources import generate as gen


def test_points_are_uniform_repeatable_and_partition_free(spark):
    n = 20_000
    a = gen.generate_points(spark, n, 42)
    assert a.agg(F.min("point_id"), F.max("point_id"), F.countDistinct("point_id")).first() == (1, n, n)
    assert a.filter((F.col("x") < 0) | (F.col("x") >= 10001) | F.col("y").isNull()).count() == 0
    sd = (n * 0.1 * 0.9) ** 0.5
    for c in ("x", "y"):
        bands = a.groupBy(F.floor(F.col(c) / 1000.1).alias("b")).count().collect()
        assert len(bands) == 10 and all(abs(r["count"] - n / 10) < 5 * sd for r in bands)
    b = gen.generate_points(spark, n, 42).repartition(7)
    assert a.exceptAll(b).count() == 0
    assert gen.generate_points(spark, n, 43).join(a, ["point_id", "x"]).count() == 0


def test_rectangles_customers_and_transactions_stay_in_range(spark):
    r = gen.generate_rectangles(spark, 5000, 1)
    s = r.agg(F.min("height"), F.max("height"), F.min("width"), F.max("width")).first()
    assert 1 <= s[0] and s[1] < 21 and 1 <= s[2] and s[3] < 6
    c = gen.generate_customers(spark, 5000, 1)
    s = c.agg(F.min("age"), F.max("age"), F.min("country_code"), F.max("country_code"),
              F.min("salary"), F.max("salary"), F.min(F.length("name")),
              F.max(F.length("name"))).first()
    assert (s[0], s[1], s[2], s[3], s[6], s[7]) == (10, 69, 1, 10, 10, 19)
    assert 100 <= s[4] and s[5] <= 9999
    assert c.filter(~F.col("name").rlike("^[a-y]+$") | ~F.col("gender").isin("male", "female")).count() == 0
    t = gen.generate_transactions(spark, 20_000, 50, 1)
    s = t.agg(F.min("cust_id"), F.max("cust_id"), F.min("total"), F.max("total"),
              F.min("num_items"), F.max("num_items")).first()
    assert tuple(s) == (1, 50, 10, 999, 1, 10)
    assert t.filter(F.col("description").rlike("z")).count() == 0


def test_tables_from_one_seed_are_independent(spark):
    p = gen.generate_points(spark, 1000, 42)
    r = gen.generate_rectangles(spark, 1000, 42).withColumnRenamed("rect_id", "point_id")
    assert p.join(r, ["point_id", "x"]).count() == 0
