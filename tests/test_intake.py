from datetime import datetime

from rowsets import rows
from tessera.plans.intake import take_in_delivery


def test_delivery_is_stored_set_aside_and_counted(spark, scratch):
    # Made-up delivery: broken lines, a broken seed file, a copied shopper, and purchases with two faults.
    files = {"points/a": ["1,2", "1,2", "x"], "rects/a": ["1,2,3,4", "1,2"], "seeds/good": ["1,2", "3,4"],
             "seeds/bad": ["1,2", "", "5,6"], "other/a": ["1,2"]}
    spark.createDataFrame([(f, i + 1, t) for f, ls in files.items() for i, t in enumerate(ls)],
                          "file_name string, line_no long, body string").write.parquet(f"{scratch}/coord_lines.parquet")
    good = (1, "abcdefghij", 30, "male", 3, 500)
    spark.createDataFrame([good, good, (2, "short", 5, "male", 3, 500)],
                          "shopper_id long, name string, age int, gender string, country_code int, salary int"
                          ).write.parquet(f"{scratch}/shoppers.parquet")
    day = datetime(2026, 1, 1)
    spark.createDataFrame([(1, 1, 20, 2, "abcdefghij", day), (2, 2, 20, 2, "abcdefghij", day), (3, 9, 5, 2, "abcdefghij", day)],
                          "trans_id long, shopper_id long, total int, num_items int, description string, "
                          "bought_at timestamp").write.parquet(f"{scratch}/purchases.parquet")
    out = f"{scratch}/out"
    report = rows(take_in_delivery(spark, scratch, out), "source", "received", "repeated", "rejected", "accepted")
    assert report == [("other/a", 1, 0, 1, 0), ("points/a", 3, 0, 1, 2), ("purchases", 3, 0, 1, 2),
                      ("rects/a", 2, 0, 1, 1), ("seeds/bad", 3, 0, 3, 0), ("seeds/good", 2, 0, 0, 2),
                      ("shoppers", 3, 1, 1, 1)]
    assert rows(spark.read.parquet(f"{out}/report"), "source", "received", "repeated", "rejected", "accepted") == report
    assert rows(spark.read.parquet(f"{out}/accepted/shoppers")) == [good]
    assert rows(spark.read.parquet(f"{out}/quarantine/purchases"), "trans_id", "reasons") == [(3, ["shopper", "total"])]
    assert rows(spark.read.parquet(f"{out}/rejected_seed_files"), "file_name") == [("seeds/bad",)]
    assert rows(spark.read.parquet(f"{out}/quarantine/lines"), "file_name", "line_no") == [
        ("other/a", 1), ("points/a", 3), ("rects/a", 2), ("seeds/bad", 1), ("seeds/bad", 2), ("seeds/bad", 3)]
