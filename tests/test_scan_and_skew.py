import random

import pandas as pd
import pytest

from rowsets import rows
from tessera.operators.skew import hot_keys, salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join_with_hot_keys(spark, how):
    left = [(i, 1 if i % 3 else i % 17, f"l{i}") for i in range(600)]     # key 1 is hot
    right = [(j, 1 if j < 40 else j % 23, f"r{j}") for j in range(120)]   # hot on both sides
    if how != "inner":
        right = [(j, k, t) for j, k, t in right if j >= 40 or j == 0]      # unique right keys
        right = list({k: (j, k, t) for j, k, t in right}.values())
    ldf = spark.createDataFrame(left, "lid long, key long, lt string")
    rdf = spark.createDataFrame(right, "rid long, key long, rt string")
    plain = ldf.join(rdf, ["key"], how)
    salted = salted_join(ldf, rdf, ["key"], ["lid"], ["rid"], rows_per_task_hint=25, how=how)
    assert sorted(salted.columns) == sorted(plain.columns)
    assert rows(salted, *sorted(plain.columns)) == rows(plain, *sorted(plain.columns))


def test_keys_are_split_by_pairs_as_well_as_rows(spark):
    left = spark.createDataFrame([(k,) for k, n in ((1, 200), (2, 200), (3, 5)) for _ in range(n)], "key long")
    right = spark.createDataFrame([(k,) for k, n in ((1, 200), (2, 1), (3, 5)) for _ in range(n)], "key long")
    got = {r.key: (r._ls, r._rs) for r in hot_keys(left, right, ["key"], threshold=1000, pairs=10_000).collect()}
    assert got == {1: (2, 2)}
