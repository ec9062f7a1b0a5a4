"""Physical-plan checks: equi-joins only, no Python evaluation, filters pushed into scans."""

import os

import pytest

from tessera.plans import geometry


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_reach_the_parquet_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = geometry.points_in_window(spark, os.path.join(data_root, "sf0.001"))
        scan = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
                if "FileScan" in line][0]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y)" in scan
    assert "GreaterThanOrEqual(x,2000.0)" in scan and "LessThanOrEqual(y,8000.0)" in scan
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in scan
