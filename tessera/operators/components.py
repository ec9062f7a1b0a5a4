"""Connected components of a graph given as rows, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cleaning import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links``.

    ``links`` has the columns a and b; their order, repeated rows and rows with a = b do
    not matter.  Every turn points each node's larger neighbours, then its smaller ones, at
    the smallest of them, until only stars are left; the number of turns grows with the
    logarithm of the longest path.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct())

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.filter("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return (edges.unionByName(edges.select(F.col("b").alias("a"), "b"))
            .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
