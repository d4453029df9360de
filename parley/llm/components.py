"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.plans.common import work_root


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, the smallest node among itself and those it links to."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in a link ``a, b``; a component is named by its smallest node.

    Each round hangs larger neighbours, then smaller ones, onto the smallest node seen, which halves the
    depth of the trees.  A node's links are never gathered in one place: each side is a grouped minimum
    joined back.  Every round is stored in the shared work area, so a lost executor costs one round.
    """
    spark = links.sparkSession
    folder = work_root(spark, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links.write.parquet(f"{folder}/0")
    before, step = None, 0
    while True:
        links = spark.read.parquet(f"{folder}/{step}")
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.filter("b > a").join(_nearest(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        small = large.join(_nearest(large), "a")
        small = small.select("a", F.col("least").alias("b")).unionAll(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        step += 1
        small.filter("a <> b").distinct().write.parquet(f"{folder}/{step}")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
