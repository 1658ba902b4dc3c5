"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import persist_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger, then its
    smaller neighbours over to the smallest one it knows.  The number of links never
    grows and long chains shrink to stars in a few rounds.  Each round is written
    to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    edges = persist_table(spark, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .where("u != v").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = persist_table(spark, large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), "low")
                 .where("u != low").select("u", F.col("low").alias("v")).distinct())
        small = persist_table(spark, small, "links")
        # a star forest: every node has one link, and no centre is a leaf itself
        leaves = small.groupBy("u").count()
        done = not leaves.where("count > 1").take(1) and not small.join(small.select(F.col("v").alias("u")).distinct(), "u", "left_semi").take(1)
        edges = small
        if done:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
