"""Walks an API of nested folders whose depth is unknown, and totals what lies below each item."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import parse_records
from ..operators.fetch_pages import fetch_pages
from .common import persist_table


def walk_folders(spark: SparkSession, base_url: str, options: Mapping[str, str], root: str, endpoint: Column, schema: str, key: str,
                 leads_to: Column, *, path: str = "$.data", partitions: int | None = None) -> DataFrame:
    """Every item reachable from the folder ``root``: its fields and ``trail``, the keys from the top down to its own.

    ``endpoint`` builds a folder's address from the column ``folder``; ``leads_to`` names, over the fields of a record, the
    folder that it opens, or null.  The folders of one level are read in parallel, one chain each.  A folder is read once,
    however many records lead to it: where it is found first, on one level as an item rather than by a shortcut, then at the
    smallest trail.  Records without ``key``, such as shortcuts, lead on but are no items.
    """
    partitions = partitions or spark.sparkContext.defaultParallelism
    level = seen = persist_table(spark, spark.createDataFrame([(root, [])], "folder string, trail array<string>"), "folders")
    items = None
    while level.take(1):
        pages = fetch_pages(level.withColumn("endpoint", endpoint), {**dict(options), "path": base_url}, partitions=partitions)
        found = parse_records(pages, path, schema, keep=["trail"]).withColumn("_leads_to", leads_to.cast("string"))
        own = F.col(key).cast("string")
        found = found.withColumn("trail", F.when(own.isNull(), F.col("trail")).otherwise(F.concat("trail", F.array(own))))
        found = persist_table(spark, found, "found-items")
        here = found.where(F.col(key).isNotNull()).drop("_leads_to")
        items = here if items is None else items.unionByName(here)
        ahead = found.where("_leads_to IS NOT NULL").groupBy(F.col("_leads_to").alias("folder")).agg(
            F.min(F.struct(F.col(key).isNull(), "trail"))["trail"].alias("trail"))
        level = persist_table(spark, ahead.join(seen.select("folder"), "folder", "left_anti"), "folders")
        seen = seen.unionByName(level)
    return items


def totals_below(items: DataFrame, key: str, size: str) -> DataFrame:
    """``items`` with ``n_below``, the items anywhere below, and ``total_size``, their sizes and the own one; null counts as 0.

    Each item adds itself to every key of its trail; sums are taken before the shuffle, so items with much below them stay cheap.
    """
    above = items.select(F.explode("trail").alias("_above"), F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("_size"))
    sums = above.groupBy("_above").agg((F.count("*") - 1).alias("n_below"), F.sum("_size").alias("total_size"))
    return items.join(sums, F.col(key).cast("string") == F.col("_above")).drop("_above")
