"""Reads search APIs that refuse to page past a fixed result window.

The key range is split until the server counts few enough matches in every part;
then all pages of all parts are requested in parallel.  Ranges stay in Spark tables;
only the number of parts that are still too large reaches the driver.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..fetch import PAGE_COLUMNS
from ..functions.json import token
from ..operators.fetch_pages import fetch_pages

from .common import persist_table
from .paging import as_long

#: Parts that one range is split into at most before the server is asked again.
MOST_PARTS = 1000


def _asked(ranges: DataFrame, page: str, low: str, high: str) -> DataFrame:
    """Request rows: bounds that are left out (null) are not sent."""
    sent = F.create_map(F.lit(low), F.col("low").cast("string"), F.lit(high), F.col("high").cast("string"), F.lit(page), F.col("page").cast("string"))
    return ranges.withColumn("params", F.map_filter(sent, lambda _name, value: value.isNotNull()))


def read_by_key_ranges(spark: SparkSession, base_url: str, options: Mapping[str, str], *, window: int, page_size: int, low: str = "from",
                       high: str = "to", page: str = "page", total: str = "$.total", first_key: str = "$.first_key",
                       last_key: str = "$.last_key", partitions: int | None = None) -> DataFrame:
    """All pages of a search API whose ranges may hold at most ``window`` matches.

    ``low``, ``high`` and ``page`` name the parameters of a key range (whole numbers, both ends included) and of the
    page number (from 1).  Each body gives the range's number of matches and its smallest and largest key.  Ranges with
    more matches are split evenly between those two keys and asked again, so uneven keys only cost more questions.

    Returns the landed pages with their range and page number.  One key with more than ``window`` matches cannot be
    split and fails the scan.
    """
    fetch = {**dict(options), "path": base_url}
    partitions = partitions or spark.sparkContext.defaultParallelism
    todo = spark.createDataFrame([(None, None, 1)], "low bigint, high bigint, page bigint")
    fitting: list[DataFrame] = []
    while True:
        first = fetch_pages(_asked(todo, page, low, high), fetch, partitions=partitions).drop("params")
        counts = [as_long(token("value", path)).alias(name) for name, path in (("total", total), ("smallest", first_key), ("largest", last_key))]
        first = persist_table(spark, first.select("*", *counts), "range-counts")
        fitting.append(first.where(F.coalesce("total", F.lit(0)) <= window))
        large = first.where(F.col("total") > window)
        open_ranges, stuck = large.agg(F.count("*"), F.count(F.when(F.col("smallest") >= F.col("largest"), 1))).first()
        if stuck:
            raise ValueError(f"{stuck} keys have more than {window} matches each; a key range cannot split them")
        if not open_ranges:
            break
        span = F.col("largest") - F.col("smallest") + 1
        # twice as many parts as needed for even keys, so most fit at once
        parts = F.least(F.lit(MOST_PARTS), span, F.ceil(F.col("total") * 2 / window))
        cut = large.withColumns({"span": span, "parts": parts}).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

        def bound(part):
            whole, rest = F.expr("span div parts"), F.col("span") % F.col("parts")
            return F.col("smallest") + part * whole + F.least(part, rest)

        todo = cut.select(bound(F.col("part")).cast("bigint").alias("low"), (bound(F.col("part") + 1) - 1).cast("bigint").alias("high"),
                          F.lit(1).cast("bigint").alias("page"))
    counted = fitting[0]
    for frame in fitting[1:]:
        counted = counted.unionByName(frame)
    pages = F.ceil(F.col("total") / page_size).cast("bigint")
    rest = counted.where(pages > 1).select("low", "high", F.explode(F.sequence(F.lit(2).cast("bigint"), pages)).alias("page"))
    further = persist_table(spark, fetch_pages(_asked(rest, page, low, high), fetch, partitions=partitions).drop("params"), "range-pages")
    columns = ["low", "high", "page", *PAGE_COLUMNS]
    return counted.select(*columns).unionByName(further.select(*columns))
