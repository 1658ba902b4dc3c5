"""Crawls of two levels: a list API names the records, and each record has pages of its own."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import parse_records
from ..operators.fetch_pages import fetch_pages
from .common import persist_table
from .scans import typed_records_scan


def crawl_details(spark: SparkSession, base_url: str, list_options: Mapping[str, str], list_schema: str, key: str,
                  detail_options: Mapping[str, str], endpoint: Column, detail_schema: str, *, path: str = "$.data",
                  partitions: int | None = None) -> DataFrame:
    """Every listed record with the records of its own detail pages.

    The landed list is the request table of the second level: one chain per ``key`` (a record listed twice is asked for
    once), whose first request goes to ``endpoint``, an expression over the list's columns.  Chains run in parallel.  A
    listed record without details gives one row whose detail columns are null; rows without a key are not followed.
    """
    listed = typed_records_scan(spark, base_url, list_options, path, list_schema).dropDuplicates([key])
    listed = persist_table(spark, listed, "listed")
    asked = listed.where(F.col(key).isNotNull()).select(F.col(key).alias("_listed"), endpoint.alias("endpoint"))
    pages = persist_table(spark, fetch_pages(asked, {**dict(detail_options), "path": base_url}, partitions=partitions), "detail-pages")
    details = parse_records(pages, path, detail_schema, keep=["_listed"])
    # Spark takes records parsed from bodies for far smaller than they are and would collect them all for a broadcast
    return listed.join(details.hint("merge"), listed[key] == details["_listed"], "left").drop("_listed")
