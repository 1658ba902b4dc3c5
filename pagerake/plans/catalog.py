"""Ingests every API that a folder of spec files describes, in one run.

A spec file may name its record array (``recordsPath``, ``$.data`` by default), the records'
columns (``recordSchema``, DDL) and key (``recordKey``, the first column by default).
"""

from __future__ import annotations

import os
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.records import parse_records
from ..operators.fetch_pages import fetch_pages
from ..spec import parse_spec_document
from .common import persist_table

REPORT_SCHEMA = "api string, state string, error string, n_pages bigint, n_records bigint, n_keys bigint"


def spec_files(spark: SparkSession, folder: str) -> DataFrame:
    """Spec files of a folder in any storage Spark reads: ``api`` (the file's name without ending) and ``spec_json``."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return files.select(F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("api"), F.col("value").alias("spec_json"))


def ingest_catalog(spark: SparkSession, base_url: str, folder: str, options: Mapping[str, str], target: str) -> DataFrame:
    """Fetches all APIs at once and writes the records of each to ``<target>/<api>`` as a typed table.

    Reports each API as ``ok`` or ``failed`` with its first error, and the pages, records and distinct keys that landed.
    An API that cannot be read to its end, or whose spec is unusable, writes no table and stops no other.  Errors never
    hold addresses, headers or parameters, so no credentials reach the report.
    """
    specs = persist_table(spark, spec_files(spark, folder), "catalog")
    pages = persist_table(spark, fetch_pages(specs, {**dict(options), "path": base_url, "onError": "keep"}, partitions=max(1, specs.count())).drop("spec_json"),
                          "catalog-pages", partition_by=["api"])
    state = pages.groupBy(F.col("api").cast("string").alias("api")).agg(
        F.count("*").alias("n_pages"), F.min_by("error", F.when(F.col("error").isNotNull(), F.col("page_index"))).alias("error"))
    counts = {row["api"]: row for row in state.collect()}  # one row for each spec file
    report = []
    for spec in specs.orderBy("api").toLocalIterator():
        api, found, document = spec["api"], counts.get(spec["api"]), parse_spec_document(spec["spec_json"]) or {}
        error = found["error"] if found else "no page"
        if error is None and not document.get("recordSchema"):
            error = "the spec names no recordSchema"
        if error is not None:
            report.append((api, "failed", error, 0, 0, 0))
            continue
        place, schema = os.path.join(target, api), StructType.fromDDL(document["recordSchema"])
        parse_records(pages.where(F.col("api") == api), document.get("recordsPath", "$.data"), schema).write.parquet(place)
        landed = spark.read.parquet(place).agg(F.count("*"), F.count_distinct(document.get("recordKey", schema.names[0]))).first()
        report.append((api, "ok", None, found["n_pages"], *landed))
    return spark.createDataFrame(report, REPORT_SCHEMA)
