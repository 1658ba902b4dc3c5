"""Readers for landed ingestion tables stored as Parquet in one folder.

``page_log`` (one row per fetched page), ``fetch_attempts`` (one row per HTTP
attempt), ``chain_requests`` (the request table, one row per chain) and
``api_specs`` (one spec file per API resource).  Each reader selects only
what the caller asks for, so Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """``<folder>/<name>.parquet``, optionally projected to ``columns``."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def page_log(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "page_log", *columns)


def fetch_attempts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts", *columns)


def chain_requests(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "chain_requests", *columns)


def api_specs(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "api_specs", *columns)
