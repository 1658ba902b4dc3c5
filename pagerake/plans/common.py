"""Building blocks shared by the jobs over landed pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import is_json
from ..session import new_table_path, work_dir
from ..streaming.sinks import append_batches, landed_batches, read_newest_batch

PAGE_LOG_COLUMNS = ("chain_id", "account_id", "run_id", "page_index", "request_value", "status", "attempts",
                    "error", "fetched_at", "value")


def persist_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table to the shared folder and read it back (this also cuts lineage).

    Rows of a partitioned table are gathered by partition first, large partitions in several parts, so it gets few files.
    """
    path = new_table_path(spark, name)
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def keep_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write the next version of a table that later runs look up by ``name`` with :func:`kept_table`, and read it back.

    A version counts once it is whole, so readers never see a half-written one; earlier versions stay.
    """
    target = os.path.join(work_dir(spark), "kept", name)
    version = max(landed_batches(spark, target), default=-1) + 1
    append_batches(target)(df, version)
    return spark.read.parquet(landed_batches(spark, target)[version])


def kept_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of a table written with :func:`keep_table`."""
    return read_newest_batch(spark, os.path.join(work_dir(spark), "kept", name))


def good(value: str = "value") -> Column:
    """A good landed page: status 200, no error, and a body that parses as JSON."""
    return (F.col("status") == 200) & F.col("error").isNull() & is_json(value)


def with_good(pages: DataFrame) -> DataFrame:
    """Adds ``v`` (the body parsed once into a variant) and ``is_good``."""
    parsed_body = pages.withColumn("v", F.try_parse_json("value"))
    ok = (F.col("status") == 200) & F.col("error").isNull() & F.col("v").isNotNull()
    return parsed_body.withColumn("is_good", F.coalesce(ok, F.lit(False)))


def winners(pages: DataFrame, good_only: bool, keep_parsed: bool = False) -> DataFrame:
    """One row per (chain_id, page_index): the freshest good copy.

    Order: good rows first (unless only good rows are kept), then latest
    ``fetched_at``, then larger ``run_id``, then smaller body in binary order
    with nulls last.  Shuffles once on (chain_id, page_index).
    """
    df = with_good(pages)
    if good_only:
        df = df.where("is_good")
    order = [F.col("is_good").desc(), F.col("fetched_at").desc(), F.col("run_id").desc(),
             F.col("value").cast("binary").asc_nulls_last()]
    w = Window.partitionBy("chain_id", "page_index").orderBy(*order)
    out = df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    return out if keep_parsed else out.drop("v")
