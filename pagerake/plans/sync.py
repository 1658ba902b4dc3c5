"""Keeps a table in step with an API that can be asked for changes since a given time.

The table and its marks live at a place of their own.  Every run asks for what changed since the
mark, merges it, and only then stores the next mark, which it reads off the merged rows.
"""

from __future__ import annotations

import json
import os
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import parse_records
from ..spec import load_spec
from ..streaming.sinks import append_batches, landed_batches, read_latest, upsert_latest
from .common import persist_table
from .scans import scan


def _order() -> list[Column]:
    """The row with the most changes is the newest one of its key."""
    return [F.col("n_changes").desc()]


def read_synced(spark: SparkSession, target: str, key: str) -> DataFrame:
    """The table as of its last run: one row per ``key``, with the number of runs that changed it."""
    return read_latest(spark, os.path.join(target, "rows"), [key], _order())


def last_mark(spark: SparkSession, target: str) -> str | None:
    """The time up to which changes are merged, as sent to the API."""
    marks = landed_batches(spark, os.path.join(target, "marks"))
    return spark.read.parquet(marks[max(marks)]).first()["mark"] if marks else None


def sync_changes(spark: SparkSession, base_url: str, options: Mapping[str, str], target: str, run: int, *, schema: str, key: str,
                 changed_at: str, since: str = "since", path: str = "$.data", time_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> None:
    """Run number ``run`` (counted up by the caller): merges what changed since the last mark into the table at ``target``.

    The mark, the largest ``changed_at`` merged so far, goes into the parameter ``since``; the first run sends none.  A
    record that arrives unchanged is no change.  A run that was finished changes nothing when repeated; one that failed
    goes on where it stopped, and its mark never runs ahead of the merged rows.
    """
    rows, marks = os.path.join(target, "rows"), os.path.join(target, "marks")
    if run in landed_batches(spark, marks):
        return
    mark = last_mark(spark, target)
    landed = landed_batches(spark, rows)
    if run not in landed:
        asked = dict(options)
        if mark is not None:
            asked["params"] = json.dumps({**load_spec(asked, base_url).params, since: mark})
        received = persist_table(spark, parse_records(scan(spark, base_url, asked), path, schema), "received").where(F.col(key).isNotNull())
        fields = [name for name in received.columns if name != key]
        newest = received.groupBy(key).agg(F.max_by(F.struct(*fields), changed_at).alias("new"))
        if landed:
            known = read_latest(spark, rows, [key], _order()).select(F.col(key).alias("_key"), F.struct(*fields).alias("old"), F.col("n_changes").alias("before"))
            newest = newest.join(known, F.col(key) == F.col("_key"), "left").where("before IS NULL OR NOT (old <=> new)")
        else:
            newest = newest.withColumn("before", F.lit(0))
        changes = newest.select(key, "new.*", (F.coalesce("before", F.lit(0)) + 1).cast("bigint").alias("n_changes"))
        upsert_latest(rows, [key], _order())(changes, run)
    merged = spark.read.parquet(landed_batches(spark, rows)[run]).agg(F.date_format(F.max(changed_at), time_format).alias("mark"))
    append_batches(marks)(merged.select(F.greatest("mark", F.lit(mark)).alias("mark")), run)
