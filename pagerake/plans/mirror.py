"""Mirrors the full list of an API in a table over many runs and marks what the API no longer lists.

The pages of every run and the rows that it changed live under the mirror's own place.  Pages land
first; all that follows is worked out from them, so a run that failed goes on without asking again.
"""

from __future__ import annotations

import os
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..fetch import PAGE_COLUMNS
from ..functions.records import parse_records
from ..spec import load_spec
from ..streaming.sinks import append_batches, landed_batches, read_all_batches, read_latest, upsert_latest
from .common import persist_table
from .paging import page_state_of
from .scans import scan


def _order() -> list[Column]:
    return [F.col("changed_in").desc()]


def read_mirror(spark: SparkSession, target: str, key: str) -> DataFrame:
    """The table as of its last run: one row per ``key`` with ``deleted``, ``n_deletions`` and ``changed_in``, the run that changed it last."""
    return read_latest(spark, os.path.join(target, "rows"), [key], _order())


def read_runs(spark: SparkSession, target: str) -> DataFrame:
    """``run``, ``n_pages``, ``error`` (the first one) and ``complete`` for every run; only a complete run marks records as deleted."""
    pages = read_all_batches(spark, os.path.join(target, "pages"))
    last = F.max_by(F.struct("has_next"), "page_index")["has_next"]
    return pages.groupBy(F.col("batch_id").cast("int").alias("run")).agg(
        F.count_if(F.col("error").isNull()).alias("n_pages"), F.min_by("error", F.when(F.col("error").isNotNull(), F.col("page_index"))).alias("error"),
        (F.every(F.col("error").isNull()) & ~F.coalesce(last, F.lit(False))).alias("complete"))


def mirror_list(spark: SparkSession, base_url: str, options: Mapping[str, str], target: str, run: int, *, schema: str, key: str,
                path: str = "$.data") -> None:
    """Run number ``run`` (counted up by the caller): reads the whole list and merges it into the table at ``target``.

    New records are added and known ones replaced; one that comes back is no longer deleted.  After a read to the end,
    records that were not listed are marked as deleted and keep their last values.  A read that met an error or stopped
    early deletes nothing.  Records without a key are left out; of several with one key, the largest row counts.  A
    finished run changes nothing when repeated.
    """
    place, rows = os.path.join(target, "pages"), os.path.join(target, "rows")
    earlier = landed_batches(spark, rows)
    if run in earlier:
        return
    if run not in landed_batches(spark, place):
        pages = persist_table(spark, scan(spark, base_url, {**dict(options), "includeMetadata": "true", "onError": "keep"}), "listed-pages")
        state = page_state_of(pages.select(*PAGE_COLUMNS), load_spec(dict(options), base_url))
        append_batches(place)(state.select(*PAGE_COLUMNS, "has_next"), run)
    complete = read_runs(spark, target).where(F.col("run") == run).select("complete").first()
    records = parse_records(spark.read.parquet(landed_batches(spark, place)[run]).where("error IS NULL"), path, schema).where(F.col(key).isNotNull())
    fields = [name for name in records.columns if name != key]
    listed = records.groupBy(key).agg(F.max(F.struct(*fields)).alias("new"))
    if earlier:
        known = read_mirror(spark, target, key).select(F.col(key).alias("_key"), F.struct(*fields).alias("old"), "deleted", "n_deletions")
    else:
        known = listed.where("false").select(F.col(key).alias("_key"), F.col("new").alias("old"), F.lit(False).alias("deleted"), F.lit(0).alias("n_deletions"))
    both = listed.join(known, F.col(key) == F.col("_key"), "full")
    gone = F.col("new").isNull()
    changed = F.when(gone, ~F.col("deleted") & F.lit(bool(complete and complete["complete"]))).otherwise(
        F.col("old").isNull() | F.col("deleted") | ~F.col("old").eqNullSafe(F.col("new")))
    merged = both.where(changed).select(F.coalesce(key, "_key").alias(key), F.coalesce("new", "old").alias("row"), gone.alias("deleted"),
                                        (F.coalesce("n_deletions", F.lit(0)) + gone.cast("int")).alias("n_deletions"), F.lit(run).alias("changed_in"))
    upsert_latest(rows, [key], _order())(merged.select(key, "row.*", "deleted", "n_deletions", "changed_in"), run)
