"""Micro-batch sinks that make streaming results exact and restartable without
ever deleting or overwriting earlier output.

Every attempt to land a micro-batch writes into a folder of its own,
``<target>/batch_id=<id>/attempt=<name>``, and counts only once it has its
``_SUCCESS`` marker.  A replayed batch that has landed is skipped; what a lost
attempt left behind is never read.  So a restart on the same checkpoint neither
loses nor doubles input.

* :func:`append_batches` lands each batch's rows;
* :func:`complete_each_batch` lands each batch's complete result of a stateful
  aggregation (read the newest with :func:`read_newest_batch`);
* :func:`append_distinct` lands only rows not landed before (it reads back the
  row keys of the days a batch touches, not the rows);
* :func:`upsert_latest` lands the newest row of each key in the batch, and the
  whole table again only when the batches since then have grown as large
  (read the current table with :func:`read_latest`).
"""

from __future__ import annotations

import os
import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def landed_batches(spark: SparkSession, target: str, batch_id: int | None = None) -> dict[int, str]:
    """Folder of each batch landed under ``target`` by batch id, ascending; with ``batch_id`` it looks for that one only."""
    fs, pattern = _fs(spark, os.path.join(target, f"batch_id={'*' if batch_id is None else batch_id}", "attempt=*", "_SUCCESS"))
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        found.setdefault(int(attempt.getParent().getName().split("=", 1)[1]), str(attempt))
    return dict(sorted(found.items()))


def _land(batch: DataFrame, target: str, batch_id: int, partition_by: list[str] | None = None,
          kind: str = "rows") -> None:
    writer = batch.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(target, f"batch_id={batch_id}", f"attempt={kind}-{uuid.uuid4().hex}"))


def _read(spark: SparkSession, target: str, folders: list[str]) -> DataFrame:
    return spark.read.option("basePath", target).parquet(*folders).drop("attempt")


def append_batches(target: str) -> Callable[[DataFrame, int], None]:
    """Land each micro-batch's rows under its batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if not landed_batches(batch.sparkSession, target, batch_id):
            _land(batch, target, batch_id)
    return sink


def complete_each_batch(target: str) -> Callable[[DataFrame, int], None]:
    """Land the complete result of a stateful aggregation for each batch."""
    return append_batches(target)


def _landed_or_fail(spark: SparkSession, target: str) -> dict[int, str]:
    landed = landed_batches(spark, target)
    if not landed:
        raise FileNotFoundError(f"no landed batch under {target}")
    return landed


def read_newest_batch(spark: SparkSession, target: str) -> DataFrame:
    """The newest landed complete result under ``target``."""
    landed = _landed_or_fail(spark, target)
    return spark.read.parquet(landed[max(landed)])


def read_all_batches(spark: SparkSession, target: str) -> DataFrame:
    """Every landed batch under ``target``, with its ``batch_id`` (one read over all batch folders)."""
    return _read(spark, target, list(_landed_or_fail(spark, target).values()))


#: Rows of one day that a task gathers before a batch lands.
DAY_ROWS = 50_000


def append_distinct(target: str, columns: list[str], day_column: str) -> Callable[[DataFrame, int], None]:
    """Land rows (all ``columns`` equal, nulls equal) not landed before.

    Each row lands with a digest of all its columns, partitioned by the day of
    ``day_column``.  A batch reads back only the digests of its own days, so the
    work per batch follows the batch, not the table (late rows included).  The rows
    of a day are gathered before they land, large days in several parts, so a batch
    lands few files however many tasks it has.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = landed_batches(spark, target)
        if batch_id in landed:
            return
        as_text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))
        rows = (batch.select(*columns, F.sha2(as_text, 256).alias("row_key"), F.to_date(day_column).alias("part_day"))
                .dropDuplicates(["row_key"]).persist())
        try:
            sizes = {r["part_day"]: r["count"] for r in rows.groupBy("part_day").count().collect()}
            fresh = rows
            if landed:
                days = list(sizes)
                touched = F.col("part_day").isin([d for d in days if d is not None])
                if None in days:
                    touched = touched | F.col("part_day").isNull()
                seen = _read(spark, target, list(landed.values())).where(touched).select("row_key")
                fresh = rows.join(seen, "row_key", "left_anti").select(*rows.columns)
            parts = -(-max(sizes.values(), default=1) // DAY_ROWS)
            _land(fresh.repartition("part_day", F.pmod(F.xxhash64("row_key"), F.lit(parts))), target, batch_id, ["part_day"])
        finally:
            rows.unpersist()
    return sink


def _newest(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _current_folders(landed: dict[int, str]) -> list[str]:
    """The newest folder that holds the whole table, then the batches landed after it."""
    folders = list(landed.values())
    whole = [i for i, folder in enumerate(folders) if os.path.basename(folder).startswith("attempt=whole-")]
    return folders[whole[-1]:] if whole else folders


def read_latest(spark: SparkSession, target: str, key: list[str], order: list[Column]) -> DataFrame:
    """The current table of an :func:`upsert_latest` target: the newest row per ``key`` by ``order``."""
    folders = _current_folders(_landed_or_fail(spark, target))
    return _newest(_read(spark, target, folders).drop("batch_id"), key, order)


def upsert_latest(target: str, key: list[str], order: list[Column]) -> Callable[[DataFrame, int], None]:
    """Upsert the newest row per ``key`` (by ``order``); an older row never wins.

    A batch lands only its own rows.  Once the batches since the last whole table
    hold as many bytes as that table, the next one lands the whole table, so what is
    written stays in proportion to what arrived and a read covers at most about twice the table.
    """
    def size(spark: SparkSession, folder: str) -> int:
        fs, path = _fs(spark, folder)
        return fs.getContentSummary(path).getLength()

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = landed_batches(spark, target)
        if batch_id in landed:
            return
        rows = _newest(batch, key, order)
        if not landed:
            _land(rows, target, batch_id, kind="whole")
            return
        whole, *since = _current_folders(landed)
        if sum(size(spark, folder) for folder in since) < size(spark, whole):
            _land(rows, target, batch_id)
        else:
            earlier = read_latest(spark, target, key, order)
            _land(_newest(earlier.unionByName(rows), key, order), target, batch_id, kind="whole")
    return sink
