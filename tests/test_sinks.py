"""Micro-batch sinks against plain results: replays, lost attempts, late rows and folding into a whole table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pagerake.streaming import sinks

def _order():
    return [F.col("version").desc()]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k int, version int, day timestamp_ntz")


def test_upserts_keep_the_newest_row(spark, tmp_path):
    target, want = str(tmp_path / "t"), {}
    sink = sinks.upsert_latest(target, ["k"], _order())
    for batch_id in range(6):
        rows = [(k, (batch_id * 7 + k * 3) % 11, None) for k in range(batch_id, batch_id + 20)]
        for k, version, _ in rows:
            want[k] = max(version, want.get(k, -1))
        sink(_rows(spark, rows), batch_id)
        sink(_rows(spark, [(0, 99, None)]), batch_id)  # a replay of a landed batch changes nothing
    assert {r["k"]: r["version"] for r in sinks.read_latest(spark, target, ["k"], _order()).collect()} == want
    kinds = [os.path.basename(f).split("-")[0] for f in sinks.landed_batches(spark, target).values()]
    assert kinds[0] == "attempt=whole" and {"attempt=rows", "attempt=whole"} == set(kinds)


def test_a_lost_attempt_is_not_read(spark, tmp_path):
    target = str(tmp_path / "t")
    lost = os.path.join(target, "batch_id=0", "attempt=rows-lost")
    _rows(spark, [(1, 1, None)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lost)
    assert sinks.landed_batches(spark, target) == {}
    sinks.append_batches(target)(_rows(spark, [(1, 1, None)]), 0)
    assert sinks.read_all_batches(spark, target).count() == 1


def test_distinct_rows_land_once(spark, tmp_path):
    target, columns = str(tmp_path / "t"), ["k", "version", "day"]
    first, second = dt.datetime(2024, 1, 1, 5, 0, 0, 1), dt.datetime(2024, 1, 2)
    batches = [[(1, 1, first), (1, 1, first), (1, None, first), (None, 1, first)],
               [(1, 1, first), (1, 1, second), (2, 2, None)],
               [(2, 2, None), (1, 1, first.replace(microsecond=2)), (None, 1, first)]]
    sink = sinks.append_distinct(target, columns, "day")
    for batch_id, rows in enumerate(batches):
        sink(_rows(spark, rows), batch_id)
    got = [tuple(r) for r in sinks.read_all_batches(spark, target).select(*columns).collect()]
    assert len(got) == len(set(got)) and set(got) == {row for rows in batches for row in rows}


def test_distinct_rows_of_a_day_land_in_few_files(spark, tmp_path, monkeypatch):
    target, columns = str(tmp_path / "t"), ["k", "version", "day"]
    rows = _rows(spark, [(k, 1, dt.datetime(2024, 1, 1 + k % 2)) for k in range(200)]).repartition(8)
    sinks.append_distinct(target, columns, "day")(rows, 0)
    assert len(sinks.read_all_batches(spark, target).inputFiles()) == 2
    monkeypatch.setattr(sinks, "DAY_ROWS", 30)  # large days are split
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # Spark joins parts as small as these
    try:
        sinks.append_distinct(target, columns, "day")(rows.withColumn("version", F.lit(2)), 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    landed = sinks.read_all_batches(spark, target)
    assert landed.count() == 400 and 4 < len(landed.inputFiles()) <= 2 + 2 * 4
