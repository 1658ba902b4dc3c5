"""Plans for coming runs, from what past requests took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.landed import fetch_attempts
from .common import keep_table

#: Slices of a running sum; each is summed by itself, and only their totals meet in one task.
SLICES = 1 << 14


def running_start(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` (one per key) with ``start``, the sum of ``value`` over all rows before, and ``total`` over all rows.

    Rows stand in the order of a hash of their key, so the sums depend on the rows alone, not on how they are spread.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(SLICES)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("_slice").agg(F.sum(value).alias("_sum"))  # at most SLICES rows
    starts = sums.select("_slice", F.coalesce(F.sum("_sum").over(before.orderBy("_slice")), F.lit(0)).alias("_start"),
                         F.sum("_sum").over(Window.partitionBy()).alias("total"))
    within = F.coalesce(F.sum(value).over(before.partitionBy("_slice").orderBy(key)), F.lit(0))
    return (sliced.withColumn("_within", within).join(F.broadcast(starts), "_slice")
            .withColumn("start", F.col("_start") + F.col("_within")).drop("_slice", "_within", "_start"))


def even_share(start: Column, total: Column, shares: int) -> Column:
    """Which of ``shares`` equal parts of the total a running sum has reached."""
    return F.when(total > 0, F.least(F.floor(start.cast("decimal(38,0)") * shares / total), F.lit(shares - 1))).otherwise(0).cast("int")


def balanced_task_plan(spark: SparkSession, folder: str, tasks: int = 16) -> DataFrame:
    """Assigns every chain to a task of the next run, so that all tasks take about equally long.

    A chain's load is its past request time (times below zero count as none).  Chains are lined up and cut where the
    running load passes an even share, so no task gets more than its share and one chain.
    """
    elapsed = F.greatest(F.coalesce("elapsed_ms", F.lit(0)), F.lit(0)).cast("bigint")
    loads = fetch_attempts(spark, folder, "chain_id", "elapsed_ms").groupBy("chain_id").agg(F.sum(elapsed).alias("load_ms"))
    plan = running_start(loads, "chain_id", "load_ms")
    return keep_table(spark, plan.select("chain_id", "load_ms", even_share(F.col("start"), F.col("total"), tasks).alias("task_no")), "task-plan")
