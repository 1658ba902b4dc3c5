"""Looks up the keys of a large table through an API that answers many keys in one request."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.records import parse_records
from ..operators.fetch_pages import fetch_pages
from .common import persist_table


def packed_keys(rows: DataFrame, key: str, most_keys: int) -> DataFrame:
    """``keys``: lists of up to ``most_keys`` keys that together hold every distinct non-null key once."""
    distinct = rows.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct().sortWithinPartitions("key")
    place = F.monotonically_increasing_id()  # the partition's number in the upper bits, the row's place in it in the lower 33
    numbered = distinct.select("key", F.shiftright(place, 33).alias("part"), F.floor(place.bitwiseAND((1 << 33) - 1) / most_keys).alias("request"))
    return numbered.groupBy("part", "request").agg(F.sort_array(F.collect_list("key")).alias("keys")).select("keys")


def lookup_by_keys(rows: DataFrame, base_url: str, options: Mapping[str, str], key: str, schema: str, record_key: str, *,
                   param: str = "keys", most_keys: int = 100, path: str = "$.data", partitions: int | None = None) -> DataFrame:
    """``rows`` with ``found`` and the fields of ``schema`` except ``record_key``, as the API gives them for ``key``.

    Every distinct key is asked for in one request, with up to ``most_keys`` keys joined by commas in the parameter
    ``param``; requests run in parallel.  All rows stay: a null key, or one that the API leaves out, gives ``found`` false
    and null fields.  The packed keys are written first, so a lost executor cannot pack them differently.
    """
    spark = rows.sparkSession
    asked = persist_table(spark, packed_keys(rows, key, most_keys), "packed-keys")
    requests = asked.select(F.create_map(F.lit(param), F.array_join(F.col("keys").cast("array<string>"), ",")).alias("params"))
    pages = fetch_pages(requests, {**dict(options), "path": base_url}, partitions=partitions or spark.sparkContext.defaultParallelism)
    answers = parse_records(pages, path, schema).where(F.col(record_key).isNotNull()).dropDuplicates([record_key])
    answers = persist_table(spark, answers.withColumnRenamed(record_key, "_answered"), "answers")
    joined = rows.join(answers, F.col(key) == F.col("_answered"), "left")
    fields = [name for name in answers.columns if name != "_answered"]
    return joined.select(*[rows[name] for name in rows.columns], F.col("_answered").isNotNull().alias("found"), *[answers[name] for name in fields])
