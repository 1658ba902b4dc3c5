"""Removes lines that an earlier document, or an earlier place of the same one, already has.

Lines are compared by a digest of their words in lower case with single spaces.
Digests are grouped over the whole corpus; the earliest occurrence by document key
and place stays, the others go, and their offsets in the original text are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..plans.common import persist_table
from ..session import ship_self

_UNITS = "row_a bigint, row_b int, unnamed boolean, key string, rank bigint, start int, stop int, high bigint, low bigint"


def _units(break_at: str, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, stops, high, low = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                start = 0
                for unit in (text.as_py() or "").split(break_at):
                    words = unit.lower().split()
                    if len(words) >= least_words:
                        digest = xxhash.xxh3_128_intdigest(" ".join(words).encode("utf-8", "replace"))
                        rows.append(row)
                        starts.append(start)
                        stops.append(start + len(unit))
                        high.append((digest >> 64) - (1 << 63))
                        low.append((digest & (1 << 64) - 1) - (1 << 63))
                    start += len(unit) + len(break_at)
            taken = batch.select(["row_a", "row_b", "unnamed", "key", "rank"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                [*taken.schema.names, "start", "stop", "high", "low"])
    return run


@F.arrow_udf(StringType())
def _without(texts: pa.Array, gone: pa.Array, break_at: pa.Array) -> pa.Array:
    """Texts without the units in ``gone``; a break goes with the unit before it."""
    result = []
    for text, spans, gap in zip(texts, gone, break_at, strict=True):
        body, at, parts = text.as_py(), 0, []
        for span in sorted(spans.as_py() or [], key=lambda span: span["start"]):
            parts.append(body[at:span["start"]])
            at = span["stop"] + len(gap.as_py())
        result.append(body if body is None else "".join(parts) + body[at:])
    return pa.array(result, pa.string())


def without_repeated_lines(docs: DataFrame, break_at: str = "\n", least_words: int = 1, text: str = "text",
                           key: str = "doc_id") -> DataFrame:
    """``docs`` with ``text`` cut down to lines not seen earlier, and ``_removed``: start and stop of each line removed.

    Pass a blank line as ``break_at`` to compare paragraphs.  Lines of white space always stay.  A higher ``least_words``
    keeps shorter lines too; words are what white space separates, so a line in a script without spaces is one word.
    Documents rank by key (numbers by value, other keys as text; rows without a key come last).  Equal rows with one key
    count as one document and come back alike.  Null texts stay null.  Offsets count characters of the original text.
    """
    spark = docs.sparkSession
    ship_self(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    named = docs.withColumns({"_row_a": F.xxhash64(F.col(key), body), "_row_b": F.hash(body)})
    units = persist_table(spark, named.select(
        F.col("_row_a").alias("row_a"), F.col("_row_b").alias("row_b"), F.col(key).isNull().alias("unnamed"),
        F.when(F.col(key).try_cast("bigint").isNull(), F.col(key).cast("string")).alias("key"),
        F.col(key).try_cast("bigint").alias("rank"), F.col(text).cast("string").alias("text")).mapInArrow(_units(break_at, least_words), _UNITS), "lines")
    rank = F.struct("unnamed", "rank", "key", "row_a", "row_b", "start")
    repeated = units.groupBy("high", "low").agg(F.min(rank).alias("earliest"), F.max(rank).alias("latest")).where("earliest != latest")
    gone = (units.join(repeated.select("high", "low", "earliest"), ["high", "low"]).where(~rank.eqNullSafe(F.col("earliest")))
            .select("row_a", "row_b", "start", "stop").distinct()
            .groupBy(F.col("row_a").alias("_row_a"), F.col("row_b").alias("_row_b")).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_removed")))
    joined = named.join(gone, ["_row_a", "_row_b"], "left").withColumn("_removed", F.coalesce("_removed", F.array().cast("array<struct<start:int,stop:int>>")))
    return joined.withColumn(text, _without(F.col(text).cast("string"), "_removed", F.lit(break_at))).select(*docs.columns, "_removed")
