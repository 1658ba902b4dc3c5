"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors within a cosine of each other lie within a fixed distance epsilon.
They are projected onto their leading principal directions, placed in a grid with
cells of side epsilon and sorted by cell, so near vectors are near in the sequence.
The sequence is cut into intervals, and pairs of intervals are joined recursively:
a pair whose boxes in the leading directions are further apart than epsilon is
skipped, a small pair is compared vector by vector in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import persist_table
from ..session import ship_self
from .graph import components

LEAST_COSINE = 0.95
#: Leading directions used for the grid, and vectors they are fitted on, at most.
DIRECTIONS = 8
MOST_FITTED = 20_000
#: Vectors in one interval, unless that would make more than ``MOST_INTERVALS``, whose boxes every planning task holds.
INTERVAL = 8_192
MOST_INTERVALS = 100_000
_LEAF = 512
#: Intervals for which one task finds the pairs, and those compared at once.
_PLANNED = 64


def _directions(vectors: DataFrame, count: int, most: int) -> np.ndarray:
    """Leading principal directions (columns), fitted on at most about ``most`` vectors chosen by hash; signs are fixed."""
    share = min(1.0, most / max(1, count))
    sample = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toPandas()["vector"]
    rows = np.stack(sample.to_list() or [np.zeros(1)])
    _values, axes = np.linalg.eigh(rows.T @ rows / len(rows) - np.outer(rows.mean(axis=0), rows.mean(axis=0)))
    axes = axes[:, ::-1][:, :DIRECTIONS]
    return axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class IntervalJoin:
    """Links between two intervals of the sequence (or inside one), counted and merged as they are found."""

    def __init__(self, vectors: np.ndarray, leading: np.ndarray, copies: np.ndarray, least: float) -> None:
        self.vectors, self.leading, self.copies, self.least = vectors, leading, copies, least
        self.reach = 2 - 2 * least + 1e-9
        self.links = np.zeros(len(vectors), np.int64)
        self.group = np.arange(len(vectors))

    def join(self, a: int, b: int, c: int, d: int) -> None:
        """Compares the vectors a up to b with those from c up to d; both ranges are the same or apart."""
        if a == b or c == d:
            return
        left, right = self.leading[a:b], self.leading[c:d]
        gap = np.maximum(np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)), 0)
        if gap @ gap > self.reach:
            return
        if max(b - a, d - c) <= _LEAF:
            self._compare(a, b, c, d)
        elif (a, b) == (c, d):
            half = (a + b) // 2
            for pair in ((a, half, a, half), (a, half, half, b), (half, b, half, b)):
                self.join(*pair)
        elif b - a >= d - c:
            self.join(a, (a + b) // 2, c, d)
            self.join((a + b) // 2, b, c, d)
        else:
            self.join(a, b, c, (c + d) // 2)
            self.join(a, b, (c + d) // 2, d)

    def _compare(self, a: int, b: int, c: int, d: int) -> None:
        near = self.vectors[a:b] @ self.vectors[c:d].T >= self.least
        if a == c:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.links[a:b] += near @ self.copies[c:d]
        if a != c:
            self.links[c:d] += self.copies[a:b] @ near
        left, right = np.nonzero(near)
        self._merge(left + a, right + c)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            one, other = self.group[left], self.group[right]
            apart = one != other
            if not apart.any():
                return
            left, right, one, other = left[apart], right[apart], one[apart], other[apart]
            np.minimum.at(self.group, np.maximum(one, other), np.minimum(one, other))
            while (self.group != self.group[self.group]).any():
                self.group = self.group[self.group]


def _join_pairs(least: float):
    """One pair of intervals per group: link counts, and links to the first vector of each group found."""
    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("interval", "ascending"), ("place", "ascending")])
        interval = part.column("interval").to_numpy()
        join = IntervalJoin(_matrix(part.column("vector")), _matrix(part.column("leading")), part.column("copies").to_numpy(), least)
        half = int(np.searchsorted(interval, interval[0], "right"))
        join.join(0, half, *((0, half) if half == len(interval) else (half, len(interval))))
        node = part.column("node").to_numpy()
        linked = np.flatnonzero((join.links > 0) | (join.group != np.arange(len(node))))
        return pa.table({"node": node[linked], "other": node[join.group[linked]], "links": join.links[linked]})
    return run


def _near_intervals(low: np.ndarray, high: np.ndarray, first: int, last: int, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of boxes within reach of each other, each pair once: one from ``first`` up to ``last``, the other the same or later.

    Halves both stretches of the sequence and skips those whose common boxes are out of reach.
    """
    stack = [(first, last, first, last), (first, last, last, len(low))]
    while stack:
        a, b, c, d = stack.pop()
        if a == b or c == d:
            continue
        gap = np.maximum(np.maximum(low[a:b].min(axis=0) - high[c:d].max(axis=0), low[c:d].min(axis=0) - high[a:b].max(axis=0)), 0)
        if gap @ gap > reach:
            continue
        if max(b - a, d - c) <= _PLANNED:
            gap = np.maximum(np.maximum(low[a:b, None] - high[None, c:d], low[None, c:d] - high[a:b, None]), 0)
            one, other = np.nonzero((gap * gap).sum(axis=2) <= reach)
            once = one + a <= other + c
            yield one[once] + a, other[once] + c
        elif (a, b) == (c, d):
            half = (a + b) // 2
            stack += [(a, half, a, half), (a, half, half, b), (half, b, half, b)]
        elif b - a >= d - c:
            stack += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            stack += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def interval_pairs(placed: DataFrame, reach: float) -> DataFrame:
    """``interval`` and ``pair``: every interval with the pairs it takes part in.

    Only the box of each interval, of which there are at most ``MOST_INTERVALS``, reaches the driver; tasks find the pairs.
    """
    width = F.size("leading")
    bounds = placed.select("interval", F.posexplode("leading").alias("axis", "x"), width.alias("width"))
    bounds = bounds.groupBy("interval", "axis").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.max("width").alias("width"))
    boxes = bounds.toPandas().sort_values(["interval", "axis"])
    shape = (-1, int(boxes["width"].iloc[0]))
    low, high = boxes["low"].to_numpy().reshape(shape), boxes["high"].to_numpy().reshape(shape)
    names = boxes["interval"].to_numpy().reshape(shape)[:, 0].astype(np.int64)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column("id").to_numpy():
                for one, other in _near_intervals(low, high, first, min(first + _PLANNED, len(low)), reach):
                    pair = one * len(low) + other
                    apart = one != other
                    yield pa.RecordBatch.from_pydict({"interval": np.concatenate([names[one], names[other[apart]]]),
                                                      "pair": np.concatenate([pair, pair[apart]])})

    spark = placed.sparkSession
    starts = spark.range(0, len(low), _PLANNED, numPartitions=-(-len(low) // _PLANNED))
    return persist_table(spark, starts.mapInArrow(plan, "interval bigint, pair bigint"), "interval-pairs")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, interval: int = INTERVAL,
                           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` and ``component_id``, one row per vector.

    Two vectors link if their cosine is at least ``least_cosine`` (above zero); equal vectors are compared
    once and counted as often as they come.  ``component_id`` is the smallest key reachable over links, the
    vector's own included.  Vectors that are null, zero, empty or hold a null or non-finite component link with nothing.
    Repeated rows come back repeated and count as other vectors.  All usable vectors must have one length.
    """
    spark = vectors.sparkSession
    ship_self(spark)
    values = F.col("value").cast("array<double>")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("value"))
    usable = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False))
    scale = F.aggregate(values, F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x)))
    rows = rows.withColumn("value", F.when(usable, F.transform(values, lambda x: x / scale)))
    norm = F.sqrt(F.aggregate("value", F.lit(0.0), lambda total, x: total + x * x))
    # a name for equal vectors; + 0.0 turns minus zero into zero
    rows = persist_table(spark, rows.withColumn("vector", F.transform("value", lambda x: x / norm + 0.0)).drop("value")
                         .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    distinct = rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("low"))
    distinct = persist_table(spark, distinct, "distinct-vectors")
    count = distinct.count()
    alone = rows.select("id", "node")
    if not count:
        return alone.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))

    axes = _directions(distinct, count, MOST_FITTED)
    reach = 2 - 2 * least_cosine + 1e-9

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        leading = _matrix(column) @ axes
        return pa.FixedSizeListArray.from_arrays(pa.array(leading.ravel()), leading.shape[1]).cast(pa.list_(pa.float64()))

    size = max(interval, -(-count // MOST_INTERVALS))
    cells = F.transform("leading", lambda x: F.floor(x / float(np.sqrt(reach))))
    placed = distinct.withColumn("leading", project("vector")).withColumn("cells", cells)
    placed = (placed.repartitionByRange(max(1, -(-count // size)), "cells", "node").sortWithinPartitions("cells", "node")
              .withColumns({"interval": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).drop("cells"))
    placed = persist_table(spark, placed, "vector-sequence")
    found = (placed.join(interval_pairs(placed, reach), "interval").select("pair", "interval", "place", "node", "vector", "leading", "copies")
             .groupBy("pair").applyInArrow(_join_pairs(least_cosine), "node bigint, other bigint, links bigint"))
    found = persist_table(spark, found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (distinct.select("node", "copies", "low").join(links, "node", "left").join(reached, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (alone.join(named, "node", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
