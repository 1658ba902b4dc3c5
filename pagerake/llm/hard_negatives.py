"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every positive asks for the best negatives in a window that ends at its own score, so
the windows of one anchor overlap.  The positives' scores cut the scale into disjoint
slots instead.  Tasks keep the best few negatives of every slot, Spark merges them, and
the answer to a window is the best of its own slot and all slots below.

Anchors are compared with all rows block by block.  A bounded number of anchors at a time
travels to the tasks; the rows stay where they are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import persist_table
from ..session import ship_self

#: Bytes of anchors that travel to the tasks at once.
ANCHOR_BYTES = 64 << 20
#: Scores that a task holds at once.
SCORES_AT_ONCE = 1 << 21

_TOPS = "anchor int, slot int, score bigint, id bigint"


def whole_vectors(column: pa.Array, width: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors with every component times ``levels``, rounded down, and which rows have one.

    Short vectors end in zeros.  Components are bounded so that any inner product is exact in double precision.
    """
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.cast(pc.list_flatten(column), pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    vectors = np.zeros((len(column), width))
    vectors[row, place] = values
    usable = np.isfinite(vectors).all(axis=1) & ~pc.is_null(column).to_numpy(zero_copy_only=False)
    vectors[~usable] = 0
    limit = math.isqrt((1 << 53) // max(width, 1))
    return np.clip(np.floor(vectors * levels), -limit, limit), usable


class Best:
    """The best few candidates of every group: higher scores first, ties by smaller id."""

    def __init__(self, groups: int, most: int) -> None:
        self.most = most
        self.bar = np.full(groups, -np.inf)
        self.held = [np.empty(0, np.int64)] * 3
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        keep = score >= self.bar[group]
        self.waiting.append((group[keep], score[keep].astype(np.int64), ids[keep]))
        self.size += int(keep.sum())
        if self.size > max(len(self.held[0]), SCORES_AT_ONCE // 16):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        group, score, ids = (np.concatenate(parts) for parts in zip(self.held, *self.waiting, strict=True))
        order = np.lexsort((ids, -score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[rank < self.most]
        last = order[rank == self.most - 1]
        self.held = [group[rank < self.most], score[kept], ids[kept]]
        self.bar[group[rank == self.most - 1]] = score[last]
        self.waiting, self.size = [], 0
        return self.held


def _compare(anchors, most: int, levels: int):
    """Best rows of each anchor: with its label, or, once its positives' scores are known, with other labels by slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, tops, lowest = anchors.value
        slots = 1 if tops is None else tops.shape[1]
        best = Best(len(ids) * slots, most)
        for batch in batches:
            rows, usable = whole_vectors(batch.column("vector"), vectors.shape[1], levels)
            rows, row_id = rows[usable], batch.column("id").to_numpy()[usable]
            row_label = batch.column("label").to_numpy()[usable]
            step = max(1, SCORES_AT_ONCE // max(len(rows), 1))
            for first in range(0, len(ids) if len(rows) else 0, step):
                part = slice(first, first + step)
                scores = vectors[part] @ rows.T
                same = labels[part, None] == row_label
                if tops is None:
                    anchor, row = np.nonzero(same & (scores >= best.bar[part, None]) & (ids[part, None] != row_id))
                    group = anchor + first
                else:
                    anchor, row = np.nonzero(~same & (scores >= lowest[part, None]) & (scores <= tops[part, :1]))
                    slot = (tops[anchor + first] >= scores[anchor, row][:, None]).sum(axis=1) - 1
                    group = (anchor + first) * slots + slot
                best.add(group, scores[anchor, row], row_id[row])
        group, score, found = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array((group // slots).astype(np.int32)), pa.array((group % slots).astype(np.int32)),
                                          pa.array(score), pa.array(found)], ["anchor", "slot", "score", "id"])
    return run


def _merged(tops: DataFrame, most: int) -> DataFrame:
    """The best of every slot over all tasks, with their rank."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id")
    return tops.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, levels: int = 256,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    The score of two rows is the inner product of their vectors in whole steps of ``1 / levels``.  An anchor's
    positives are the ``positives`` best rows of its label; a positive's negatives are the ``negatives`` best rows of
    other labels that score at most as much as the positive and at least ``least`` percent of it.  Ties go to smaller
    keys.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without key, label or vector, or with a component that is null or not finite, take no part.  Rows with an
    anchor's key are the anchor itself; other repeated rows count one by one.
    """
    spark = rows.sparkSession
    ship_self(spark)
    known = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    source = known.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"))
    asked = known.where(is_anchor).select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                                          F.col(vector).alias("vector")).dropDuplicates(["id"])
    anchors = persist_table(spark, asked, "anchors")
    count, width = anchors.agg(F.count("*"), F.greatest(F.lit(1), F.max(F.size("vector")))).first()
    parts = max(1, math.ceil(count * (width or 1) * 8 / ANCHOR_BYTES))
    found = None
    for part in range(parts):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        vectors, usable = whole_vectors(block["vector"].combine_chunks(), width or 1, levels) if len(block) else (np.zeros((0, 1)), np.zeros(0, bool))
        ids, labels = (block[name].to_numpy()[usable] for name in ("id", "label"))
        shared = spark.sparkContext.broadcast((ids, labels, vectors[usable], None, None))
        best = persist_table(spark, _merged(source.mapInArrow(_compare(shared, positives, levels), _TOPS), positives), "positives")
        table = best.toArrow()  # a few rows for each anchor of this part
        tops = np.full((len(ids), positives), -np.inf)
        tops[table["anchor"].to_numpy(), table["place"].to_numpy() - 1] = table["score"].to_numpy()
        # a window below zero is empty
        lowest = np.ceil(np.where(tops >= 0, tops, np.inf).min(axis=1, initial=np.inf) * least / 100 - 0.5)
        limits = spark.sparkContext.broadcast((ids, labels, vectors[usable], tops, lowest))
        near = _merged(source.mapInArrow(_compare(limits, negatives, levels), _TOPS), negatives)

        names = spark.createDataFrame(pa.table({"anchor": np.arange(len(ids), dtype=np.int32), "anchor_id": ids}))
        asks = best.join(names, "anchor").select("anchor", "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                                 (F.col("place") - 1).alias("first_slot"), "place")
        window = asks.join(near.select("anchor", "slot", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")), "anchor").where(
            (F.col("slot") >= F.col("first_slot")) & (F.col("negative_score") * 100 >= F.col("positive_score") * least)
            & (F.col("negative_score") <= F.col("positive_score")))
        order = Window.partitionBy("anchor", "first_slot").orderBy(F.col("negative_score").desc(), "negative_id")
        answer = persist_table(spark, window.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives")
        found = answer if found is None else found.unionByName(answer)
        shared.unpersist()
        limits.unpersist()
    return found
