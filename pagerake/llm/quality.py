"""A text quality classifier: logistic regression on hashed word n-grams.

Words are runs of letters and digits or runs of punctuation; single words and
pairs are hashed into a fixed number of weights (a word repeated at once is one
kind of pair, whatever the word).  Training follows the
regularised leader (FTRL-Proximal), one labelled text after another, on several
parts at once whose weights are averaged after every round.  A text's score
is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import persist_table
from ..session import ship_self
from .texts import SpanHash, mix, runs, slices

BITS = 18
#: Labelled texts the model is fitted on, at most (chosen by a hash of their key).
MOST_EXAMPLES = 20_000
ROUNDS = 3
PARTS = 4
ACCEPT = 0.3

#: 0 white space and control characters, 1 letters, digits and everything outside ASCII, 2 punctuation.
_CLASS = np.full(256, 1, np.uint8)
_CLASS[:0x21] = 0
_CLASS[0x7F] = 0
_CLASS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2


#: Pairs of a word and itself share one feature, and so do words that return after one other word.
_AGAIN, _SOON = mix(np.array([1001, 1002], np.uint64))


def features(column: pa.Array, bits: int = BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(weight numbers, first number of each text) of runs of rows; a text's features repeat as its n-grams do.

    Every text starts with one feature of its own that says how long it is, so empty texts have a score too.
    """
    for _row, data, offsets in slices(column):
        starts, ends, first = runs(_CLASS[data], offsets)
        words = SpanHash(data)(starts, ends)
        count = np.diff(first)
        text_of = np.repeat(np.arange(len(count)), count)
        pair = np.flatnonzero(text_of[1:] == text_of[:-1])
        pairs = mix(words[pair] * np.uint64(3) + words[pair + 1])
        pairs[words[pair] == words[pair + 1]] = _AGAIN
        near = np.flatnonzero((text_of[2:] == text_of[:-2]) & (words[2:] == words[:-2]))
        size = mix(np.log2(count + 1.0).astype(np.uint64) + np.uint64(1))
        hashes = np.concatenate([size, words, pairs, np.full(len(near), _SOON)]) >> np.uint64(64 - bits)
        owner = np.concatenate([np.arange(len(count)), text_of, text_of[pair], text_of[near]])
        order = np.argsort(owner, kind="stable")
        yield hashes[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(count) + 1))


def score(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for every text."""
    parts = [np.empty(0)]
    for numbers, first in features(column, int(np.log2(len(weights)))):
        total = np.add.reduceat(weights[numbers].astype(np.float64), first[:-1])
        parts.append(total / np.sqrt(np.diff(first)))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -35, 35)))


@dataclass
class Leader:
    """FTRL-Proximal state: gradient sums and squared gradient sums per weight."""

    sums: np.ndarray
    squares: np.ndarray
    rate: float = 1.0
    smooth: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        pulled = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -pulled / ((self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, numbers: np.ndarray, label: float) -> None:
        at, count = np.unique(numbers, return_counts=True)
        value = count / np.sqrt(len(numbers))
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ value, -35, 35))) - label) * value
        grown = self.squares[at] + gradient ** 2
        self.sums[at] += gradient - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.rate * weights
        self.squares[at] = grown


def _learn(state, bits: int):
    """One round: every part learns from the shared state, text by text, and holds one batch at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, leader = None, None

        def learnt() -> pa.RecordBatch:
            at = np.flatnonzero(leader.squares)
            return pa.RecordBatch.from_arrays([pa.array(at), pa.array(leader.sums[at]), pa.array(leader.squares[at])], ["number", "sums", "squares"])

        for batch in batches:
            parts, labels, row = batch.column("part").to_numpy(), batch.column("label").to_numpy(), 0
            for numbers, first in features(batch.column("text"), bits):
                for a, b in zip(first[:-1], first[1:], strict=True):
                    if parts[row] != part:
                        if leader is not None:
                            yield learnt()
                        part, leader = parts[row], Leader(*(values.copy() for values in state.value))
                    leader.learn(numbers[a:b], labels[row])
                    row += 1
        if leader is not None:
            yield learnt()
    return run


def fit(examples: DataFrame, bits: int = BITS, rounds: int = ROUNDS, most: int = MOST_EXAMPLES,
        text: str = "text", label: str = "label", key: str = "doc_id") -> np.ndarray:
    """Weights fitted on at most about ``most`` labelled texts (rows without a label are left out).

    The sample and its order follow from a hash of the key, so a second fit gives the same weights.
    Without examples all weights are zero and every score is one half.
    """
    spark = examples.sparkSession
    ship_self(spark)
    known = examples.where(F.col(label).isNotNull())
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000))
    share = min(1.0, most / max(1, known.count()))
    sample = (known.where(place < int(share * 1_000_000))
              .select(F.col(text).cast("string").alias("text"), F.col(label).cast("double").alias("label"), F.xxhash64(key, text).alias("place"))
              .withColumn("part", F.pmod("place", F.lit(PARTS))))
    sample = persist_table(spark, sample, "examples").repartition(PARTS, "part").sortWithinPartitions("part", "place")
    sums, squares = np.zeros(1 << bits), np.zeros(1 << bits)
    for _round in range(rounds):
        state = spark.sparkContext.broadcast((sums, squares))
        learnt = (sample.mapInArrow(_learn(state, bits), "number bigint, sums double, squares double")
                  .groupBy("number").agg(F.sum("sums").alias("sums"), F.sum("squares").alias("squares"), F.count("*").alias("parts")).toPandas())
        at = learnt["number"].to_numpy(np.int64)
        # a weight no text of a part touched keeps its old state there
        old = PARTS - learnt["parts"].to_numpy()
        sums[at] = (learnt["sums"].to_numpy() + old * sums[at]) / PARTS
        squares[at] = (learnt["squares"].to_numpy() + old * squares[at]) / PARTS
        state.unpersist()
    return Leader(sums, squares).weights().astype(np.float32)


def scorer(weights: np.ndarray):
    """Arrow UDF: a text column to its score."""
    small = weights.astype(np.float16)  # half a megabyte travels with the task itself

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, small))

    return quality


def held_out(key: str = "doc_id") -> Column:
    """One document in five, by a checksum of its key, never teaches a model."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with their label (one label per key; the largest if several rows disagree)."""
    chosen = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("label"))
    return docs.select(key, text).join(chosen, F.col(key) == F.col("_key")).select(key, text, "label")


def with_quality(docs: DataFrame, examples: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_quality``, the probability (0 to 1) that a reader would label the text 1.

    ``examples`` holds ``doc_id``, ``text`` and ``label``.  Null texts score as empty ones; all other
    columns and repeated rows pass through.
    """
    return docs.withColumn("_quality", scorer(fit(examples))(F.col(text).cast("string")))
