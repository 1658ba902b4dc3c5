"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint condenses the word shingles of a text into 64 bits; documents
link if their fingerprints differ in at most two bits, and linked documents
form groups.  Fingerprints are cut into eight bytes: two that differ in at most
two bits agree in at least six of them.  Each distinct fingerprint is sent to
the 28 shards named by six of its bytes, every shard's fingerprints become a
BK-tree, and the tree is searched with each of them.  A shard leaves two bytes
free, so no tree can hold more than 65,536 fingerprints, however many copies a
document has and however large the corpus grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import persist_table
from ..session import ship_self
from .graph import components
from .texts import ASCII_LOWER, runs, slices

SHINGLE = 3
SEED = 42
MOST_BITS = 2

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Byte v spread over eight 8-bit counters of one 64-bit word.
_SPREAD = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)).ravel()

_FREE = list(combinations(range(8), 2))
_MASKS = [(1 << 64) - 1 - (0xFF << 8 * a) - (0xFF << 8 * b) for a, b in _FREE]


def _majorities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its hashes; text i has hashes first[i] up to first[i + 1]."""
    result = np.zeros(len(first) - 1, np.uint64)
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    # counters hold up to 255, so long texts are summed in blocks of 255 hashes
    blocks = -(-sizes[full] // 255)
    begin = np.repeat(first[:-1][full], blocks)
    inner = np.arange(len(begin)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = begin + 255 * inner
    block_first = np.cumsum(blocks) - blocks
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for octet in range(8):
        counted = np.add.reduceat(_SPREAD[octets[:, octet]], at).view(np.uint8).reshape(-1, 8)
        sums = np.add.reduceat(counted.astype(np.int64), block_first, axis=0)
        bits = (2 * sums > sizes[full, None]).astype(np.uint64)
        for bit in range(8):
            result[full] |= bits[:, bit] << np.uint64(8 * octet + bit)
    return result


def fingerprints(column: pa.Array, shingle: int = SHINGLE, seed: int = SEED) -> np.ndarray:
    """SimHash of every text: A-Z in lower case, words between ASCII white space, all word shingles with repeats."""
    parts = [np.empty(0, np.uint64)]
    digest = xxhash.xxh64_intdigest
    for _row, data, offsets in slices(column):
        word = ~_SPACE[data]
        starts, ends, first = runs(word.view(np.uint8), offsets)
        # words moved together with one space between them, so a shingle is one slice
        lengths = ends - starts
        begin = np.cumsum(lengths + 1) - lengths - 1
        joined = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
        kept = np.ones(len(joined), bool)
        kept[begin + lengths] = False
        joined[kept] = ASCII_LOWER[data[word]]
        stop = begin + lengths
        words = np.diff(first)
        count = np.where(words >= shingle, words - shingle + 1, np.minimum(words, 1))
        shingle_first = np.concatenate([[0], np.cumsum(count)])
        head = np.arange(shingle_first[-1]) - np.repeat(shingle_first[:-1] - first[:-1], count)
        tail = np.minimum(head + shingle, np.repeat(first[1:], count)) - 1
        buffer = joined.tobytes()
        hashes = np.fromiter((digest(buffer[a:b], seed) for a, b in zip(begin[head].tolist(), stop[tail].tolist(), strict=True)),
                             np.uint64, len(head))
        parts.append(_majorities(hashes, shingle_first))
    return np.concatenate(parts)


def fingerprint(shingle: int = SHINGLE, seed: int = SEED):
    """Arrow UDF: a text column to its 64-bit fingerprint (as a signed number)."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle, seed).view(np.int64))

    return simhash


class BKForest:
    """BK-trees over many shards at once: a node's children are keyed by their Hamming distance to it."""

    def __init__(self, shard: np.ndarray, values: np.ndarray) -> None:
        """``shard`` is sorted; equal shards form one tree, whose root is the shard's first value."""
        self.values = values
        size = len(values)
        parent = np.full(size, -1, np.int64)
        distance = np.zeros(size, np.int64)
        self.root = np.empty(size, np.int64)
        rest, group = np.arange(size), shard
        while len(rest):
            fresh = np.ones(len(rest), bool)
            fresh[1:] = group[1:] != group[:-1]
            node = rest[np.maximum.accumulate(np.where(fresh, np.arange(len(rest)), 0))]
            if len(rest) == size:
                self.root = node
            rest, node = rest[~fresh], node[~fresh]
            distance[rest] = np.bitwise_count(values[rest] ^ values[node])
            parent[rest] = node
            group = node * 65 + distance[rest]
            order = np.argsort(group, kind="stable")
            rest, group = rest[order], group[order]
            # what remains below a node with one distance becomes one subtree; its first value is the child
        self._edges(parent, distance)

    def _edges(self, parent: np.ndarray, distance: np.ndarray) -> None:
        # parent was overwritten on every level, so each value ends with its direct parent
        child = np.flatnonzero(parent >= 0)
        key = parent[child] * 65 + distance[child]
        order = np.argsort(key, kind="stable")
        self.child, self.key = child[order], key[order]

    def near(self, radius: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (value, other value of its shard) within the radius; only edges that can lead there are followed."""
        stack = [(part, self.root[part]) for part in np.array_split(np.arange(len(self.values)), len(self.values) // most + 1)]
        while stack:
            query, node = stack.pop()
            if len(query) > most:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            hit = (apart <= radius) & (query < node)
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.key, node * 65 + np.maximum(apart - radius, 0), "left")
            high = np.searchsorted(self.key, node * 65 + np.minimum(apart + radius, 64), "right")
            count = high - low
            if count.any():
                skip = np.repeat(np.cumsum(count) - count - low, count)
                stack.append((np.repeat(query, count), self.child[np.arange(len(skip)) - skip]))


def _tree_links(radius: int):
    """Links of whole shards; rows arrive sorted by shard, and a shard never exceeds 65,536 rows."""
    def links(shard: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = shard[1:] == shard[:-1]
        several = np.concatenate([edge, [False]]) | np.concatenate([[False], edge])
        shard, values = shard[several], values[several]
        if not len(values):
            return
        for a, b in BKForest(shard, values.view(np.uint64)).near(radius):
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            shard = np.concatenate([shard, batch.column("shard").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
            cut = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if cut > 100_000:
                yield from links(shard[:cut], values[:cut])
                shard, values = shard[cut:], values[cut:]
        if len(shard):
            yield from links(shard, values)
    return run


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most ``most_bits`` (up to two) bits."""
    if not 0 <= most_bits <= 2:
        raise ValueError("shards of six bytes find fingerprints up to two bits apart")
    value = F.col("fingerprint")
    shards = F.explode(F.array(*[F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(_signed(mask)))) for number, mask in enumerate(_MASKS)]))
    return (distinct.select("fingerprint", shards.alias("shard"))
            .repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(_tree_links(most_bits), "a bigint, b bigint").distinct())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS, seed: int = SEED,
                          text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (signed 64-bit) and ``component_id``, one row per document.

    ``component_id`` is the smallest key reachable over links, the document's own included.
    Null and empty texts have fingerprint zero and link like any other.  Repeated rows come
    back repeated.  Rows without a key are grouped too but never name a group; a group of
    only such rows has no ``component_id``.
    """
    return _grouped(docs, shingle, most_bits, seed, text, key).select(F.col("id").alias(key), "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS, seed: int = SEED,
             text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id``, ``digest`` of the text, ``fingerprint``, ``root`` (names the group) and ``component_id`` of each document."""
    spark = docs.sparkSession
    ship_self(spark)
    marked = persist_table(spark, docs.select(F.col(key).alias("id"), _digest(text).alias("digest"), fingerprint(shingle, seed)(F.col(text).cast("string")).alias("fingerprint")),
                           "fingerprints")
    distinct = persist_table(spark, marked.groupBy("fingerprint").agg(F.min("id").alias("low")), "distinct-fingerprints")
    reach = components(fingerprint_links(distinct.select("fingerprint"), most_bits))
    rooted = distinct.join(reach.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left")
    rooted = rooted.select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "root", "component_id")
    return marked.join(named, "fingerprint").select("id", "digest", "fingerprint", "root", "component_id")


def _digest(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("string"))


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The document of each near-duplicate group with the smallest key; rows without a key stay as they are.

    Of rows that share this key within a group one stays; rows of different groups never replace each other, even if
    they share a key.  Columns are kept as they are.
    """
    key, text = options.get("key", "doc_id"), options.get("text", "text")
    kept = (_grouped(docs, **options).where(F.col("id") == F.col("component_id"))
            .groupBy(F.col("id").alias("_kept"), "root").agg(F.min("digest").alias("_kept_digest")))
    marked = docs.withColumn("_digest", _digest(text))
    chosen = (marked.join(kept, (marked[key] == kept["_kept"]) & (marked["_digest"] == kept["_kept_digest"]), "left_semi")
              .dropDuplicates([key, "_digest"]).drop("_digest"))
    return chosen.unionByName(docs.where(docs[key].isNull()))
