"""Finds benchmark passages in documents with Wu-Manber multi-pattern search over words.

Test items are cut into windows of 13 consecutive words (shorter items are one
window).  All windows are searched at once:

* a shift table, keyed by blocks of two neighbouring words, says how far the search
  may move on because no window can end there;
* where the shift is zero, buckets keyed by the hash of a whole window's words select
  the windows that may end there;
* the words themselves are compared before an occurrence counts.

Documents are searched in lanes that move side by side through one array of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_self
from .texts import ASCII_LOWER, SpanHash, flat_bytes, mix, runs, slices

WINDOW = 13
#: Words of test items in one search table; larger benchmarks are searched in several passes over the documents.
PASS_WORDS = 2_000_000
#: Search tables a worker keeps, so that the passes over one batch do not build them again.
TABLES_KEPT = 8
_LANE = 256

#: Words are runs of digits, letters and anything outside ASCII.
_WORD = np.ones(256, bool)
_WORD[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts, ends, hashes of all words, and each text's first word."""
    lower = ASCII_LOWER[data]
    starts, ends, first = runs(_WORD[lower].view(np.uint8), offsets)
    return lower, starts, ends, SpanHash(lower)(starts, ends), first


@dataclass
class Items:
    """The words of all test items end to end; equal items are kept once."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray        # first word of each item, and the end of the last
    numbers: list[list[int]]  # numbers of the items that read so

    @classmethod
    def of(cls, items: Iterable[tuple[int, str | None]]) -> Items:
        same: dict[str, list[int]] = {}
        for number, text in items:
            same.setdefault(text or "", []).append(number)
        lower, starts, ends, hashes, first = _words(*flat_bytes(pa.array(same, pa.string())))
        return cls(lower.tobytes(), starts.astype(np.int32), ends.astype(np.int32), hashes, first, list(same.values()))


@dataclass
class WindowTable:
    """Search tables for all windows of one length; a window is known by its first word in the items."""

    size: int
    items: Items
    shift: np.ndarray   # by block hash: words the search may move on
    bucket: np.ndarray  # sorted hashes of whole windows
    begin: np.ndarray   # first word of each bucket entry
    owner: np.ndarray   # item of each bucket entry

    @classmethod
    def of(cls, items: Items, size: int, limit: int) -> WindowTable:
        """Windows of ``size`` words; items of fewer than ``limit`` words are one window of their own length."""
        count = np.diff(items.first)
        fits = np.flatnonzero(count >= size if size == limit else count == size)
        sizes = count[fits] - size + 1
        begin = np.repeat(items.first[fits] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        block = min(2, size)
        # about eight entries for each block of words, so most places of other texts are skipped
        bits = min(24, max(12, int(len(begin) * 8).bit_length()))
        shift = np.full(1 << bits, size - block + 1, np.uint8 if size < 256 else np.uint32)
        for end in range(size - 1, block - 2, -1):  # nearer ends come last and are never moved up again
            shift_at = _block(items.hashes[begin + end - block + 1], items.hashes[begin + end], bits)
            shift[shift_at] = np.minimum(shift[shift_at], size - 1 - end)
        whole = _whole(items.hashes, begin, size)
        order = np.argsort(whole, kind="stable")
        return cls(size, items, shift, whole[order], begin[order].astype(np.int32), np.repeat(fits, sizes)[order].astype(np.int32))

    def words(self, entry: int) -> list[bytes]:
        begin = self.begin[entry]
        return [self.items.text[a:b] for a, b in zip(self.items.starts[begin:begin + self.size], self.items.ends[begin:begin + self.size], strict=True)]

    def occurrences(self, hashes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first word, bucket entry) of windows whose word hashes agree, all inside one text."""
        block, bits = min(2, self.size), len(self.shift).bit_length() - 1
        lanes = np.arange(self.size - 1, len(hashes), _LANE)
        stop = np.minimum(lanes + _LANE, len(hashes))
        place = lanes
        while len(place):
            move = self.shift[_block(hashes[place - block + 1], hashes[place], bits)].astype(np.int64)
            at = place[move == 0] - self.size + 1
            at = at[text_of[at] == text_of[at + self.size - 1]]
            if len(at):
                whole = _whole(hashes, at, self.size)
                low, high = np.searchsorted(self.bucket, whole, "left"), np.searchsorted(self.bucket, whole, "right")
                count = high - low
                if count.any():
                    entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
                    yield np.repeat(at, count), entry
            place = place + np.maximum(move, 1)
            going = place < stop
            place, stop = place[going], stop[going]


def _block(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    return (mix(left * np.uint64(3) + right) >> np.uint64(64 - bits)).astype(np.int64)


def _whole(hashes: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows that start at the given words."""
    total = np.zeros(len(begin), np.uint64)
    for step in range(size):
        total = mix(total + hashes[begin + step])
    return total


def window_tables(items: Iterable[tuple[int, str | None]], size: int = WINDOW) -> list[WindowTable]:
    """Search tables for (number, text) items, one for each window length."""
    known = Items.of(items)
    lengths = np.unique(np.minimum(np.diff(known.first), size))
    return [WindowTable.of(known, int(length), size) for length in lengths if length]


def _search(column: pa.Array, tables: list[WindowTable]) -> Iterator[tuple[int, np.ndarray, list[set[int]]]]:
    """Per text: number of words, covered word numbers, items found."""
    for _row, data, offsets in slices(column):
        lower, starts, ends, hashes, first = _words(data, offsets)
        count = np.diff(first)
        text_of = np.repeat(np.arange(len(count)), count)
        change = np.zeros(len(hashes) + 1, np.int64)
        found: list[set[int]] = [set() for _ in count]
        for table in tables:
            for at, entry in table.occurrences(hashes, text_of):
                for begin, number in zip(at.tolist(), entry.tolist(), strict=True):
                    words = zip(starts[begin:begin + table.size], ends[begin:begin + table.size], strict=True)
                    if [lower[a:b].tobytes() for a, b in words] == table.words(number):
                        change[begin] += 1
                        change[begin + table.size] -= 1
                        found[text_of[begin]].update(table.items.numbers[table.owner[number]])
        hit = np.cumsum(change[:-1]) > 0
        for text, items in enumerate(found):
            yield int(count[text]), np.flatnonzero(hit[first[text]:first[text + 1]]), items


_FOUND = pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
_FOUND_DDL = "struct<n_words:bigint,hit:array<int>,items:array<string>>"


@lru_cache(maxsize=TABLES_KEPT)
def _tables_of(texts: tuple[str | None, ...], size: int) -> list[WindowTable]:
    return window_tables(enumerate(texts), size)


def _scan(items: list[tuple[str | None, str | None]], size: int):
    names, bodies = tuple(name for name, _text in items), tuple(text for _name, text in items)

    # tasks get the items, a fraction of the size of their tables, and build the tables once per process
    @F.arrow_udf(_FOUND_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([{"n_words": words, "hit": hit, "items": [names[i] for i in sorted(items) if names[i] is not None]}
                         for words, hit, items in _search(texts, _tables_of(bodies, size))], _FOUND)

    return scan


def _passes(benchmark: DataFrame, item: str, text: str, pass_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in lists of a bounded number of words."""
    items, words = [], 0
    for name, body in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        items.append((name, body))
        words += len(body or "") // 2 + 1
        if words >= pass_words:
            yield items
            items, words = [], 0
    yield items


def with_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                       item: str = "item_id", item_text: str = "text", pass_words: int = PASS_WORDS) -> DataFrame:
    """``docs`` with ``_found``: ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` and ``contaminated``.

    A document is contaminated if at least one word in twenty is hit.  ``items`` holds the names of the
    items found, each once, in text order.  Null and empty texts have no words and are never contaminated;
    items without words match nothing; an item without a name marks words but is not listed.  An empty
    benchmark finds nothing.  All other columns and repeated rows pass through.
    """
    ship_self(docs.sparkSession)
    for number, items in enumerate(_passes(benchmark, item, item_text, pass_words)):
        scanned = _scan(items, window)(F.col(text).cast("string"))
        if not number:
            docs = docs.withColumn("_found", scanned)
            continue
        docs = docs.withColumn("_next", scanned).withColumn("_found", F.struct(
            F.col("_found.n_words").alias("n_words"), F.array_union("_found.hit", "_next.hit").alias("hit"),
            F.array_union("_found.items", "_next.items").alias("items"))).drop("_next")
    hit = F.size("_found.hit").cast("bigint")
    return docs.withColumn("_found", F.struct(
        F.col("_found.n_words").alias("n_words"), hit.alias("n_hit"), F.array_sort(F.array_distinct("_found.items")).alias("items"),
        ((hit > 0) & (20 * hit >= F.col("_found.n_words"))).alias("contaminated")))
