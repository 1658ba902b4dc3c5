"""Exact removal of long strings that occur more than once in a corpus.

A string of ``width`` bytes (200 by default) is repeated if it starts at two
or more places, in different documents or in one.  Repeats are found in sorted
suffixes, built column by column for a whole collection of strings:

1. Every text is cut into short overlapping tiles.  The tile a window of
   ``width`` bytes falls into is keyed by the smallest hash of the ``anchor``
   byte strings inside the window, so equal windows always meet under one key,
   wherever they stand.
2. Keys seen once hold no repeat, unless the tile repeats itself, and drop out before any text moves.
   Equal tiles are merged and counted, and one of them stands for all.
3. The different tiles of a key go through ``sorted_suffixes``: one symbol of
   every tile is inserted into the collection's Burrows-Wheeler transform per
   round.  Neighbours in the finished order that share ``width`` bytes are repeats.
4. A key with very many different tiles (a common line in many contexts) is
   tiled again with longer anchors, at last with whole windows, so no key ever
   needs more than a bounded collection in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import persist_table
from ..session import ship_self
from .texts import SpanHash, flat_bytes, slices

WIDTH = 200
#: Different tiles one key may bring into one task; keys with more are tiled again with longer anchors.
MOST_TILES = 20_000
#: Tiles whose suffixes are sorted together (whole keys, so a batch can be larger by one key).  So few have under 65,536
#: different symbols, which numpy sorts by radix.
SORT_BATCH = 150
#: Tiles for each sorting task.  Sorting takes long for its bytes, so tasks are dealt by tiles, not by bytes.
TASK_TILES = 50_000

_TEXT = "text binary"
_TILES = "row_a bigint, row_b int, start int, starts int, key bigint, digest bigint, copies bigint, loops boolean"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:]) if have < width else values


def _loops(anchors: np.ndarray, inside: int, count: int) -> np.ndarray:
    """Windows whose smallest anchor may come twice, as in text that repeats itself at once."""
    if inside < 2:
        return np.zeros(count, bool)
    twice = np.flatnonzero(anchors[:-inside + 1] == _sliding_min(anchors[1:], inside - 1))
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, np.minimum(np.maximum(twice - inside + 1, 0), count), 1)
    np.add.at(change, np.minimum(twice + 1, count), -1)
    return np.cumsum(change[:-1]) > 0


def _tile_texts(anchor: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_a, row_b, copies = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("row_a", "row_b", "copies"))
            for first, data, offsets in slices(batch.column("text")):
                count = len(data) - width + 1
                if count <= 0:
                    continue
                spans = SpanHash(data)
                anchors = spans.rolling(anchor)
                keys = _sliding_min(anchors, width - anchor + 1)[:count]
                text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
                place = np.arange(count) - offsets[text_of]
                inside = np.arange(count) + width <= offsets[text_of + 1]
                edge = np.ones(count, bool)
                edge[1:] = (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1]) | (inside[1:] != inside[:-1])
                run_start = np.maximum.accumulate(np.where(edge, np.arange(count), 0))
                # windows around one anchor are at most width - anchor + 1; only text that repeats itself has longer runs
                edge |= (np.arange(count) - run_start) % (width - anchor + 1) == 0
                at = np.flatnonzero(edge)
                ends = np.append(at[1:], count)
                at, ends = at[inside[at]], ends[inside[at]]
                if not len(at):
                    continue
                row = first + text_of[at]
                loops = np.concatenate([[0], np.cumsum(_loops(anchors, width - anchor + 1, count))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row_a[row]), pa.array(row_b[row]), pa.array(place[at].astype(np.int32)),
                    pa.array((ends - at).astype(np.int32)), pa.array(keys[at].view(np.int64)),
                    pa.array(spans(at, ends + width - 1).view(np.int64)), pa.array(copies[row]),
                    pa.array(loops[ends] > loops[at])],
                    ["row_a", "row_b", "start", "starts", "key", "digest", "copies", "loops"])
    return run


def sorted_suffixes(symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """String number and length of all suffixes of a collection of strings in sorted order, built column by column.

    String ``i`` is ``symbols[ends[i] - lengths[i]:ends[i]]``, numbers from 0 up.  Round ``j`` inserts the suffix of
    length ``j`` of every string that has one into the Burrows-Wheeler transform: its place follows from the place of
    the string's last suffix and the rank of the symbol before it.
    """
    count = len(ends)
    codes = np.append(symbols, 0).astype(np.min_scalar_type(int(symbols.max(initial=0)) + 1)) + 1  # 0 ends a string
    transform = np.where(lengths > 0, codes[ends - 1], 0)
    active = place = np.flatnonzero(transform)
    size = 0
    while len(active):
        size += 1
        place = _next_places(transform, count)[place]
        before = np.where(lengths[active] > size, codes[ends[active] - size - 1], 0)
        old = np.ones(len(transform) + len(place), bool)
        old[place] = False
        wider = np.empty(len(old), transform.dtype)
        wider[old], wider[place] = transform, before
        transform = wider
        active, place = active[before > 0], place[before > 0]
    # follow every string through the finished transform, from its empty suffix up
    step = _next_places(transform, count)
    string, length = np.empty(len(transform), np.int64), np.empty(len(transform), np.int64)
    active = place = np.arange(count)
    size = 0
    while len(active):
        string[place], length[place] = active, size
        going = transform[place] > 0
        active, place = active[going], step[place[going]]
        size += 1
    return string, length


def _next_places(transform: np.ndarray, count: int) -> np.ndarray:
    """For each suffix, the place of the one that is longer by the symbol before it; the ``count`` empty suffixes come first."""
    order = np.argsort(transform, kind="stable")
    places = np.empty(len(transform), np.int32)
    places[order] = np.arange(count, count + len(transform), dtype=np.int32) - np.int32(len(transform) - np.count_nonzero(transform))
    return places


def _words(data: np.ndarray, unit: int) -> np.ndarray:
    """A number for the ``unit`` bytes from each place on, equal where the bytes are equal; zeros follow the last byte."""
    step = min(unit, 8)
    padded = np.append(data, np.zeros(unit, np.uint8)).astype(np.uint64)
    count = len(padded) - step
    parts = np.unique(sum(padded[shift:shift + count] << np.uint64(8 * shift) for shift in range(step)), return_inverse=True)[1]
    words = parts[:len(data)]
    for at in range(step, unit, step):
        words = np.unique(words * np.int64(count) + parts[at:at + len(data)], return_inverse=True)[1]
    return words


def repeated_starts(data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(string number, start) of each window of ``width`` bytes that starts more than once in the collection.

    A symbol is a word of up to 40 bytes, which takes a fortieth of the rounds; every string then goes in once for each
    of its 40 endings, so that windows may start at any byte.
    """
    unit = next(size for size in (40, 8, 4, 2, 1) if width % size == 0)
    words = _words(data, unit)
    owner = np.repeat(np.arange(len(copies)), unit)
    skipped = np.tile(np.arange(unit), len(copies))
    lengths = np.maximum(np.diff(offsets)[owner] - skipped, 0) // unit
    ends = np.cumsum(lengths)
    back = np.repeat(ends, lengths) - np.arange(lengths.sum())
    symbols = words[np.repeat(offsets[1:][owner] - skipped, lengths) - unit * back]
    string, length = sorted_suffixes(symbols, ends, lengths)

    need = width // unit
    long = np.flatnonzero(length >= need)
    string, length = string[long], length[long]
    prefixes = np.lib.stride_tricks.sliding_window_view(symbols.astype(np.int32), need) if len(long) else np.empty((0, need))
    begin, shared = ends[string] - length, np.zeros(len(long) + 1, bool)
    for at in range(1, len(long), 1 << 14):
        some = np.arange(at, min(at + (1 << 14), len(long)))
        shared[some] = (prefixes[begin[some]] == prefixes[begin[some - 1]]).all(axis=1)
    found = shared[:-1] | shared[1:] | (copies[owner[string]] > 1)
    string, length = string[found], length[found]
    return owner[string], np.diff(offsets)[owner[string]] - skipped[string] - unit * length


def _sort_tiles(width: int):
    """Repeated window ranges of the tiles of whole keys; rows arrive sorted by key."""
    def ranges(part: pa.Table) -> pa.RecordBatch:
        data, offsets = flat_bytes(part.column("text").combine_chunks())
        string, start = repeated_starts(data, offsets, part.column("copies").to_numpy(), width)
        order = np.lexsort((start, string))
        string, start = string[order], start[order]
        fresh = np.ones(len(start), bool)
        fresh[1:] = (string[1:] != string[:-1]) | (start[1:] != start[:-1] + 1)
        at = np.flatnonzero(fresh)
        last = np.append(at, len(start))[1:] - 1
        chosen = string[at]
        return pa.RecordBatch.from_arrays([
            pa.array(part.column("key").to_numpy()[chosen]), pa.array(part.column("digest").to_numpy()[chosen]),
            pa.array(start[at].astype(np.int32)), pa.array((start[last] + 1).astype(np.int32))],
            ["key", "digest", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            while len(waiting) > SORT_BATCH:
                keys = waiting.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[SORT_BATCH], "left")) or int(np.searchsorted(keys, keys[SORT_BATCH], "right"))
                if cut == len(keys):
                    break
                yield ranges(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting is not None and len(waiting):
            yield ranges(waiting)
    return run


def _cut_tiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = batch.column("text"), batch.column("wanted")
            for row in range(len(batch)):
                text, rows = texts[row].as_py(), wanted[row].as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([w["key"] for w in rows], pa.int64()), pa.array([w["digest"] for w in rows], pa.int64()),
                    pa.array([w["copies"] for w in rows], pa.int64()),
                    pa.array([text[w["start"]:w["start"] + w["starts"] + width - 1] for w in rows], pa.binary())],
                    ["key", "digest", "copies", "text"])
    return run


def repeated_ranges(texts: DataFrame, width: int = WIDTH, anchors: tuple[int, ...] | None = None,
                    most_tiles: int = MOST_TILES) -> DataFrame:
    """Ranges of window starts (``start`` up to, not including, ``stop``) that are repeated, per text.

    ``texts`` has ``row_a``, ``row_b`` (together the row's key), ``text`` (binary) and ``copies``.
    Ranges of one text can touch or overlap.
    """
    spark = texts.sparkSession
    ship_self(spark)
    anchors = anchors or (max(1, width * 8 // 25), max(1, width * 3 // 4), width)
    tiles = persist_table(spark, texts.mapInArrow(_tile_texts(anchors[0], width), _TILES), "tiles")
    keys = (tiles.groupBy("key").agg(F.sum("copies").alias("seen"), F.max("loops").alias("loops"))
            .where("seen > 1 or loops").select("key"))
    shared = persist_table(spark, tiles.drop("loops").join(keys, "key"), "shared-tiles")
    wanted = (shared.groupBy("key", "digest")
              .agg(F.sum("copies").alias("copies"), F.min(F.struct("row_a", "row_b", "start", "starts")).alias("at"))
              .groupBy("at.row_a", "at.row_b")
              .agg(F.collect_list(F.struct("key", "digest", "copies", F.col("at.start").alias("start"), F.col("at.starts").alias("starts")))
                   .alias("wanted")))
    cut = persist_table(spark, texts.select("row_a", "row_b", "text").join(wanted, ["row_a", "row_b"])
                        .select("text", "wanted").mapInArrow(_cut_tiles(width), f"key bigint, digest bigint, copies bigint, {_TEXT}"), "tile-texts")
    crowded = cut.groupBy("key").count().where(F.col("count") > most_tiles).select("key")
    again = len(anchors) > 1 and bool(crowded.take(1))
    plain = cut.join(crowded, "key", "left_anti") if again else cut
    tasks = max(spark.sparkContext.defaultParallelism, -(-cut.count() // TASK_TILES))
    found = (plain.repartition(tasks, "key").sortWithinPartitions("key", "digest")
             .mapInArrow(_sort_tiles(width), "key bigint, digest bigint, first int, last int"))
    if again:
        hot = cut.join(crowded, "key", "left_semi")
        # a tile is named by its digest and key; both fit the two row columns once folded
        hot = hot.select(F.xxhash64("key", "digest").alias("row_a"), F.hash("digest", "key").alias("row_b"), "text", "copies", "key", "digest")
        inner = repeated_ranges(hot.select("row_a", "row_b", "text", "copies"), width, anchors[1:], most_tiles)
        names = hot.select("row_a", "row_b", "key", "digest").distinct()
        found = found.unionByName(inner.join(names, ["row_a", "row_b"])
                                  .select("key", "digest", F.col("start").alias("first"), F.col("stop").alias("last")))
    return shared.join(found, ["key", "digest"]).select(
        "row_a", "row_b", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last")).alias("stop"))


def covered_bytes(ranges: list[dict], width: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by the windows that start in the ranges, in order."""
    spans: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"] + width - 1) for r in ranges):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    return [(a, b) for a, b in spans]


def with_repeats(docs: DataFrame, width: int = WIDTH, text: str = "text", key: str = "doc_id",
                 most_tiles: int = MOST_TILES) -> DataFrame:
    """``docs`` with ``_repeats``: the ranges of repeated window starts of each text (null if none).

    Every row is a document of its own, so a repeated row repeats its whole text.  Null texts are
    empty and texts under ``width`` bytes hold no repeat by their nature.  All other columns pass through.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    named = docs.withColumns({"_row_a": F.xxhash64(F.col(key), body), "_row_b": F.hash(body)})
    long_enough = named.where(F.octet_length(F.col(text)) >= width).select(
        F.col("_row_a").alias("row_a"), F.col("_row_b").alias("row_b"), body.alias("text"), F.lit(1).cast("bigint").alias("copies"))
    ranges = (repeated_ranges(long_enough, width, most_tiles=most_tiles).distinct()
              .groupBy(F.col("row_a").alias("_row_a"), F.col("row_b").alias("_row_b"))
              .agg(F.collect_list(F.struct("start", "stop")).alias("_repeats")))
    return named.join(ranges, ["_row_a", "_row_b"], "left").drop("_row_a", "_row_b")


def _split(text: pa.Scalar, ranges: pa.Scalar, width: int) -> tuple[int, list[tuple[int, int]], bytes]:
    """Size of a text in bytes, the byte spans to remove and the bytes that stay."""
    body = (text.as_py() or "").encode()
    spans = covered_bytes(ranges.as_py() or [], width)
    edges = [0, *(edge for span in spans for edge in span), len(body)]
    return len(body), spans, b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def removal(width: int = WIDTH):
    """Arrow UDF of (text, repeats): the byte spans to remove and the bytes that stay."""
    kind = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                      ("kept", pa.binary())])

    @F.arrow_udf("struct<n_bytes:bigint,spans:array<struct<start:bigint,stop:bigint>>,kept:binary>")
    def remove(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(texts, repeats, strict=True):
            size, spans, kept = _split(text, ranges, width)
            rows.append({"n_bytes": size, "spans": [{"start": a, "stop": b} for a, b in spans], "kept": kept})
        return pa.array(rows, kind)

    return remove


def without_repeats(docs: DataFrame, width: int = WIDTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; a character cut in half goes too.  Null texts stay null."""
    @F.arrow_udf("string")
    def remaining(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        # in one function, so a task needs one Python process
        return pa.array([_split(body, ranges, width)[2].decode(errors="ignore") for body, ranges in zip(texts, repeats, strict=True)], pa.string())

    kept = remaining(F.col(text).cast("string"), F.col("_repeats"))
    return (with_repeats(docs, width, text, key)
            .withColumn(text, F.when(F.col("_repeats").isNull(), F.col(text)).otherwise(kept)).select(*docs.columns))
