"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text, each at its own places.  Where both end a
token at the same byte, the text is cut into groups, and all tokens of one
tokenizer in a group belong to all tokens of the other there.  How many documents
hold two ids linked tells which token stands for which (to move embeddings or scores
from one vocabulary to another).

Tasks work on Arrow arrays: token lists are flattened, byte ends are running sums
that start again with every document, and hash joins on (document, end) find the
common ends.  Each task counts its id pairs before Spark adds the counts up.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..plans.common import persist_table
from ..session import ship_self
from .texts import flat_bytes

#: Text that is tokenized and aligned at once; one document is never split.
SLICE_BYTES = 1 << 20
#: Groups with more links than this are counted by distinct ids first.
WIDE = 64
#: Id pairs whose counts travel to every task: those that hold more than this share of all links between ids and documents.
SHARE = 1 / (1 << 19)
#: Distinct pairs that a task counts before it hands them to Spark.
COUNTED_AT_ONCE = 1 << 21

#: How byte-level vocabularies split text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
_PAIRS = "pairs array<bigint>, times array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """Encodes a text to ids; ``tokens`` holds the bytes of every id."""

    encode: object
    tokens: pa.Array

    @functools.cached_property
    def sizes(self) -> pa.Array:
        return pc.cast(pc.binary_length(self.tokens), pa.int64())


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


@functools.cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary (a ``tokenizers`` JSON file whose ids follow the order of its merges)."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        document = json.load(file)
    model, words = document["model"], document["pre_tokenizer"]
    ids = model["vocab"]
    merged = [ids["".join(pair) if isinstance(pair, list) else pair.replace(" ", "", 1)] for pair in model["merges"]]
    if document["normalizer"] or words["type"] != "ByteLevel" or words["add_prefix_space"] or merged != sorted(merged):
        raise ValueError(f"{path} is no plain byte-level vocabulary with ids in the order of its merges")
    letters = _byte_letters()
    special = {token["id"] for token in document["added_tokens"] if token["special"]}
    ranks = {bytes(letters[letter] for letter in token): at for token, at in ids.items() if at not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, at in ranks.items():
        tokens[at] = token
    return Vocabulary(lambda texts: [encoding.encode_to_numpy(" " + text) for text in texts], pa.array(tokens, pa.binary()))


@functools.cache
def pieces(path: str) -> Vocabulary:
    """A SentencePiece vocabulary that puts a space before every text; ``<0xHH>`` pieces are single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(at)[3:-1], 16)]) if model.is_byte(at)
              else model.id_to_piece(at).replace("▁", " ").encode() for at in range(model.get_piece_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pa.array(tokens, pa.binary()))


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values)


def _encoded(vocabulary: Vocabulary, texts: list[str]) -> pa.ListArray:
    found = [np.asarray(ids, np.int32) for ids in vocabulary.encode(texts)]
    return _lists(pa.array(np.concatenate(found)), np.array([len(ids) for ids in found]))


def _joined(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each document's tokens, end to end."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pc.take(tokens, ids.values)), b"")


def _ends(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Table:
    """Document, id, byte end and place of every token."""
    doc, token = pc.list_parent_indices(ids), pc.list_flatten(ids)
    total = np.append(0, pc.cumulative_sum(pc.take(vocabulary.sizes, token)).to_numpy(zero_copy_only=False)).astype(np.int64)
    before = total[ids.offsets.to_numpy()[:-1]]
    return pa.table({"doc": doc, "id": token, "end": total[1:] - before[doc.to_numpy()], "at": np.arange(len(token))})


def _numbered(places: pa.ChunkedArray, size: int) -> np.ndarray:
    """The group of every token: how many common ends lie before it."""
    cut = np.zeros(size, np.int64)
    cut[places.to_numpy()] = 1
    return np.cumsum(cut) - cut


def _weighed(group: np.ndarray, ids: pa.ChunkedArray, wide: np.ndarray, name: str) -> pa.Table:
    """Ids by group with how often they stand there; only wide groups are worth counting first."""
    table = pa.table({"group": group, name: ids, f"n_{name}": np.ones(len(group), np.int64)})
    many = wide[group]
    if not many.any():
        return table
    counted = table.filter(pa.array(many)).group_by(["group", name], use_threads=False).aggregate([(f"n_{name}", "sum")])
    return pa.concat_tables([table.filter(pa.array(~many)), counted.rename_columns(["group", name, f"n_{name}"])])


def _aligned(texts: list[str], first: Vocabulary, second: Vocabulary, digest: bool) -> pa.Table:
    """One row per text: token, group and link counts, the groups, and the distinct id pairs with their links."""
    a, b = _encoded(first, texts), _encoded(second, texts)
    whole = pa.array([b" " + text.encode() if text else None for text in texts], pa.binary())
    same = pc.fill_null(pc.and_(pc.equal(_joined(a, first.tokens), whole), pc.equal(_joined(b, second.tokens), whole)), False)
    if not pc.all(same).as_py():  # such texts have no tokens
        keep = same.to_numpy(zero_copy_only=False)
        a, b = (_lists(pc.filter(ids.values, pa.array(np.repeat(keep, np.diff(ids.offsets)))), np.diff(ids.offsets) * keep) for ids in (a, b))
    left, right = _ends(a, first), _ends(b, second)
    cuts = left.select(["doc", "end", "at"]).join(right.select(["doc", "end", "at"]), ["doc", "end"], join_type="inner",
                                                  right_suffix="_b", use_threads=False)
    group_a, group_b = _numbered(cuts["at"], len(left)), _numbered(cuts["at_b"], len(right))
    size_a, size_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    doc_of = np.empty(len(cuts), np.int64)
    doc_of[group_a] = left["doc"].to_numpy()
    groups = np.bincount(doc_of, minlength=len(texts))
    links = np.add.reduceat(np.append(size_a * size_b, 0), np.append(0, np.cumsum(groups))[:-1]) * (groups > 0)

    wide = size_a * size_b > WIDE
    pairs = _weighed(group_a, left["id"], wide, "a").join(_weighed(group_b, right["id"], wide, "b"), "group", join_type="inner", use_threads=False)
    pairs = pa.table({
        "doc": doc_of[pairs["group"].to_numpy()],
        "pair": (pairs["a"].to_numpy().astype(np.int64) << 32) | pairs["b"].to_numpy(),
        "times": pc.multiply(pairs["n_a"], pairs["n_b"]),
    }).group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by([("doc", "ascending"), ("pair", "ascending")])
    distinct = np.bincount(pairs["doc"].to_numpy(), minlength=len(texts))

    def spelt(ids: pa.ListArray, sizes: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
        numbers = pc.take(_numbers(len(vocabulary.tokens)), ids.values)
        return pc.binary_join(_lists(numbers, sizes), ",")

    text = pc.binary_join(_lists(pc.binary_join_element_wise(spelt(a, size_a, first), spelt(b, size_b, second), "|"), groups), ";")
    if digest:
        text = pa.array([hashlib.sha256(one.encode()).hexdigest() if one else "" for one in text.to_pylist()])
    return pa.table({
        "n_a": np.diff(a.offsets).astype(np.int64), "n_b": np.diff(b.offsets).astype(np.int64), "n_groups": groups, "n_links": links, "groups": text,
        "pairs": _lists(pairs["pair"].combine_chunks(), distinct),
        "times": _lists(pc.cast(pairs["times_sum"].combine_chunks(), pa.int32()), distinct),
    })


@functools.cache
def _numbers(count: int) -> pa.Array:
    return pc.cast(pa.array(np.arange(count)), pa.string())


def _align_batches(first: str, second: str, digest: bool, schema: StructType):
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_level(first), pieces(second)
        for batch in batches:
            _data, offsets = flat_bytes(batch.column("text"))
            row = 0
            while row < batch.num_rows:
                last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
                part = batch.slice(row, last - row)
                found = _aligned([text or "" for text in part.column("text").to_pylist()], *vocabularies, digest)
                columns = {"doc": part.column("doc"), "row": part.column("row"), **dict(zip(found.column_names, found.columns, strict=True))}
                yield from pa.table([columns[name] for name in arrow.names], names=arrow.names).cast(arrow).combine_chunks().to_batches()
                row = last
    return run


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per id pair, counted within the task."""
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        counted = pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("docs", "sum")])
        return counted.rename_columns(["pair", "docs"])

    size = 0
    for batch in batches:
        pair = pc.list_flatten(batch.column("pairs"))
        held.append(pa.table({"pair": pair, "docs": np.ones(len(pair), np.int64)}))
        size += len(pair)
        if size > 2 * COUNTED_AT_ONCE:
            held = [merged()]
            size = len(held[0])
            if size > COUNTED_AT_ONCE:
                yield from held[0].combine_chunks().to_batches()
                held, size = [], 0
    if held:
        yield from merged().combine_chunks().to_batches()


def _look_up(known, schema: StructType):
    """Adds up the counts of each document's frequent pairs and hands on its other pairs."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = known.value
        for batch in batches:
            lists = batch.column("pairs")
            doc, pair = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
            times = pc.list_flatten(batch.column("times")).to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            hit = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            total, most = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(total, doc[hit], times[hit] * docs[at[hit]])
            np.add.at(most, doc[hit], times[hit] * best[at[hit]])
            rest = np.bincount(doc[~hit], minlength=batch.num_rows)
            columns = {name: batch.column(name) for name in batch.schema.names} | {
                "count_sum": pa.array(total), "n_best": pa.array(most),
                "pairs": _lists(pa.array(pair[~hit]), rest), "times": _lists(pa.array(times[~hit].astype(np.int32)), rest)}
            yield from pa.table([columns[name] for name in arrow.names], names=arrow.names).cast(arrow).to_batches()
    return run


def align(docs: DataFrame, first: str, second: str, text: str = "text", digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Aligns a byte-level vocabulary (the file ``first``) with a SentencePiece model (the file ``second``).

    Both files must be readable on every executor.  Returns two tables:

    * the documents with all their columns but the text, and ``_aligned``: ``n_a`` and ``n_b`` tokens, ``n_groups``,
      ``n_links`` (pairs of token occurrences in one group), ``groups`` (``a1,a2|b1;a3|b2,b3``, or its SHA-256 with
      ``digest``), ``n_best`` (links to the id that most documents link with the first vocabulary's id, ties included)
      and ``count_sum`` (over all links: how many documents hold the two ids linked);
    * the id pairs: ``a``, ``b``, ``docs`` (documents that hold them linked) and ``best``.

    Texts that are null or empty, or that a vocabulary changes (so its tokens do not spell the text), have no tokens:
    all numbers are 0 and ``groups`` is empty.  Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    ship_self(spark)
    others = [name for name in docs.columns if name not in (text, "_aligned")]
    source = docs.select(F.struct(*others).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text"))
    schema = StructType(source.drop("text").schema.fields + StructType.fromDDL(f"{_COUNTS}, {_PAIRS}").fields)
    found = persist_table(spark, source.mapInArrow(_align_batches(first, second, digest, schema), schema), "aligned")

    counted = found.select("pairs").mapInArrow(_count_batches, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counted = persist_table(spark, counted.withColumn("a", F.shiftright("pair", 32)), "id-pairs")
    top = counted.groupBy("a").agg(F.max("docs").alias("top"))  # one row per id of the first vocabulary
    pairs = counted.join(F.broadcast(top), "a").select("pair", "a", F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "docs",
                                                       (F.col("docs") == F.col("top")).alias("best"))

    held = counted.agg(F.sum("docs")).first()[0] or 0
    frequent = F.col("docs") > int(held * SHARE)  # at most 1 / SHARE pairs, whatever the number of documents
    table = pairs.where(frequent).select("pair", "docs", F.col("best").cast("bigint").alias("best")).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(table[name].to_numpy() for name in ("pair", "docs", "best")))
    schema = StructType(found.schema.fields + StructType.fromDDL("count_sum bigint, n_best bigint").fields)
    looked_up = persist_table(spark, found.mapInArrow(_look_up(known, schema), schema), "aligned-counts")

    rest = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rest = (rest.join(pairs.where(~frequent), rest["pairs"] == pairs["pair"]).groupBy("row")
            .agg(F.sum(F.col("times") * F.col("docs")).alias("more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best")))
    numbers = [F.col(name) for name in ("n_a", "n_b", "n_groups", "n_links", "groups")]
    result = looked_up.drop("pairs", "times").join(rest, "row", "left").select("doc.*", F.struct(
        *numbers, (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum")).alias("_aligned"))
    return result, pairs.drop("pair")
