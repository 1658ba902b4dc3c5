"""Language identification, words first.

A word the model knows counts with its log frequency in every language.  For an
unseen word the model falls back to the character n-grams at each of its places,
from four characters down to one, and takes the longest it knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_self
from .texts import SpanHash, runs

UNKNOWN = "und"
LONGEST = 4
#: Labelled texts the model is fitted on, at most (chosen by a hash of their key), and entries each
#: language keeps of words and of n-grams of each length.
MOST_EXAMPLES = 8_000
MOST_ENTRIES = 8_000
_SLICE_CHARS = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), np.uint8, 0x110000)


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(code points in lower case, word starts, word ends, first word of each text) of runs of rows; words are runs of letters."""
    texts, size = [], 0
    for text in column:
        texts.append((text.as_py() or "").lower())
        size += len(texts[-1])
        if size >= _SLICE_CHARS:
            yield _split(texts)
            texts, size = [], 0
    if texts:
        yield _split(texts)


def _split(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    return codes, *runs(_letters()[codes], offsets)


def _grams(spans: SpanHash, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of all n-grams inside the words."""
    count = np.maximum(ends - starts - size + 1, 0)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - starts, count)
    return place, spans(place, place + size)


def _count(languages: list[str]):
    number = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, row = np.array([number[name.as_py()] for name in batch.column("lang")], np.int64), 0
            for codes, starts, ends, first in _words(batch.column("text")):
                texts = len(first) - 1
                spoken = np.repeat(language[row:row + texts], np.diff(first))
                row += texts
                spans = SpanHash(codes)
                tables = [(0, spans(starts, ends), spoken)]
                for size in range(1, LONGEST + 1):
                    fits = np.maximum(ends - starts - size + 1, 0)
                    tables.append((size, _grams(spans, starts, ends, size)[1], np.repeat(spoken, fits)))
                for size, hashes, owner in tables:
                    for one in np.unique(owner):
                        items, count = np.unique(hashes[owner == one], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(count), size, np.int32)), pa.array(items.view(np.int64)),
                             pa.array(np.full(len(count), one, np.int32)), pa.array(count)],
                            ["size", "item", "language", "seen"])
    return run


class Model:
    """Per table (0 for words, else n-gram length): sorted item hashes and their log frequencies by language."""

    def __init__(self, languages: list[str], counts: pd.DataFrame) -> None:
        self.languages = languages
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        for size in range(LONGEST + 1):
            part = counts[counts["size"] == size]
            items, row = np.unique(part["item"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
            seen = np.full((len(items), len(languages)), 0.1)
            seen[row, part["language"].to_numpy(np.int64)] += part["seen"].to_numpy()
            self.tables.append((items, np.log(seen / seen.sum(axis=0, keepdims=True)).astype(np.float16) if len(items) else seen))

    def _known(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        items, _logs = self.tables[size]
        if not len(items):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(items, hashes), len(items) - 1)
        return items[at] == hashes, at

    def word_scores(self, spans: SpanHash, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log frequencies of different words in every language, up to a constant for each word."""
        scores = np.zeros((len(starts), len(self.languages)))
        known, at = self._known(0, spans(starts, ends))
        scores[known] = self.tables[0][1][at[known]]
        word = np.flatnonzero(~known)
        length = (ends - starts)[word]
        owner = np.repeat(word, length)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length - starts[word], length)
        for size in range(LONGEST, 0, -1):
            fits = place + size <= ends[owner]
            found, at = self._known(size, spans(place[fits], place[fits] + size))
            taken = np.flatnonzero(fits)[found]
            for language in range(len(self.languages)):
                scores[:, language] += np.bincount(owner[taken], self.tables[size][1][at[found], language], len(starts))
            rest = np.ones(len(place), bool)
            rest[taken] = False
            owner, place = owner[rest], place[rest]
        scores[word] /= np.maximum(length, 1)[:, None] / 2  # neighbouring n-grams overlap: a word weighs like two of its places
        return scores

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for every text."""
        names, sure = [], [np.empty(0)]
        for codes, starts, ends, first in _words(column):
            texts = len(first) - 1
            total = np.zeros((texts, len(self.languages)))
            if len(starts) and self.languages:
                spans = SpanHash(codes)
                _hashes, at, again = np.unique(spans(starts, ends), return_index=True, return_inverse=True)
                scores = self.word_scores(spans, starts[at], ends[at])
                owner = np.repeat(np.arange(texts), np.diff(first))
                for language in range(len(self.languages)):
                    total[:, language] = np.bincount(owner, scores[again, language], texts)
            spoken = (np.diff(first) > 0) & bool(self.languages)
            best = total.argmax(axis=1) if self.languages else np.zeros(texts, np.int64)
            names += [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, spoken, strict=True)]
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) if self.languages else np.zeros(texts)
            sure.append(np.where(spoken, share, 0.0))
        return names, np.concatenate(sure)


def fit(examples: DataFrame, most: int = MOST_EXAMPLES, most_entries: int = MOST_ENTRIES) -> Model:
    """A model from at most about ``most`` texts (``doc_id``, ``text``, ``lang``); texts without a language are left out.

    Every language has an equal part of the texts, or all it has, and keeps its ``most_entries`` most frequent items of
    each length, so a common language crowds out no other.
    """
    spark = examples.sparkSession
    ship_self(spark)
    known = examples.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}  # one row for each language
    languages = sorted(sizes)
    shares = spark.createDataFrame([(name, int(min(1.0, most / len(sizes) / count) * (1 << 40))) for name, count in sizes.items()], "lang string, share bigint")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sample = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang")
    counts = (sample.mapInArrow(_count(languages), "size int, item bigint, language int, seen bigint")
              .groupBy("size", "item", "language").agg(F.sum("seen").alias("seen")))
    top = Window.partitionBy("size", "language").orderBy(F.desc("seen"), "item")
    return Model(languages, counts.withColumn("_place", F.row_number().over(top)).where(F.col("_place") <= most_entries).drop("_place").toPandas())


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``_language``: ``lang`` and ``score`` (0 to 1), from the text alone.

    Null texts and texts without a letter are ``und`` with score 0, and so is every text if the model
    learnt no language.  Other columns and repeated rows pass through.
    """
    ship_self(docs.sparkSession)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return docs.withColumn("_language", identify(F.col(text).cast("string")))
