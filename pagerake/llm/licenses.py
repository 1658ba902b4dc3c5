"""Finds licence texts in documents: phrases word by word, whole notices by an exact set-similarity join.

A text block (a paragraph; blank lines part them) matches a template if it holds enough of
the template's word pairs.  All word pairs of the templates are ranked by how many blocks of
the corpus hold them.  A block can only match if it holds one of a template's rarest pairs
(prefix filter), is long enough (length filter), and has enough ranked pairs left after the
first common one (positional filter); only such blocks are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ship_self
from .license_texts import PHRASES, TEMPLATES
from .texts import ASCII_LOWER, SpanHash, mix, runs, slices

#: Share of a template's word pairs that a block must hold.
LEAST = 0.8

_FOUND = "n_words bigint, places array<struct<label string, word bigint>>, " \
         "blocks array<struct<label string, template int, first_word bigint, n_words bigint, containment double>>"

#: 1 for lower-case letters, digits and everything outside ASCII.
_WORD = np.zeros(256, np.uint8)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0D])
_LINE_END = 0x0A


@dataclass
class Words:
    """Word hashes of a run of texts; ``first`` is each text's first word, ``block`` each word's paragraph."""

    hashes: np.ndarray
    first: np.ndarray
    block: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of neighbouring words in one block, and their block."""
        at = np.flatnonzero(self.block[1:] == self.block[:-1])
        return mix(self.hashes[at] * np.uint64(3) + self.hashes[at + 1]), self.block[at]


def words_of(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """(first row, words) of runs of rows."""
    for row, data, offsets in slices(column):
        data = ASCII_LOWER[data]
        starts, ends, first = runs(_WORD[data], offsets)
        solid = np.flatnonzero(~_BLANK[data])
        ends_line = data[solid] == _LINE_END
        gaps = solid[1:][ends_line[1:] & ends_line[:-1]]  # line ends with nothing since the last one
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        paragraph = np.searchsorted(gaps, starts)
        new = np.ones(len(starts), bool)
        new[1:] = (text[1:] != text[:-1]) | (paragraph[1:] != paragraph[:-1])
        yield row, Words(SpanHash(data)(starts, ends), first, np.cumsum(new) - 1)


@dataclass
class Templates:
    """The word pairs of all templates, sorted by hash, and each template's pairs."""

    known: np.ndarray
    pairs: list[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[str]) -> Templates:
        pairs = [np.unique(np.concatenate([words.pairs()[0] for _row, words in words_of(pa.array([" ".join(text.split())]))])) for text in texts]
        return cls(np.unique(np.concatenate([np.empty(0, np.uint64), *pairs])), pairs)

    def held(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which known pairs stand in which blocks: distinct (block, number of the pair)."""
        pairs, block = words.pairs()
        maybe = np.zeros(1 << 16, bool)
        maybe[self.known >> np.uint64(48)] = True
        seen = np.flatnonzero(maybe[pairs >> np.uint64(48)])
        at = np.searchsorted(self.known, pairs[seen])
        hit = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] == pairs[seen]) if len(self.known) else at
        keys = np.unique(block[seen[hit]] * len(self.known) + at[hit])
        return np.divmod(keys, max(len(self.known), 1))


class Index:
    """Finds the templates that blocks hold, given how many blocks hold each known pair."""

    def __init__(self, templates: Templates, frequency: np.ndarray, least: float) -> None:
        self.templates = templates
        self.rank = np.empty(len(frequency), np.int64)
        self.rank[np.lexsort((np.arange(len(frequency)), frequency))] = np.arange(len(frequency))
        self.order = [np.sort(self.rank[np.searchsorted(templates.known, pairs)]) for pairs in templates.pairs]
        self.size = np.array([len(ranks) for ranks in self.order], np.int64)
        self.need = np.maximum(np.ceil(self.size * least - 1e-9).astype(np.int64), 1)
        prefixes = [(rank, template, place) for template, ranks in enumerate(self.order)
                    for place, rank in enumerate(ranks[:len(ranks) - self.need[template] + 1])]
        table = np.array(sorted(prefixes), np.int64).reshape(-1, 3)
        self.starts = np.searchsorted(table[:, 0], np.arange(len(frequency) + 1))
        self.template, self.place = table[:, 1], table[:, 2]

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(block, template, containment) of every match, in the order of blocks."""
        block, number = self.templates.held(words)
        count = max(len(self.rank), 1)
        keys = np.sort(block * count + self.rank[number])
        block, rank = np.divmod(keys, count)
        position = np.arange(len(keys)) - np.searchsorted(block, block)
        left = np.searchsorted(block, block, "right") - np.arange(len(keys)) - 1
        # prefix filter: every template that has this pair among its rarest
        fan = self.starts[rank + 1] - self.starts[rank]
        source = np.repeat(np.arange(len(keys)), fan)
        entry = np.arange(len(source)) - np.repeat(np.cumsum(fan) - fan, fan) + self.starts[rank[source]]
        template = self.template[entry]
        _pair, first = np.unique(block[source] * len(self.size) + template, return_index=True)
        source, entry, template = source[first], entry[first], template[first]
        # length and positional filters
        length = np.bincount(words.block, minlength=1)[block[source]] - 1
        most = 1 + np.minimum(self.size[template] - self.place[entry] - 1, left[source])
        keep = (length >= self.need[template]) & (most >= self.need[template])
        block, template = block[source[keep]], template[keep]
        # compare in full
        sizes = self.size[template]
        wanted = np.repeat(block * count, sizes) + np.concatenate([np.empty(0, np.int64), *[self.order[t] for t in template]])
        at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        common = np.bincount(np.repeat(np.arange(len(template)), sizes), keys[at] == wanted, len(template)) if len(template) else sizes
        whole = common >= self.need[template]
        return block[whole], template[whole], common[whole] / sizes[whole]


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Words of the run at which a phrase starts; a phrase never runs from one text into the next."""
    at = np.flatnonzero(words.hashes[:len(words.hashes) - len(phrase) + 1] == phrase[0])
    for step in range(1, len(phrase)):
        at = at[words.hashes[at + step] == phrase[step]]
    return at[np.searchsorted(words.first, at, "right") == np.searchsorted(words.first, at + len(phrase) - 1, "right")]


def _count_pairs(templates: Templates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(templates.known), np.int64)
        for batch in batches:
            for _row, words in words_of(batch.column(0)):
                total += np.bincount(templates.held(words)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "blocks"])
    return run


def _find(index: Index, labels: Sequence[str], phrases: Mapping[str, np.ndarray]):
    arrow = to_arrow_schema(StructType.fromDDL(_FOUND))

    @F.arrow_udf(StructType.fromDDL(_FOUND))
    def found(column: pa.Array) -> pa.Array:
        parts = []
        for _row, words in words_of(column):
            texts = len(words.first) - 1
            rows = [{"n_words": int(n), "places": [], "blocks": []} for n in np.diff(words.first)]
            for label, phrase in phrases.items():
                at = phrase_places(words, phrase)
                for text, place in zip(np.searchsorted(words.first, at, "right") - 1, at, strict=True):
                    rows[text]["places"].append({"label": label, "word": int(place - words.first[text])})
            for block, template, share in zip(*index.matches(words), strict=True):
                start, end = np.searchsorted(words.block, [block, block + 1])
                text = np.searchsorted(words.first, start, "right") - 1
                rows[text]["blocks"].append({"label": labels[template], "template": int(template), "first_word": int(start - words.first[text]),
                                             "n_words": int(end - start), "containment": float(share)})
            parts.append(pa.RecordBatch.from_pylist(rows, schema=arrow).to_struct_array() if texts else None)
        return pa.concat_arrays([part for part in parts if part is not None] or [pa.array([], pa.struct(list(arrow)))])

    return found


def with_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                  least: float = LEAST, text: str = "text") -> DataFrame:
    """``docs`` with ``_licenses``: the number of words, every place of a phrase, and every block that holds a template.

    ``places`` name the label and the first word (from 0) of each occurrence of a phrase.  ``blocks`` name the template,
    where its block starts, the block's words, and the share of the template's word pairs in it (``least`` or more).
    Templates are a list of (label, text) that travels with the tasks; one of fewer than two words matches nothing.
    Null texts count as empty; all columns and repeated rows pass through, but an earlier ``_licenses`` is replaced.
    """
    ship_self(docs.sparkSession)
    column = F.col(text).cast("string")
    known = Templates.of([body for _label, body in templates])
    counts = docs.select(column.alias("text")).mapInArrow(_count_pairs(known), "pair bigint, blocks bigint").groupBy("pair").agg(F.sum("blocks").alias("blocks"))
    frequency = np.zeros(len(known.known), np.int64)
    for row in counts.collect():  # one row for each word pair of the templates
        frequency[row["pair"]] = row["blocks"]
    spelt = {label: next(words_of(pa.array([phrase])))[1].hashes for label, phrase in phrases.items()}
    return docs.withColumn("_licenses", _find(Index(known, frequency, least), [label for label, _body in templates], spelt)(column))
