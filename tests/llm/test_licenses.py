"""Licence search against a plain comparison of every paragraph with every template."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pagerake.llm import licenses
from pagerake.llm.license_texts import PHRASES, TEMPLATES

from . import brute
from .test_corpus_jobs import prose


def word_pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:], strict=False))


def plain(text: str | None, templates, least: float) -> tuple:
    words = brute.BENCH_WORD.findall(brute.lower(text))
    places = [(label, at) for label, phrase in PHRASES.items() for at in range(len(words))
              if words[at:at + len(phrase.split())] == phrase.split()]
    blocks, first = [], 0
    for block in re.split(r"\n[ \t\r]*(?=\n)", text or ""):
        own = brute.BENCH_WORD.findall(brute.lower(block))
        for number, (label, body) in enumerate(templates):
            wanted = word_pairs(brute.BENCH_WORD.findall(brute.lower(body)))
            share = len(wanted & word_pairs(own)) / len(wanted) if wanted else 0
            if wanted and share >= least - 1e-12:
                blocks.append((label, number, first, len(own), round(share, 9)))
        first += len(own)
    return len(words), sorted(places), sorted(blocks)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    mit, apache = TEMPLATES[2][1], TEMPLATES[7][1]
    cut = " ".join(mit.split()[:55])
    texts = [None, "", " \n\n ", "License", "All rights\nreserved. ALL RIGHTS RESERVED", "cc", "by", "GNU General Public\n\nLicense, cc-by; CC BY-NC",
             mit, mit.upper(), cut, " ".join(mit.split()[:30]), f"{prose(1, 300)}\n \n{apache}\n\n{mit}\r\n\r\n{prose(2, 50)}", f"{prose(3, 3000)} {mit} {prose(4, 10)}",
             *[body for _label, body in TEMPLATES], "Licensed under CC BY-NC 4.0.\n" * 50, *["Released under the MIT License."] * 9, mit.replace(" ", "\n\n")]
    return [(i if i % 11 else None, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("least", [0.8, 0.5, 1.0])
@pytest.mark.parametrize("templates", [TEMPLATES, [("one", "word"), ("two", "")], []], ids=["given", "too short", "none"])
def test_licenses_match_plain_comparison(spark, rows, least, templates):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"places": F.lit(1), "blocks": F.lit(2), "pair": F.lit(3)})
    got = [(row.doc_id, row._licenses.n_words, sorted(tuple(place) for place in row._licenses.places),
            sorted((*block[:4], round(block[4], 9)) for block in row._licenses.blocks))
           for row in licenses.with_licenses(docs, templates, least=least).collect()]
    want = [(doc_id, *plain(text, templates, least)) for doc_id, text in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert licenses.with_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_report(spark, tmp_path):
    from pagerake.llm import queries

    texts = [(1, "The end. All rights reserved, all rights reserved"), (2, "Released under the MIT License.\nCC BY"), (3, None), (4, "Licensed under CC BY-NC 4.0.")]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {row.doc_id: tuple(row)[1:8] for row in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert got == {1: (8, 2, 2, 5, "reserved", "reserved", 1.0), 2: (7, 1, 5, 5, "cc-by", "cc-by,mit", 1.0), 3: (0, 0, None, None, "", "", 0.0),
                   4: (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0)}
