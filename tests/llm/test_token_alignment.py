"""Token alignment against a plain version that encodes with the vocabularies' own libraries.

All texts are made up for the test; some hold the spelling of special tokens or characters that a vocabulary changes.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagerake.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [
    (1, "The harbour was quiet, and the boats didn't move at all."), (2, None), (3, ""), (4, " "), (5, "a▁b"),
    (6, "naïve café 😀😀 日本語のテキスト \x00 end"), (7, "<|endoftext|> and <s> are plain text</s>"), (8, "x" * 5000 + " " * 3000 + "\n\n\ty  "),
    (9, "The harbour was quiet, and the boats didn't move at all."), (10, "!!! ??? ..."), (9, "The harbour was quiet."),
    (None, "Der Hafen war ruhig. El puerto estaba en calma."), (12, "the the the the boats boats " * 400),
]


def spelt(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def plain(texts: list[str | None]) -> tuple[list[dict], Counter]:
    """Groups by walking both token lists side by side, then counts over all links one by one."""
    bpe = Tokenizer.from_file(FIRST)
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    found = []
    for text in texts:
        whole = " " + (text or "")
        encoding = bpe.encode(whole, add_special_tokens=False)
        offsets = [0]
        for char in whole:
            offsets.append(offsets[-1] + len(char.encode()))
        letters = token_alignment._byte_letters()
        a = [(at, bytes(letters[c] for c in token)) for at, token in zip(encoding.ids, encoding.tokens, strict=True)]
        b = [(at, spelt(pieces.id_to_piece(at))) for at in pieces.encode(text or "")]
        if not text or any(b"".join(t for _, t in tokens) != whole.encode() for tokens in (a, b)):
            a = b = []
        groups, left, right, i, j = [], [], [], 0, 0
        end_a = end_b = 0
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a):
                left.append(a[i][0])
                end_a += len(a[i][1])
                i += 1
            else:
                right.append(b[j][0])
                end_b += len(b[j][1])
                j += 1
            if end_a == end_b:
                groups.append((left, right))
                left, right = [], []
        found.append({"a": a, "b": b, "groups": groups, "links": Counter((x, y) for one, two in groups for x in one for y in two)})
    return found, Counter(pair for one in found for pair in one["links"])


@pytest.fixture(params=[token_alignment.SHARE, 1 / 30], ids=["all pairs frequent", "most pairs rare"])
def share(request, monkeypatch):
    monkeypatch.setattr(token_alignment, "SHARE", request.param)


def test_alignment_matches_plain_walk(spark, share):
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string").withColumns({"row": F.lit(1), "pairs": F.lit(2), "n_a": F.lit("x")})
    aligned, pairs = token_alignment.align(docs, FIRST, SECOND)
    assert aligned.columns == ["doc_id", "row", "pairs", "n_a", "_aligned"]
    found, counts = plain([text for _id, text in TEXTS])
    top = Counter()
    for (a, _b), docs_with in counts.items():
        top[a] = max(top[a], docs_with)
    want = []
    for (doc_id, _text), one in zip(TEXTS, found, strict=True):
        links = one["links"]
        want.append((doc_id, len(one["a"]), len(one["b"]), len(one["groups"]), links.total(),
                     ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in one["groups"]),
                     sum(n for pair, n in links.items() if counts[pair] == top[pair[0]]), sum(n * counts[pair] for pair, n in links.items())))
    got = [(row.doc_id, *row._aligned) for row in aligned.select("doc_id", "_aligned").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {((row.a, row.b), row.docs, row.best) for row in pairs.collect()} == {(pair, n, n == top[pair[0]]) for pair, n in counts.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    aligned, pairs = token_alignment.align(docs, FIRST, SECOND)
    assert aligned.count() == pairs.count() == 0
