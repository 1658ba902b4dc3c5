"""The corpus pipeline and the result columns of the corpus queries, on small tables made up for the tests.

The documents hold nulls, empty texts, copies and extra columns whose names the stages use themselves.
"""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagerake.llm import queries

from . import brute
from .test_corpus_jobs import in_order, prose, rows_of

BENCH = prose(900, 60)
PASSAGE = prose(901, 90)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    found: dict[int, str | None] = {i: prose(i, 60) for i in range(40)}
    # label 0 shouts; 40 and 41 copy 3, 42 is a benchmark item, 43 and 44 share a passage
    found |= {i: prose(i, 60).upper().replace(" ", "!! ") for i in range(100, 130)}
    return found | {40: found[3], 41: found[3], 42: BENCH, 43: prose(43, 40) + PASSAGE, 44: prose(44, 40) + PASSAGE, 45: None, 46: ""}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    place = tmp_path_factory.mktemp("corpus")
    rows = [(key, text, None if key % 11 == 0 else f"s{key % 3}", "en", len(text or ""), 1, "x") for key, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars int, shard int, _found string")
    docs.write.parquet(str(place / "documents.parquet"))
    spark.createDataFrame([(key, int(key < 100)) for key in texts], "doc_id bigint, quality int").write.parquet(str(place / "labels.parquet"))
    spark.createDataFrame([(1, BENCH), (2, None), (10, PASSAGE)], "item_id bigint, text string").write.parquet(str(place / "benchmark.parquet"))
    return str(place)


def test_stages_take_effect_one_after_another(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.persist_table(spark, stage(spark, docs, folder), "stage")
        kept.append({row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()})
        assert set(columns) <= set(docs.columns)
    good, single, cut, clean, mix = kept
    assert not [key for key in good if key >= 100]
    assert set(range(45)) <= set(good)
    assert set(good) - set(single) >= {40, 41} and 3 in single
    assert set(cut) == set(single) and PASSAGE not in cut[43] + cut[44] and cut[5] == texts[5]
    assert set(cut) - set(clean) == {42}
    assert set(mix) <= set(clean)


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_result_columns_match_plain_versions(spark, folder, texts):
    items = [(1, BENCH), (2, None), (10, PASSAGE)]
    want = []
    for key, text in texts.items():
        words, hit, names, bad = brute.contamination(text, items)
        want.append((key, words, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bad))
    assert rows_of(queries.benchmark_overlap(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == in_order(want)
    want = [(key, len((text or "").encode()), removed, spans, hashlib.sha256(left).hexdigest())
            for (key, text), (removed, spans, left) in zip(texts.items(), brute.cut_repeats(list(texts.values())), strict=True)]
    assert rows_of(queries.repeated_substrings(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == in_order(want)
    found = queries.near_duplicates(spark, folder)
    assert rows_of(found, "doc_id", "fingerprint") == in_order([(key, f"{brute.simhash(text):016x}") for key, text in texts.items()])
    mix = queries.source_mixture(spark, folder)
    assert mix.where("taken > 2 * size OR taken < 0").count() == 0
    assert {row["doc_id"]: row["size"] for row in mix.collect()} == {key: len(brute.SPACED_WORD.findall(text or "")) for key, text in texts.items()}
    scores = queries.document_quality(spark, folder).where((F.col("score") < 0) | (F.col("score") > 1) | (F.col("predicted") != (F.col("score") >= 0.3).cast("int")))
    assert scores.count() == 0
