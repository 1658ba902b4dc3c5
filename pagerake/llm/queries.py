"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels``.

Each takes ``(spark, folder)``, runs one operator over a whole table and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import persist_table
from ..session import new_table_path
from ..sources.landed import read_table
from . import decontamination, embeddings, hard_negatives as negatives, language, licenses, lines, main_text, mixture, quality, simhash, substrings, token_alignment, warc


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = decontamination.with_contamination(docs, read_table(spark, folder, "benchmark", "item_id", "text"))
    items = F.col("_found.items")
    return found.select("doc_id", "_found.n_words", "_found.n_hit", F.size(items).cast("bigint").alias("n_items"),
                        _sha256(F.array_join(items, ",").cast("binary")).alias("items_sha256"), "_found.contaminated", items.alias("items"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    examples = quality.labelled(docs.where(~quality.held_out()), read_table(spark, folder, "labels", "doc_id", "quality"), "quality")
    scored = quality.with_quality(docs, examples)
    return scored.select("doc_id", quality.held_out().alias("held_out"), F.col("_quality").alias("score"),
                         (F.col("_quality") >= quality.ACCEPT).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    mix = mixture.with_mixture(read_table(spark, folder, "documents", "doc_id", "source", "text"))
    return mix.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                      (F.col("_mix.size") * F.size("_mix.shards")).alias("taken"), F.col("_mix.shards").alias("shards"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of each document."""
    docs = substrings.with_repeats(read_table(spark, folder, "documents", "doc_id", "text"))
    cut = docs.select("doc_id", substrings.removal()(F.col("text").cast("string"), F.col("_repeats")).alias("cut"))
    removed = F.aggregate("cut.spans", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select("doc_id", "cut.n_bytes", removed.alias("n_removed"), F.size("cut.spans").cast("bigint").alias("n_spans"),
                      _sha256(F.col("cut.kept")).alias("kept_sha256"), F.col("cut.spans").alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    pages = main_text.with_main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("bigint").alias("n_chars"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.fit(docs.where(~quality.held_out()))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", quality.held_out().alias("held_out"), F.col("_language.lang").alias("lang_pred"), "_language.score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and reports each record."""
    path = new_table_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages", "page_id", "url", "html"), path)
    page, digest = F.udf(warc.page_of, useArrow=True), F.udf(warc.payload_digest, useArrow=True)
    records = persist_table(spark, warc.read_archives(spark, path).select(
        page("id").cast("bigint").alias("page_id"), "id", "refers_to", F.col("kind").alias("record_type"),
        F.octet_length("payload").cast("bigint").alias("bytes"), digest("payload").alias("read")), "archived")
    stored = records.where("record_type = 'response'").select(F.col("id").alias("refers_to"), F.col("bytes").alias("first_bytes"),
                                                              F.col("read").alias("first_read")).distinct()
    full = records.join(stored, "refers_to", "left")
    return full.select("page_id", F.coalesce("bytes", "first_bytes").alias("payload_bytes"), F.coalesce("read", "first_read").alias("payload_digest"),
                       "record_type", page("refers_to").cast("bigint").alias("refers_to"))


def new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that came earlier, and where those lines stood."""
    docs = lines.without_repeated_lines(read_table(spark, folder, "documents", "doc_id", "text"))
    return docs.select("doc_id", "text", F.size("_removed").cast("bigint").alias("n_removed"), F.col("_removed").alias("removed"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of each embedding at a cosine of 0.95 or more."""
    groups = embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings", "vec_id", "embedding"))
    return groups.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def aligned_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document.

    ``vocabularies`` is the folder of the two files; the environment variable TOKENIZER_DIR names it by default.
    """
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    docs, _pairs = token_alignment.align(
        read_table(spark, folder, "documents", "doc_id", "text"), os.path.join(vocabularies, "byte_bpe_50k.json"),
        os.path.join(vocabularies, "piece_bpe_32k.model"), digest=True)
    return docs.select("doc_id", *[F.col(f"_aligned.{name}") for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
                       F.col("_aligned.groups").alias("groups_sha256"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one vector in a hundred, against all vectors; one label in seven is moved on, as wrong labels to find."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    docs = licenses.with_licenses(read_table(spark, folder, "documents", "doc_id", "text"))
    found = docs.select("doc_id", "_licenses.*")
    places, named, quoted = F.col("places.word"), F.col("places.label"), F.col("blocks.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"), "blocks")
