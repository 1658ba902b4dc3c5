"""A corpus pipeline: from raw documents to shards of a training mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, where
``docs`` is what the step before kept and ``folder`` holds the side tables, and
returns the documents it keeps.  ``run`` applies them to the ``documents`` table and
writes every step to the shared folder, so a failed step starts from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagerake.llm import decontamination, mixture, quality, simhash, substrings
from pagerake.plans.common import persist_table
from pagerake.sources.landed import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents the quality classifier rejects; it learns from the labelled documents of the table."""
    documents = read_table(spark, folder, "documents", "doc_id", "text").where(~quality.held_out())
    examples = quality.labelled(documents, read_table(spark, folder, "labels", "doc_id", "quality"), "quality")
    return quality.with_quality(docs, examples).where(F.col("_quality") >= quality.ACCEPT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return simhash.one_per_group(docs).select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts strings of 200 bytes and more that occur more than once; ``n_chars`` follows the new text."""
    cut = substrings.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold too much benchmark text."""
    found = decontamination.with_contamination(docs, read_table(spark, folder, "benchmark", "item_id", "text"))
    return found.where(~F.col("_found.contaminated")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources to their target weights: rows as often as taken, with their shard and place in it."""
    return mixture.mixed(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the mix."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = persist_table(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
