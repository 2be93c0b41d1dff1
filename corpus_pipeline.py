"""Turns raw documents into packed training sequences, in four stages.

Each stage works on all documents that the one before it kept. Its result is
written as Parquet and read again, so a failed run repeats one stage at most.
All stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapforge.llm.common import saved, table
from lapforge.llm.decontamination import find_benchmark_text
from lapforge.llm.language import UNKNOWN, LanguageModel, fit_languages, predicted_language
from lapforge.llm.near_duplicates import near_duplicates
from lapforge.llm.packing import pack_documents
from lapforge.session import small_batches


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that have no ``lang``, and drop those in none.

    In no language is a text that is null or has no letter.
    """
    model = fit_languages(docs.where(F.col("lang").cast("string") != UNKNOWN))
    if not model.families:  # no labels to learn from: every text with a letter is in some language
        model = LanguageModel({"any": ["any"]}, {})
    judged = docs.withColumn("lang_pred_", predicted_language(spark, model)["lang_pred"]).where(F.col("lang_pred_") != UNKNOWN)
    learned = F.when(F.col("lang_pred_").isin([lang for langs in model.families.values() for lang in langs if model.machines]), F.col("lang_pred_"))
    with small_batches(spark):
        return saved(judged.withColumn("lang", F.coalesce("lang", learned)).select(*docs.columns), "documents-in-a-language")


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """The documents with a number of their own in ``row``, as ids may be missing or repeated.

    They are written, so that a number means the same document each time they are read.
    """
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), label)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A document without an id stays only if no other in its group has one.
    """
    rows = numbered(docs, "numbered-documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    others = saved(groups.where("row != component_id"), "group-members")
    members = others.union(others.select("component_id", "component_id").distinct()).join(rows.select("row", "doc_id"), "row")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("bigint"), "row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    copies = members.select("row").join(first, "row", "left_anti")
    return rows.join(copies, "row", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = numbered(docs, "numbered-documents")
    found = find_benchmark_text(rows.select(F.col("row").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in training sequences."""
    # Python workers live on after a stage, with the words that they keep
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remember=250_000)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
