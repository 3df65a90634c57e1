"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns a frame; `run` writes it as Parquet and reads it
again as the next stage's input. All stages but the last keep the columns of `documents`.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.decontamination import benchmark_leaks
from lifelens.llm.encoding import encode_texts
from lifelens.llm.frames import bound_batches, row_key, stored, table
from lifelens.llm.languages import UNKNOWN, held_out, identify_language, language_profiles
from lifelens.llm.passages import remove_repeated_passages
from lifelens.llm.similar import similar_documents


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a language can be recognised; texts that are null or hold no letter go."""
    bound_batches(spark)
    profiles = language_profiles(docs.where(~held_out(2, 4)))
    return identify_language(docs, profiles).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and one of each repeated row.

    Documents are told apart by id and text, so two texts under one id, or texts without an id, are
    judged on their own. Only the few keys that go or recur meet the texts.
    """
    bound_batches(spark)
    groups = similar_documents(docs.select(row_key().alias("doc_id"), "text")).where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    again = docs.groupBy(row_key().alias("again")).count().where("count > 1").select("again")
    stay = docs.join(groups, row_key() == F.col("copy"), "left_anti")
    once = stay.join(again, row_key() == F.col("again"), "left_semi").dropDuplicates(["doc_id", "text"])
    return stay.join(again, row_key() == F.col("again"), "left_anti").unionByName(once)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 20 words or more that an earlier document holds; those left without a word go."""
    bound_batches(spark)
    out = remove_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    out = out.where(~changed | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark text, re-parameterised ones included."""
    bound_batches(spark)
    leaks = benchmark_leaks(docs, table(spark, folder, "benchmark")).select(F.col("key").alias("leak")).distinct()
    return docs.join(leaks, row_key() == F.col("leak"), "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    bound_batches(spark)
    return encode_texts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select("doc_id", "ids")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("token encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
