"""Prepare a document collection for training: from raw documents to token ids.

Documents that are in no known language go, of exact copies and of near copies one stays,
sources are mixed so that small ones weigh more, and what is left is encoded. Every stage
reads what its predecessor wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from revmine.llm import bpe, exact, jaccard, language, mixing
from revmine.llm.tables import documents
from revmine.session import freed_after, materialize

ROW = "_row"  # a number of its own for each row, as a doc_id may be null or occur more than once


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in none of the languages that ``lang`` names, and number the rest.

    The numbers are written with the texts, so that later stages need no numbered copy of their own.
    """
    return language.keep_identified(docs, language.train_filters(docs)).withColumn(ROW, F.monotonically_increasing_id())


def _keep_one_row(docs: DataFrame, classes: Callable[[DataFrame], DataFrame], best: Column) -> DataFrame:
    """Of each class of texts keep the ``best`` row. Rows without a number are written with one first."""
    numbered = docs if ROW in docs.columns else materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    found = classes(numbered.select(F.col(ROW).alias("doc_id"), "text")).withColumnRenamed("doc_id", ROW)
    with freed_after(docs.sparkSession):
        members = materialize(found.join(numbered.select(ROW, "doc_id"), ROW), "members")
    chosen = members.groupBy("class").agg(best.alias("best")).select(f"best.{ROW}")
    with freed_after(docs.sparkSession):  # written first: when few rows go, Spark sees it and no text is shuffled
        others = materialize(members.join(chosen, ROW, "left_anti").select(ROW), "others")
    return numbered.join(others, ROW, "left_anti").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    return _keep_one_row(docs, lambda rows: exact.exact_groups(rows).select("doc_id", F.col("text_sha256").alias("class")),
                         F.max(F.struct("doc_id", ROW)))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar wording, keep the one with the smallest doc_id."""
    return _keep_one_row(docs, lambda rows: jaccard.similar_texts(rows).select("doc_id", F.col("component_id").alias("class")),
                         F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents by their source's rate and shuffle them."""
    docs = docs.drop(ROW)
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document: doc_id, source, ids, n_tokens."""
    return bpe.encode_texts(docs, keep=("source",)).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_copy),
    ("near deduplication", keep_one_near_copy),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
