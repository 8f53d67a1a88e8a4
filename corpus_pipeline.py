"""From raw documents to training tokens, in stages that each read what the last one wrote.

Quality first, because it is cheapest and shrinks the rest; repeated lines before
near-duplicate documents, so that shared boilerplate doesn't make documents alike;
benchmark passages after that, on text that stays; tokens last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shift_analytics.llm.decontamination import decontaminate
from shift_analytics.llm.jaccard_join import one_document_per_group
from shift_analytics.llm.line_duplicates import documents_with_new_lines
from shift_analytics.llm.quality import accepted_documents, train_quality_rules
from shift_analytics.llm.staging import stage
from shift_analytics.llm.tokenization import read_ranks, tokenize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return accepted_documents(docs, train_quality_rules(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that resemble an earlier line."""
    return documents_with_new_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_document_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its other columns."""
    return tokenize(docs, read_ranks()).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
