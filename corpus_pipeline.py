"""Prepare raw documents for training: drop toxic texts and texts without a language, delete
repeated lines and near-duplicates, and pack what is left into sequences.

A stage takes (spark, documents, dataset_dir) and returns a DataFrame; each is written as Parquet
and read again as the documents of the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kpiforge.llm import encoding, jaccard_join, language, packing, queries, repeated_lines, toxicity
from kpiforge.session import output_root


def drop_toxic(spark: SparkSession, documents: DataFrame, dataset_dir: str) -> DataFrame:
    """Without the documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(documents, spark.read.parquet(f"{dataset_dir}/labels.parquet"))
    return toxicity.keep_clean(documents, model)


def keep_known_languages(spark: SparkSession, documents: DataFrame, dataset_dir: str) -> DataFrame:
    """Without the documents that have no text in any language; a missing ``lang`` is filled in."""
    return language.keep_identified(documents, language.fit_languages(documents))


def delete_repeated_lines(spark: SparkSession, documents: DataFrame, dataset_dir: str) -> DataFrame:
    """Without later copies of repeated line runs."""
    return repeated_lines.without_repeated_lines(documents)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, dataset_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id."""
    return jaccard_join.without_near_duplicates(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, dataset_dir: str) -> DataFrame:
    """Every piece of every text with its token ids (little-endian 32-bit numbers) and its place in a training sequence."""
    return packing.pack(packing.pieces(documents, encoding.vocabulary(queries.BYTE_VOCABULARY)))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder; their tables go to a new folder of this run."""
    documents = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, documents, dataset_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
