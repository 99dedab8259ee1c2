"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenize documents.

``STAGES`` lists the steps in order. Each takes the session, the documents left so far and the
table folder. Each result is written to the shared folder before the next step reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from isoterma.llm.decontamination import drop_contaminated
from isoterma.llm.grouping import shared_folder
from isoterma.llm.language import drop_unidentified, train_language_model
from isoterma.llm.lines import drop_repeated_lines
from isoterma.llm.minhash import drop_near_duplicates
from isoterma.llm.tokens import decode_documents, default_tokenizer, encode_documents, token_digests


def identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents mostly in languages that the corpus has labels for."""
    return drop_unidentified(docs, train_language_model(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that earlier documents have."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token counts of the documents, and digests of their ids and decoded text."""
    tokenizer = default_tokenizer()
    return token_digests(decode_documents(encode_documents(docs, tokenizer), tokenizer))


STAGES = [
    ("language", identified),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return STAGES[-1][1](spark, docs, tables)
