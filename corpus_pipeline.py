"""Prepares a document collection for language-model training.

Each stage reads what the one before it kept: texts without a recognisable
language go first, then exact copies, near duplicates and documents that hold
benchmark passages; the rest is encoded as tokens. Every stage's result is
written as Parquet, so a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from basketlens.llm.common import read_table, without
from basketlens.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told; empty texts and texts without
    letters go. The model learns from the labelled documents themselves. If no
    document is labelled, no language can be told and every text with a letter stays."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.select(F.struct("*").alias("row")), model, text="row.text")
    return found.where(F.col("language.lang_pred") != language_id.UNDETERMINED).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Rows without doc_id stay."""
    return without(docs, "doc_id", near_dedup.near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. Rows without doc_id stay."""
    return without(docs, "doc_id", decontaminate.find_passages(docs, read_table(spark, source_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id and input_ids of every document that is left."""
    return bpe.encode_texts(docs, bpe.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
