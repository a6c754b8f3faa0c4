"""The corpus operators over whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    byte_bpe, decontamination, packing, permutation_index, quality, secrets, sentence_spans, simhash, suffix_dedup, toxicity, whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels``."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.token_digests(_table(spark, folder, "documents"), ranks_file())


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings that a document before it holds."""
    return suffix_dedup.repeat_report(_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return permutation_index.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from ``labels``."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentence runs that occur earlier in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sentence_spans.without_repeated_spans(docs)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark windows in every document."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return packing.packing_report(_table(spark, folder, "documents"), ranks_file())


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every vector."""
    return whitening.whitening_report(_table(spark, folder, "embeddings"))
