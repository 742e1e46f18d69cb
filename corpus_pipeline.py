"""Prepares documents for training in five stages, each written to the shared folder before the next.

Toxic documents go, one document of each group of near copies stays, documents that hold benchmark items
go, secrets are masked, and what is left is encoded as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, decontaminate, near_copies, secrets, toxicity
from marketlens.llm.common import read, saved
from marketlens.llm.queries import vocabulary, with_toxicity
from marketlens.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold of their language."""
    scored, network = with_toxicity(docs, read(spark, sf_dir, "labels"), *docs.columns)
    return scored.where(~toxicity.is_toxic(network)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask and ``n_chars`` counted anew where there were any."""
    found = secrets.scan(docs, work_dir(spark, "secret-ledger"))
    masked = found.withColumn("text", secrets.masked(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def with_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids instead of text."""
    return bpe.encode(docs, vocabulary()).drop("text", "n_chars").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("secrets", with_masked_secrets),
    ("token_ids", with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
