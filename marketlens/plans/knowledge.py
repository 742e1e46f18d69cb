"""Knowledge-base jobs: page sections, the document index with unit vectors, and retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import evaluation, retrieval
from marketlens.sources.versions import job_table
from marketlens.sources.warehouse import Warehouse


def doc_sections(spark: SparkSession, folder: str) -> DataFrame:
    return retrieval.doc_sections(Warehouse(spark, folder).raw("kb_entries"))


def knowledge_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents with their unit vectors in place of the earlier ones."""
    documents = retrieval.knowledge_index_build(Warehouse(spark, folder).raw("kb_entries"))
    return job_table(spark, folder, "knowledge_documents").replace(documents)


def topk_per_kind(spark: SparkSession, folder: str) -> DataFrame:
    return retrieval.topk_per_kind(Warehouse(spark, folder).raw("kb_entries"))


def result_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each answer of the question answerer returned what was expected."""
    return evaluation.result_equivalence(Warehouse(spark, folder).raw("assistant_answers"))


def accuracy_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct answers per difficulty over all evaluation runs."""
    questions = Warehouse(spark, folder).raw("kb_entries").where("kind = 'question'")
    return evaluation.accuracy(result_equivalence(spark, folder), questions)


def text_to_sql_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct answers per evaluation run and difficulty, to see whether the answerer gets better."""
    questions = Warehouse(spark, folder).raw("kb_entries").where("kind = 'question'")
    return evaluation.accuracy(result_equivalence(spark, folder), questions, "run_id")
