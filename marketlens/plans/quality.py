"""Data-quality jobs on the raw tables (report only) and the raw load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.session import state_dir
from marketlens.sources.raw_load import load_raw
from marketlens.sources.versions import job_table
from marketlens.sources.warehouse import Warehouse


def raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight raw tables into a new raw layer under the session's checkpoint folder."""
    return load_raw(spark, folder, state_dir(spark, "raw_layer", folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(Warehouse(spark, folder).raw)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(Warehouse(spark, folder).raw)


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_uniqueness(Warehouse(spark, folder).raw)


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_orphans(Warehouse(spark, folder).raw)


def string_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.string_length_violations(Warehouse(spark, folder).raw)


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(Warehouse(spark, folder).raw)


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_share(Warehouse(spark, folder).raw)


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_coverage(Warehouse(spark, folder).raw)


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.entity_counts(Warehouse(spark, folder).raw)


def payment_item_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payment_item_mismatch(Warehouse(spark, folder).raw)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_name_variants(Warehouse(spark, folder).raw)


def monthly_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the monthly KPIs with the raw rows; the table monthly_crosscheck_result says whether all months agree."""
    w = Warehouse(spark, folder)
    months = job_table(spark, folder, "monthly_crosscheck").replace(quality.monthly_crosscheck(w.mart, w.raw))
    wrong = F.count(F.when(~(F.col("orders_match") & F.col("revenue_match")), 1))
    job_table(spark, folder, "monthly_crosscheck_result").replace(months.agg(
        F.count("*").alias("months"), wrong.alias("months_that_differ"), (wrong == 0).alias("passed")))
    return months
