"""Jobs on persons: cohorts, repeat behaviour, funnel and the business-impact inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customers
from marketlens.sources.versions import job_table
from marketlens.sources.warehouse import Warehouse


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(Warehouse(spark, folder).mart)


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_matrix(Warehouse(spark, folder).mart)


def repeat_customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customer_summary(Warehouse(spark, folder).mart)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_summary(Warehouse(spark, folder).mart)


def customer_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_monthly(Warehouse(spark, folder).mart)


def returning_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return customers.returning_revenue_share(Warehouse(spark, folder).mart)


def repeat_by_first_category(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_by_first_category(Warehouse(spark, folder).mart)


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_value(Warehouse(spark, folder).mart)


def second_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    return customers.second_order_gap(Warehouse(spark, folder).mart)


def true_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return customers.true_return_rate(Warehouse(spark, folder).mart)


def impact_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return customers.impact_inputs(Warehouse(spark, folder).mart)


def impact_sizing(spark: SparkSession, folder: str) -> DataFrame:
    return customers.impact_sizing(Warehouse(spark, folder).mart)


def order_funnel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.order_funnel_monthly(Warehouse(spark, folder).mart)


def funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return customers.funnel_conversion(Warehouse(spark, folder).mart)


def approx_active_buyers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_active_buyers_monthly(Warehouse(spark, folder).mart)


def active_buyers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches of the active buyers, and count them per week, month, quarter and year from these."""
    w = Warehouse(spark, folder)
    sketches = job_table(spark, folder, "daily_buyer_sketches").replace(customers.daily_buyer_sketches(w.mart))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(w.settings.window_start), F.lit(w.settings.last_window_day))).alias("day"))
    unit = F.explode(F.array(*[F.struct(F.lit(u).alias("period"), F.date_trunc(u, "day").cast("date").alias("start")) for u in (
        "week", "month", "quarter", "year")])).alias("p")
    periods = days.select("day", unit).groupBy("p.period", "p.start").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return customers.active_buyers_between(sketches, periods.drop("start"))


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_delivery_quantiles(Warehouse(spark, folder).mart)
