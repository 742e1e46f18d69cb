"""Business-question jobs over the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import questions
from marketlens.sources.warehouse import Warehouse

BLACK_FRIDAY_2017 = dt.date(2017, 11, 24)


def revenue_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return questions.revenue_by_payment_type(Warehouse(spark, folder).mart)


def top_states_by_revenue(spark: SparkSession, folder: str, year: int | None = 2018, k: int = 3) -> DataFrame:
    return questions.top_states_by_revenue(Warehouse(spark, folder).mart, year, k)


def top_states_by_orders(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return questions.top_states_by_orders(Warehouse(spark, folder).mart, k)


def best_growth_month(spark: SparkSession, folder: str) -> DataFrame:
    return questions.best_growth_month(Warehouse(spark, folder).mart)


def black_friday_totals(spark: SparkSession, folder: str, day: dt.date = BLACK_FRIDAY_2017) -> DataFrame:
    return questions.day_totals(Warehouse(spark, folder).mart, day)


def orders_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return questions.orders_by_weekday(Warehouse(spark, folder).mart)


def daily_revenue_week(spark: SparkSession, folder: str, start: dt.date = dt.date(2018, 3, 1)) -> DataFrame:
    return questions.daily_revenue_week(Warehouse(spark, folder).mart, start)


def cohort_curve(spark: SparkSession, folder: str, cohort: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    return questions.cohort_curve(Warehouse(spark, folder).mart, cohort)


def late_vs_ontime_scores(spark: SparkSession, folder: str) -> DataFrame:
    return questions.late_vs_ontime_scores(Warehouse(spark, folder).mart)


def busiest_month(spark: SparkSession, folder: str) -> DataFrame:
    return questions.busiest_month(Warehouse(spark, folder).mart)


def sellers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return questions.sellers_by_state(Warehouse(spark, folder).raw("sellers"))
