"""Anomaly detection jobs and the root-cause tables built on the anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import anomaly, kpi, rootcause
from marketlens.sources.versions import job_table
from marketlens.sources.warehouse import Warehouse

BLACK_FRIDAY_2017 = dt.date(2017, 11, 24)


def rolling_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.rolling_zscore(Warehouse(spark, folder).mart).drop("kpi_order")


def flat_baseline_days(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.flat_baseline_days(Warehouse(spark, folder).mart)


def iqr_flags(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.iqr_flags(Warehouse(spark, folder).mart)


def most_extreme_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.most_extreme_kpi(Warehouse(spark, folder).mart)


def isolation_forest_days(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.isolation_forest_days(Warehouse(spark, folder).mart)


def anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Find the anomalies and write them in place of the earlier ones."""
    return job_table(spark, folder, "anomalies").replace(anomaly.anomaly_detection(Warehouse(spark, folder).mart))


def anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.anomaly_counts(anomaly.anomaly_detection(Warehouse(spark, folder).mart))


def _top_anomaly(anomalies: DataFrame):
    return anomalies.orderBy(F.abs("z_score").desc(), "anomaly_date", "kpi").select(
        "anomaly_date", "kpi").first()


def anomaly_context(spark: SparkSession, folder: str, day=None, kpi: str | None = None) -> DataFrame:
    """Series around an anomaly; by default the anomaly with the largest absolute z-score."""
    m = Warehouse(spark, folder).mart
    if day is None or kpi is None:
        top = _top_anomaly(anomaly.anomaly_detection(m))
        day, kpi = (top["anomaly_date"], top["kpi"]) if top else (BLACK_FRIDAY_2017, "orders")
    return anomaly.anomaly_context(m, day, kpi)


def anomaly_selection(spark: SparkSession, folder: str, kpis=(), severities=()) -> DataFrame:
    return anomaly.anomaly_selection(anomaly.anomaly_detection(Warehouse(spark, folder).mart), kpis, severities)


def segment_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rootcause.segment_daily(Warehouse(spark, folder).mart)


def anomaly_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Find the segments behind each high anomaly and write them in place of the earlier ones."""
    drivers = rootcause.anomaly_drivers(Warehouse(spark, folder).mart, anomaly_detection(spark, folder))
    return job_table(spark, folder, "anomaly_drivers").replace(drivers)


def weekly_drivers(spark: SparkSession, folder: str, week_start=None) -> DataFrame:
    """Drivers of the anomalies of one week; by default the week of the largest anomaly."""
    m = Warehouse(spark, folder).mart
    anomalies = anomaly.anomaly_detection(m).cache()
    if week_start is None:
        top = _top_anomaly(anomalies.where("severity = 'high' AND kpi IN ('revenue', 'orders')"))
        day = top["anomaly_date"] if top else BLACK_FRIDAY_2017
        week_start = day - dt.timedelta(days=day.weekday())
    return rootcause.weekly_drivers(rootcause.anomaly_drivers(m, anomalies), week_start)


def day_state_drivers(spark: SparkSession, folder: str, day=BLACK_FRIDAY_2017, k: int = 6) -> DataFrame:
    return rootcause.day_state_drivers(Warehouse(spark, folder).mart, day, k)


def slow_kpi_shifts(spark: SparkSession, folder: str) -> DataFrame:
    m = Warehouse(spark, folder).mart
    return anomaly.slow_kpi_shifts(kpi.kpi_weekly(m), m.settings.kpis)
