"""Jobs on sellers, shipping lanes, lateness, backlog and categories bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import fulfilment
from marketlens.sources.warehouse import Warehouse


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.seller_scorecard(Warehouse(spark, folder).mart)


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.shipping_lanes(Warehouse(spark, folder).mart)


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.late_delivery_causes(Warehouse(spark, folder).mart)


def open_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return fulfilment.open_orders_daily(w.clean.orders, w.settings.window_start, w.settings.last_window_day)


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.category_affinity(Warehouse(spark, folder).mart)
