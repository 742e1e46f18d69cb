"""Keeps the written order fact up to date from deliveries of new and changed orders.

A delivery holds whole orders: their purchases, items, payments and reviews. Its rows of the order fact are built
from these alone and merged by order, month by month, so work follows the size of the delivery and of the
months that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import kpi
from marketlens.operators.mart import Mart, build_dim_date
from marketlens.settings import DEFAULT, Settings
from marketlens.sources.versions import VersionedTable
from marketlens.sources.warehouse import Warehouse


def apply_delivery(fact: VersionedTable, tables: dict[str, DataFrame], delivery: str, settings: Settings = DEFAULT) -> bool:
    """Merge the orders of one delivery into ``fact``; False if this delivery was applied before.

    ``tables`` holds purchases, order_items, order_payments and order_reviews. An order sent again replaces its
    earlier row, so it must come with all of its items, payments and reviews.
    """
    if fact.has(delivery):
        return False
    rows = Warehouse.of_tables(fact.spark, tables, settings).mart.fact_orders
    return fact.merge(rows, delivery, "order_id", F.date_format("order_date", "yyyy-MM"))


def monthly_kpis(fact: VersionedTable, version: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly KPIs from a version of the written order fact, by default the newest."""
    orders = fact.read(version)
    return kpi.kpi_monthly(Mart(None, settings, fact_orders=orders, dim_date=build_dim_date(orders, settings)))
