"""Jobs over the clean layer, the star schema and the KPI views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import kpi
from marketlens.operators.mart import Mart, mart_checks
from marketlens.sources.versions import job_table
from marketlens.sources.warehouse import Warehouse


def clean_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean tables and return the cleaning log: nine rules and the rows each touched."""
    clean = Warehouse(spark, folder).clean
    for name in ("categories", "products", "buyers", "sellers", "orders", "items", "payments", "reviews_latest"):
        job_table(spark, folder, f"clean_{name}").replace(getattr(clean, name))
    return job_table(spark, folder, "clean_log").replace(clean.log)


def mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema and return its order fact.

    Its tables replace the earlier ones only if all keys are unique and all references exist.
    """
    planned = Warehouse(spark, folder).mart
    tables = {name: job_table(spark, folder, name) for name in ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_orders", "fact_order_items")}
    staged = {name: table.stage(getattr(planned, name)) for name, table in tables.items()}
    failures = mart_checks(Mart(None, planned.settings, **staged)).where("failures > 0").collect()
    if failures:
        raise RuntimeError(f"star schema not published, keys failed: {[(row['check'], row['failures']) for row in failures]}")
    for name, table in tables.items():
        table.publish(staged[name])
    return staged["fact_orders"]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).mart.dim_date


def kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.kpi_daily(Warehouse(spark, folder).mart)


def kpi_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.kpi_weekly(Warehouse(spark, folder).mart)


def kpi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.kpi_monthly(Warehouse(spark, folder).mart)


def kpi_monthly_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.kpi_monthly_by_category(Warehouse(spark, folder).mart)


def kpi_monthly_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.kpi_monthly_by_state(Warehouse(spark, folder).mart)


def kpi_monthly_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.kpi_monthly_by_payment_type(Warehouse(spark, folder).mart)


def daily_additive(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.daily_additive(Warehouse(spark, folder).mart)


def monthly_state_additive(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.monthly_state_additive(Warehouse(spark, folder).mart)


def monthly_category_state(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.monthly_category_state(Warehouse(spark, folder).mart)


def monthly_payment_state(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.monthly_payment_state(Warehouse(spark, folder).mart)


def bi_orders_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalised BI extract: the order fact with the buyer's city and state."""
    from marketlens.plans.export import bi_orders_flat as flat

    return flat(Warehouse(spark, folder).mart)


def bi_items_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalised BI extract: the item fact with category, seller city and state, buyer state."""
    from marketlens.plans.export import bi_items_flat as flat

    return flat(Warehouse(spark, folder).mart)


def order_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: item count, distinct sellers, value, freight, weight, volume and main item."""
    from marketlens.operators.features import order_item_summary as summary

    return summary(Warehouse(spark, folder).mart)


def main_category_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: the clean category with the largest item total (ties by name)."""
    from marketlens.operators.customers import main_category_per_order as main

    return main(Warehouse(spark, folder).mart)
