"""Export of mart tables, additive summaries and BI extracts as CSV folders with headers.

The order and item facts are checkpointed once, so the thirty-odd exports read them instead
of rebuilding the star schema from the raw tables for every file. So are the orders with their
buyers and the customer summary, which several exports are made from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import anomaly, customers, features, kpi, reviews, rootcause
from marketlens.operators.mart import Mart
from marketlens.session import materialize, work_dir
from marketlens.sources.warehouse import Warehouse

REPORT_SCHEMA = "name string, kind string, rows bigint, written boolean"


def frozen_mart(m: Mart) -> Mart:
    wide = materialize(m.fact_orders_wide)
    return m.replace(fact_orders_wide=wide, fact_orders=wide.select(*m.fact_orders.columns),
                     fact_order_items=materialize(m.fact_order_items), dim_date=materialize(m.dim_date))


def bi_orders_flat(m: Mart) -> DataFrame:
    buyers = m.dim_customer.select("customer_id", "customer_city", "customer_state")
    return m.fact_orders.join(buyers, "customer_id", "left")


def bi_items_flat(m: Mart) -> DataFrame:
    products = m.dim_product.select("product_id", "category")
    sellers = m.dim_seller.select("seller_id", "seller_city", "seller_state")
    buyers = m.dim_customer.select("customer_id", "customer_state")
    return (m.fact_order_items.join(products, "product_id", "left").join(sellers, "seller_id", "left")
            .join(buyers, "customer_id", "left"))


def export_sets(m: Mart, labels: DataFrame | None) -> list[tuple[str, str, object]]:
    m = m.replace(buyer_orders=materialize(m.buyer_orders))
    persons = materialize(customers.customer_summary(m))
    anomalies = anomaly.anomaly_detection(m)
    themes = (lambda: reviews.review_themes(m, labels)) if labels is not None else None
    return [
        ("dim_date", "mart", lambda: m.dim_date), ("dim_customer", "mart", lambda: m.dim_customer),
        ("dim_product", "mart", lambda: m.dim_product), ("dim_seller", "mart", lambda: m.dim_seller),
        ("fact_orders", "mart", lambda: m.fact_orders), ("fact_order_items", "mart", lambda: m.fact_order_items),
        ("kpi_daily", "mart", lambda: kpi.kpi_daily(m)), ("kpi_weekly", "mart", lambda: kpi.kpi_weekly(m)),
        ("kpi_monthly", "mart", lambda: kpi.kpi_monthly(m)),
        ("kpi_monthly_by_category", "mart", lambda: kpi.kpi_monthly_by_category(m)),
        ("kpi_monthly_by_state", "mart", lambda: kpi.kpi_monthly_by_state(m)),
        ("kpi_monthly_by_payment_type", "mart", lambda: kpi.kpi_monthly_by_payment_type(m)),
        ("cohort_retention", "mart", lambda: customers.cohort_retention(m)),
        ("repeat_customer_summary", "mart", lambda: customers.repeat_customer_summary(m)),
        ("order_funnel_monthly", "mart", lambda: customers.order_funnel_monthly(m)),
        ("customer_monthly", "mart", lambda: customers.customer_monthly(m, persons)),
        ("repeat_by_first_category", "mart", lambda: customers.repeat_by_first_category(m, summary=persons)),
        ("customer_summary", "mart", lambda: persons),
        ("anomalies", "mart", lambda: anomalies),
        ("anomaly_drivers", "mart", lambda: rootcause.anomaly_drivers(m, anomalies)),
        ("review_themes", "mart", themes),
        ("late_delivery_features", "mart", lambda: features.late_delivery_features(m)),
        ("cleaning_log", "mart", lambda: m.clean.log),
        ("daily_additive", "summary", lambda: kpi.daily_additive(m)),
        ("monthly_state_additive", "summary", lambda: kpi.monthly_state_additive(m)),
        ("monthly_category_state", "summary", lambda: kpi.monthly_category_state(m)),
        ("monthly_payment_state", "summary", lambda: kpi.monthly_payment_state(m)),
        ("customer_value", "summary", lambda: customers.customer_value(m, persons)),
        ("second_order_gap", "summary", lambda: customers.second_order_gap(m, persons)),
        ("impact_inputs", "summary", lambda: customers.impact_inputs(m)),
        ("funnel_conversion", "summary", lambda: customers.funnel_conversion(m)),
        ("cohort_matrix", "summary", lambda: customers.cohort_matrix(m)),
        ("orders_flat", "bi", lambda: bi_orders_flat(m)),
        ("items_flat", "bi", lambda: bi_items_flat(m)),
    ]


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV holds flat values only: arrays become JSON text."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, target: str) -> int:
    """Write ``df`` as CSV with a header; the rows are counted on their way, so line breaks in texts don't matter."""
    seen = Observation()
    _csv_ready(df).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("header", True).csv(target)
    return seen.get.get("rows", 0)


def export_all(spark: SparkSession, m: Mart, labels: DataFrame | None, out: str) -> DataFrame:
    report = []
    for name, kind, build in export_sets(m, labels):
        if build is None:
            report.append((name, kind, 0, False))
            continue
        df = build()
        target = f"{out}/{name}"
        rows = write_csv(df, target)
        if kind == "mart":
            spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.mode(
                "overwrite").text(f"{out}/_schemas/{name}")
        report.append((name, kind, rows, True))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def labels_if_any(w: Warehouse) -> DataFrame | None:
    replies = w.raw("label_replies")
    if replies.limit(1).count() == 0:
        return None
    return reviews.first_labels(reviews.sanitise_labels(w.raw("label_requests"), replies, w.settings))


def mart_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return export_all(spark, frozen_mart(w.mart), labels_if_any(w), out or work_dir(spark, "export"))
