"""Star schema: calendar, buyer, product and seller dimensions, the order fact and the item fact.

The order fact is built by aggregating items, payments and reviews per order first and joining
the aggregates afterwards, so an order with several items and payments is never fanned out.
All inputs are hash partitioned on ``order_id``, so the joins need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.clean import CleanLayer
from marketlens.settings import Settings

FACT_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_purchase_timestamp", "order_status",
    "is_delivered", "is_canceled", "in_analysis_window", "item_count", "items_value",
    "freight_value", "order_revenue", "payment_value", "payment_installments",
    "main_payment_type", "delivery_days", "is_late", "review_score", "has_review_comment",
)


class Mart:
    """The star schema; every table is planned on first use.

    Built from a clean layer, or from already written tables passed by name.
    """

    NAMES = ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_orders_wide", "fact_order_items")

    def __init__(self, clean: CleanLayer, settings: Settings, **tables: DataFrame):
        self.clean = clean
        self.settings = settings
        self._t: dict[str, DataFrame] = dict(tables)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._t:
            self._t[name] = build()
        return self._t[name]

    def replace(self, **tables: DataFrame) -> "Mart":
        return Mart(self.clean, self.settings, **{**self._t, **tables})

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: build_dim_date(self.clean.purchase_dates, self.settings))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: self.clean.buyers)

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: self.clean.products)

    @property
    def dim_seller(self) -> DataFrame:
        return self._get("dim_seller", lambda: self.clean.sellers)

    @property
    def fact_orders_wide(self) -> DataFrame:
        return self._get("fact_orders_wide", lambda: build_fact_orders(self.clean))

    @property
    def fact_orders(self) -> DataFrame:
        return self._get("fact_orders", lambda: self.fact_orders_wide.select(*FACT_ORDER_COLUMNS))

    @property
    def fact_order_items(self) -> DataFrame:
        return self._get("fact_order_items", lambda: build_fact_items(self.clean))

    def purchased_between(self, first, last) -> "Mart":
        """The star schema over orders purchased from one day to another; written tables stay as they are."""
        clean = self.clean.purchased_between(first, last)
        return self if clean is self.clean or "fact_orders_wide" in self._t else Mart(clean, self.settings)

    def window_orders(self) -> DataFrame:
        return self.fact_orders.where("in_analysis_window")

    @property
    def buyer_orders(self) -> DataFrame:
        """In-window order facts with the buyer's person and state (orders whose buyer is missing drop out)."""
        buyers = self.dim_customer.select("customer_id", "customer_unique_id", "customer_state")
        return self._get("buyer_orders", lambda: self.window_orders().join(buyers, "customer_id"))

    def window_days(self) -> DataFrame:
        return self.dim_date.where("in_analysis_window")


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: paid total, most installments and the type paying most (ties: name ascending)."""
    by_type = payments.groupBy("order_id", "payment_type").agg(
        F.sum("payment_value").alias("type_value"),
        F.max("payment_installments").alias("type_installments"),
    )
    rank_key = F.struct(F.col("type_value").isNull(), -F.col("type_value"), F.col("payment_type"))
    return by_type.groupBy("order_id").agg(
        F.sum("type_value").cast("decimal(18,2)").alias("payment_value"),
        F.max("type_installments").cast("int").alias("payment_installments"),
        F.min_by("payment_type", rank_key).alias("main_payment_type"),
    )


def build_dim_date(orders: DataFrame, s: Settings) -> DataFrame:
    """Every day from the first to the last purchase date (a few thousand rows at most)."""
    bounds = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_key"))
    d = F.col("date_key")
    dow = ((F.dayofweek(d) + 5) % 7 + 1).cast("int")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.trunc(d, "month").alias("month_start"),
        F.date_trunc("week", d).cast("date").alias("week_start"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        ((d >= F.lit(s.window_start)) & (d < F.lit(s.window_end))).alias("in_analysis_window"),
        (d <= F.lit(s.complete_until)).alias("is_complete_data"),
    )


def build_fact_orders(c: CleanLayer) -> DataFrame:
    """Order fact with lifecycle columns kept for the funnel and the feature build."""
    reviews = c.reviews_latest.select(
        "order_id", "review_score",
        F.col("review_comment_message").isNotNull().alias("has_review_comment"),
    )
    joined = (
        c.orders.join(c.items_by_order, "order_id", "left")
        .join(payment_summary(c.payments), "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return joined.select(
        "order_id", "customer_id", "order_date", "order_purchase_timestamp", "order_status",
        "is_delivered", "is_canceled", "in_analysis_window",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("items_value", zero).alias("items_value"),
        F.coalesce("freight_value", zero).alias("freight_value"),
        F.coalesce("order_revenue", zero).alias("order_revenue"),
        "payment_value", "payment_installments",
        F.coalesce("main_payment_type", F.lit("unknown")).alias("main_payment_type"),
        "delivery_days", "is_late", "review_score",
        F.coalesce("has_review_comment", F.lit(False)).alias("has_review_comment"),
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date", "has_items", "has_date_issue",
    )


def build_fact_items(c: CleanLayer) -> DataFrame:
    """Distinct items of existing orders, with the order's date, status and window flag."""
    orders = c.orders.select("order_id", "customer_id", "order_date", "order_status",
                             "is_delivered", "in_analysis_window")
    return c.items.join(orders, "order_id", "inner").select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value", "item_total", "customer_id", "order_date", "order_status", "is_delivered",
        "in_analysis_window",
    )


def build_mart(c: CleanLayer, s: Settings) -> Mart:
    return Mart(c, s)


def mart_checks(m: Mart) -> DataFrame:
    """Key checks of the star schema: duplicated keys and missing references (0 = passed)."""

    def dup(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(key).count().where("count > 1").agg(
            F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check"), "failures")

    def orphan(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
        return child.select(key).where(F.col(key).isNotNull()).join(
            parent.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check"), "failures")

    parts = [
        dup(m.fact_orders, "order_id", "fact_orders.order_id unique"),
        dup(m.dim_customer, "customer_id", "dim_customer.customer_id unique"),
        dup(m.dim_product, "product_id", "dim_product.product_id unique"),
        dup(m.dim_seller, "seller_id", "dim_seller.seller_id unique"),
        dup(m.dim_date, "date_key", "dim_date.date_key unique"),
        orphan(m.fact_order_items, m.fact_orders, "order_id", "fact_order_items.order_id exists"),
        orphan(m.fact_orders.select(F.col("order_date").alias("date_key")), m.dim_date, "date_key",
               "fact_orders.order_date in dim_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
