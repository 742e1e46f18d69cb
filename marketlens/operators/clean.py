"""Cleaned layer: problem rows are flagged, never deleted, and every rule is logged.

Exact raw copies count once. The tables promise that rows sharing their key are copies, so
de-duplication is by key, which shuffles on the key only. Order-keyed tables are hash
partitioned on ``order_id`` once; de-duplication, per-order aggregation and the joins into the
order fact then reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import title_case, trim_spaces
from marketlens.settings import Settings


class CleanLayer:
    """The cleaned tables, each built on first use so a query plans only what it reads.

    Built from a raw-table reader (``raw``), or from already written tables passed by name.
    """

    NAMES = ("orders", "items", "payments", "reviews", "reviews_raw", "reviews_latest", "categories",
             "products", "buyers", "sellers", "items_by_order", "log")

    def __init__(self, raw=None, settings: Settings | None = None, **tables: DataFrame):
        self._raw = raw
        self._s = settings
        self._t: dict[str, DataFrame] = dict(tables)

    def purchased_between(self, first, last) -> "CleanLayer":
        """The layer over orders purchased from one day to another, both included.

        Copies of an order are identical, so the filter can go first, where the scan skips what it excludes.
        """
        if self._raw is None or self._t.get("orders") is not None:
            return self
        ts = F.col("order_purchase_timestamp")
        near = (ts >= F.lit(first)) & (ts < F.lit(last + dt.timedelta(days=1)))
        return CleanLayer(lambda name: self._raw(name).where(near) if name == "purchases" else self._raw(name), self._s)

    @property
    def purchase_dates(self) -> DataFrame:
        """Order dates, copies included; all that the calendar needs."""
        if self._raw is None:
            return self.orders.select("order_date")
        return self._raw("purchases").select(F.to_date("order_purchase_timestamp").alias("order_date"))

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._t:
            self._t[name] = build()
        return self._t[name]

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: distinct_items(self._raw("order_items")).withColumn(
            "item_total", (F.col("price") + F.col("freight_value")).cast("decimal(11,2)")))

    @property
    def items_by_order(self) -> DataFrame:
        return self._get("items_by_order", lambda: item_totals(self.items))

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: flag_orders(distinct_orders(self._raw("purchases")),
                                                       self.items_by_order, self._s))

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: distinct_payments(self._raw("order_payments")))

    @property
    def reviews_raw(self) -> DataFrame:
        return self._get("reviews_raw", lambda: distinct_reviews(self._raw("order_reviews")))

    @property
    def reviews(self) -> DataFrame:
        return self._get("reviews", lambda: clean_review_text(self.reviews_raw))

    @property
    def reviews_latest(self) -> DataFrame:
        return self._get("reviews_latest", lambda: latest_review(self.reviews))

    @property
    def categories(self) -> DataFrame:
        return self._get("categories", lambda: clean_categories(self._raw("category_translation"),
                                                               self._raw("products")))

    @property
    def products(self) -> DataFrame:
        return self._get("products", lambda: clean_products(self._raw("products"), self._raw("category_translation")))

    @property
    def buyers(self) -> DataFrame:
        return self._get("buyers", lambda: self._raw("buyers").withColumn("customer_city",
                                                                           title_case("customer_city")))

    @property
    def sellers(self) -> DataFrame:
        return self._get("sellers", lambda: self._raw("sellers").withColumn("seller_city",
                                                                             title_case("seller_city")))

    @property
    def log(self) -> DataFrame:
        return self._get("log", lambda: cleaning_log(self.orders, self.reviews_raw, self._raw("products"),
                                                     self._raw("category_translation")))


def by_order(df: DataFrame) -> DataFrame:
    """Hash-partition an order-keyed table on order_id (one shuffle for all later steps)."""
    return df.repartition("order_id")


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact copies once. Rows sharing their key are copies, so de-duplicating by key equals a
    whole-row distinct, but leaves the other columns prunable: a query that never reads review
    text does not scan it."""
    return by_order(df).dropDuplicates(keys)


def distinct_orders(purchases: DataFrame) -> DataFrame:
    return distinct_rows(purchases, ["order_id"])


def distinct_items(items: DataFrame) -> DataFrame:
    return distinct_rows(items, ["order_id", "order_item_id"])


def distinct_payments(payments: DataFrame) -> DataFrame:
    return distinct_rows(payments, ["order_id", "payment_sequential"])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    return distinct_rows(reviews, ["order_id", "review_id"])


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """Comment title and message: space-only or empty text becomes null, other text is trimmed."""
    return reviews.withColumns({
        "review_comment_title": F.nullif(trim_spaces("review_comment_title"), F.lit("")),
        "review_comment_message": F.nullif(trim_spaces("review_comment_message"), F.lit("")),
    })


def latest_review(reviews: DataFrame) -> DataFrame:
    """One review per order: greatest answer time (null first), then smallest review_id."""
    answered = F.col("review_answer_timestamp")
    key = F.struct(answered.isNotNull(), -F.unix_micros(answered.cast("timestamp")), F.col("review_id"))
    others = [c for c in reviews.columns if c != "order_id"]
    # As an aggregate, the step is dropped by queries that join it but read none of its columns.
    return reviews.groupBy("order_id").agg(*(F.min_by(c, key).alias(c) for c in others)).select(reviews.columns)


def item_totals(items: DataFrame) -> DataFrame:
    """Per-order item count and sums over distinct item rows."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(18,2)").alias("items_value"),
        F.sum("freight_value").cast("decimal(18,2)").alias("freight_value"),
        F.sum("item_total").cast("decimal(18,2)").alias("order_revenue"),
    )


def delivery_days(delivered, purchased):
    """Days between two local timestamps, 2 dp; computed on the local values, so the session
    time zone (and its daylight-saving shifts) never changes the result."""
    micros = F.timestamp_diff("MICROSECOND", purchased, delivered)
    return F.round(micros.cast("decimal(20,0)") / F.lit(86400000000).cast("decimal(20,0)"), 2).cast(
        "decimal(12,2)")


def flag_orders(orders: DataFrame, items_by_order: DataFrame, s: Settings) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    delivered_at = F.col("order_delivered_customer_date")
    carrier_at = F.col("order_delivered_carrier_date")
    is_delivered = F.col("order_status") == "delivered"
    has_delivery = is_delivered & delivered_at.isNotNull()
    has_items = items_by_order.select("order_id", F.lit(True).alias("has_items"))
    return (
        orders.join(has_items, "order_id", "left")
        .withColumns({
            "order_date": F.to_date(ts),
            "is_delivered": is_delivered,
            "is_canceled": F.col("order_status").isin("canceled", "unavailable"),
            "has_items": F.coalesce(F.col("has_items"), F.lit(False)),
            "in_analysis_window": (ts >= F.lit(s.window_start)) & (ts < F.lit(s.window_end)),
            "delivery_days": F.when(has_delivery, delivery_days(delivered_at, ts)),
            "is_late": F.when(has_delivery, F.to_date(delivered_at) > F.to_date(
                F.col("order_estimated_delivery_date"))),
            "has_date_issue": F.coalesce(carrier_at < ts, F.lit(False))
            | F.coalesce(delivered_at < carrier_at, F.lit(False)),
        })
    )


def clean_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """The lookup plus every product category missing from it, native name used as English."""
    missing = (products.select("product_category_name").where(F.col("product_category_name").isNotNull())
               .distinct()
               .join(categories, "product_category_name", "left_anti")
               .withColumn("product_category_name_english", F.col("product_category_name")))
    return categories.unionByName(missing)


def clean_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with the English name of their category; a category missing from the lookup keeps its own."""
    return (
        products.join(categories, "product_category_name", "left")
        .select(
            "product_id",
            "product_category_name",
            F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")).alias("category"),
            F.col("product_name_lenght").alias("product_name_length"),
            F.col("product_description_lenght").alias("product_description_length"),
            "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
            "product_width_cm",
        )
    )


def cleaning_log(orders: DataFrame, reviews: DataFrame, products: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """Nine rules with the rows each one touched; one aggregation pass per source table."""
    o = orders.agg(
        F.count(F.when(~F.col("in_analysis_window"), 1)).alias("r1"),
        F.count(F.when(~F.col("has_items"), 1)).alias("r2"),
        F.count(F.when((F.col("order_status") == "delivered")
                       & F.col("order_delivered_customer_date").isNull(), 1)).alias("r6"),
        F.count(F.when((F.col("order_status") != "delivered")
                       & F.col("order_delivered_customer_date").isNotNull(), 1)).alias("r7"),
        F.count(F.when(F.col("has_date_issue"), 1)).alias("r8"),
    )
    r = reviews.agg(
        (F.count(F.lit(1)) - F.countDistinct("order_id")).alias("r3"),
        F.count(F.when(F.col("review_comment_message").isNotNull()
                       & (trim_spaces("review_comment_message") == ""), 1)).alias("r9"),
    )
    known = categories.select("product_category_name", F.lit(True).alias("_known"))
    p = products.join(known, "product_category_name", "left").agg(
        F.count(F.when(F.col("product_category_name").isNull(), 1)).alias("r4"),
        F.count(F.when(F.col("product_category_name").isNotNull() & F.col("_known").isNull(), 1)
                ).alias("r5"),
    )
    rules = {
        1: ("order purchased outside the analysis window", "kept, flagged in_analysis_window"),
        2: ("order without any item row", "kept, flagged has_items"),
        3: ("extra review rows for an order", "kept latest review per order"),
        4: ("product without category", "kept, category set to 'unknown'"),
        5: ("product category missing from the lookup", "kept, lookup extended with native name"),
        6: ("delivered order without delivery time", "kept, delivery days and lateness set to null"),
        7: ("undelivered order with a delivery time", "kept, delivery days and lateness set to null"),
        8: ("carrier before purchase or delivery before carrier", "kept, flagged has_date_issue"),
        9: ("blank review message", "set to null"),
    }

    def rows(agg: DataFrame, nos) -> DataFrame:
        parts = [F.struct(F.lit(n).cast("int").alias("rule_no"), F.lit(rules[n][0]).alias("rule"),
                          F.col(f"r{n}").cast("bigint").alias("rows_affected"),
                          F.lit(rules[n][1]).alias("action")) for n in nos]
        return agg.select(F.explode(F.array(*parts)).alias("x")).select("x.*")

    return rows(o, [1, 2, 6, 7, 8]).unionByName(rows(r, [3, 9])).unionByName(rows(p, [4, 5]))


def build_clean(raw, s: Settings) -> CleanLayer:
    """``raw`` is a callable name -> raw DataFrame; tables are planned when first used."""
    return CleanLayer(raw, s)
