"""Leakage-safe late-delivery features: only history known at purchase time is used.

One seller holds a tenth of all items, so seller history is not a window per seller: deliveries and
purchases are laid out in one order by seller and time, and running sums over ranges of it count what came
before each purchase. No task holds all rows of a seller or of a seller's day, and no pairs of orders are
formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio
from marketlens.operators.mart import Mart
from marketlens.operators.ordered import grouped_running_sums
from marketlens.session import materialize

M18 = "decimal(18,2)"

NUMERIC_FEATURES = (
    "promised_days", "purchase_month", "purchase_weekday", "purchase_hour", "same_state", "item_count",
    "seller_count", "items_value", "freight_value", "freight_ratio", "total_weight_g", "total_volume_cm3",
    "seller_past_orders", "seller_past_late_rate", "state_recent_orders", "state_recent_late_rate",
)
CATEGORICAL_FEATURES = ("customer_state", "seller_state", "category")


def order_item_summary(m: Mart) -> DataFrame:
    """Per order: counts, distinct sellers, value, weight, volume and the main item."""
    products = m.dim_product.select("product_id", "category", "product_weight_g", "product_length_cm",
                                    "product_height_cm", "product_width_cm")
    items = m.fact_order_items.join(products, "product_id", "left")
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    main_key = F.struct(F.col("price").isNull(), -F.col("price"), F.col("order_item_id"))
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.countDistinct("seller_id").alias("seller_count"),
        F.sum("price").cast(M18).alias("items_value"),
        F.sum("freight_value").cast(M18).alias("freight_value"),
        F.sum(F.coalesce(F.col("product_weight_g"), F.lit(0))).cast(M18).alias("total_weight_g"),
        F.sum(F.coalesce(volume, F.lit(0))).cast("decimal(24,6)").alias("total_volume_cm3"),
        F.min_by(F.struct(F.col("seller_id").alias("main_seller_id"), F.col("category")), main_key).alias("main"),
    ).select("order_id", "item_count", "seller_count", "items_value", "freight_value", "total_weight_g",
             "total_volume_cm3", "main.main_seller_id", "main.category")


def feature_base(m: Mart) -> DataFrame:
    """In-window orders with known lateness and items, an existing buyer and a known main seller."""
    o = m.fact_orders_wide.where("in_analysis_window AND is_late IS NOT NULL AND has_items")
    buyers = m.dim_customer.select("customer_id", "customer_state")
    sellers = m.dim_seller.select(F.col("seller_id").alias("main_seller_id"), "seller_state")
    return (o.join(buyers, "customer_id").join(order_item_summary(m).drop("item_count", "items_value",
                                                                          "freight_value"), "order_id")
            .join(sellers, "main_seller_id")
            .select("order_id", "order_date", "order_purchase_timestamp", "order_delivered_customer_date",
                    "order_estimated_delivery_date", "is_late", "customer_state", "main_seller_id",
                    "seller_state", "category", "item_count", "items_value", "freight_value", "seller_count",
                    "total_weight_g", "total_volume_cm3"))


def seller_history(base: DataFrame) -> DataFrame:
    """Per base order: base orders of its main seller delivered strictly before its purchase time."""
    # A purchase sorts before deliveries at the same time, so that these do not count as history.
    delivered = base.select(F.col("main_seller_id").alias("seller_id"), F.col("order_delivered_customer_date").alias("ts"),
                            F.lit(1).alias("kind"), "order_id", F.lit(1).alias("n"), F.col("is_late").cast("int").alias("late"))
    bought = base.select(F.col("main_seller_id").alias("seller_id"), F.col("order_purchase_timestamp").alias("ts"),
                         F.lit(0).alias("kind"), "order_id", F.lit(0).alias("n"), F.lit(0).alias("late"))
    history = grouped_running_sums(delivered.unionByName(bought), ["seller_id"],
                                   [F.col("ts"), F.col("kind"), F.col("order_id")], ["n", "late"]).where("kind = 0")
    past, late = F.col("before_n").cast("bigint"), F.col("before_late").cast("decimal(20,0)")
    return history.select("order_id", "seller_id", past.alias("past_orders"),
                          F.when(past > 0, F.round(late / past.cast("decimal(20,0)"), 4).cast("double")).alias("past_late_rate"))


def state_history(base: DataFrame, start: dt.date, end: dt.date, days: int = 30) -> DataFrame:
    """Deliveries and late deliveries per buyer state in the ``days`` days before each calendar day."""
    states = base.select("customer_state").distinct()
    calendar = states.select("customer_state", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    delivered = base.groupBy("customer_state", F.to_date("order_delivered_customer_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_late").cast("int")).alias("l"))
    dense = calendar.join(delivered, ["customer_state", "day"], "left")
    w = Window.partitionBy("customer_state").orderBy("day").rowsBetween(-days, -1)
    return dense.select("customer_state", "day",
                        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("recent_orders"),
                        F.coalesce(F.sum("l").over(w), F.lit(0)).cast("bigint").alias("recent_late"))


def late_delivery_features(m: Mart) -> DataFrame:
    s = m.settings
    # The base feeds three branches (main row, seller history, state history); a checkpoint
    # keeps them from rebuilding the joins three times and cuts the lineage.
    base = materialize(feature_base(m))
    sh = seller_history(base).select("order_id", F.col("past_orders").alias("seller_past_orders"),
                                     F.col("past_late_rate").alias("seller_past_late_rate"))
    st = state_history(base, s.window_start, s.last_window_day).select(
        "customer_state", F.col("day").alias("order_date"), "recent_orders", "recent_late")
    ts = F.col("order_purchase_timestamp")
    f = base.join(sh, "order_id", "left").join(st, ["customer_state", "order_date"], "left")
    return f.select(
        "order_id", "order_date", F.to_date("order_delivered_customer_date").alias("delivered_date"), "is_late",
        F.datediff(F.to_date("order_estimated_delivery_date"), F.col("order_date")).alias("promised_days"),
        F.month(ts).alias("purchase_month"),
        ((F.dayofweek(ts) + 5) % 7 + 1).alias("purchase_weekday"),
        F.hour(ts).alias("purchase_hour"),
        "customer_state", "seller_state", (F.col("customer_state") == F.col("seller_state")).alias("same_state"),
        "category", "item_count", "seller_count", "items_value", "freight_value",
        ratio("freight_value", "items_value", 4).alias("freight_ratio"),
        "total_weight_g", "total_volume_cm3",
        F.coalesce("seller_past_orders", F.lit(0)).cast("bigint").alias("seller_past_orders"),
        "seller_past_late_rate",
        F.coalesce("recent_orders", F.lit(0)).cast("bigint").alias("state_recent_orders"),
        F.when(F.col("recent_orders") > 0, F.col("recent_late") / F.col("recent_orders")).alias(
            "state_recent_late_rate"),
    )


def state_features(m: Mart) -> DataFrame:
    """The columns of the late-delivery features that the rule of thumb needs; no other history is built."""
    base = materialize(feature_base(m).select("order_id", "order_date", "order_delivered_customer_date", "is_late", "customer_state"))
    history = state_history(base, m.settings.window_start, m.settings.last_window_day).withColumnRenamed("day", "order_date")
    return base.join(history, ["customer_state", "order_date"], "left").select(
        "order_id", "order_date", F.to_date("order_delivered_customer_date").alias("delivered_date"), "is_late",
        F.when(F.col("recent_orders") > 0, F.col("recent_late") / F.col("recent_orders")).alias("state_recent_late_rate"))


def time_split(features: DataFrame, split: dt.date) -> DataFrame:
    """Test: ordered on or after the split; train: ordered and delivered before it."""
    part = (F.when(F.col("order_date") >= F.lit(split), "test")
            .when(F.col("delivered_date") < F.lit(split), "train"))
    return features.withColumn("part", part).where(F.col("part").isNotNull())
