"""Incremental daily order counts and delivered revenue from the order table read as a stream.

Each batch writes one row per order, with its day and its revenue from the items, under the batch id. A copy
may arrive at any time, so the daily table takes every order from the first batch that wrote it; a late row
lands in its own purchase day. No order ids are held in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.clean import distinct_items, distinct_orders, item_totals
from marketlens.session import state_dir
from marketlens.sources.tables import read_table
from marketlens.streaming.common import batch_folder, read_stream, run_until_caught_up

M18 = "decimal(18,2)"


def order_revenues(orders: DataFrame, per_order_items: DataFrame) -> DataFrame:
    """Per order its purchase day, whether it was delivered, and its revenue."""
    o = distinct_orders(orders.select("order_id", F.to_date("order_purchase_timestamp").alias("order_date"),
                                      (F.col("order_status") == "delivered").alias("is_delivered")))
    return o.join(per_order_items.select("order_id", "order_revenue"), "order_id", "left")


def purchases_stream_daily(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    root = f"{state_root or state_dir(spark, 'purchases_stream', folder)}/orders"
    items = item_totals(distinct_items(read_table(spark, folder, "order_items", check=False).withColumn(
        "item_total", F.col("price") + F.col("freight_value"))))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        order_revenues(batch, items).write.mode("overwrite").parquet(batch_folder(root, batch_id))

    run_until_caught_up(read_stream(spark, folder, "purchases").writeStream.foreachBatch(write_batch), f"{root}/checkpoint")
    return daily_table(spark, root)


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    written = spark.read.parquet(f"{root}/batches")
    orders = written.groupBy("order_id").agg(
        *(F.min_by(c, "batch_id").alias(c) for c in ("order_date", "is_delivered", "order_revenue")))
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("is_delivered"), 1)).alias("delivered_orders"),
        F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("order_revenue"))), F.lit(0)).cast(M18).alias("revenue"))
