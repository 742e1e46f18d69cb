"""Risk of a late arrival for orders that are still on their way.

A model that learns from delivered orders alone would see too many fast ones. Here it learns from the lists
of orders under way one, two and more weeks earlier, and only from orders whose promised date has passed: whether
those were late is known, even if they still have not arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators import model
from marketlens.operators.features import NUMERIC_FEATURES
from marketlens.session import materialize

PROGRESS = ("days_left", "days_since_purchase", "carrier_has_it")


def _seen_on(orders: DataFrame, day: Column) -> DataFrame:
    """How far each order had come at the start of ``day``."""
    return orders.withColumns({
        "days_left": F.datediff("promised_date", day), "days_since_purchase": F.datediff(day, "order_date"),
        "carrier_has_it": F.coalesce(F.col("carrier_at") < day, F.lit(False))})


def earlier_lists(orders: DataFrame, day: dt.date) -> DataFrame:
    """Orders as they stood on the lists whole weeks before ``day``, with the lateness known by then."""
    today = F.lit(day)
    known = orders.where((F.col("order_date") < today) & (F.col("promised_date") < today))
    late = (F.col("delivered_date") >= today) | F.col("is_late")
    # After its promised date an order is late for certain, so lists up to that date are enough to learn from.
    last = F.least("delivered_date", "promised_date", F.date_sub(today, 7))
    nearest, farthest = F.ceil(F.datediff(today, last) / 7).cast("int"), F.floor((F.datediff(today, "order_date") - 1) / 7).cast("int")
    weeks = F.when(nearest <= farthest, F.sequence(nearest, farthest))
    return _seen_on(known.withColumn("is_late", late).withColumn("_weeks", F.explode(weeks)), F.date_sub(today, F.col("_weeks") * 7)).drop("_weeks")


def orders_under_way_risk(orders: DataFrame, day: dt.date) -> DataFrame:
    """Rank the orders under way at the start of ``day`` by their risk of arriving late.

    ``orders`` are feature rows with promised_date and carrier_at. Overdue orders have risk 1. Where no earlier list
    has both late and other orders, nothing can be learned and all others have risk 0.5.
    """
    today = F.lit(day)
    open_orders = _seen_on(orders.where((F.col("order_date") < today) & (F.col("delivered_date") >= today)), today)
    numeric = NUMERIC_FEATURES + PROGRESS
    rows = earlier_lists(orders, day).withColumn("part", F.lit("train")).unionByName(open_orders.withColumn("part", F.lit("test")))
    rows = materialize(model.prepared(rows, min_count=50, numeric=numeric))
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    if train.select("label").distinct().count() == 2:
        known = [c for c, n in train.agg(*[F.count(c).alias(c) for c in numeric]).first().asDict().items() if n]
        fitted = model.fitted(model.pipeline(LogisticRegression(regParam=0.001), scale=False, numeric=known), train)
        scored = model.with_risk(fitted, test)
    else:
        scored = test.withColumn("risk", F.lit(0.5))
    scored = scored.withColumn("risk", F.when(F.col("days_left") < 0, 1.0).otherwise(F.col("risk")))
    return model.ranked(materialize(scored)).select(
        "order_id", F.date_add(today, F.col("days_left").cast("int")).alias("promised_date"), F.col("days_left").cast("int"),
        (F.col("carrier_has_it") == 1).alias("carrier_has_it"), "risk", F.col("position").cast("int").alias("risk_rank"), "is_late")
