"""Daily revenue forecast per buyer state from sums of its recent weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.kpi import M18, orders_with_state
from marketlens.operators.mart import Mart
from marketlens.session import materialize


def daily_state_revenue(m: Mart) -> DataFrame:
    """Delivered revenue per buyer state and day with orders; a missing state is a state of its own."""
    revenue = F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("order_revenue"))), F.lit(0)).cast(M18)
    return orders_with_state(m).groupBy("customer_state", F.col("order_date").alias("day")).agg(revenue.alias("revenue"))


def revenue_forecast(daily: DataFrame, start: dt.date, days: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each state seen before, beside a naive forecast and what came.

    The forecast is the state's average day of the last ``weeks`` weeks times the weight that the weekday had over
    all states. Small states have too few orders for weekdays of their own. The naive forecast repeats the week
    before ``start``. Orders are only read to sum them by state and day.
    """
    daily = materialize(daily)
    before = F.col("day") < F.lit(start)
    recent = daily.where(before & (F.col("day") >= F.lit(start - dt.timedelta(weeks=weeks))))
    weekday = F.weekday("day").alias("weekday")
    weights = recent.groupBy(weekday).agg(F.sum("revenue").cast("double").alias("of_weekday"))
    total = recent.agg(F.sum("revenue").cast("double").alias("of_all"))
    levels = daily.where(before).groupBy("customer_state").agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.lit(start - dt.timedelta(weeks=weeks)), F.col("revenue"))), F.lit(0)).cast("double").alias("of_state"))
    calendar = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    grid = levels.select("customer_state", "of_state", calendar.alias("day")).withColumn("weekday", weekday)
    expected = F.coalesce(F.try_divide(F.col("of_state") * F.col("of_weekday"), F.col("of_all") * weeks), F.lit(0.0))
    grid = grid.join(F.broadcast(weights), "weekday", "left").crossJoin(F.broadcast(total)).select(
        "customer_state", "day", F.round(F.greatest(expected, F.lit(0.0)), 2).alias("forecast"))

    # Days of the last week stand for the same weekdays of every forecast week. All figures meet by grouping, as a
    # join would lose the missing state.
    ahead = F.explode(F.sequence(F.lit(7), F.lit(days + 6), F.lit(7))).alias("ahead")
    last_week = daily.where(before & (F.col("day") >= F.lit(start - dt.timedelta(days=7)))).select("customer_state", "day", "revenue", ahead)
    naive = last_week.select("customer_state", F.date_add("day", F.col("ahead")).alias("day"), F.col("revenue").alias("naive"))
    figures = grid.unionByName(naive, allowMissingColumns=True).unionByName(daily.withColumnRenamed("revenue", "actual"), allowMissingColumns=True)
    total_of = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(M18).alias(c)
    return figures.groupBy("customer_state", "day").agg(F.max("forecast").alias("forecast"), total_of("naive"), total_of("actual")).where(
        "forecast IS NOT NULL")
