"""Business questions answered from the mart, with their constants as parameters.

These are the short questions analysts ask of the star schema (revenue by payment type, top
states, the best growth month, one day's totals, one cohort's curve); each is one aggregation or
top-k over the facts or a KPI view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import exact_mean
from marketlens.operators import customers, kpi
from marketlens.operators.kpi import orders_with_state
from marketlens.operators.mart import Mart

M18 = "decimal(18,2)"


def revenue_by_payment_type(m: Mart) -> DataFrame:
    """Orders and delivered revenue per main payment type over the analysis window."""
    o = m.window_orders()
    return o.groupBy("main_payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("order_revenue"))), F.lit(0)).cast(M18).alias("revenue"),
    )


def top_states_by_revenue(m: Mart, year: int | None = 2018, k: int = 3) -> DataFrame:
    """The k buyer states with the highest delivered revenue (in one year, or the whole window)."""
    o = orders_with_state(m).where("is_delivered")
    if year is not None:
        o = o.where(F.year("order_date") == year)
    g = o.groupBy("customer_state").agg(F.sum("order_revenue").cast(M18).alias("revenue"))
    r = g.withColumn("position", F.row_number().over(Window.orderBy(F.col("revenue").desc(), "customer_state")))
    return r.where(F.col("position") <= k).withColumn("position", F.col("position").cast("int"))


def top_states_by_orders(m: Mart, k: int = 5) -> DataFrame:
    g = orders_with_state(m).groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"))
    r = g.withColumn("position", F.row_number().over(Window.orderBy(F.col("orders").desc(), "customer_state")))
    return r.where(F.col("position") <= k).withColumn("position", F.col("position").cast("int"))


def best_growth_month(m: Mart) -> DataFrame:
    """The month with the highest month-over-month revenue growth (earliest on ties)."""
    km = kpi.kpi_monthly(m).where(F.col("revenue_mom_growth_pct").isNotNull())
    r = km.withColumn("_r", F.row_number().over(Window.orderBy(F.col("revenue_mom_growth_pct").desc(), "month_start")))
    return r.where("_r = 1").select("year_month", "revenue", "previous_month_revenue", "revenue_mom_growth_pct")


def day_totals(m: Mart, day: dt.date) -> DataFrame:
    """Orders and revenue of one calendar day, from the daily KPI view."""
    return kpi.kpi_daily(m).where(F.col("date_key") == F.lit(day)).select("date_key", "orders", "revenue", "aov")


def orders_by_weekday(m: Mart) -> DataFrame:
    days = m.window_days().select("date_key", "day_of_week", "day_name")
    o = m.window_orders().join(F.broadcast(days), m.window_orders()["order_date"] == days["date_key"])
    return o.groupBy("day_of_week", "day_name").agg(F.count(F.lit(1)).alias("orders"))


def daily_revenue_week(m: Mart, start: dt.date, days: int = 7) -> DataFrame:
    """Daily revenue and its 7-day average for the days from ``start``."""
    d = kpi.kpi_daily(m)
    return d.where((F.col("date_key") >= F.lit(start)) & (F.col("date_key") < F.date_add(F.lit(start), days))).select(
        "date_key", "day_name", "revenue", "revenue_7d_avg")


def cohort_curve(m: Mart, cohort: dt.date, months: int = 6) -> DataFrame:
    """Retention of one monthly cohort for months 0 .. months - 1."""
    c = customers.cohort_retention(m)
    return c.where((F.col("cohort_month") == F.lit(cohort)) & (F.col("months_since_first") < months))


def late_vs_ontime_scores(m: Mart) -> DataFrame:
    """Average review score of delivered orders, late versus on time."""
    o = m.window_orders().where("is_late IS NOT NULL")
    return o.groupBy(F.when(F.col("is_late"), "late").otherwise("on_time").alias("delivery")).agg(
        F.count(F.lit(1)).alias("orders"), F.round(exact_mean("review_score"), 2).cast("double").alias("avg_review_score"))


def busiest_month(m: Mart) -> DataFrame:
    """The window's month with the most orders of any status, the earliest on a tie."""
    months = m.window_orders().groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"))
    return months.orderBy(F.desc("orders"), "year_month").limit(1)


def sellers_by_state(sellers: DataFrame) -> DataFrame:
    """Rows of the seller list per state as stored."""
    return sellers.groupBy("seller_state").agg(F.count(F.lit(1)).alias("sellers"))
