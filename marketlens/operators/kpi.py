"""KPI views and additive cubes.

Every KPI is derived from an additive cube of counts and sums (never from averages), so the
same ratio code serves days, weeks, months, states and any slice a user picks. Facts are
aggregated to days first; calendar windows (rolling means, lags, running totals) then run on a
series bounded by the number of calendar days, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import exact_mean, pct, ratio
from marketlens.operators.mart import Mart

M18 = "decimal(18,2)"


def additive_measures() -> list[Column]:
    """Counts and sums over order-fact rows; summing any set of cube rows stays exact."""
    delivered = F.col("is_delivered")
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(delivered, 1)).alias("delivered_orders"),
        F.coalesce(F.sum(F.when(delivered, F.col("order_revenue"))), F.lit(0)).cast(M18).alias("revenue"),
        F.count(F.when(F.col("is_canceled"), 1)).alias("canceled_orders"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_orders"),
        F.count("is_late").alias("orders_with_delivery_date"),
        F.coalesce(F.sum("delivery_days"), F.lit(0)).cast(M18).alias("delivery_days_sum"),
        F.count("review_score").alias("reviews"),
        F.coalesce(F.sum("review_score"), F.lit(0)).cast("bigint").alias("review_score_sum"),
    ]


CUBE_SUMS = ("orders", "delivered_orders", "revenue", "canceled_orders", "late_orders",
             "orders_with_delivery_date", "delivery_days_sum", "reviews", "review_score_sum")


def sum_cube(df: DataFrame, keys: list) -> DataFrame:
    """Re-aggregate cube rows over ``keys`` (sums stay the cube's types)."""
    aggs = [F.sum(c).cast(M18 if c in ("revenue", "delivery_days_sum") else "bigint").alias(c)
            for c in CUBE_SUMS if c in df.columns]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def cube_kpis(scale: int = 2) -> dict[str, Column]:
    """Ratio KPIs from cube sums, null on zero denominators."""
    return {
        "aov": ratio("revenue", "delivered_orders", scale),
        "cancellation_rate": pct("canceled_orders", "orders", scale),
        "late_delivery_rate": pct("late_orders", "orders_with_delivery_date", scale),
        "avg_delivery_days": ratio("delivery_days_sum", "orders_with_delivery_date", scale),
        "avg_review_score": ratio("review_score_sum", "reviews", scale),
    }


def daily_additive(m: Mart) -> DataFrame:
    """One row per calendar day of the window (zero days included) with additive sums."""
    by_day = m.window_orders().groupBy(F.col("order_date").alias("date_key")).agg(*additive_measures())
    days = m.window_days().select("date_key", "is_complete_data")
    filled = F.broadcast(days).join(by_day, "date_key", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast(M18 if c in ("revenue", "delivery_days_sum") else "bigint")
            for c in CUBE_SUMS}
    return filled.select("date_key", "is_complete_data", *[zero[c].alias(c) for c in CUBE_SUMS])


def _growth(col: str, prev: Column) -> Column:
    return F.when(prev.isNull() | (prev == 0), None).otherwise(pct(F.col(col) - prev, prev))


def kpi_daily(m: Mart) -> DataFrame:
    cube = daily_additive(m)
    names = m.window_days().select("date_key", "day_name")
    k = cube_kpis()
    w = Window.orderBy("date_key")
    mean7 = lambda c: F.round(F.avg(F.col(c).cast("decimal(18,2)")).over(w.rowsBetween(-6, 0)), 2)
    return cube.join(F.broadcast(names), "date_key").select(
        "date_key", "day_name", "is_complete_data", "orders", "delivered_orders", "revenue",
        k["aov"].alias("aov"), k["cancellation_rate"].alias("cancellation_rate"),
        k["late_delivery_rate"].alias("late_delivery_rate"),
        k["avg_delivery_days"].alias("avg_delivery_days"),
        k["avg_review_score"].alias("avg_review_score"),
        mean7("revenue").cast("double").alias("revenue_7d_avg"),
        F.round(F.avg(F.col("revenue")).over(w.rowsBetween(-27, 0)), 2).cast("double").alias("revenue_28d_avg"),
        mean7("orders").cast("double").alias("orders_7d_avg"),
    )


def kpi_weekly(m: Mart) -> DataFrame:
    cube = daily_additive(m).join(F.broadcast(m.window_days().select("date_key", "week_start")), "date_key")
    weeks = cube.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("days_in_week"),
        F.bool_and("is_complete_data").alias("is_complete_data"),
        *[F.sum(c).cast(M18 if c in ("revenue", "delivery_days_sum") else "bigint").alias(c)
          for c in CUBE_SUMS])
    k = cube_kpis()
    prev = F.lag("revenue").over(Window.orderBy("week_start"))
    return weeks.select(
        "week_start", "days_in_week", "is_complete_data", "orders", "delivered_orders", "revenue",
        *[k[c].alias(c) for c in ("aov", "cancellation_rate", "late_delivery_rate",
                                   "avg_delivery_days", "avg_review_score")],
        _growth("revenue", prev).alias("revenue_wow_growth_pct"),
    )


def kpi_monthly(m: Mart) -> DataFrame:
    cube = daily_additive(m).join(
        F.broadcast(m.window_days().select("date_key", "month_start", "year_month")), "date_key")
    s = m.settings
    window = cube.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(s.window_start), F.lit(s.last_window_day), F.expr("interval 1 month"))).alias("month_start"))
    # A month without a day in the data still has its row.
    months = window.withColumn("year_month", F.date_format("month_start", "yyyy-MM")).join(
        sum_cube(cube, ["month_start", "year_month"]), ["month_start", "year_month"], "left").fillna(0)
    k = cube_kpis()
    w = Window.orderBy("month_start")
    prev_rev = F.lag("revenue").over(w)
    prev_orders = F.lag("orders").over(w)
    return months.select(
        "month_start", "year_month", "orders", "delivered_orders", "revenue",
        *[k[c].alias(c) for c in ("aov", "cancellation_rate", "late_delivery_rate",
                                   "avg_delivery_days", "avg_review_score")],
        prev_rev.alias("previous_month_revenue"),
        _growth("revenue", prev_rev).alias("revenue_mom_growth_pct"),
        _growth("orders", prev_orders).alias("orders_mom_growth_pct"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(M18).alias(
            "revenue_running_total"),
    )


def delivered_window_items(m: Mart) -> DataFrame:
    """Items of delivered in-window orders with the clean category of their product."""
    items = m.fact_order_items.where("is_delivered AND in_analysis_window")
    return items.join(m.dim_product.select("product_id", "category"), "product_id")


def kpi_monthly_by_category(m: Mart) -> DataFrame:
    items = delivered_window_items(m).withColumn("month_start", F.trunc("order_date", "month"))
    g = items.groupBy("month_start", "category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("item_total").cast(M18).alias("revenue"),
    )
    month = Window.partitionBy("month_start")
    prev = F.lag("revenue").over(Window.partitionBy("category").orderBy("month_start"))
    return g.select(
        "month_start", "category", "orders", "items_sold", "revenue",
        pct("revenue", F.sum("revenue").over(month)).alias("revenue_share_pct"),
        F.rank().over(month.orderBy(F.col("revenue").desc())).alias("revenue_rank"),
        _growth("revenue", prev).alias("revenue_mom_growth_pct"),
    )


def orders_with_state(m: Mart) -> DataFrame:
    """In-window order facts with the buyer's state (orders whose buyer is missing drop out)."""
    return m.buyer_orders


def monthly_state_additive(m: Mart) -> DataFrame:
    cube = orders_with_state(m).withColumn("month_start", F.trunc("order_date", "month")).groupBy(
        "month_start", "customer_state").agg(*additive_measures())
    return cube.select("month_start", "customer_state", *[c for c in CUBE_SUMS if c != "canceled_orders"])


def kpi_monthly_by_state(m: Mart) -> DataFrame:
    cube = monthly_state_additive(m)
    k = cube_kpis()
    month = Window.partitionBy("month_start")
    return cube.select(
        "month_start", "customer_state", "orders", "delivered_orders", "revenue",
        k["aov"].alias("aov"), k["late_delivery_rate"].alias("late_delivery_rate"),
        k["avg_delivery_days"].alias("avg_delivery_days"),
        k["avg_review_score"].alias("avg_review_score"),
        pct("revenue", F.sum("revenue").over(month)).alias("revenue_share_pct"),
        F.rank().over(month.orderBy(F.col("revenue").desc())).alias("revenue_rank"),
    )


def kpi_monthly_by_payment_type(m: Mart) -> DataFrame:
    g = m.window_orders().withColumn("month_start", F.trunc("order_date", "month")).groupBy(
        "month_start", "main_payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("order_revenue"))), F.lit(0)).cast(M18).alias("revenue"),
        F.round(exact_mean("payment_installments"), 2).cast("double").alias("avg_installments"),
    )
    return g.withColumn("orders_share_pct",
                        pct("orders", F.sum("orders").over(Window.partitionBy("month_start"))))


def monthly_category_state(m: Mart) -> DataFrame:
    buyers = m.dim_customer.select("customer_id", "customer_state")
    items = delivered_window_items(m).join(buyers, "customer_id").withColumn(
        "month_start", F.trunc("order_date", "month"))
    return items.groupBy("month_start", "category", "customer_state").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("item_total").cast(M18).alias("revenue"),
    )


def monthly_payment_state(m: Mart) -> DataFrame:
    return orders_with_state(m).withColumn("month_start", F.trunc("order_date", "month")).groupBy(
        "month_start", "main_payment_type", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_delivered"), F.col("order_revenue"))), F.lit(0)).cast(M18).alias("revenue"),
    )
