"""Management reports and business questions answered from the mart and the additive cubes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import exact_mean, pct, ratio, rounded
from marketlens.operators import kpi
from marketlens.operators.kpi import (
    CUBE_SUMS, cube_kpis, delivered_window_items, monthly_state_additive, orders_with_state, sum_cube,
)
from marketlens.operators.mart import Mart

M18 = "decimal(18,2)"


def _between_months(c: str, first: str, last: str):
    return (F.date_format(c, "yyyy-MM") >= first) & (F.date_format(c, "yyyy-MM") <= last)


def mis_month_state(m: Mart) -> DataFrame:
    """Per month and state plus 'All', and whole-period rows (month_start null) per state."""
    cube = monthly_state_additive(m)
    g = cube.rollup("customer_state", "month_start").agg(
        *[F.sum(c).alias(c) for c in CUBE_SUMS if c in cube.columns],
        F.grouping_id().alias("_g"))
    # rollup(state, month) gives (state, month), (state) and (); add ('All', month) separately.
    by_month = sum_cube(cube, ["month_start"]).withColumn("customer_state", F.lit("All"))
    all_total = sum_cube(cube, []).withColumns({"customer_state": F.lit("All"),
                                                 "month_start": F.lit(None).cast("date")})
    per_state = g.where("_g IN (0, 1)").drop("_g")
    rows = per_state.unionByName(by_month, allowMissingColumns=True).unionByName(all_total, allowMissingColumns=True)
    w = Window.partitionBy("customer_state").orderBy("month_start")
    monthly = F.col("month_start").isNotNull()
    prev = F.when(monthly, F.lag("revenue").over(Window.partitionBy("customer_state", monthly).orderBy("month_start")))
    running = F.when(monthly, F.sum("revenue").over(
        Window.partitionBy("customer_state", monthly).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)))
    k = cube_kpis()
    return rows.select(
        "month_start", F.col("customer_state").alias("state"), F.col("orders").cast("bigint"),
        F.col("delivered_orders").cast("bigint"), F.col("revenue").cast(M18),
        F.when(prev.isNull() | (prev == 0), None).otherwise(pct(F.col("revenue") - prev, prev)).alias(
            "revenue_growth_pct"),
        k["aov"].alias("aov"), pct("late_orders", "orders_with_delivery_date").alias("late_rate_pct"),
        k["avg_review_score"].alias("avg_review_score"), running.cast(M18).alias("running_revenue"))


def state_scorecard(m: Mart) -> DataFrame:
    c = sum_cube(monthly_state_additive(m), ["customer_state"])
    k = cube_kpis()
    w = Window.partitionBy()
    return c.select(
        "customer_state", "orders", "delivered_orders", "revenue",
        pct("revenue", F.sum("revenue").over(w)).alias("revenue_share_pct"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).alias("revenue_rank"),
        k["aov"].alias("aov"), pct("late_orders", "orders_with_delivery_date").alias("late_rate_pct"),
        k["avg_delivery_days"].alias("avg_delivery_days"), k["avg_review_score"].alias("avg_review_score"))


def category_totals(m: Mart) -> DataFrame:
    g = delivered_window_items(m).groupBy("category").agg(
        F.countDistinct("order_id").alias("category_orders"), F.count(F.lit(1)).alias("items_sold"),
        F.sum("item_total").cast(M18).alias("revenue"))
    order = Window.orderBy(F.col("revenue").desc(), F.col("category").asc())
    total = F.sum("revenue").over(Window.partitionBy())
    return g.select(
        "category", "category_orders", "items_sold", "revenue", pct("revenue", total).alias("revenue_share_pct"),
        F.row_number().over(order).alias("revenue_rank"),
        pct(F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0)), total).alias(
            "cumulative_share_pct"))


def top_category_trend(m: Mart, k: int = 5) -> DataFrame:
    top = category_totals(m).where(F.col("revenue_rank") <= k).select("category")
    return kpi.kpi_monthly_by_category(m).join(F.broadcast(top), "category").select(
        "month_start", "category", "revenue")


def payment_mix_pct(m: Mart) -> DataFrame:
    g = kpi.monthly_payment_state(m).groupBy("month_start", "main_payment_type").agg(
        F.sum("orders").alias("orders"))
    return g.withColumn("orders_pct", pct("orders", F.sum("orders").over(Window.partitionBy("month_start"))))


def half_year_growth(m: Mart, base: int = 20000, k: int = 10, first=("2017-01", "2017-06"),
                     second=("2018-01", "2018-06")) -> DataFrame:
    c = kpi.monthly_category_state(m)
    g = c.groupBy("category").agg(
        F.sum(F.when(_between_months("month_start", *first), F.col("revenue"))).cast(M18).alias("revenue_2017"),
        F.sum(F.when(_between_months("month_start", *second), F.col("revenue"))).cast(M18).alias("revenue_2018"))
    g = g.where((F.col("revenue_2017") >= base) & F.col("revenue_2018").isNotNull()).withColumn(
        "times", ratio("revenue_2018", "revenue_2017", 4))
    r = g.withColumn("growth_rank", F.row_number().over(Window.orderBy(F.col("times").desc(), "category")))
    return r.where(F.col("growth_rank") <= k)


def seasonality_weekday_hour(m: Mart) -> DataFrame:
    o = m.window_orders()
    dow = ((F.dayofweek("order_date") + 5) % 7 + 1)
    wd = o.groupBy(dow.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    hr = o.groupBy(F.hour("order_purchase_timestamp").alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    spark = o.sparkSession
    wd_slots = spark.range(1, 8).select(F.col("id").cast("int").alias("slot"))
    hr_slots = spark.range(0, 24).select(F.col("id").cast("int").alias("slot"))
    wdf = wd_slots.join(wd, "slot", "left").select(F.lit("weekday").alias("grain"), "slot",
                                                   F.coalesce("n", F.lit(0)).cast("bigint").alias("orders"))
    hrf = hr_slots.join(hr, "slot", "left").select(F.lit("hour").alias("grain"), "slot",
                                                   F.coalesce("n", F.lit(0)).cast("bigint").alias("orders"))
    gap = wdf.agg(
        (100 * (1 - F.try_divide(F.avg(F.when(F.col("slot") >= 6, F.col("orders"))),
                                 F.avg(F.when(F.col("slot") <= 5, F.col("orders")))))).alias("g")
    ).select(F.lit("weekend_gap").alias("grain"), F.lit(0).alias("slot"), F.lit(None).cast("bigint").alias("orders"),
             rounded("g").alias("gap_pct"))
    base = wdf.unionByName(hrf).withColumn("gap_pct", F.lit(None).cast("double"))
    return base.unionByName(gap).withColumn("slot", F.col("slot").cast("int"))


def period_growth(m: Mart, first=("2017-01", "2017-06"), second=("2018-01", "2018-06")) -> DataFrame:
    km = kpi.kpi_monthly(m)
    a = km.agg(
        exact_mean(F.when(_between_months("month_start", *first), F.col("revenue"))).alias("a"),
        exact_mean(F.when(_between_months("month_start", *second), F.col("revenue"))).alias("b"),
        F.min_by("year_month", F.struct(-F.col("revenue"), F.col("month_start"))).alias("best_month"))
    return a.select(F.round("a", 2).cast("double").alias("avg_h1_2017"),
                    F.round("b", 2).cast("double").alias("avg_h1_2018"),
                    ratio("b", "a", 4).alias("growth_times"), "best_month")


TILE_KPIS = ("revenue", "orders", "aov", "late_delivery_rate", "avg_review_score", "cancellation_rate")


def tile_change(m: Mart) -> DataFrame:
    km = kpi.kpi_monthly(m)
    last = km.agg(F.max("month_start").alias("last"))
    two = km.join(F.broadcast(last), how="inner", on=(F.col("month_start") <= F.col("last"))
                  & (F.col("month_start") >= F.add_months(F.col("last"), -1)))
    latest = F.col("month_start") == F.col("last")
    structs = [F.struct(F.lit(k).alias("kpi"), F.lit(i).alias("_o"),
                        F.max(F.when(latest, F.col(k).cast("double"))).alias("latest"),
                        F.max(F.when(~latest, F.col(k).cast("double"))).alias("previous")) for i, k in enumerate(TILE_KPIS)]
    agg = two.agg(F.array(*structs).alias("a"))
    rows = agg.select(F.explode("a").alias("x")).select("x.kpi", "x.latest", "x.previous")
    return rows.withColumn("change_pct", F.when(F.col("previous") != 0, rounded(
        100 * (F.col("latest") - F.col("previous")) / F.abs("previous"), 1)))


def rolling7_recomputed(m: Mart) -> DataFrame:
    d = kpi.daily_additive(m)
    w = Window.orderBy("date_key").rowsBetween(-6, 0)
    full = F.count(F.lit(1)).over(w) == 7
    sums = {c: F.when(full, F.sum(c).over(w)) for c in CUBE_SUMS}
    s = d.select("date_key", *[v.alias(c) for c, v in sums.items()])
    return s.select(
        "date_key", F.col("revenue").cast(M18).alias("revenue_7d"), ratio("orders", F.lit(7)).alias("orders_7d_avg"),
        ratio("revenue", "delivered_orders").alias("aov_7d"),
        pct("late_orders", "orders_with_delivery_date").alias("late_rate_7d"),
        ratio("review_score_sum", "reviews").alias("review_7d"))


def sliced_kpis(m: Mart, first_month: str | None = None, last_month: str | None = None,
                states=()) -> DataFrame:
    """Headline KPIs of a month range and state set (empty = all), from the additive cube."""
    c = monthly_state_additive(m)
    if first_month:
        c = c.where(F.date_format("month_start", "yyyy-MM") >= first_month)
    if last_month:
        c = c.where(F.date_format("month_start", "yyyy-MM") <= last_month)
    if states:
        c = c.where(F.col("customer_state").isin(list(states)))
    s = sum_cube(c, [])
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in s.columns}
    s = s.select(*[zero[c].alias(c) for c in s.columns])
    k = cube_kpis()
    return s.select(
        F.col("orders").cast("bigint"), F.col("delivered_orders").cast("bigint"), F.col("revenue").cast(M18),
        k["aov"].alias("aov"), pct("late_orders", "orders_with_delivery_date").alias("late_rate_pct"),
        k["avg_delivery_days"].alias("avg_delivery_days"), k["avg_review_score"].alias("avg_review_score"))


def headline_totals(m: Mart) -> DataFrame:
    o = m.window_orders()
    rev = F.when(F.col("is_delivered"), F.col("order_revenue"))
    a = o.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(rev), F.lit(0)).cast(M18).alias("revenue"),
        F.coalesce(F.sum(F.when(F.year("order_date") == 2017, rev)), F.lit(0)).cast(M18).alias("revenue_2017"),
        F.coalesce(F.sum(F.when(F.year("order_date") == 2018, rev)), F.lit(0)).cast(M18).alias("revenue_2018"),
        F.count(F.when(F.col("is_canceled"), 1)).alias("canceled_orders"),
        F.round(exact_mean("review_score"), 2).cast("double").alias("avg_review_score"),
        pct(F.count(F.when(F.col("is_late"), 1)), F.count("is_late")).alias("late_delivery_rate"))
    cats = m.dim_product.agg(F.countDistinct("category").alias("categories"))
    return a.withColumn("_k", F.lit(1)).join(cats.withColumn("_k", F.lit(1)), "_k").drop("_k")


def top_categories_per_quarter(m: Mart, year: int = 2018, k: int = 3) -> DataFrame:
    i = delivered_window_items(m).where(F.year("order_date") == year)
    g = i.groupBy(F.quarter("order_date").alias("quarter"), "category").agg(
        F.sum("item_total").cast(M18).alias("revenue"))
    r = g.withColumn("revenue_rank", F.rank().over(Window.partitionBy("quarter").orderBy(F.col("revenue").desc())))
    return r.where(F.col("revenue_rank") <= k)


def top_sellers_by_revenue(m: Mart, k: int = 5) -> DataFrame:
    g = m.fact_order_items.where("is_delivered AND in_analysis_window").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("item_total").cast(M18).alias("revenue"))
    top = g.withColumn("position", F.row_number().over(Window.orderBy(F.col("revenue").desc(), "seller_id"))).where(
        F.col("position") <= k)
    return top.join(m.dim_seller.select("seller_id", "seller_city", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_city", "seller_state", "items", "revenue", "position")


def delivery_days_by_score(m: Mart) -> DataFrame:
    o = m.window_orders().where("review_score BETWEEN 1 AND 5 AND delivery_days IS NOT NULL")
    return o.groupBy("review_score").agg(F.count(F.lit(1)).alias("orders"),
                                         F.round(exact_mean("delivery_days"), 2).cast("double").alias(
                                             "avg_delivery_days"))


def top_category_per_month(m: Mart) -> DataFrame:
    return kpi.kpi_monthly_by_category(m).where("revenue_rank = 1").select(
        "month_start", "category", "revenue", "revenue_share_pct")


def weekday_avg_revenue(m: Mart) -> DataFrame:
    d = kpi.kpi_daily(m).join(F.broadcast(m.window_days().select("date_key", "day_of_week")), "date_key")
    g = d.groupBy("day_of_week", "day_name").agg(
        F.count(F.lit(1)).alias("days"), F.round(exact_mean("revenue"), 2).cast("double").alias("avg_revenue"),
        F.round(exact_mean("orders"), 2).cast("double").alias("avg_orders"), exact_mean("revenue").alias("_r"))
    best = F.row_number().over(Window.orderBy(F.col("_r").desc(), "day_of_week")) == 1
    return g.withColumn("best", best).drop("_r")


def _state_delivery(m: Mart, min_delivered: int) -> DataFrame:
    o = orders_with_state(m).where("is_delivered")
    return o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), exact_mean("delivery_days").alias("_days"),
        F.count(F.when(F.col("is_late"), 1)).alias("_late"), F.count("is_late").alias("_known"),
        exact_mean("review_score").alias("_score")).where(F.col("delivered_orders") >= min_delivered)


def slowest_delivery_states(m: Mart, min_delivered: int = 500, k: int = 8) -> DataFrame:
    g = _state_delivery(m, min_delivered)
    r = g.withColumn("position", F.row_number().over(Window.orderBy(F.col("_days").desc_nulls_last(),
                                                                    "customer_state")))
    return r.where(F.col("position") <= k).select(
        "customer_state", "delivered_orders", F.round("_days", 1).cast("double").alias("avg_delivery_days"),
        pct("_late", "_known", 1).alias("late_delivery_pct"),
        F.round("_score", 2).cast("double").alias("avg_review_score"), F.col("position").cast("int"))


def top_states_late_rate(m: Mart, min_delivered: int = 500, k: int = 5) -> DataFrame:
    g = _state_delivery(m, min_delivered).withColumn("_rate", pct("_late", "_known", None))
    r = g.withColumn("position", F.row_number().over(Window.orderBy(F.col("_rate").desc_nulls_last(),
                                                                    "customer_state")))
    return r.where(F.col("position") <= k).select(
        "customer_state", "delivered_orders", pct("_late", "_known").alias("late_rate_pct"),
        F.col("position").cast("int"))


def state_revenue_share(m: Mart, state: str | None = None) -> DataFrame:
    """Share of delivered in-window revenue from one state (default: the state with most buyers)."""
    o = orders_with_state(m).where("is_delivered")
    if state is None:
        top = m.dim_customer.groupBy("customer_state").count().orderBy(
            F.col("count").desc(), "customer_state").select("customer_state").limit(1)
        chosen = top.select(F.col("customer_state").alias("state"))
    else:
        chosen = o.sparkSession.createDataFrame([(state,)], "state string")
    a = o.join(F.broadcast(chosen), how="left", on=F.col("customer_state") == F.col("state")).agg(
        F.max("state").alias("_s"),
        F.coalesce(F.sum(F.when(F.col("state").isNotNull(), F.col("order_revenue"))), F.lit(0)).cast(M18).alias(
            "state_revenue"),
        F.coalesce(F.sum("order_revenue"), F.lit(0)).cast(M18).alias("total_revenue"))
    label = chosen.select(F.col("state"))
    return label.withColumn("_k", F.lit(1)).join(a.withColumn("_k", F.lit(1)), "_k").select(
        "state", "state_revenue", "total_revenue", pct("state_revenue", "total_revenue").alias("share_pct"))
