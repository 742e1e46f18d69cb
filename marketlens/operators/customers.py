"""Persons, cohorts, repeat behaviour, funnels and the business-impact inputs.

A person is the buyer's ``customer_unique_id``; one person holds several buyer ids. Per-person
results are computed with partial aggregates (min/max of structs, counts, sums), never by
collecting a person's orders, so a person with a very large share of all orders is combined
map-side. Windows partitioned by person only run after activity is reduced to distinct
(person, month) pairs, which bounds each group by the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import pct, ratio
from marketlens.operators.kpi import orders_with_state
from marketlens.operators.mart import Mart

M18 = "decimal(18,2)"


def delivered_person_orders(m: Mart) -> DataFrame:
    """Delivered in-window orders with the buyer's person id and state."""
    return orders_with_state(m).where("is_delivered")


def cohort_retention(m: Mart) -> DataFrame:
    active = delivered_person_orders(m).select(
        "customer_unique_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    counts = first.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = counts.withColumn("months_since_first", months.cast("int"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since_first", "active_customers",
        size.alias("cohort_size"),
    ).withColumn("retention_pct", pct("active_customers", "cohort_size"))


def cohort_matrix(m: Mart) -> DataFrame:
    c = cohort_retention(m)
    wide = c.groupBy("cohort_month").pivot("months_since_first", list(range(0, 7))).agg(
        F.first("retention_pct"))
    sizes = c.where("months_since_first = 0").select("cohort_month", "cohort_size")
    return sizes.join(wide, "cohort_month").select(
        "cohort_month", "cohort_size", *[F.col(str(i)).alias(f"m{i}") for i in range(1, 7)])


def repeat_customer_summary(m: Mart) -> DataFrame:
    per = delivered_person_orders(m).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.count(F.lit(1)).alias("customers"),
                  F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))
    return agg.withColumn("repeat_customer_pct", pct("repeat_customers", "customers"))


def main_category_per_order(m: Mart) -> DataFrame:
    """Per order: clean category with the largest item-total sum, ties by category ascending."""
    items = m.fact_order_items.join(m.dim_product.select("product_id", "category"), "product_id")
    per = items.groupBy("order_id", "category").agg(F.sum("item_total").alias("v"))
    return per.groupBy("order_id").agg(
        F.min_by("category", F.struct(F.col("v").isNull(), -F.col("v"), F.col("category"))).alias("main_category"))


def customer_summary(m: Mart) -> DataFrame:
    """One row per person; orders numbered by purchase time, ties by order_id."""
    o = delivered_person_orders(m).select(
        "customer_unique_id", "order_id", "order_date", "order_purchase_timestamp", "order_revenue",
        "customer_state")
    key = F.struct("order_purchase_timestamp", "order_id")
    first = o.groupBy("customer_unique_id").agg(
        F.min(F.struct(key.alias("k"), F.col("order_date"), F.col("customer_state"))).alias("f"),
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("order_revenue").cast(M18).alias("revenue"),
    )
    later = o.join(first.select("customer_unique_id", F.col("f.k").alias("fk")), "customer_unique_id").where(
        F.struct("order_purchase_timestamp", "order_id") > F.col("fk"))
    second = later.groupBy("customer_unique_id").agg(
        F.min(F.struct(key.alias("k"), F.col("order_date"))).alias("s"))
    cats = main_category_per_order(m)
    out = first.join(second, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.col("f.order_date").alias("first_order_date"),
        F.trunc("f.order_date", "month").alias("first_order_month"),
        F.col("s.order_date").alias("second_order_date"),
        "delivered_orders", "revenue",
        F.col("f.customer_state").alias("first_state"),
        F.col("f.k.order_id").alias("_first_order"),
    )
    return out.join(cats, out["_first_order"] == cats["order_id"], "left").select(
        "customer_unique_id", "first_order_date", "first_order_month", "second_order_date",
        "delivered_orders", "revenue", "first_state", F.col("main_category").alias("first_category"))


def customer_monthly(m: Mart, summary: DataFrame | None = None) -> DataFrame:
    """Active, new and returning persons per month; persons are reduced to one row per
    (month, person) first, so the month totals are plain counts instead of distinct counts."""
    summary = summary if summary is not None else customer_summary(m)
    o = delivered_person_orders(m).select(
        "customer_unique_id", F.trunc("order_date", "month").alias("month_start"), "order_revenue")
    per_person = o.groupBy("month_start", "customer_unique_id").agg(F.sum("order_revenue").alias("rev"))
    j = per_person.join(summary.select("customer_unique_id", "first_order_month"), "customer_unique_id")
    is_new = F.col("first_order_month") == F.col("month_start")
    zero = F.lit(0).cast(M18)
    return j.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("rev"))), zero).cast(M18).alias("revenue_new"),
        F.coalesce(F.sum(F.when(~is_new, F.col("rev"))), zero).cast(M18).alias("revenue_returning"),
    )


def returning_revenue_share(m: Mart) -> DataFrame:
    c = customer_monthly(m)
    return c.select("month_start", pct("revenue_returning", F.col("revenue_new") + F.col("revenue_returning")
                                       ).alias("returning_share_pct"))


def repeat_by_first_category(m: Mart, min_customers: int = 500, summary: DataFrame | None = None) -> DataFrame:
    summary = summary if summary is not None else customer_summary(m)
    s = summary.where(F.col("first_category").isNotNull())
    g = s.groupBy("first_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("delivered_orders") >= 2, 1)).alias("repeat_customers"),
        F.sum("revenue").alias("_rev"),
    ).where(F.col("customers") >= min_customers)
    return g.select("first_category", "customers", "repeat_customers",
                    pct("repeat_customers", "customers").alias("repeat_rate_pct"),
                    ratio("_rev", "customers").alias("revenue_per_customer"))


GROUP_ONE, GROUP_TWO, GROUP_MORE = "1 order", "2 orders", "3 or more orders"


def customer_value(m: Mart, summary: DataFrame | None = None) -> DataFrame:
    s = summary if summary is not None else customer_summary(m)
    group = (F.when(F.col("delivered_orders") == 1, GROUP_ONE)
             .when(F.col("delivered_orders") == 2, GROUP_TWO).otherwise(GROUP_MORE))
    g = s.groupBy(group.alias("orders_placed")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(M18).alias("revenue"))
    w = Window.partitionBy()
    one_rev = F.max(F.when(F.col("orders_placed") == GROUP_ONE, F.col("revenue"))).over(w)
    one_n = F.max(F.when(F.col("orders_placed") == GROUP_ONE, F.col("customers"))).over(w)
    rep_rev = F.sum(F.when(F.col("orders_placed") != GROUP_ONE, F.col("revenue"))).over(w)
    rep_n = F.sum(F.when(F.col("orders_placed") != GROUP_ONE, F.col("customers"))).over(w)
    one_per = F.try_divide(one_rev.cast("decimal(38,10)"), F.nullif(one_n, F.lit(0)))
    rep_per = F.try_divide(rep_rev.cast("decimal(38,10)"), F.nullif(rep_n, F.lit(0)))
    return g.select(
        "orders_placed", "customers", "revenue", ratio("revenue", "customers").alias("revenue_per_customer"),
        F.round(F.try_divide(rep_per, F.nullif(one_per, F.lit(0))), 2).cast("double").alias(
            "repeat_value_multiple"),
    )


GAP_BUCKETS = ("1. Same day", "2. 1-30 days", "3. 31-90 days", "4. 91-180 days", "5. Over 180 days")


def second_order_gap(m: Mart, summary: DataFrame | None = None) -> DataFrame:
    summary = summary if summary is not None else customer_summary(m)
    s = summary.where(F.col("second_order_date").isNotNull())
    days = F.datediff("second_order_date", "first_order_date")
    bucket = (F.when(days == 0, GAP_BUCKETS[0]).when(days <= 30, GAP_BUCKETS[1])
              .when(days <= 90, GAP_BUCKETS[2]).when(days <= 180, GAP_BUCKETS[3]).otherwise(GAP_BUCKETS[4]))
    return s.groupBy(bucket.alias("gap")).agg(F.count(F.lit(1)).alias("customers"))


def true_return_rate(m: Mart) -> DataFrame:
    s = customer_summary(m)
    same_day = F.col("second_order_date").isNotNull() & (F.col("second_order_date") == F.col("first_order_date"))
    a = s.agg(F.count(F.lit(1)).alias("customers"),
              F.count(F.when(F.col("delivered_orders") >= 2, 1)).alias("repeat_customers"),
              F.count(F.when(same_day, 1)).alias("same_day"))
    return a.select("customers", "repeat_customers", "same_day",
                    pct("repeat_customers", "customers", 1).alias("repeat_pct"),
                    pct(F.col("repeat_customers") - F.col("same_day"), "customers", 1).alias("true_return_pct"))


def impact_inputs(m: Mart) -> DataFrame:
    o = m.window_orders()
    late = F.col("is_delivered") & F.coalesce(F.col("is_late"), F.lit(False))
    on_time = F.col("is_delivered") & (~F.col("is_late"))
    scored = F.col("review_score").isNotNull()
    low = F.col("review_score") <= 2
    return o.agg(
        F.count(F.when(late & scored, 1)).alias("late_reviewed"),
        F.count(F.when(late & low, 1)).alias("late_low_reviews"),
        F.count(F.when(on_time & scored, 1)).alias("on_time_reviewed"),
        F.count(F.when(on_time & low, 1)).alias("on_time_low_reviews"),
        F.count(F.when(F.col("is_canceled"), 1)).alias("canceled_orders"),
        F.coalesce(F.sum(F.when(F.col("is_canceled"), F.col("order_revenue"))), F.lit(0)).cast(M18).alias(
            "canceled_order_value"),
    )


def impact_sizing(m: Mart) -> DataFrame:
    i = impact_inputs(m)
    v = customer_value(m).agg(
        F.sum("customers").alias("all_customers"),
        F.sum(F.when(F.col("orders_placed") != GROUP_ONE, F.col("revenue"))).alias("rep_rev"),
        F.sum(F.when(F.col("orders_placed") != GROUP_ONE, F.col("customers"))).alias("rep_n"),
        F.max(F.when(F.col("orders_placed") == GROUP_ONE, F.col("revenue"))).alias("one_rev"),
        F.max(F.when(F.col("orders_placed") == GROUP_ONE, F.col("customers"))).alias("one_n"),
    )
    j = i.withColumn("_k", F.lit(1)).join(v.withColumn("_k", F.lit(1)), "_k")

    def div(a, b):
        return F.try_divide(a.cast("double"), F.nullif(b.cast("double"), F.lit(0.0)))

    late_low = div(F.col("late_low_reviews"), F.col("late_reviewed"))
    on_low = div(F.col("on_time_low_reviews"), F.col("on_time_reviewed"))
    value_rep = div(F.col("rep_rev"), F.col("rep_n"))
    extra = value_rep - div(F.col("one_rev"), F.col("one_n"))
    return j.select(
        late_low.alias("late_low_rate"), on_low.alias("on_time_low_rate"),
        (F.col("late_reviewed").cast("double") * (late_low - on_low)).alias("avoidable_low_reviews"),
        (F.col("late_low_reviews") + F.col("on_time_low_reviews")).cast("bigint").alias("all_low_reviews"),
        value_rep.alias("value_per_repeat"), extra.alias("extra_per_repeat"),
        (F.col("all_customers").cast("double") * 0.01 * extra).alias("one_point_value"),
    )


FUNNEL_STAGES = ("placed", "approved", "shipped", "delivered", "delivered_on_time", "on_time_and_happy")


def order_funnel_monthly(m: Mart) -> DataFrame:
    o = m.fact_orders_wide.where("in_analysis_window")
    approved = F.col("order_approved_at").isNotNull()
    shipped = approved & F.col("order_delivered_carrier_date").isNotNull()
    delivered = shipped & F.col("is_delivered")
    on_time = delivered & F.coalesce(~F.col("is_late"), F.lit(False))
    happy = on_time & F.coalesce(F.col("review_score") >= 4, F.lit(False))
    return o.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count(F.when(approved, 1)).alias("approved"),
        F.count(F.when(shipped, 1)).alias("shipped"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(on_time, 1)).alias("delivered_on_time"),
        F.count(F.when(happy, 1)).alias("on_time_and_happy"),
    )


def funnel_conversion(m: Mart) -> DataFrame:
    f = order_funnel_monthly(m)
    tot = f.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in FUNNEL_STAGES])
    structs = [F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("stage"), F.col(s).alias("orders"),
                        F.col("placed").alias("_placed")) for i, s in enumerate(FUNNEL_STAGES)]
    rows = tot.select(F.explode(F.array(*structs)).alias("x")).select("x.*")
    w = Window.orderBy("stage_no")
    return rows.select(
        F.col("stage_no").cast("int"), "stage", "orders",
        pct("orders", "_placed").alias("pct_of_placed"),
        (F.lag("orders").over(w) - F.col("orders")).alias("lost"),
    )


def approx_active_buyers_monthly(m: Mart, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct persons per month (months are exact, counts within ~rsd)."""
    o = delivered_person_orders(m)
    return o.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("active_customers_approx"))


def daily_buyer_sketches(m: Mart, log_size: int = 12) -> DataFrame:
    """One distinct-count sketch of the active persons per day, of at most ``2 ** log_size`` bytes or so.

    Sketches of any days can be merged later, which exact counts cannot: a person may buy on several days.
    """
    return delivered_person_orders(m).groupBy(F.col("order_date").alias("day")).agg(
        F.hll_sketch_agg("customer_unique_id", F.lit(log_size)).alias("buyers"))


def active_buyers_between(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Persons active in each of ``periods`` (first_day, last_day and other columns), from daily sketches alone.

    Counts are estimates, within 5 % for the default sketch size; periods without a sketch have 0.
    """
    within = F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return periods.join(F.broadcast(sketches), within, "left").groupBy(*periods.columns).agg(
        F.coalesce(merged, F.lit(0)).cast("bigint").alias("active_buyers"))


def approx_delivery_quantiles(m: Mart, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style percentile_approx per state: a sample value within n/accuracy ranks."""
    o = delivered_person_orders(m).where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx(F.col("delivery_days").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("customer_state", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
