"""Where orders wait and who is late: sellers, shipping lanes, causes of lateness and the daily backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import quotient
from marketlens.operators.features import feature_base
from marketlens.operators.mart import Mart
from marketlens.operators.ordered import running_sums
from marketlens.session import materialize

M18 = "decimal(18,2)"


def seller_scorecard(m: Mart) -> DataFrame:
    """Orders, delivered revenue with its rank, late rate and mean score of every seller with an in-window item.

    An order counts once for each of its sellers. Ranks come from the number of sellers per revenue, summed
    over ranges of revenue, so the list of sellers never has to fit into one task.
    """
    revenue = F.when(F.col("is_delivered"), F.col("price") + F.col("freight_value"))
    sold = m.fact_order_items.where("in_analysis_window").groupBy("order_id", "seller_id").agg(F.sum(revenue).alias("revenue"))
    orders = m.fact_orders.select("order_id", "is_late", "review_score")
    cards = materialize(sold.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(M18).alias("revenue"),
        F.count("is_late").alias("known"), F.count(F.when(F.col("is_late"), 1)).alias("late"),
        quotient(F.sum("review_score"), F.count("review_score")).alias("avg_review_score")))
    ranks = running_sums(cards.groupBy("revenue").agg(F.count(F.lit(1)).alias("n")), [F.desc("revenue")], ["n"])
    return (cards.join(ranks.select("revenue", (F.col("before_n") + 1).cast("int").alias("revenue_rank")), "revenue")
            .join(m.dim_seller.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "orders", "revenue", "revenue_rank",
                    quotient("late", "known", 100).alias("late_rate_pct"), "avg_review_score"))


def shipping_lanes(m: Mart) -> DataFrame:
    """Orders, promised and real delivery time, late rate and freight share from seller state to buyer state."""
    days = m.fact_orders.select("order_id", "delivery_days")
    promised = F.datediff(F.to_date("order_estimated_delivery_date"), F.col("order_date"))
    return feature_base(m).join(days, "order_id").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), quotient(F.sum(promised), F.count(promised)).alias("avg_promised_days"),
        quotient(F.sum("delivery_days"), F.count("delivery_days")).alias("avg_delivery_days"),
        quotient(F.count(F.when(F.col("is_late"), 1)), F.count(F.lit(1)), 100).alias("late_rate_pct"),
        quotient(F.sum("freight_value"), F.sum("items_value"), 100).alias("freight_pct"))


def late_delivery_causes(m: Mart) -> DataFrame:
    """Late orders per month by whether the seller handed them over after the limit or the carrier took too long."""
    limits = m.clean.items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    late = m.fact_orders_wide.where("in_analysis_window AND is_late").join(limits, "order_id", "left")
    handed, arrived = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    unclear = handed.isNull() | F.col("limit").isNull() | (handed < F.col("order_purchase_timestamp")) | (handed > arrived)
    cause = F.when(unclear, "unknown").when(handed > F.col("limit"), "seller").otherwise("carrier")
    causes = late.groupBy(F.trunc("order_date", "month").alias("month_start"), cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("late_orders"),
        quotient(F.sum(F.datediff(arrived, "order_estimated_delivery_date")), F.count(F.lit(1))).alias("avg_days_late"))
    month = F.sum("late_orders").over(Window.partitionBy("month_start"))
    return causes.select("month_start", "cause", "late_orders", quotient("late_orders", month, 100).alias("share_pct"), "avg_days_late")


def open_orders_daily(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders that wait for delivery at the end of each day, how many are overdue, and their mean age in days.

    Each order adds to the day on which it opens, or becomes overdue, and takes away on the day on which it is
    delivered. Running totals over these daily changes give the backlog, without a row per order and day.
    """
    bought, due = F.to_date("order_purchase_timestamp"), F.to_date("order_estimated_delivery_date")
    end = F.coalesce(F.to_date("order_delivered_customer_date"), F.lit(dt.date(9999, 1, 1)))
    lost = F.col("order_status").isin("canceled", "unavailable") | (
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    spans = orders.where(~lost).select(
        F.greatest(bought, F.lit(first)).alias("opened"), end.alias("closed"),
        F.greatest(bought, F.date_add(due, 1), F.lit(first)).alias("overdue"), F.unix_date(bought).cast("long").alias("bought"))

    def change(day: str, opened: int, overdue: int):
        return F.struct(F.col(day).alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"),
                        (F.col("bought") * opened).alias("bought"))

    waiting = spans.where("opened < closed").select(F.explode(F.array(change("opened", 1, 0), change("closed", -1, 0))).alias("c"))
    late = spans.where("overdue < closed").select(F.explode(F.array(change("overdue", 0, 1), change("closed", 0, -1))).alias("c"))
    changes = waiting.unionByName(late).select("c.*").where(F.col("day") <= F.lit(last)).groupBy("day").agg(
        *(F.sum(c).alias(c) for c in ("opened", "overdue", "bought")))
    calendar = orders.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.orderBy("day")
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("opened", "overdue", "bought")}
    totals = calendar.join(changes, "day", "left").select("day", *(t.alias(c) for c, t in total.items()))
    age = F.unix_date("day") * F.col("opened") - F.col("bought")
    return totals.select("day", F.col("opened").alias("open_orders"), F.col("overdue").alias("overdue_orders"),
                         quotient(age, "opened").alias("avg_age_days"))


def category_affinity(m: Mart) -> DataFrame:
    """Pairs of categories that the same persons bought, against what chance would give.

    A person's categories are a set from the category list, so the pairs per person are bounded by that list.
    """
    bought = (m.fact_order_items.where("in_analysis_window AND is_delivered").select("customer_id", "product_id")
              .join(m.dim_customer.select("customer_id", "customer_unique_id"), "customer_id")
              .join(m.dim_product.select("product_id", "category"), "product_id"))
    persons = materialize(bought.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("category")).alias("all")))
    single = persons.select(F.explode("all").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    pairs = (persons.where(F.size("all") > 1).select("all", F.posexplode("all").alias("at", "category_a"))
             .select("category_a", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("persons_both")))
    everyone = persons.agg(F.count(F.lit(1)).alias("persons"))
    counted = (pairs.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("persons_a")), "category_a")
               .join(single.select(F.col("category").alias("category_b"), F.col("n").alias("persons_b")), "category_b")
               .join(F.broadcast(everyone)))  # a single row
    lift = F.col("persons_both").cast("double") * F.col("persons") / (F.col("persons_a").cast("double") * F.col("persons_b"))
    return counted.select("category_a", "category_b", "persons_both", "persons_a", "persons_b", lift.alias("lift"))
