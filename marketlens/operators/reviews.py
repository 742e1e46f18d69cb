"""Review-text jobs: stratified sampling, labelling batches, label sanitising and append-once
merging, and the theme reports built on the labels.

The label of an order is the minimum over its replies, a partial aggregate, so an order with many replies is
never collected into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import collapse_spaces, pct, trim_spaces
from marketlens.operators.mart import Mart
from marketlens.settings import Settings


def stratified_review_sample(m: Mart) -> DataFrame:
    s = m.settings
    reviews = m.clean.reviews_latest.select("order_id", "review_score", "review_comment_message")
    orders = m.fact_orders.where("in_analysis_window").select("order_id")
    c = reviews.join(orders, "order_id").withColumn("msg", trim_spaces("review_comment_message")).where(
        F.char_length("msg") >= 5)
    group = F.when(F.col("review_score") <= 2, "low").when(F.col("review_score") == 3, "mid").otherwise("high")
    c = c.withColumn("score_group", group).withColumn("_h", F.md5("order_id"))
    # Top-n per group: Spark limits each partition before the shuffle (WindowGroupLimit).
    rn = F.row_number().over(Window.partitionBy("score_group").orderBy("_h", "order_id"))
    quota = F.when(F.col("score_group") == "low", s.sample_quotas["low"]).when(
        F.col("score_group") == "mid", s.sample_quotas["mid"]).otherwise(s.sample_quotas["high"])
    picked = c.withColumn("pick_order", rn).where(F.col("pick_order") <= max(s.sample_quotas.values())).where(
        F.col("pick_order") <= quota)
    return picked.select("order_id", "review_score", F.col("msg").alias("review_comment_message"), "score_group",
                         F.col("pick_order").cast("int"))


def sanitise_labels(requests: DataFrame, replies: DataFrame, s: Settings) -> DataFrame:
    """Only replies for ids sent in that batch; theme/sentiment clamped; summary cut to 300 chars."""
    sent = requests.select("batch_id", "order_id").distinct()
    r = replies.join(sent, ["batch_id", "order_id"], "left_semi")
    return r.select(
        "batch_id", "order_id",
        F.when(F.col("theme").isin(list(s.themes)), F.col("theme")).otherwise(F.lit("other")).alias("theme"),
        F.when(F.col("sentiment").isin(list(s.sentiments)), F.col("sentiment")).otherwise(F.lit("neutral")).alias(
            "sentiment"),
        F.substring(F.coalesce(F.col("english_summary"), F.lit("")), 1, s.summary_chars).alias("english_summary"),
        "replied_at")


LABEL_COLUMNS = ("order_id", "theme", "sentiment", "english_summary", "labelled_at")


def earliest_replies(sanitised: DataFrame) -> DataFrame:
    """Per order the earliest reply; ties go to the smallest batch_id, then theme, sentiment and summary."""
    reply = F.struct("replied_at", "batch_id", "theme", "sentiment", "english_summary")
    return sanitised.groupBy("order_id").agg(F.min(reply).alias("reply")).select("order_id", "reply.*")


def first_labels(sanitised: DataFrame) -> DataFrame:
    """The label of each order: that of its earliest reply."""
    return earliest_replies(sanitised).withColumnRenamed("replied_at", "labelled_at").select(*LABEL_COLUMNS)


def merge_labels(existing: DataFrame, new_sanitised: DataFrame) -> DataFrame:
    """Append-once: existing labels unchanged, plus the first new label of orders not yet labelled."""
    fresh = first_labels(new_sanitised).join(existing.select("order_id"), "order_id", "left_anti")
    return existing.select(*LABEL_COLUMNS).unionByName(fresh.select(*LABEL_COLUMNS))


def merge_labels_at(sanitised: DataFrame, cutoff) -> DataFrame:
    """Existing = first labels before the cutoff; new = replies at or after it."""
    existing = first_labels(sanitised.where(F.col("replied_at") < F.lit(cutoff)))
    return merge_labels(existing, sanitised.where(F.col("replied_at") >= F.lit(cutoff)))


def review_themes(m: Mart, labels: DataFrame) -> DataFrame:
    buyers = m.dim_customer.select("customer_id", "customer_state")
    facts = m.fact_orders.select("order_id", "customer_id", "order_date", "review_score", "is_late", "delivery_days")
    return labels.join(facts, "order_id").join(buyers, "customer_id", "left").select(
        "order_id", "order_date", "review_score", "theme", "sentiment", "english_summary", "is_late",
        "delivery_days", "customer_state", "labelled_at")


def pending_labels(sample: DataFrame, labels: DataFrame) -> DataFrame:
    return sample.join(labels.select("order_id"), "order_id", "left_anti")


def label_batches(pending: DataFrame, size: int = 50) -> DataFrame:
    """Batches of ``size`` in md5 order; one request text per batch (white space collapsed).

    The pending set is bounded by the sample quotas, so the global numbering is cheap.
    """
    rn = F.row_number().over(Window.orderBy(F.md5("order_id"), "order_id"))
    line = F.concat(F.lit("[id: "), F.col("order_id"), F.lit("] (score "), F.coalesce(
        F.col("review_score").cast("string"), F.lit("null")), F.lit(") "),
        F.coalesce(collapse_spaces("review_comment_message"), F.lit("")))
    rows = pending.withColumn("_r", rn).withColumn("batch_no", (F.floor((F.col("_r") - 1) / size) + 1).cast("int"))
    g = rows.groupBy("batch_no").agg(F.sort_array(F.collect_list(F.struct("_r", "order_id", line.alias("line")))
                                                  ).alias("x"))
    return g.select("batch_no", F.col("x.order_id").alias("order_ids"), F.size("x").alias("size"),
                    F.array_join(F.col("x.line"), "\n").alias("request_lines"))


def _low(themes: DataFrame) -> DataFrame:
    return themes.where(F.col("review_score") <= 2)


def theme_share(themes: DataFrame, start=None, end=None, states=()) -> DataFrame:
    t = _low(themes)
    if start is not None:
        t = t.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        t = t.where(F.col("order_date") <= F.lit(end))
    if states:
        t = t.where(F.col("customer_state").isin(list(states)))
    g = t.groupBy("theme").agg(F.count(F.lit(1)).alias("reviews"))
    return g.select("theme", "reviews", pct("reviews", F.sum("reviews").over(Window.partitionBy())).alias("share_pct"),
                    F.row_number().over(Window.orderBy(F.col("reviews").desc(), "theme")).alias("theme_rank"))


def label_theme_trend(themes: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    """Share of every allowed theme among each month's low-score reviews, and its change from the month before."""
    t = _low(themes).withColumn("month_start", F.trunc("order_date", "month"))
    months = t.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("all"), *(F.count(F.when(F.col("theme") == name, 1)).alias(name) for name in allowed))
    rows = months.select("month_start", "all", F.explode(F.array(*(
        F.struct(F.lit(name).alias("theme"), F.col(name).alias("reviews")) for name in allowed))).alias("x"))
    w = Window.partitionBy("x.theme").orderBy("month_start")
    share = 100 * F.col("x.reviews") / F.col("all")
    follows = F.lag("month_start").over(w) == F.add_months("month_start", -1)
    return rows.select("month_start", "x.theme", "x.reviews", F.round(share, 6).alias("share_pct"),
                       F.round(F.when(follows, share - F.lag(share).over(w)), 6).alias("share_change"))


def theme_examples(themes: DataFrame, k: int = 6) -> DataFrame:
    t = _low(themes)
    rn = F.row_number().over(Window.partitionBy("theme").orderBy(F.col("order_date").desc(), "order_id"))
    return t.withColumn("position", rn).where(F.col("position") <= k).select(
        "theme", F.col("position").cast("int"), "order_id", "order_date", "english_summary")


def label_confusion(hand: DataFrame, labels: DataFrame) -> DataFrame:
    h = hand.withColumn("human_theme", trim_spaces("human_theme")).where(
        F.col("human_theme").isNotNull() & (F.col("human_theme") != ""))
    j = h.join(labels.select("order_id", F.col("theme").alias("service_theme")), "order_id")
    g = j.groupBy("human_theme", "service_theme").agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy()
    compared = F.sum("reviews").over(w)
    correct = F.coalesce(F.sum(F.when(F.col("human_theme") == F.col("service_theme"), F.col("reviews"))).over(w),
                         F.lit(0))
    return g.select("human_theme", "service_theme", "reviews", compared.alias("compared"),
                    correct.alias("correct")).withColumn("accuracy_pct", pct("correct", "compared", 1))


def label_vs_fact_agreement(themes: DataFrame) -> DataFrame:
    g = themes.groupBy("theme").agg(F.count(F.lit(1)).alias("reviews"), F.count("is_late").alias("known"),
                                    F.count(F.when(F.col("is_late"), 1)).alias("late"))
    return g.withColumn("late_pct", pct("late", "known", 1))


def theme_share_in_period(themes: DataFrame, start, end) -> DataFrame:
    t = _low(themes)
    inside = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") <= F.lit(end))
    g = t.groupBy("theme").agg(F.count(F.when(inside, 1)).alias("in_period"),
                               F.count(F.when(~inside, 1)).alias("outside"))
    w = Window.partitionBy()
    a = pct("in_period", F.sum("in_period").over(w))
    b = pct("outside", F.sum("outside").over(w))
    return g.select("theme", "in_period", "outside", a.alias("in_share_pct"), b.alias("outside_share_pct")
                    ).withColumn("diff_pp", F.round(F.col("in_share_pct") - F.col("outside_share_pct"), 2))


def weekly_themes(themes: DataFrame, week_start, k: int = 5) -> DataFrame:
    t = _low(themes).where((F.col("order_date") >= F.lit(week_start))
                           & (F.col("order_date") <= F.date_add(F.lit(week_start), 6)))
    g = t.groupBy("theme").agg(F.count(F.lit(1)).alias("reviews"))
    r = g.withColumn("theme_rank", F.row_number().over(Window.orderBy(F.col("reviews").desc(), "theme")))
    return r.where(F.col("theme_rank") <= k).withColumn("theme_rank", F.col("theme_rank").cast("int"))


def number_grounding(labels: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """Numbers in each summary (commas removed, single-digit integers skipped) found in the review."""
    ev = latest_reviews.select("order_id", F.coalesce("review_comment_message", F.lit("")).alias("evidence"))
    j = labels.join(ev, "order_id", "left").withColumn("evidence", F.coalesce("evidence", F.lit("")))
    nums = F.filter(F.regexp_extract_all(F.regexp_replace("english_summary", ",", ""),
                                         F.lit(r"[0-9]+(\.[0-9]+)?"), 0),
                    lambda x: ~x.rlike(r"^[0-9]$"))
    ev_col = F.col("evidence")

    def found(x):
        d = x.cast("double")
        return (F.contains(ev_col, x) | F.contains(ev_col, F.format_string("%.0f", d))
                | F.contains(ev_col, F.format_string("%.1f", d)) | F.contains(ev_col, F.format_string("%.2f", d)))

    j = j.withColumn("_n", nums)
    return j.select("order_id", F.size("_n").cast("int").alias("numbers"),
                    F.size(F.filter("_n", found)).cast("int").alias("found")).withColumn(
        "grounded", F.col("numbers") == F.col("found"))


def response_cache(requests: DataFrame, replies: DataFrame, reviews: DataFrame, mode: str = "themes") -> DataFrame:
    """Cache key per labelling request (sha256 of mode and prompt); a key that any batch got an answer for is a hit.

    Only replies about reviews that the batch sent count as answers.
    """
    lines = requests.join(reviews.select("order_id", "review_score", "review_comment_message"), "order_id", "left")
    line = F.concat(F.lit("[id: "), F.col("order_id"), F.lit("] (score "),
                    F.coalesce(F.col("review_score").cast("string"), F.lit("null")), F.lit(") "),
                    F.coalesce(collapse_spaces("review_comment_message"), F.lit("")))
    prompts = lines.groupBy("batch_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct(F.md5("order_id").alias("h"), line.alias("l")))).getField("l"),
                     "\n").alias("prompt"), F.count(F.lit(1)).alias("requests"))
    keyed = prompts.select("batch_id", F.sha2(F.concat_ws("|", F.lit(mode), F.col("prompt")), 256).alias("cache_key"), "requests")
    replied = requests.join(replies, ["batch_id", "order_id"], "left_semi").select("batch_id").distinct()
    answered = keyed.join(replied, "batch_id").select("cache_key").distinct().withColumn("_hit", F.lit(True))
    return keyed.join(answered, "cache_key", "left").select(
        "batch_id", "cache_key", "requests",
        F.when(F.col("_hit"), "hit").otherwise("miss").alias("status"))
