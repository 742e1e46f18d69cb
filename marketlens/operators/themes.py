"""Complaint themes for all commented reviews, learned from the labelled sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import pct, trim_spaces
from marketlens.operators.mart import Mart
from marketlens.operators.model import fitted
from marketlens.session import materialize


def commented_orders(m: Mart) -> DataFrame:
    """In-window orders whose latest review has a comment, with the comment's words and facts of the order as terms.

    Facts are written as ``name=value``, which no word can be, so one vector holds both.
    """
    comments = m.clean.reviews_latest.select("order_id", "review_comment_title", "review_comment_message")
    orders = m.fact_orders.where("in_analysis_window AND has_review_comment").select("order_id", "order_status", "review_score", "is_late")
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1)
    facts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("unknown"))) for c in ("order_status", "review_score", "is_late")]
    # A fact that depends on two others, so that a late order with a low score can differ from both.
    facts.append(F.concat(facts[1], F.lit(" "), facts[2]))
    return orders.join(comments, "order_id").select("order_id", F.array_distinct(F.concat(words, F.array(*facts))).alias("terms"))


def with_model_themes(orders: DataFrame, labels: DataFrame, hand: DataFrame, themes: Sequence[str],
                      terms: int = 1 << 14, penalty: float = 0.05) -> DataFrame:
    """Add the service's theme, null where it gave none, and a learned theme for every order.

    Orders in ``hand`` are left out of the training, so that the hand labels can judge it. With fewer than two themes
    to learn from, all orders get the one there is, or ``other``.
    """
    order_of = {theme: float(i) for i, theme in enumerate(themes)}
    number = F.create_map(*[F.lit(x) for pair in order_of.items() for x in pair])
    known = labels.select("order_id", F.col("theme").alias("service_theme"))
    rows = HashingTF(inputCol="terms", outputCol="features", numFeatures=terms, binary=True).transform(orders.join(known, "order_id", "left"))
    train = materialize(rows.where("service_theme IS NOT NULL").join(hand.select("order_id"), "order_id", "left_anti").select(
        "features", number[F.col("service_theme")].alias("label")))
    seen = [row["label"] for row in train.select("label").distinct().collect()]
    if len(seen) > 1:
        # Without scaling, a word seen once weighs no more than a common one, and the penalty keeps it small.
        model = fitted(LogisticRegression(family="multinomial", regParam=penalty, standardization=False, maxIter=50), train)
        rows = model.transform(rows)
    else:
        rows = rows.withColumn("prediction", F.lit(seen[0] if seen else order_of["other"]))
    names = F.array(*[F.lit(theme) for theme in themes])
    return rows.select("order_id", "service_theme", F.get(names, F.col("prediction").cast("int")).alias("model_theme"))


def hand_agreement(found: DataFrame, hand: DataFrame, themes: Sequence[str]) -> DataFrame:
    """One row: how often the learned theme is the hand-labelled one, beside always naming the most frequent theme."""
    judged = found.join(hand.select("order_id", trim_spaces("human_theme").alias("human_theme")), "order_id").where(F.col("human_theme").isin(*themes))
    by_theme = judged.groupBy("human_theme").agg(F.count("*").alias("n"), F.count_if(F.col("model_theme") == F.col("human_theme")).alias("same"))
    return by_theme.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orders"), F.coalesce(F.sum("same"), F.lit(0)).alias("agreeing"),
                        F.coalesce(F.max("n"), F.lit(0)).alias("most_frequent")).select(
        "orders", "agreeing", pct("agreeing", "orders", 1).alias("agreement_pct"), pct("most_frequent", "orders", 1).alias("most_frequent_pct"))
