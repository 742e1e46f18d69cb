"""What moves the late delivery rate, and how far orders have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from marketlens.operators.ordered import grouped_running_sums
from marketlens.session import materialize


def late_rate_drivers(orders: DataFrame) -> DataFrame:
    """Split each monthly change of the late rate into rate and mix effects of every segment.

    The rate effect is lateness that changed inside a segment, the mix effect a shift of orders towards segments
    that are late more or less often than the average. Both are in percentage points and add up to the change
    per month and dimension. A segment seen in one of the two months only takes that month's rate for both.
    ``orders`` has order_date, is_late and the dimensions; only counts per month and segment are shuffled.
    """
    segment = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in CATEGORICAL_FEATURES]))
    counts = materialize(
        orders.select(F.trunc("order_date", "month").alias("month_start"), "is_late", segment.alias("s"))
        .groupBy("month_start", "s.dimension", "s.segment").agg(F.count("*").alias("n"), F.count_if("is_late").alias("late")))
    none = F.lit(0).cast("bigint")
    # A month's counts are the present of that month and the past of the next.
    present = counts.select("month_start", "dimension", "segment", none.alias("n0"), none.alias("late0"),
                            F.col("n").alias("n1"), F.col("late").alias("late1"))
    past = counts.select(F.add_months("month_start", 1).alias("month_start"), "dimension", "segment", F.col("n").alias("n0"),
                         F.col("late").alias("late0"), none.alias("n1"), none.alias("late1"))
    sums = ("n0", "late0", "n1", "late1")
    both = present.unionByName(past).groupBy("month_start", "dimension", "segment").agg(*[F.sum(c).alias(c) for c in sums])
    whole = Window.partitionBy("month_start", "dimension")
    both = both.withColumns({f"all_{c}": F.sum(c).over(whole) for c in sums}).where("all_n0 > 0 AND all_n1 > 0")
    rate = lambda late, n: F.try_divide(100.0 * F.col(late), F.col(n))
    r0, r1 = F.coalesce(rate("late0", "n0"), rate("late1", "n1")), F.coalesce(rate("late1", "n1"), rate("late0", "n0"))
    s0, s1 = F.col("n0") / F.col("all_n0"), F.col("n1") / F.col("all_n1")
    average = (rate("all_late0", "all_n0") + rate("all_late1", "all_n1")) / 2
    return both.select("month_start", "dimension", "segment", F.col("n1").alias("orders"),
                       F.round((s0 + s1) / 2 * (r1 - r0), 6).alias("rate_effect"),
                       F.round((s1 - s0) * ((r0 + r1) / 2 - average), 6).alias("mix_effect"))


def feature_drift(split: DataFrame, bins: int = 10, least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each model feature between the ``train`` and ``test`` rows of ``split``.

    Numbers fall into bins between the quantiles of the training rows, texts and nulls into one bin per value. All
    features are counted in one pass over the rows; quantile edges come from running sums over distinct values. The
    index is null where a part has no rows.
    """
    def value(name: str, number, text):
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    values = [value(c, F.col(c), F.lit(None)) for c in NUMERIC_FEATURES] + [value(c, F.lit(None), F.col(c)) for c in CATEGORICAL_FEATURES]
    counts = materialize(split.select("part", F.explode(F.array(*values)).alias("v")).groupBy("v.feature", "v.number", "v.text").agg(
        F.count_if(F.col("part") == "train").alias("train"), F.count_if(F.col("part") == "test").alias("test")))

    trained = counts.where("number IS NOT NULL AND train > 0")
    upto = F.col("before_train") + F.col("train")
    edges = grouped_running_sums(trained, ["feature"], [F.col("number")], ["train"]).join(
        F.broadcast(trained.groupBy("feature").agg(F.sum("train").alias("n"))), "feature").groupBy("feature").agg(
        F.array(*[F.min(F.when(bins * upto >= i * F.col("n"), F.col("number"))) for i in range(1, bins)]).alias("edges"))
    below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda edge: edge < F.col("number")))
    binned = counts.join(F.broadcast(edges), "feature", "left").groupBy(
        "feature", F.when(F.col("number").isNotNull(), below.cast("string")).otherwise(F.col("text")).alias("bin")).agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))

    totals = binned.groupBy("feature").agg(F.sum("train").alias("all_train"), F.sum("test").alias("all_test"))
    share = lambda part: F.greatest(F.try_divide(F.col(part), F.col(f"all_{part}")), F.lit(least_share))
    p, q = share("train"), share("test")
    index = F.when((F.col("all_train") > 0) & (F.col("all_test") > 0), (q - p) * F.log(q / p))
    measured = binned.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.sum(F.when(F.col("bin").isNull(), F.col("train"))).alias("train_nulls"),
        F.sum(F.when(F.col("bin").isNull(), F.col("test"))).alias("test_nulls"), F.round(F.sum(index), 6).alias("psi"))
    # Without any rows, each feature still has its line.
    names = split.sparkSession.createDataFrame([(c,) for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES], "feature string")
    return names.join(measured, "feature", "left").fillna(0, ["train_nulls", "test_nulls"])
