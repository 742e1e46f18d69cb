"""Running sums in a global order without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row to one task. Here rows are
range partitioned on the ordering columns (Spark samples the bounds, so a hot value is spread
over several partitions), each partition computes its local running sums, and the partition
totals -- one row per partition, a bound independent of the data size -- are turned into
offsets that are broadcast back. The result equals a global running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def running_sums(df: DataFrame, order: list[Column], values: list[str], partitions: int | None = None,
                 prefix: str = "before_") -> DataFrame:
    """Add ``before_<v>``: the sum of ``v`` over all rows strictly earlier in ``order``.

    ``order`` must be a total order (append a unique key to break ties).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # The local sums are checkpointed together with their partition ids, so the partition totals
    # and every later use read one fixed assignment of rows to partitions.
    local = materialize(ranged.withColumns(
        {f"_loc_{v}": F.coalesce(F.sum(v).over(local_w), F.lit(0)) for v in values}))
    totals = local.groupBy("_pid").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(f"_tot_{v}") for v in values])
    # One row per partition: offsets are the totals of all earlier partitions.
    pw = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_tot_{v}").over(pw), F.lit(0)).alias(f"_off_{v}")
                                      for v in values])
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{prefix}{v}")
                                     for v in values])


def exact_quantiles(df: DataFrame, column: str, probs: list[float], keys: list[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics (position p (n - 1)).

    Values are first counted per distinct value (a partial aggregate), so no task ever holds all
    values: the cumulative counts come from ``running_sums`` over the distinct values, and each
    quantile reads the values at the two ranks around its position. One row per key group with
    columns ``q0``, ``q1``, ... in the order of ``probs``.
    """
    keys = keys or []
    counts = df.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    if keys:
        cum = grouped_running_sums(counts, keys, [F.col("_v")], ["_c"])
        cum = cum.join(counts.groupBy(*keys).agg(F.sum("_c").alias("_n")), keys)
    else:
        cum = running_sums(counts, [F.col("_v")], ["_c"])
        cum = cum.withColumn("_k", F.lit(1)).join(F.broadcast(counts.agg(F.sum("_c").alias("_n")).withColumn(
            "_k", F.lit(1))), "_k").drop("_k")
    # Ranks (0-based) covered by this distinct value: [before, before + count - 1].
    cum = cum.withColumn("_lo", F.col("before__c"))
    cum = cum.withColumn("_hi", F.col("_lo") + F.col("_c") - 1)
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        below, above = F.floor(pos), F.ceil(pos)
        v_below = F.max(F.when((F.col("_lo") <= below) & (F.col("_hi") >= below), F.col("_v")))
        v_above = F.max(F.when((F.col("_lo") <= above) & (F.col("_hi") >= above), F.col("_v")))
        frac = F.max(pos - below)
        aggs.append((v_below + (v_above - v_below) * frac).alias(f"q{i}"))
    return cum.groupBy(*keys).agg(*aggs) if keys else cum.agg(*aggs)


def grouped_running_sums(df: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """``before_<v>`` within each key group, in ``order`` (a total order inside the group).

    The global running sums over (keys, order) are shifted by each group's offset -- the sum of all
    earlier groups -- which is the smallest running sum inside the group. Offsets are one row per
    group and are joined back; no group is ever gathered into one task.
    """
    g = running_sums(df, [F.col(k) for k in keys] + list(order), values, prefix="_g_")
    offsets = g.groupBy(*keys).agg(*[F.min(f"_g_{v}").alias(f"_o_{v}") for v in values])
    j = g.join(offsets, keys)
    return j.select(*df.columns, *[(F.col(f"_g_{v}") - F.col(f"_o_{v}")).alias(f"before_{v}") for v in values])
