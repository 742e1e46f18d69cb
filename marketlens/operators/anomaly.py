"""Unusual-day detection on the daily KPI series and the tables built on it.

The series is one row per complete calendar day (bounded by the calendar, not by the data
volume), unpivoted to (day, kpi, value); every rolling statistic is a window partitioned by
KPI over the previous ``rolling_window`` rows, this day excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import rounded
from marketlens.operators.forest import isolation_forest
from marketlens.operators.kpi import kpi_daily
from marketlens.operators.mart import Mart
from marketlens.session import materialize


def kpi_series(m: Mart) -> DataFrame:
    """(date_key, kpi, kpi_order, value) for the complete days of the window."""
    d = kpi_daily(m).where("is_complete_data")
    kpis = m.settings.kpis
    structs = [F.struct(F.lit(k).alias("kpi"), F.lit(i).alias("kpi_order"),
                        F.col(k).cast("double").alias("value")) for i, k in enumerate(kpis)]
    return d.select("date_key", F.explode(F.array(*structs)).alias("x")).select("date_key", "x.*")


def rolling_zscore(m: Mart, series: DataFrame | None = None) -> DataFrame:
    s = series if series is not None else kpi_series(m)
    n = m.settings.rolling_window
    w = Window.partitionBy("kpi").orderBy("date_key").rowsBetween(-n, -1)
    full = F.count("value").over(w) == n
    # Equal values have that value as their mean and no spread, whatever a sum of doubles rounds to.
    flat = F.min("value").over(w) == F.max("value").over(w)
    expected = F.when(full, F.when(flat, F.min("value").over(w)).otherwise(F.avg("value").over(w)))
    std = F.when(full, F.when(flat, 0.0).otherwise(F.stddev_samp("value").over(w)))
    out = s.select("date_key", "kpi", "kpi_order", "value", expected.alias("expected"), std.alias("std"))
    z = F.when((F.col("std") != 0) & F.col("value").isNotNull(),
               (F.col("value") - F.col("expected")) / F.col("std"))
    return out.withColumn("z", z).withColumn(
        "flag", F.coalesce(F.abs("z") > m.settings.z_flag, F.lit(False)))


def flat_baseline_days(m: Mart) -> DataFrame:
    z = rolling_zscore(m).where("std = 0")
    return z.select("date_key", "kpi", "value", "expected",
                    (F.col("value") != F.col("expected")).alias("differs"))


def iqr_flags(m: Mart, series: DataFrame | None = None) -> DataFrame:
    s = series if series is not None else kpi_series(m)
    st = m.settings
    w = Window.partitionBy("kpi").orderBy("date_key").rowsBetween(-st.rolling_window, -1)
    median = F.when(F.count("value").over(w) == st.rolling_window, F.percentile("value", 0.5).over(w))
    d = s.withColumn("difference", F.col("value") - median).where(F.col("difference").isNotNull())
    k = Window.partitionBy("kpi")
    d = d.withColumn("q1", F.percentile("difference", 0.25).over(k)).withColumn(
        "q3", F.percentile("difference", 0.75).over(k))
    iqr = F.col("q3") - F.col("q1")
    return d.select("date_key", "kpi", "difference", "q1", "q3",
                    ((F.col("difference") < F.col("q1") - st.iqr_width * iqr)
                     | (F.col("difference") > F.col("q3") + st.iqr_width * iqr)).alias("flag"))


def usable_days(z: DataFrame, kpis) -> DataFrame:
    """One row per day whose five z-scores all exist, as columns z_<kpi>."""
    wide = z.groupBy("date_key").agg(
        *[F.max(F.when(F.col("kpi") == k, F.col("z"))).alias(f"z_{k}") for k in kpis],
        F.count("z").alias("_n"))
    return wide.where(F.col("_n") == len(kpis)).drop("_n")


def most_extreme_kpi(m: Mart, z: DataFrame | None = None) -> DataFrame:
    z = z if z is not None else rolling_zscore(m)
    days = usable_days(z, m.settings.kpis).select("date_key")
    zz = z.join(days, "date_key").where(F.col("z").isNotNull())
    best = zz.groupBy("date_key").agg(
        F.min_by(F.struct("kpi", F.abs("z").alias("abs_z")),
                 F.struct(-F.abs("z"), F.col("kpi_order"))).alias("b"))
    return best.select("date_key", "b.kpi", "b.abs_z")


def isolation_forest_days(m: Mart, z: DataFrame | None = None) -> DataFrame:
    z = z if z is not None else rolling_zscore(m)
    st = m.settings
    days = usable_days(z, st.kpis)
    return isolation_forest(days, "date_key", [f"z_{k}" for k in st.kpis], trees=st.forest_trees,
                            sample=st.forest_sample, seed=st.seed, contamination=st.forest_contamination)


def anomaly_detection(m: Mart) -> DataFrame:
    """The anomalies table: one row per usable (day, KPI) flagged by any of the three methods."""
    st = m.settings
    # The daily series is bounded by the calendar; it is reused by three detectors and the
    # forest's own actions, so it is checkpointed rather than recomputed from the facts.
    series = materialize(kpi_series(m))
    z = materialize(rolling_zscore(m, series))
    days = usable_days(z, st.kpis).select("date_key")
    iqr = iqr_flags(m, series).select("date_key", "kpi", F.col("flag").alias("flag_iqr"))
    extreme = most_extreme_kpi(m, z).select("date_key", "kpi")
    forest = isolation_forest_days(m, z).where("flag").select("date_key").join(extreme, "date_key").withColumn(
        "flag_isolation_forest", F.lit(True))
    j = (z.join(days, "date_key").join(iqr, ["date_key", "kpi"], "left")
         .join(forest, ["date_key", "kpi"], "left"))
    j = j.select("date_key", "kpi", "value", "expected", "z",
                 F.col("flag").alias("flag_zscore"),
                 F.coalesce("flag_iqr", F.lit(False)).alias("flag_iqr"),
                 F.coalesce("flag_isolation_forest", F.lit(False)).alias("flag_isolation_forest"))
    methods = (F.col("flag_zscore").cast("int") + F.col("flag_iqr").cast("int")
               + F.col("flag_isolation_forest").cast("int"))
    j = j.withColumn("methods_agreeing", methods).where("methods_agreeing > 0")
    return j.select(
        F.col("date_key").alias("anomaly_date"), "kpi", rounded("value").alias("value"),
        rounded("expected").alias("expected"),
        F.when(F.col("expected") != 0, rounded(100 * (F.col("value") - F.col("expected")) / F.col("expected"))
               ).alias("deviation_pct"),
        rounded("z").alias("z_score"),
        F.when(F.col("value") > F.col("expected"), "spike").otherwise("drop").alias("direction"),
        "flag_zscore", "flag_iqr", "flag_isolation_forest", F.col("methods_agreeing").cast("int"),
        F.when((F.col("methods_agreeing") >= 2) | (F.abs("z") > st.z_high), "high").otherwise("medium"
                                                                                          ).alias("severity"),
    )


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    g = anomalies.groupBy("kpi").agg(
        F.count(F.when(F.col("severity") == "high", 1)).alias("high"),
        F.count(F.when(F.col("severity") == "medium", 1)).alias("medium"))
    return g.withColumn("total", F.col("high") + F.col("medium"))


def anomaly_context(m: Mart, day, kpi: str, before: int = 35, after: int = 14) -> DataFrame:
    """The KPI's daily series from day - before to day + after, with the rolling expectation."""
    d = kpi_daily(m).select("date_key", F.col(kpi).cast("double").alias("value"))
    lo, hi = F.date_sub(F.lit(day), before), F.date_add(F.lit(day), after)
    d = d.where((F.col("date_key") >= lo) & (F.col("date_key") <= hi))
    exp = rolling_zscore(m).where(F.col("kpi") == kpi).select("date_key", "expected")
    return d.join(exp, "date_key", "left").select(
        "date_key", "value", "expected", (F.col("date_key") == F.lit(day)).alias("is_anomaly_day"))


def anomaly_selection(anomalies: DataFrame, kpis=(), severities=()) -> DataFrame:
    a = anomalies
    if kpis:
        a = a.where(F.col("kpi").isin(list(kpis)))
    if severities:
        a = a.where(F.col("severity").isin(list(severities)))
    w = Window.partitionBy()
    return a.select(
        "anomaly_date", "kpi", "severity", "direction", "z_score",
        F.row_number().over(Window.orderBy(F.abs("z_score").desc(), "anomaly_date", "kpi")).cast("int").alias(
            "rank_abs_z"),
        F.count(F.lit(1)).over(w).alias("selected_total"),
        F.count(F.when(F.col("direction") == "spike", 1)).over(w).alias("spikes"),
        F.count(F.when(F.col("direction") == "drop", 1)).over(w).alias("drops"),
    )


def slow_kpi_shifts(weeks: DataFrame, kpis: tuple[str, ...], recent: int = 4, normal: int = 12, limit: float = 3.0) -> DataFrame:
    """Weeks in which a KPI's mean of the last ``recent`` full weeks left the range of the ``normal`` weeks before.

    ``weeks`` holds the weekly KPIs, one row per week of the calendar.
    """
    full = weeks.where("is_complete_data AND days_in_week = 7").select("week_start", F.explode(F.array(*(
        F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("value")) for k in kpis))).alias("x")).select("week_start", "x.*")
    by_week = Window.partitionBy("kpi").orderBy("week_start")
    now, before = by_week.rowsBetween(1 - recent, 0), by_week.rowsBetween(1 - recent - normal, -recent)
    known = F.count("value").over(by_week.rowsBetween(1 - recent - normal, 0)) == recent + normal
    rows = full.select(
        "week_start", "kpi", F.row_number().over(by_week).alias("week"), F.when(known, F.avg("value").over(now)).alias("recent"),
        F.when(known, F.avg("value").over(before)).alias("normal"),
        F.when(F.min("value").over(before) < F.max("value").over(before), F.stddev_samp("value").over(before)).alias("spread"))
    shift = (F.col("recent") - F.col("normal")) / F.col("spread")
    return rows.where(F.col("week") >= recent + normal).select(
        "week_start", "kpi", F.round("recent", 6).alias("recent"), F.round("normal", 6).alias("normal"),
        F.round(shift, 6).alias("shift"), F.coalesce(F.abs(shift) > limit, F.lit(False)).alias("is_shift"))
