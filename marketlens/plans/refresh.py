"""Full refresh: rebuild every layer in dependency order, restartable after a stop.

Each stage writes its outputs whole (overwrite) under the refresh folder and then records
itself as finished. A rerun with the same folder skips recorded stages and continues at the
first unfinished one; later stages always read the written outputs of earlier stages, so a
resumed run ends with the same tables as an uninterrupted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import anomaly, customers, features, kpi, reviews, rootcause
from marketlens.operators.clean import CleanLayer
from marketlens.operators.mart import Mart, mart_checks
from marketlens.operators.model import permutation_importance, risk_of, train_and_compare
from marketlens.plans.export import export_all
from marketlens.plans.weekly import weekly_kpi_report
from marketlens.session import state_dir, table_exists
from marketlens.settings import DEFAULT, Settings
from marketlens.sources.raw_load import load_raw, published_folder
from marketlens.sources.warehouse import Warehouse

STAGES = ("raw_load", "clean_build", "mart_build", "kpi_views", "cohort_growth", "anomaly_detection",
          "anomaly_root_cause", "review_labelling", "mart_export", "feature_build", "late_delivery_model",
          "weekly_report")
CLEAN_TABLES = ("orders", "items", "payments", "reviews", "reviews_raw", "reviews_latest", "categories",
                "products", "buyers", "sellers", "items_by_order", "log")
STAGE_SCHEMA = "run int, stage_no int, stage string, status string, rows bigint"


class Refresh:
    def __init__(self, spark: SparkSession, folder: str, root: str, settings: Settings = DEFAULT,
                 model_specs: dict | None = None):
        self.spark, self.folder, self.root, self.settings = spark, folder, root, settings
        self.model_specs = model_specs

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def write(self, df: DataFrame, *parts: str) -> int:
        df.write.mode("overwrite").parquet(self.path(*parts))
        return self.spark.read.parquet(self.path(*parts)).count()

    def read(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet(self.path(*parts))

    def raw_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, published_folder(self.spark, self.path("raw")), self.settings)

    def clean(self) -> CleanLayer:
        return CleanLayer(None, self.settings, **{t: self.read("clean", t) for t in CLEAN_TABLES})

    def mart(self) -> Mart:
        return Mart(self.clean(), self.settings, **{t: self.read("mart", t) for t in Mart.NAMES})

    def labels(self) -> DataFrame | None:
        w = self.raw_warehouse()
        replies = w.raw("label_replies")
        if replies.limit(1).count() == 0:
            return None
        return reviews.first_labels(reviews.sanitise_labels(w.raw("label_requests"), replies, self.settings))

    # Stages: each returns (status, rows of its main output).
    def raw_load(self):
        report = load_raw(self.spark, self.folder, self.path("raw"))
        for t in ("label_requests", "label_replies", "hand_labels", "kb_entries"):
            Warehouse(self.spark, self.folder).raw(t).write.mode("overwrite").parquet(
                f"{published_folder(self.spark, self.path('raw'))}/{t}.parquet")
        return "done", report.agg(F.sum("loaded_rows")).first()[0]

    def clean_build(self):
        c = self.raw_warehouse().clean
        for t in CLEAN_TABLES:
            self.write(getattr(c, t), "clean", t)
        return "done", self.read("clean", "orders").count()

    def mart_build(self):
        from marketlens.operators.mart import build_mart

        m = build_mart(self.clean(), self.settings)
        for t in ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_orders_wide", "fact_order_items"):
            self.write(getattr(m, t), "mart", t)
        written = self.mart()
        failures = mart_checks(written).where("failures > 0").collect()
        if failures:
            raise RuntimeError(f"star schema key checks failed: {[(r['check'], r['failures']) for r in failures]}")
        return "done", written.fact_orders.count()

    def kpi_views(self):
        m = self.mart()
        n = 0
        for name in ("kpi_daily", "kpi_weekly", "kpi_monthly", "kpi_monthly_by_category", "kpi_monthly_by_state",
                     "kpi_monthly_by_payment_type"):
            rows = self.write(getattr(kpi, name)(m), "mart", name)
            n = rows if name == "kpi_daily" else n
        return "done", n

    def cohort_growth(self):
        m = self.mart()
        summary = self.write(customers.customer_summary(m), "mart", "customer_summary")
        for name in ("cohort_retention", "repeat_customer_summary", "order_funnel_monthly", "customer_monthly",
                     "repeat_by_first_category"):
            self.write(getattr(customers, name)(m), "mart", name)
        return "done", summary

    def anomaly_detection(self):
        return "done", self.write(anomaly.anomaly_detection(self.mart()), "mart", "anomalies")

    def anomaly_root_cause(self):
        m = self.mart()
        return "done", self.write(rootcause.anomaly_drivers(m, self.read("mart", "anomalies")), "mart",
                                  "anomaly_drivers")

    def review_labelling(self):
        labels = self.labels()
        if labels is None:
            return "skipped", 0
        self.write(labels, "mart", "review_labels")
        return "done", self.write(reviews.review_themes(self.mart(), self.read("mart", "review_labels")), "mart",
                                  "review_themes")

    def mart_export(self):
        labels = self.labels()
        report = export_all(self.spark, self.mart(), labels, self.path("export"))
        return "done", report.where("written").count()

    def feature_build(self):
        return "done", self.write(features.late_delivery_features(self.mart()), "mart", "late_delivery_features")

    def late_delivery_model(self):
        split = features.time_split(self.read("mart", "late_delivery_features"), self.settings.split_date)
        t = train_and_compare(split, self.settings.seed, specs=self.model_specs)
        self.write(t.comparison, "mart", "model_comparison")
        self.write(risk_of(t.best_model, t.test), "mart", "late_risk_scores")
        self.write(permutation_importance(t.best_model, t.test), "mart", "permutation_importance")
        return "done", self.read("mart", "model_comparison").count()

    def weekly_report(self):
        n = self.write(weekly_kpi_report(self.read("mart", "kpi_weekly")), "mart", "weekly_report")
        first = self.read("mart", "weekly_report").select("week_start").first()
        if first is not None:
            ws = first["week_start"]
            end = F.date_add(F.lit(ws), 6)
            a = self.read("mart", "anomalies")
            self.write(a.where((F.col("anomaly_date") >= F.lit(ws)) & (F.col("anomaly_date") <= end)).orderBy(
                "severity", "anomaly_date", "kpi"), "mart", "weekly_anomalies")
            self.write(rootcause.weekly_drivers(self.read("mart", "anomaly_drivers"), ws), "mart", "weekly_drivers")
            labels = self.labels()
            if labels is not None:
                self.write(reviews.weekly_themes(self.read("mart", "review_themes"), ws), "mart", "weekly_themes")
        return "done", n

    def finished(self) -> tuple[int, set[str]]:
        """The run to go on with and its finished stages; after a complete run, the next one."""
        if not table_exists(self.spark, self.path("_stages")):
            return 1, set()
        rows = self.spark.read.schema(STAGE_SCHEMA).option("recursiveFileLookup", "true").json(self.path("_stages")).collect()
        run = max((r["run"] for r in rows), default=1)
        stages = {r["stage"] for r in rows if r["run"] == run}
        return (run + 1, set()) if stages >= set(STAGES) else (run, stages)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Build all stages, or those that an interrupted run left."""
        number, done = self.finished()
        for no, stage in enumerate(STAGES, start=1):
            if stage in done:
                continue
            status, rows = getattr(self, stage)()
            self.spark.createDataFrame([(number, no, stage, status, int(rows or 0))], STAGE_SCHEMA).coalesce(1).write.mode(
                "overwrite").json(self.path("_stages", f"run_{number:05d}_stage_{no:02d}"))
            if stop_after == stage:
                break
        stages = self.spark.read.schema(STAGE_SCHEMA).option("recursiveFileLookup", "true").json(self.path("_stages"))
        return stages.where(F.col("run") == number).drop("run").orderBy("stage_no")


def full_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return Refresh(spark, folder, root or state_dir(spark, "refresh", folder)).run()
