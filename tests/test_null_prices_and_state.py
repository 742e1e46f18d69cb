"""Rows with null prices, plans of the order fact, and jobs that run again over new data."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from marketlens.operators import anomaly, customers, features
from marketlens.operators.quality import data_quality_report
from marketlens.plans import anomalies, reports
from marketlens.plans.refresh import STAGES, Refresh
from marketlens.sources.warehouse import Warehouse
from marketlens.streaming.purchases import purchases_stream_daily


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class Shop:
    """Two products in one order, the first without a price; made up for the test."""

    def __init__(self, spark):
        self.dim_product = spark.createDataFrame(
            [("p1", "toys", None, None, None, None), ("p2", "books", None, None, None, None)],
            "product_id string, category string, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int")
        self.fact_order_items = spark.createDataFrame(
            [("o", 1, "p1", "s1", None, None, None), ("o", 2, "p2", "s2", 5, 1, 6)],
            "order_id string, order_item_id int, product_id string, seller_id string, price int, freight_value int, item_total int")


def test_known_prices_win_over_null_ones(spark):
    shop = Shop(spark)
    assert customers.main_category_per_order(shop).first()["main_category"] == "books"
    assert features.order_item_summary(shop).first()["main_seller_id"] == "s2"


def test_orders_whose_items_have_no_price_have_items(spark, sf001):
    w = Warehouse(spark, sf001)
    raw = lambda name: w.raw(name).withColumn("price", F.lit(None).cast("decimal(10,2)")) if name == "order_items" else w.raw(name)
    row = lambda report: sorted(map(tuple, report.collect()))[2]
    assert row(data_quality_report(raw)) == row(data_quality_report(w.raw))


def test_queries_scan_only_what_they_need(spark, sf001):
    assert "order_reviews" not in plan(reports.seasonality_weekday_hour(spark, sf001))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan(anomalies.day_state_drivers(spark, sf001))


def test_flat_baseline_is_the_common_value(spark):
    class Settings:
        rolling_window, z_flag = 28, 3

    class Days:
        settings = Settings

    start = dt.date(2017, 1, 1)
    series = spark.createDataFrame([(start + dt.timedelta(days=i), "k", 0, 4.2) for i in range(29)],
                                   "date_key date, kpi string, kpi_order int, value double")
    last = anomaly.rolling_zscore(Days, series).orderBy(F.desc("date_key")).first()
    assert (last["expected"], last["std"], last["z"]) == (4.2, 0.0, None)


def test_a_complete_refresh_is_followed_by_a_new_one(spark, data_dir, tmp_path, monkeypatch):
    made = []
    for stage in STAGES:
        monkeypatch.setattr(Refresh, stage, lambda self, stage=stage: made.append(stage) or ("done", 1))
    refresh = lambda stop=None: Refresh(spark, f"{data_dir}/sf0.001", str(tmp_path / "r"), model_specs={"m": (LogisticRegression(), True)}).run(stop)
    assert refresh().count() == len(STAGES) == len(made)
    assert refresh(STAGES[3]).count() == 4
    assert refresh().count() == len(STAGES)
    assert made == [*STAGES, *STAGES]


def test_stream_reads_tables_stored_as_folders(spark, sf001, tmp_path):
    for name in ("purchases", "order_items"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / "t" / f"{name}.parquet"))
    got = purchases_stream_daily(spark, str(tmp_path / "t"), str(tmp_path / "s"))
    want = purchases_stream_daily(spark, sf001, str(tmp_path / "s2"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
