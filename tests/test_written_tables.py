"""Jobs leave their tables behind, and a second run replaces them or adds to them."""

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.plans import anomalies, knowledge, labels, marts, quality
from marketlens.sources.tables import SCHEMAS
from marketlens.sources.versions import job_table


def bag(rows):
    return sorted(map(str, rows.collect()))


@pytest.mark.parametrize("job, table", [
    (marts.mart_build, "fact_orders"), (marts.clean_build, "clean_log"), (anomalies.anomaly_detection, "anomalies"),
    (anomalies.anomaly_root_cause, "anomaly_drivers"),
    (knowledge.knowledge_index_build, "knowledge_documents"), (quality.monthly_crosscheck, "monthly_crosscheck"),
])
def test_second_run_replaces_the_table(spark, sf001, job, table):
    first = bag(job(spark, sf001))
    kept = job_table(spark, sf001, table)
    version = kept.log().count()
    assert first and bag(kept.read()) == first
    assert bag(job(spark, sf001)) == first == bag(kept.read())
    assert kept.log().count() > version


def test_crosscheck_reports_pass(spark, sf001):
    quality.monthly_crosscheck(spark, sf001)
    assert [tuple(r) for r in job_table(spark, sf001, "monthly_crosscheck_result").read().collect()] == [(20, 0, True)]


@pytest.fixture
def replies(spark, tmp_path):
    """A folder with three made-up orders, and a function that adds labelling replies to it."""
    at = dt.datetime(2017, 3, 1)
    rows = {name: [] for name in SCHEMAS}
    rows["purchases"] = [(f"o{i}", f"c{i}", "delivered", at, at, at, at, at) for i in range(3)]
    rows["order_items"] = [(f"o{i}", 1, "p", "s", at, D(5), D(1)) for i in range(3)]
    rows["buyers"] = [(f"c{i}", f"u{i}", "00001", "x", "SP") for i in range(3)]
    rows["label_requests"] = [(1, f"o{i}", at) for i in range(3)]
    for name, values in rows.items():
        if name != "label_replies":
            spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    def add(order, theme, hour):
        spark.createDataFrame([(1, order, theme, "negative", "made up", at + dt.timedelta(hours=hour))], SCHEMAS["label_replies"]).write.mode(
            "append").parquet(f"{tmp_path}/label_replies.parquet")
    return str(tmp_path), add


def test_labelling_adds_new_labels_and_changes_none(spark, replies):
    folder, add = replies
    add("o0", "late_delivery", 5)
    themes = lambda: {r["order_id"]: r["theme"] for r in labels.review_labelling(spark, folder).collect()}
    assert themes() == {"o0": "late_delivery"}
    add("o0", "positive", 1)
    add("o1", "poor_quality", 6)
    assert themes() == {"o0": "late_delivery", "o1": "poor_quality"}
    assert themes() == {"o0": "late_delivery", "o1": "poor_quality"}
    assert [r["rows_written"] for r in job_table(spark, folder, "review_labels").log().orderBy("version").collect()] == [1, 1]
