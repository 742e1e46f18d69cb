"""Physical-plan properties the engine relies on at scale."""

import pytest

from marketlens.plans import marts
from marketlens.sources.warehouse import Warehouse


@pytest.fixture()
def no_broadcast(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_order_fact_shuffles_each_order_table_once(no_broadcast, sf001, capsys):
    plan = _plan(Warehouse(no_broadcast, sf001).mart.fact_orders, capsys)
    # One hash exchange per order-keyed table; the joins reuse that partitioning.
    assert plan.count("Exchange hashpartitioning(order_id") == 4
    assert plan.count("Exchange") == 4
    assert plan.count("SortMergeJoin") == 3


def test_kpi_scan_prunes_review_text(spark, sf001, capsys):
    plan = _plan(marts.kpi_monthly(spark, sf001), capsys)
    assert "review_comment_message" not in plan
    assert "payment_value" not in plan
