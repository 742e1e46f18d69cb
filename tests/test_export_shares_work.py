"""Exports made from the same orders and persons read them ready-made."""

import datetime as dt

from marketlens.operators.mart import Mart
from marketlens.plans import export
from marketlens.settings import DEFAULT


def test_persons_and_their_orders_are_joined_once(spark, monkeypatch):
    # Three orders made up for the test: one person with two buyer ids, and one order without a buyer.
    day = dt.date(2018, 1, 1)
    orders = spark.createDataFrame(
        [(f"o{i}", f"b{i}", day + dt.timedelta(days=i), dt.datetime(2018, 1, 1 + i), 10 * i, True, True) for i in (1, 2, 3)],
        "order_id string, customer_id string, order_date date, order_purchase_timestamp timestamp_ntz, order_revenue int, "
        "is_delivered boolean, in_analysis_window boolean")
    buyers = spark.createDataFrame([("b1", "p", "SP"), ("b2", "p", "RJ")], "customer_id string, customer_unique_id string, customer_state string")
    items = spark.createDataFrame([("o1", "x", 10), ("o2", "x", 20)], "order_id string, product_id string, item_total int")
    m = Mart(None, DEFAULT, fact_orders=orders, dim_customer=buyers, fact_order_items=items,
             dim_product=spark.createDataFrame([("x", "toys")], "product_id string, category string"))
    monkeypatch.setattr(export.anomaly, "anomaly_detection", lambda m: None)
    tables = {name: build for name, _, build in export.export_sets(m, None)}
    found = {name: tables[name]() for name in ("customer_summary", "customer_value", "second_order_gap", "repeat_customer_summary")}
    for name, df in found.items():
        assert "Join" not in df._jdf.queryExecution().optimizedPlan().toString(), name
    person = found["customer_summary"].first()
    assert (person["delivered_orders"], person["revenue"], person["first_state"], person["first_category"]) == (2, 30, "SP", "toys")
    assert found["second_order_gap"].first()["gap"] == "2. 1-30 days"
    assert found["repeat_customer_summary"].first()["repeat_customers"] == 1
