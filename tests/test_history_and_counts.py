"""State history, the time split and anomaly counts against hand-worked or brute-force results."""

import datetime as dt
import random

from marketlens.operators.anomaly import anomaly_counts
from marketlens.operators.features import state_history, time_split


def test_state_history_counts_the_days_before_only(spark):
    rng, first = random.Random(3), dt.date(2018, 1, 1)
    rows = [(rng.choice(["SP", "RJ"]), dt.datetime(2018, 1, 1, 12) + dt.timedelta(days=rng.randrange(40)), rng.random() < 0.3)
            for _ in range(150)]
    base = spark.createDataFrame(rows, "customer_state string, order_delivered_customer_date timestamp_ntz, is_late boolean")
    found = state_history(base, first, first + dt.timedelta(days=39), days=7).collect()
    assert len(found) == 80
    for r in found:
        before = [late for state, at, late in rows if state == r.customer_state and 1 <= (r.day - at.date()).days <= 7]
        assert (r.recent_orders, r.recent_late) == (len(before), sum(before))


def test_time_split_leaves_out_orders_delivered_after_the_split(spark):
    split, before, after = dt.date(2018, 5, 1), dt.date(2018, 4, 30), dt.date(2018, 5, 2)
    rows = [(1, before, before), (2, before, split), (3, before, after), (4, split, after), (5, after, None), (6, before, None)]
    features = spark.createDataFrame(rows, "order_id int, order_date date, delivered_date date")
    assert {r.order_id: r.part for r in time_split(features, split).collect()} == {1: "train", 4: "test", 5: "test"}


def test_anomaly_counts_by_severity(spark):
    rows = [("orders", "high"), ("orders", "medium"), ("orders", "high"), ("revenue", "medium")]
    found = anomaly_counts(spark.createDataFrame(rows, "kpi string, severity string")).collect()
    assert {tuple(r) for r in found} == {("orders", 2, 1, 3), ("revenue", 0, 1, 1)}
