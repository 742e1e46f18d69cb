"""Sellers, lanes, causes of lateness, backlog, categories, theme trends and slow shifts against independent results."""

import datetime as dt
import statistics
from collections import Counter

import duckdb
import pytest

from marketlens.operators.anomaly import slow_kpi_shifts
from marketlens.operators.reviews import label_theme_trend
from marketlens.oracle import ORACLE_SQL
from marketlens.plans import fulfilment
from marketlens.sources.tables import SCHEMAS

JOBS = {"seller_scorecard": (fulfilment.seller_scorecard, 1), "shipping_lanes": (fulfilment.shipping_lanes, 2),
        "late_delivery_causes": (fulfilment.late_delivery_causes, 2), "open_orders_daily": (fulfilment.open_orders_daily, 1),
        "category_affinity": (fulfilment.category_affinity, 2)}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, sf001, name):
    job, keys = JOBS[name]
    con = duckdb.connect()
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    expected = {r[:keys]: r[keys:] for r in con.execute(ORACLE_SQL[name]).fetchall()}
    found = {tuple(r)[:keys]: tuple(r)[keys:] for r in job(spark, sf001).collect()}
    assert expected and found.keys() == expected.keys()
    for key, values in found.items():
        for a, b in zip(values, expected[key], strict=True):
            assert a == b or float(a) == pytest.approx(float(b), rel=1e-9), (key, values, expected[key])


def test_theme_trend_fills_themes_and_skips_changes_over_gaps(spark):
    march, april, june = (dt.date(2018, month, 5) for month in (3, 4, 6))
    rows = [(march, 1, "a"), (march, 2, "b"), (march, 5, "a"), (march, None, "b"), (april, 1, "a"), (june, 1, "b")]
    themes = spark.createDataFrame(rows, "order_date date, review_score int, theme string")
    found = {(r.month_start.month, r.theme): tuple(r)[2:] for r in label_theme_trend(themes, ("a", "b", "c")).collect()}
    assert found == {(3, "a"): (1, 50.0, None), (3, "b"): (1, 50.0, None), (3, "c"): (0, 0.0, None),
                     (4, "a"): (1, 100.0, 50.0), (4, "b"): (0, 0.0, -50.0), (4, "c"): (0, 0.0, 0.0),
                     (6, "a"): (0, 0.0, None), (6, "b"): (1, 100.0, None), (6, "c"): (0, 0.0, None)}


def test_slow_shifts_compare_four_weeks_with_the_twelve_before(spark):
    first, values = dt.date(2017, 1, 2), [10.0, 12.0] * 6 + [20.0] * 4 + [None, 20.0]
    rows = [(first + dt.timedelta(weeks=i), True, 7, v, 5.0) for i, v in enumerate(values)]
    # A cut-off week in between does not count.
    rows.append((first + dt.timedelta(weeks=30), False, 7, 99.0, 5.0))
    weeks = spark.createDataFrame(rows, "week_start date, is_complete_data boolean, days_in_week long, orders double, aov double")
    found = slow_kpi_shifts(weeks, ("orders", "aov")).collect()
    assert Counter(r.kpi for r in found) == {"orders": 3, "aov": 3}
    orders = sorted(tuple(r)[2:] for r in found if r.kpi == "orders" and r.recent is not None)
    assert orders == [(20.0, 11.0, round(9 / statistics.stdev(values[:12]), 6), True)]
    assert {tuple(r)[2:] for r in found if r.kpi == "aov"} == {(5.0, 5.0, None, False)}
