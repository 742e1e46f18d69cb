"""Jobs on the copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from marketlens.plans import customers, marts, quality


@pytest.fixture(scope="module")
def odd(data_dir):
    path = f"{data_dir}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables beside the scale folders")
    return path


def test_order_fact_has_one_row_per_order(spark, odd):
    f = marts.mart_build(spark, odd)
    assert f.count() == f.select("order_id").distinct().count()


def test_key_uniqueness_counts_are_consistent(spark, odd):
    for r in quality.key_uniqueness(spark, odd).collect():
        assert r["extra_rows"] == r["rows"] - r["distinct_keys"]
        assert r["conflicting_keys"] <= r["repeated_keys"]


def test_customer_value_groups_add_up(spark, odd):
    groups = customers.customer_value(spark, odd).collect()
    total = customers.repeat_customer_summary(spark, odd).first()["customers"]
    assert sum(g["customers"] for g in groups) == total


def test_monthly_crosscheck_passes_on_odd_rows(spark, odd):
    rows = quality.monthly_crosscheck(spark, odd).collect()
    assert rows and all(r["orders_match"] and r["revenue_match"] for r in rows)
