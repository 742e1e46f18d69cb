"""Order-fact rules on a handful of made-up raw rows written to a temporary folder."""

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.plans import marts
from marketlens.sources.tables import SCHEMAS

T0 = dt.datetime(2017, 3, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    # Made-up rows for the test: ids are short strings, not real 32-character ids.
    tables = {
        "purchases": [
            ("o1", "c1", "delivered", T0, T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=5, hours=6), dt.datetime(2017, 3, 5)),
            ("o1", "c1", "delivered", T0, T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=5, hours=6), dt.datetime(2017, 3, 5)),
            ("o2", "c2", "delivered", T0, None, None, None, dt.datetime(2017, 3, 20)),
            ("o3", "c3", "canceled", T0, T0, None, T0 + dt.timedelta(days=2), dt.datetime(2017, 3, 20)),
            ("o4", "c4", "unavailable", dt.datetime(2016, 12, 31, 23, 0), None, None, None, dt.datetime(2017, 1, 20)),
        ],
        "order_items": [
            ("o1", 1, "p1", "s1", T0, D("10.00"), D("2.50")),
            ("o1", 2, "p2", "s1", T0, D("5.00"), D("0.00")),
            ("o1", 2, "p2", "s1", T0, D("5.00"), D("0.00")),
            ("o3", 1, "p1", "s1", T0, D("7.00"), D("1.00")),
            ("ox", 1, "p1", "s1", T0, D("99.00"), D("1.00")),
        ],
        "order_payments": [
            ("o1", 1, "voucher", 1, D("6.00")), ("o1", 2, "credit_card", 3, D("6.00")),
            ("o1", 3, "voucher", 0, D("0.00")), ("o3", 1, "boleto", 1, D("8.00")),
        ],
        "order_reviews": [
            ("r2", "o1", 2, None, "  ", dt.datetime(2017, 3, 7), dt.datetime(2017, 3, 8)),
            ("r1", "o1", 5, None, "great", dt.datetime(2017, 3, 7), None),
            ("r9", "o3", 1, None, "never came", dt.datetime(2017, 3, 7), dt.datetime(2017, 3, 9)),
            ("r8", "o3", 3, None, "ok", dt.datetime(2017, 3, 7), dt.datetime(2017, 3, 9)),
        ],
        "buyers": [("c1", "u1", "01000", "sao paulo", "SP"), ("c2", "u1", "01000", "São Paulo", "SP")],
        "sellers": [("s1", "02000", "rio", "RJ")],
        "products": [("p1", "beleza", 10, 100, 1, D("100"), D("1"), D("2"), D("3")),
                     ("p2", None, None, None, None, None, None, None, None)],
        "category_translation": [("beleza", "health_beauty")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_order_fact_rules(spark, folder):
    f = {r["order_id"]: r for r in marts.mart_build(spark, folder).collect()}
    assert sorted(f) == ["o1", "o2", "o3", "o4"]
    o1 = f["o1"]
    assert (o1["item_count"], o1["items_value"], o1["order_revenue"]) == (2, D("15.00"), D("17.50"))
    # Tie of 6.00 between voucher (6.00 + 0.00) and credit_card goes to the alphabetically first type.
    assert o1["main_payment_type"] == "credit_card"
    assert (o1["payment_value"], o1["payment_installments"]) == (D("12.00"), 3)
    assert o1["delivery_days"] == D("5.25") and o1["is_late"] is True
    # Null answer time wins, so the latest review is r1 with its comment.
    assert (o1["review_score"], o1["has_review_comment"]) == (5, True)
    o2 = f["o2"]
    assert (o2["item_count"], o2["order_revenue"], o2["main_payment_type"]) == (0, D("0.00"), "unknown")
    assert o2["delivery_days"] is None and o2["is_late"] is None and o2["review_score"] is None
    assert o2["has_review_comment"] is False
    o3 = f["o3"]
    assert o3["is_canceled"] and o3["delivery_days"] is None and o3["is_late"] is None
    # Same answer time: the smaller review id wins.
    assert o3["review_score"] == 3
    assert f["o4"]["in_analysis_window"] is False and f["o4"]["is_canceled"] is True


def test_cleaning_log_counts(spark, folder):
    log = {r["rule_no"]: r["rows_affected"] for r in marts.clean_build(spark, folder).collect()}
    assert log == {1: 1, 2: 2, 3: 2, 4: 1, 5: 0, 6: 1, 7: 1, 8: 0, 9: 1}
