"""Drivers of the late rate and feature drift against plain loops over small made-up rows."""

import datetime as dt
import math
import random

import pytest

from marketlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from marketlens.operators.monitoring import feature_drift, late_rate_drivers

DRIVER_ROWS = "order_date date, is_late boolean, customer_state string, seller_state string, category string"
SPLIT_ROWS = "part string, " + ", ".join([f"{c} double" for c in NUMERIC_FEATURES] + [f"{c} string" for c in CATEGORICAL_FEATURES])


def test_effects_explain_each_change(spark):
    draw = random.Random(3)
    months = [dt.date(2017, m, 1) for m in (1, 2, 3, 6, 7)]
    rows = [(m + dt.timedelta(days=draw.randrange(28)), draw.random() < 0.3, draw.choice(["A", "B", None]), draw.choice("XYZ"),
             draw.choice("pq") if m.month < 3 else "r") for m in months for _ in range(40)]
    got = {(r.month_start, r.dimension, r.segment): r for r in late_rate_drivers(spark.createDataFrame(rows, DRIVER_ROWS)).collect()}

    def rate(part):
        return 100 * sum(r[1] for r in part) / len(part)

    expected = {}
    for before, month in ((months[0], months[1]), (months[1], months[2]), (months[3], months[4])):
        old, new = ([r for r in rows if r[0].month == m.month] for m in (before, month))
        for i, dimension in enumerate(CATEGORICAL_FEATURES, 2):
            for segment in {r[i] for r in old + new}:
                a, b = ([r for r in part if r[i] == segment] for part in (old, new))
                r0, r1 = rate(a or b), rate(b or a)
                s0, s1 = len(a) / len(old), len(b) / len(new)
                expected[month, dimension, segment] = (len(b), (s0 + s1) / 2 * (r1 - r0), (s1 - s0) * ((r0 + r1) / 2 - (rate(old) + rate(new)) / 2))
            explained = sum(got[k].rate_effect + got[k].mix_effect for k in expected if k[:2] == (month, dimension))
            assert explained == pytest.approx(rate(new) - rate(old), abs=1e-4)
    assert got.keys() == expected.keys()
    for key, (orders, by_rate, by_mix) in expected.items():
        assert got[key].orders == orders
        assert (got[key].rate_effect, got[key].mix_effect) == pytest.approx((by_rate, by_mix), abs=2e-6)


def stability(train, test, is_number):
    known = sorted(v for v in train if v is not None)
    edges = [next(v for v in known if 10 * sum(x <= v for x in known) >= i * len(known)) for i in range(1, 10)] if is_number and known else []
    place = lambda v: v if v is None or not is_number else sum(e < v for e in edges)
    p, q = [place(v) for v in train], [place(v) for v in test]
    total = 0
    for b in {*p, *q}:
        x, y = max(p.count(b) / len(p), 0.0001), max(q.count(b) / len(q), 0.0001)
        total += (y - x) * math.log(y / x)
    return total


def test_drift_equals_a_direct_computation(spark):
    draw = random.Random(5)
    makers = {c: (lambda part, i=i: None if draw.random() < 0.1 else float(draw.randrange(2 + 3 * i) + (part == "test"))) for i, c in enumerate(NUMERIC_FEATURES)}
    makers |= {c: (lambda part: draw.choice(["a", "b", None, "only test" if part == "test" else "c"])) for c in CATEGORICAL_FEATURES}
    makers["item_count"] = lambda part: None if part == "train" else 1.0
    rows = [(part, *[make(part) for make in makers.values()]) for part in ["train"] * 130 + ["test"] * 70]
    got = {r.feature: r for r in feature_drift(spark.createDataFrame(rows, SPLIT_ROWS)).collect()}
    assert got.keys() == makers.keys()
    for i, name in enumerate(makers, 1):
        train, test = ([r[i] for r in rows if r[0] == part] for part in ("train", "test"))
        assert (got[name].train_nulls, got[name].test_nulls) == (train.count(None), test.count(None))
        assert got[name].psi == pytest.approx(stability(train, test, name in NUMERIC_FEATURES), abs=2e-6), name


@pytest.mark.parametrize("parts", [[], ["train"], ["test"]])
def test_drift_is_unknown_without_both_parts(spark, parts):
    rows = [(part, *[1.0] * len(NUMERIC_FEATURES), *["a"] * len(CATEGORICAL_FEATURES)) for part in parts]
    got = feature_drift(spark.createDataFrame(rows, SPLIT_ROWS)).collect()
    assert len(got) == 19 and all(r.psi is None and r.train_nulls == r.test_nulls == 0 for r in got)
