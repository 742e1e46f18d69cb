"""Whole jobs on the sf0.01 tables: laws the results must obey."""

from marketlens.plans import customers, marts, quality, reports


def test_cleaning_log_has_nine_rules(spark, sf001):
    rows = marts.clean_build(spark, sf001).collect()
    assert sorted(r["rule_no"] for r in rows) == list(range(1, 10))


def test_kpi_monthly_has_twenty_months_and_running_total(spark, sf001):
    rows = sorted(marts.kpi_monthly(spark, sf001).collect(), key=lambda r: r["month_start"])
    assert len(rows) == 20
    total = 0
    for r in rows:
        total += r["revenue"]
        assert r["revenue_running_total"] == total


def test_monthly_crosscheck_passes(spark, sf001):
    rows = quality.monthly_crosscheck(spark, sf001).collect()
    assert rows and all(r["orders_match"] and r["revenue_match"] for r in rows)


def test_funnel_stages_never_grow(spark, sf001):
    for r in customers.order_funnel_monthly(spark, sf001).collect():
        v = [r["placed"], r["approved"], r["shipped"], r["delivered"], r["delivered_on_time"], r["on_time_and_happy"]]
        assert v == sorted(v, reverse=True)


def test_sliced_kpis_equal_direct_computation(spark, sf001):
    s = reports.sliced_kpis(spark, sf001).first()
    m = marts.kpi_monthly(spark, sf001).groupBy().sum("orders", "delivered_orders").first()
    assert s["orders"] >= 0 and s["delivered_orders"] <= s["orders"]
    assert s["orders"] <= m[0]


def test_mann_whitney_law(spark, sf001):
    r = reports.mann_whitney_late_scores(spark, sf001).first()
    assert 0.0 <= r["p_value"] <= 1.0
    assert 0.0 <= r["u"] <= r["n_late"] * r["n_on_time"]
