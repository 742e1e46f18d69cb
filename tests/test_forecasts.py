"""Revenue forecast, risk of orders under way, learned themes and merged buyer sketches."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlens.operators import customers, under_way
from marketlens.operators.features import late_delivery_features
from marketlens.operators.forecast import revenue_forecast
from marketlens.operators.themes import hand_agreement, with_model_themes
from marketlens.plans import customers as customer_jobs
from marketlens.plans import labels, reports
from marketlens.settings import DEFAULT
from marketlens.sources.versions import job_table
from marketlens.sources.warehouse import Warehouse

START = dt.date(2018, 7, 26)
DAILY = "customer_state string, day date, revenue decimal(18,2)"


def test_forecast_follows_level_and_weekday(spark):
    days = [START + dt.timedelta(days=i) for i in range(-56, 28)]
    # Made-up revenue: twice as much on Mondays; the unnamed state sells a tenth of the other.
    rows = [(state, day, D(level * (2 if day.weekday() == 0 else 1))) for state, level in (("A", 100), (None, 10)) for day in days]
    rows += [("old", dt.date(2017, 1, 5), D(7)), ("new", START, D(9))]
    got = revenue_forecast(spark.createDataFrame(rows, DAILY), START).collect()
    assert {(r.customer_state, r.day) for r in got} == {(s, d) for s in ("A", None, "old") for d in days[56:]} and len(got) == 84
    for r in got:
        expected = {"A": 100, None: 10, "old": 0}[r.customer_state] * (2 if r.day.weekday() == 0 else 1)
        assert (r.forecast, r.naive, r.actual) == (pytest.approx(expected), D(expected), D(expected))


def test_forecast_beats_the_naive_one_and_uses_no_later_order(spark, sf001):
    got = reports.revenue_forecast(spark, sf001)
    off = got.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("naive") - F.col("actual")))).first()
    assert off[0] <= float(off[1])
    daily = spark.createDataFrame([("A", START - dt.timedelta(days=3), D(70)), ("A", START, D(1000))], DAILY)
    known = [revenue_forecast(rows, START).orderBy("day").select("forecast", "naive").collect() for rows in (daily, daily.where(F.col("day") < START))]
    assert known[0] == known[1]


@pytest.fixture(scope="module")
def progress(spark, sf001):
    m = Warehouse(spark, sf001).mart
    carrier = m.fact_orders_wide.select("order_id", F.col("order_delivered_carrier_date").alias("carrier_at"))
    rows = late_delivery_features(m).join(carrier, "order_id").withColumn("promised_date", F.date_add("order_date", F.col("promised_days")))
    return rows.cache()


def test_risk_uses_nothing_from_after_the_day(progress):
    day = DEFAULT.split_date
    later = F.col("delivered_date") >= day
    changed = progress.withColumns({
        "is_late": F.when(later, ~F.col("is_late")).otherwise(F.col("is_late")),
        "delivered_date": F.when(later, F.lit(dt.date(2018, 12, 1))).otherwise(F.col("delivered_date")),
        "carrier_at": F.when(F.col("carrier_at") >= day, None).otherwise(F.col("carrier_at"))})
    risks = [{r.order_id: r.risk for r in under_way.orders_under_way_risk(rows, day).collect()} for rows in (progress, changed)]
    assert risks[0] and risks[0] == pytest.approx(risks[1], abs=1e-6)


def test_earlier_lists_hold_each_order_once_a_week(progress):
    day = DEFAULT.split_date
    got = {(r.order_id, r.days_since_purchase, r.days_left, r.carrier_has_it, r.is_late) for r in under_way.earlier_lists(progress, day).collect()}
    expected = set()
    for r in progress.where(F.col("order_date") < day).collect():
        for week in range(1, 80):
            seen = day - dt.timedelta(weeks=week)
            if r.promised_date < day and r.order_date < seen <= min(r.delivered_date, r.promised_date):
                has_it = r.carrier_at is not None and r.carrier_at < dt.datetime.combine(seen, dt.time())
                expected.add((r.order_id, (seen - r.order_date).days, (r.promised_date - seen).days, has_it, r.is_late))
    assert got == expected


def test_nothing_to_learn_from_gives_even_risk(progress):
    day = DEFAULT.split_date
    got = under_way.orders_under_way_risk(progress.where(F.col("delivered_date") >= day), day).where("days_left >= 0")
    first_day = progress.agg(F.min("order_date")).first()[0]
    early = under_way.orders_under_way_risk(progress, first_day + dt.timedelta(days=2)).collect()
    assert got.count() and early and {r.risk for r in early} == {0.5}


THEMES = DEFAULT.themes


def test_themes_are_learned_without_hand_labelled_orders(spark):
    # Made-up comments: one word decides the theme; the hand-labelled orders carry wrong service themes.
    words = {"late": "late_delivery", "broken": "damaged_or_defective", "good": "positive"}
    rows = [(f"{word}{i}", [word, f"w{i}"]) for word in words for i in range(30)]
    orders = spark.createDataFrame(rows, "order_id string, terms array<string>")
    service = [(o, "other" if o.endswith("7") else words[terms[0]]) for o, terms in rows if not o.endswith("3")]
    hand = spark.createDataFrame([(o, f" {words[terms[0]]} ") for o, terms in rows if o.endswith("7")] + [("late3", "not a theme"), ("late4", None)],
                                 "order_id string, human_theme string")
    found = with_model_themes(orders, spark.createDataFrame(service, "order_id string, theme string"), hand, THEMES)
    got = {r.order_id: (r.service_theme, r.model_theme) for r in found.collect()}
    assert got == {o: (dict(service).get(o), words[terms[0]]) for o, terms in rows}
    assert tuple(hand_agreement(found, hand, THEMES).first()) == (9, 9, 100.0, 33.3)


@pytest.mark.parametrize("known, expected", [([], "other"), ([("a", "positive")], "positive")])
def test_every_order_gets_a_theme(spark, known, expected):
    orders = spark.createDataFrame([("a", ["x"]), ("b", [])], "order_id string, terms array<string>")
    found = with_model_themes(orders, spark.createDataFrame(known, "order_id string, theme string"), spark.createDataFrame([], "order_id string"), THEMES)
    assert {r.model_theme for r in found.collect()} == {expected}


def test_theme_job_covers_all_comments(spark, sf001):
    found = labels.review_theme_model(spark, sf001)
    m = Warehouse(spark, sf001).mart
    assert found.select("order_id").exceptAll(m.fact_orders.where("in_analysis_window AND has_review_comment").select("order_id")).isEmpty()
    assert found.count() == m.fact_orders.where("in_analysis_window AND has_review_comment").count()
    assert found.where(~F.coalesce(F.col("model_theme").isin(*THEMES), F.lit(False))).isEmpty()
    assert job_table(spark, sf001, "model_theme_agreement").read().count() == 1


def test_merged_sketches_are_near_the_exact_counts(spark, sf001):
    got = customer_jobs.active_buyers_by_period(spark, sf001)
    orders = customers.delivered_person_orders(Warehouse(spark, sf001).mart)
    exact = got.join(orders, F.col("order_date").between(F.col("first_day"), F.col("last_day")), "left").groupBy(*got.columns).agg(
        F.countDistinct("customer_unique_id").alias("exact")).collect()
    assert {r.period for r in exact} == {"week", "month", "quarter", "year"}
    assert all(abs(r.active_buyers - r.exact) <= 0.05 * r.exact for r in exact)
    sketches = job_table(spark, sf001, "daily_buyer_sketches").read()
    never = spark.createDataFrame([(dt.date(2001, 1, 1), dt.date(2001, 1, 9))], "first_day date, last_day date")
    assert [r.active_buyers for r in customers.active_buyers_between(sketches, never).collect()] == [0]
