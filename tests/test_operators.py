"""Operators on small frames built here, with odd rows, against brute-force versions."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from marketlens.functions.columns import title_case
from marketlens.operators.features import seller_history
from marketlens.operators.ordered import running_sums
from marketlens.operators.clean import latest_review


def test_title_case_breaks_at_every_non_alphanumeric(spark):
    df = spark.createDataFrame([("pau d'alho",), ("SAO-JOSE do (x)",), (None,), ("",)], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == ["Pau D'Alho", "Sao-Jose Do (X)", None, ""]


def test_latest_review_null_answer_first_then_smallest_id(spark):
    ts = dt.datetime(2018, 1, 2)
    rows = [("o1", "b", ts), ("o1", "a", ts), ("o1", "c", None), ("o2", "z", ts), ("o2", "y", dt.datetime(2018, 1, 3))]
    df = spark.createDataFrame(rows, "order_id string, review_id string, review_answer_timestamp timestamp_ntz")
    got = {r["order_id"]: r["review_id"] for r in latest_review(df).collect()}
    assert got == {"o1": "c", "o2": "y"}


def test_running_sums_equal_brute_force(spark):
    random.seed(1)
    # Many rows share one hot value, so range partitions must split it.
    vals = [(i, random.choice([5] * 20 + list(range(10))), random.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(vals, "id int, v int, x int")
    got = {r["id"]: r["before_x"] for r in running_sums(df, [F.col("v"), F.col("id")], ["x"], 7).collect()}
    ordered = sorted(vals, key=lambda t: (t[1], t[0]))
    acc, want = 0, {}
    for i, _, x in ordered:
        want[i] = acc
        acc += x
    assert got == want


def test_seller_history_equals_pairwise_count(spark):
    random.seed(7)
    base_t = dt.datetime(2017, 3, 1)
    rows = []
    for k in range(300):
        seller = "hot" if k % 3 else f"s{k % 5}"  # one seller holds two thirds of the orders
        p = base_t + dt.timedelta(hours=random.randint(0, 24 * 40))
        d = p + dt.timedelta(hours=random.randint(1, 24 * 10))
        if k % 17 == 0:
            d = base_t + dt.timedelta(hours=random.randint(0, 24 * 40))  # delivery equal-day odd rows
        rows.append((f"o{k}", seller, p, d, bool(k % 4 == 0)))
    base = spark.createDataFrame(rows, "order_id string, main_seller_id string, order_purchase_timestamp timestamp_ntz,"
                                       " order_delivered_customer_date timestamp_ntz, is_late boolean")
    got = {r["order_id"]: (r["past_orders"], r["past_late_rate"]) for r in seller_history(base).collect()}
    for oid, s, p, _, _ in rows:
        past = [x for x in rows if x[1] == s and x[3] < p]
        n = len(past)
        rate = round(sum(1 for x in past if x[4]) / n, 4) if n else None
        assert got[oid] == (n, rate), oid


def test_csv_reader_keeps_multiline_comments_as_one_row(spark, tmp_path):
    from marketlens.sources.tables import csv_row_count

    # Made-up review rows for the test; the second comment spans two lines.
    text = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\n'
            'r1,o1,5,,"fine",2018-01-01 00:00:00,2018-01-02 10:00:00\n'
            'r2,o2,1,,"late\nand broken",2018-01-03 00:00:00,\n')
    p = tmp_path / "reviews.csv"
    p.write_text(text)
    assert csv_row_count(spark, str(p), "order_reviews") == 2


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from marketlens.operators.ordered import exact_quantiles

    random.seed(5)
    vals = [round(random.gauss(10, 4), 2) for _ in range(301)] + [7.5] * 50 + [None] * 3
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.0, 1.0]).first()
    clean = np.array([v for v in vals if v is not None])
    for i, p in enumerate([0.25, 0.5, 0.75, 0.0, 1.0]):
        assert abs(r[f"q{i}"] - float(np.quantile(clean, p))) < 1e-9


def test_grouped_running_sums_restart_in_each_group(spark):
    from marketlens.operators.ordered import grouped_running_sums

    random.seed(9)
    rows = [(random.choice("ab"), i, random.randint(1, 4)) for i in range(120)]
    df = spark.createDataFrame(rows, "g string, id int, x int")
    got = {r["id"]: r["before_x"] for r in grouped_running_sums(df, ["g"], [F.col("id")], ["x"]).collect()}
    acc = {}
    for g, i, x in sorted(rows, key=lambda t: (t[0], t[1])):
        assert got[i] == acc.get(g, 0)
        acc[g] = acc.get(g, 0) + x


def test_exact_quantiles_per_group(spark):
    import numpy as np

    from marketlens.operators.ordered import exact_quantiles

    random.seed(8)
    rows = [(random.choice("xyz"), float(random.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["q0"], r["q1"]) for r in exact_quantiles(df, "v", [0.1, 0.9], ["k"]).collect()}
    for k in "xyz":
        vals = np.array([v for g, v in rows if g == k])
        assert abs(got[k][0] - float(np.quantile(vals, 0.1))) < 1e-9
        assert abs(got[k][1] - float(np.quantile(vals, 0.9))) < 1e-9
