"""Reports on labels, risk and similarity against plain loops over small made-up rows."""

import datetime as dt
import hashlib
import math
import random
import re

import pytest

from marketlens.operators import anomaly, retrieval, reviews
from marketlens.plans import export


def scored_orders(n, seed):
    draw = random.Random(seed)
    return [(f"o{i:03}", draw.randrange(8) / 8, draw.random() < 0.3) for i in range(n)]


def test_themes_of_a_period_and_a_week(spark):
    draw, start = random.Random(2), dt.date(2018, 3, 5)
    rows = [(f"o{i}", draw.choice("abcdefg"), draw.randint(1, 5), start + dt.timedelta(days=draw.randint(-9, 15))) for i in range(300)]
    df = spark.createDataFrame(rows, "order_id string, theme string, review_score int, order_date date")
    end = start + dt.timedelta(days=6)
    low = [(theme, start <= day <= end) for _, theme, score, day in rows if score <= 2]
    inside, outside = ([theme for theme, within in low if within is side] for side in (True, False))
    for r in reviews.theme_share_in_period(df, start, end).collect():
        assert (r.in_period, r.outside) == (inside.count(r.theme), outside.count(r.theme))
        assert r.in_share_pct == pytest.approx(100 * r.in_period / len(inside), abs=0.00501)
        assert r.diff_pp == pytest.approx(r.in_share_pct - r.outside_share_pct, abs=1e-6)
    ranked = sorted(set(inside), key=lambda theme: (-inside.count(theme), theme))[:5]
    got = sorted((r.theme_rank, r.theme, r.reviews) for r in reviews.weekly_themes(df, start).collect())
    assert got == [(i, theme, inside.count(theme)) for i, theme in enumerate(ranked, 1)]


def test_numbers_in_summaries_are_looked_up_in_the_review(spark):
    cases = {  # made-up summary, made-up review, numbers, found
        "a": ("Paid 1,200 for 2 items", "paguei 1200", 1, 1), "b": ("Waited 30 days, lost 45.5", "30 dias e 45.50", 2, 2),
        "c": ("Waited 31 days", "30 dias", 1, 0), "d": ("Late", None, 0, 0), "e": ("Cost 99", None, 1, 0), "f": ("Cost 12.0", "12 reais", 1, 1)}
    labels = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "order_id string, english_summary string")
    latest = spark.createDataFrame([(k, v[1]) for k, v in cases.items() if k != "e"], "order_id string, review_comment_message string")
    got = {r.order_id: (r.numbers, r.found, r.grounded) for r in reviews.number_grounding(labels, latest).collect()}
    assert got == {k: (v[2], v[3], v[2] == v[3]) for k, v in cases.items()}


def request_line(order, score, text):
    return f"[id: {order}] (score {'null' if score is None else score}) {re.sub(r'\s+', ' ', text or '').strip()}"


def test_batches_hold_all_pending_reviews_in_hash_order(spark):
    rows = [(f"o{i}", None if i == 3 else i % 5 + 1, [None, " two\n\tlines ", "x y"][i % 3]) for i in range(23)]
    pending = spark.createDataFrame(rows, "order_id string, review_score int, review_comment_message string")
    order = sorted(rows, key=lambda r: hashlib.md5(r[0].encode()).hexdigest())
    got = reviews.label_batches(pending, size=10).orderBy("batch_no").collect()
    assert [tuple(r) for r in got] == [
        (n + 1, [r[0] for r in part], len(part), "\n".join(request_line(*r) for r in part)) for n, part in enumerate([order[:10], order[10:20], order[20:]])]


def test_equal_prompts_share_a_cached_answer(spark):
    texts = spark.createDataFrame([("a", 1, "bad"), ("b", 5, "good")], "order_id string, review_score int, review_comment_message string")
    requests = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (2, "a"), (3, "a"), (4, "b")], "batch_id int, order_id string")
    replies = spark.createDataFrame([(1, "a"), (3, "b")], "batch_id int, order_id string")
    got = {r.batch_id: r for r in reviews.response_cache(requests, replies, texts).collect()}
    assert {k: (r.requests, r.status) for k, r in got.items()} == {1: (2, "hit"), 2: (2, "hit"), 3: (1, "miss"), 4: (1, "miss")}
    assert got[3].cache_key == hashlib.sha256(f"themes|{request_line('a', 1, 'bad')}".encode()).hexdigest()


def test_nearest_documents_of_each_kind(spark):
    draw = random.Random(4)
    vector = lambda: [float(draw.randint(-3, 3)) for _ in range(3)]
    rows = [(i, ["definition", "table", "example", "question"][i % 4], vector()) for i in range(60)]
    rows += [(90, "question", [0.0, 0.0, 0.0]), (91, "question", None), (92, "table", [0.0, 0.0, 0.0]), (93, "table", None)]
    kb = spark.createDataFrame([(i, kind, "t", "b", None, v) for i, kind, v in rows],
                               "entry_id long, kind string, title string, body string, sql_text string, embedding array<float>")
    known = [(i, kind, v) for i, kind, v in rows if v and any(v)]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    got = retrieval.topk_per_kind(kb, {"definition": 2, "table": 3, "example": 1}).collect()
    for question, _, at in [r for r in known if r[1] == "question"]:
        for kind, quota in (("definition", 2), ("table", 3), ("example", 1)):
            best = sorted((cosine(at, v) for _, k, v in known if k == kind), reverse=True)[:quota]
            mine = sorted((r.kind_rank, r.score) for r in got if r.question_id == question and r.kind == kind)
            assert [r[0] for r in mine] == list(range(1, quota + 1)) and [r[1] for r in mine] == pytest.approx(best, abs=5.1e-5)
    assert {r.question_id for r in got} == {r[0] for r in known if r[1] == "question"}


def test_selected_anomalies_are_ranked_by_size(spark):
    day = dt.date(2018, 1, 1)
    rows = [(day, "orders", "high", "spike", 4.0), (day, "revenue", "high", "drop", -6.0), (day, "late_pct", "medium", "spike", 9.0),
            (day + dt.timedelta(days=1), "orders", "high", "drop", -4.0)]
    df = spark.createDataFrame(rows, "anomaly_date date, kpi string, severity string, direction string, z_score double")
    got = sorted(anomaly.anomaly_selection(df, kpis=("orders", "revenue"), severities=("high",)).collect(), key=lambda r: r.rank_abs_z)
    assert [(r.z_score, r.rank_abs_z, r.selected_total, r.spikes, r.drops) for r in got] == [(-6.0, 1, 3, 1, 2), (4.0, 2, 3, 1, 2), (-4.0, 3, 3, 1, 2)]
    assert anomaly.anomaly_selection(df).count() == 4


@pytest.mark.parametrize("texts", [[], ["one", "two\nlines", '"quoted"\r\n', "", None]])
def test_exported_rows_are_counted_whole(spark, tmp_path, texts):
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    assert export.write_csv(df, str(tmp_path / "out")) == len(texts)
