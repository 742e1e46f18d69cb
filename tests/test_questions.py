from collections import Counter

from marketlens.plans import questions


def test_busiest_month_and_sellers_by_state(spark, sf001):
    orders = {r.order_id: r.order_purchase_timestamp.strftime("%Y-%m") for r in spark.read.parquet(f"{sf001}/purchases.parquet").collect()}
    months = Counter(m for m in orders.values() if "2017-01" <= m < "2018-09")
    best = min(months.items(), key=lambda x: (-x[1], x[0]))
    assert [tuple(r) for r in questions.busiest_month(spark, sf001).collect()] == [best]
    states = Counter(r.seller_state for r in spark.read.parquet(f"{sf001}/sellers.parquet").collect())
    assert dict(map(tuple, questions.sellers_by_state(spark, sf001).collect())) == states
