"""Streams against the batch tables they must equal, with late and repeated rows and restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.operators.clean import distinct_items, distinct_orders, item_totals
from marketlens.plans.labels import merge_labels
from marketlens.streaming.labels import label_replies_stream_merge
from marketlens.streaming.purchases import purchases_stream_daily
from marketlens.streaming.reviews import reviews_stream_latest


def _split_table(src, dst, name, parts):
    t = pq.read_table(f"{src}/{name}.parquet")
    n = t.num_rows
    step = (n + parts - 1) // parts
    # Later files repeat some rows of earlier ones, as a re-sent export would.
    for i in range(parts):
        piece = t.slice(i * step, step)
        if i > 0:
            piece = pa.concat_tables([piece, t.slice(0, 5)])
        pq.write_table(piece, f"{dst}/{name}.parquet.part{i}")


def test_purchases_stream_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    _split_table(sf001, folder, "purchases", 3)
    pq.write_table(pq.read_table(f"{sf001}/order_items.parquet"), f"{folder}/order_items.parquet")
    state = str(tmp_path / "state")
    got = {r["order_date"]: (r["orders"], r["delivered_orders"], r["revenue"])
           for r in purchases_stream_daily(spark, str(folder), state).collect()}
    orders = distinct_orders(spark.read.parquet(f"{sf001}/purchases.parquet"))
    items = item_totals(distinct_items(spark.read.parquet(f"{sf001}/order_items.parquet")).withColumn(
        "item_total", F.col("price") + F.col("freight_value")))
    j = orders.join(items, "order_id", "left").withColumn("d", F.col("order_status") == "delivered")
    want = {r["od"]: (r["n"], r["nd"], r["rev"]) for r in j.groupBy(F.to_date("order_purchase_timestamp").alias("od")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("d"), 1)).alias("nd"),
        F.coalesce(F.sum(F.when(F.col("d"), F.col("order_revenue"))), F.lit(0)).cast("decimal(18,2)").alias("rev")
    ).collect()}
    assert got == want
    # A restart on the same state finds nothing new and leaves the table unchanged.
    again = {r["order_date"]: (r["orders"], r["delivered_orders"], r["revenue"])
             for r in purchases_stream_daily(spark, str(folder), state).collect()}
    assert again == got


def test_reviews_stream_latest_ignores_arrival_order(spark, sf001, tmp_path):
    from marketlens.operators.clean import clean_review_text, distinct_reviews, latest_review

    folder = tmp_path / "tables"
    folder.mkdir()
    _split_table(sf001, folder, "order_reviews", 4)
    got = sorted(tuple(r) for r in reviews_stream_latest(spark, str(folder), str(tmp_path / "s")).collect())
    batch = latest_review(clean_review_text(distinct_reviews(spark.read.parquet(f"{sf001}/order_reviews.parquet"))))
    cols = ["order_id", "review_id", "review_score", "review_comment_title", "review_comment_message",
            "review_creation_date", "review_answer_timestamp"]
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert got == want


def test_label_stream_ignores_arrival_order(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    replies = pq.read_table(f"{sf001}/label_replies.parquet").sort_by([("replied_at", "descending")])
    pq.write_table(replies, f"{tmp_path}/label_replies.parquet")
    _split_table(tmp_path, folder, "label_replies", 2)
    pq.write_table(pq.read_table(f"{sf001}/label_requests.parquet"), f"{folder}/label_requests.parquet")
    state = str(tmp_path / "s")
    first = sorted(tuple(r) for r in label_replies_stream_merge(spark, str(folder), state).collect())
    assert first == sorted(tuple(r) for r in merge_labels(spark, sf001).collect())
    assert sorted(tuple(r) for r in label_replies_stream_merge(spark, str(folder), state).collect()) == first


@pytest.mark.parametrize(("stream", "name", "looked_up"), [
    (purchases_stream_daily, "purchases", "order_items"), (reviews_stream_latest, "order_reviews", None),
    (label_replies_stream_merge, "label_replies", "label_requests")])
def test_new_files_form_one_batch_a_run_and_later_copies_change_nothing(spark, sf001, tmp_path, stream, name, looked_up):
    folder, state, late = tmp_path / "tables", tmp_path / "state", tmp_path / "late"
    folder.mkdir()
    late.mkdir()
    _split_table(sf001, folder, name, 4)
    if looked_up:
        pq.write_table(pq.read_table(f"{sf001}/{looked_up}.parquet"), f"{folder}/{looked_up}.parquet")
    (folder / f"{name}.parquet.part3").rename(late / "part3")
    stream(spark, str(folder), str(state)).collect()
    assert len(list(state.rglob("batch_id=*"))) == 1
    (late / "part3").rename(folder / f"{name}.parquet.part3")
    resumed = sorted(map(str, stream(spark, str(folder), str(state)).collect()))
    assert len(list(state.rglob("batch_id=*"))) == 2
    assert resumed == sorted(map(str, stream(spark, str(folder), str(tmp_path / "fresh")).collect()))
