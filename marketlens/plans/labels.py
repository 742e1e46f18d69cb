"""Review-labelling jobs: sample, batches, sanitised replies, append-once labels, theme reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import reviews, themes
from marketlens.sources.versions import job_table
from marketlens.sources.warehouse import Warehouse


def _sanitised(w: Warehouse) -> DataFrame:
    return reviews.sanitise_labels(w.raw("label_requests"), w.raw("label_replies"), w.settings)


def _labels(w: Warehouse) -> DataFrame:
    return reviews.first_labels(_sanitised(w))


def _themes(w: Warehouse) -> DataFrame:
    return reviews.review_themes(w.mart, _labels(w))


def sanitise_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _sanitised(Warehouse(spark, folder))


def merge_labels(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Append-once merge at a cutoff (default: the middle of the reply period)."""
    w = Warehouse(spark, folder)
    s = _sanitised(w)
    if cutoff is None:
        bounds = s.agg(F.min("replied_at").alias("lo"), F.max("replied_at").alias("hi")).first()
        cutoff = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] else dt.datetime(2018, 1, 1)
    return reviews.merge_labels_at(s, cutoff)


def review_labelling(spark: SparkSession, folder: str) -> DataFrame:
    """Add labels of orders that have none yet to the kept label table, and rebuild the review themes from it.

    A run that stopped, or that new replies follow, goes on where the table ends; no label ever changes.
    """
    w, table = Warehouse(spark, folder), job_table(spark, folder, "review_labels")
    found = _labels(w)
    if table.exists():
        found = found.join(table.read().select("order_id"), "order_id", "left_anti")
    table.append(found)
    return job_table(spark, folder, "review_themes").replace(reviews.review_themes(w.mart, table.read()))


def stratified_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.stratified_review_sample(Warehouse(spark, folder).mart)


def pending_labels(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reviews.pending_labels(reviews.stratified_review_sample(w.mart), _labels(w))


def label_batches(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reviews.label_batches(reviews.pending_labels(reviews.stratified_review_sample(w.mart), _labels(w)),
                                 w.settings.label_batch_size)


def theme_share(spark: SparkSession, folder: str, start=None, end=None, states=()) -> DataFrame:
    return reviews.theme_share(_themes(Warehouse(spark, folder)), start, end, states)


def label_theme_trend(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reviews.label_theme_trend(_themes(w), w.settings.themes)


def theme_examples(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.theme_examples(_themes(Warehouse(spark, folder)))


def label_confusion(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reviews.label_confusion(w.raw("hand_labels"), _labels(w))


def label_vs_fact_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.label_vs_fact_agreement(_themes(Warehouse(spark, folder)))


def _busiest_week(themes: DataFrame):
    row = themes.where("review_score <= 2").groupBy(F.date_trunc("week", "order_date").cast("date").alias("w")).count(
    ).orderBy(F.col("count").desc(), "w").first()
    return row["w"] if row else dt.date(2017, 11, 20)


def theme_share_in_period(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Default period: the week with the most low-score labelled reviews."""
    t = _themes(Warehouse(spark, folder)).cache()
    if start is None or end is None:
        start = _busiest_week(t)
        end = start + dt.timedelta(days=6)
    return reviews.theme_share_in_period(t, start, end)


def weekly_themes(spark: SparkSession, folder: str, week_start=None) -> DataFrame:
    t = _themes(Warehouse(spark, folder)).cache()
    return reviews.weekly_themes(t, week_start or _busiest_week(t))


def number_grounding(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reviews.number_grounding(_labels(w), w.clean.reviews_latest)


def response_cache(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reviews.response_cache(w.raw("label_requests"), w.raw("label_replies"), w.clean.reviews_latest)


def review_theme_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write a learned theme for every commented order, and how far the themes agree with the hand labels."""
    w = Warehouse(spark, folder)
    found = themes.with_model_themes(themes.commented_orders(w.mart), _labels(w), w.raw("hand_labels"), w.settings.themes)
    written = job_table(spark, folder, "model_themes").replace(found)
    job_table(spark, folder, "model_theme_agreement").replace(themes.hand_agreement(written, w.raw("hand_labels"), w.settings.themes))
    return written
