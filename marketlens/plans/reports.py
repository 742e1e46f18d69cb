"""Report, business-question and statistics jobs over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import forecast, reports, stats
from marketlens.sources.warehouse import Warehouse


def mann_whitney_late_scores(spark: SparkSession, folder: str) -> DataFrame:
    return stats.mann_whitney_late_scores(Warehouse(spark, folder).mart)


def late_vs_ontime(spark: SparkSession, folder: str) -> DataFrame:
    return stats.late_vs_ontime(Warehouse(spark, folder).mart)


def review_by_delivery_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return stats.review_by_delivery_bucket(Warehouse(spark, folder).mart)


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.delivery_summary(Warehouse(spark, folder).mart)


def delivery_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.delivery_histogram(Warehouse(spark, folder).mart)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return stats.score_distribution(Warehouse(spark, folder).mart)


def state_delivery_rank(spark: SparkSession, folder: str) -> DataFrame:
    return stats.state_delivery_rank(Warehouse(spark, folder).mart)


def mis_month_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mis_month_state(Warehouse(spark, folder).mart)


def state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_scorecard(Warehouse(spark, folder).mart)


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_totals(Warehouse(spark, folder).mart)


def top_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_category_trend(Warehouse(spark, folder).mart)


def payment_mix_pct(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix_pct(Warehouse(spark, folder).mart)


def half_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.half_year_growth(Warehouse(spark, folder).mart)


def seasonality_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonality_weekday_hour(Warehouse(spark, folder).mart)


def period_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_growth(Warehouse(spark, folder).mart)


def tile_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tile_change(Warehouse(spark, folder).mart)


def rolling7_recomputed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling7_recomputed(Warehouse(spark, folder).mart)


def sliced_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sliced_kpis(Warehouse(spark, folder).mart)


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_totals(Warehouse(spark, folder).mart)


def top_categories_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories_per_quarter(Warehouse(spark, folder).mart)


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sellers_by_revenue(Warehouse(spark, folder).mart)


def delivery_days_by_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_days_by_score(Warehouse(spark, folder).mart)


def top_category_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_category_per_month(Warehouse(spark, folder).mart)


def weekday_avg_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_avg_revenue(Warehouse(spark, folder).mart)


def slowest_delivery_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slowest_delivery_states(Warehouse(spark, folder).mart)


def top_states_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states_late_rate(Warehouse(spark, folder).mart)


def state_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_revenue_share(Warehouse(spark, folder).mart)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per buyer state for the four weeks from the forecast day, beside a naive forecast and what came."""
    m = Warehouse(spark, folder).mart
    return forecast.revenue_forecast(forecast.daily_state_revenue(m), m.settings.forecast_start)
