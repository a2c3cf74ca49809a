"""Dashboard jobs: the cleaned article table, built from the two raw feeds, fed to one dashboard query.

In production the dashboards read the published gold table; these jobs rebuild the same rows
from the feeds in one lazy plan, so Catalyst prunes every column a dashboard does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veracity.operators import dashboards as q
from veracity.operators.clean import build_silver
from veracity.sources.tables import read_feeds


def articles(spark: SparkSession, root: str) -> DataFrame:
    """The silver article table built from the feeds under ``root``."""
    fake, real = read_feeds(spark, root)
    return build_silver(fake, real)


def overview(spark: SparkSession, root: str) -> DataFrame:
    return q.overview(articles(spark, root))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return q.label_distribution(articles(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.daily_summary(articles(spark, root))


def subject_distribution(spark: SparkSession, root: str) -> DataFrame:
    return q.subject_distribution(articles(spark, root))


def subject_by_label(spark: SparkSession, root: str) -> DataFrame:
    return q.subject_by_label(articles(spark, root))


def top_fake_subjects(spark: SparkSession, root: str) -> DataFrame:
    return q.top_fake_subjects(articles(spark, root))


def subject_lengths(spark: SparkSession, root: str) -> DataFrame:
    return q.subject_lengths(articles(spark, root))


def by_year(spark: SparkSession, root: str) -> DataFrame:
    return q.by_year(articles(spark, root))


def by_month(spark: SparkSession, root: str) -> DataFrame:
    return q.by_month(articles(spark, root))


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return q.monthly_series(articles(spark, root))


def recent_months(spark: SparkSession, root: str) -> DataFrame:
    return q.recent_months(articles(spark, root))


def yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    return q.yearly_growth(articles(spark, root))


def text_length_by_label(spark: SparkSession, root: str) -> DataFrame:
    return q.text_length_by_label(articles(spark, root))


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    return q.length_buckets(articles(spark, root))


def title_length_by_label(spark: SparkSession, root: str) -> DataFrame:
    return q.title_length_by_label(articles(spark, root))


def long_outliers(spark: SparkSession, root: str) -> DataFrame:
    return q.long_outliers(articles(spark, root))


def short_outliers(spark: SparkSession, root: str) -> DataFrame:
    return q.short_outliers(articles(spark, root))


def subject_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    return q.subject_year_matrix(articles(spark, root))


def period_risk(spark: SparkSession, root: str) -> DataFrame:
    return q.period_risk(articles(spark, root))


def subject_diversity(spark: SparkSession, root: str) -> DataFrame:
    return q.subject_diversity(articles(spark, root))


def length_category_rates(spark: SparkSession, root: str) -> DataFrame:
    return q.length_category_rates(articles(spark, root))


def longest_per_label(spark: SparkSession, root: str) -> DataFrame:
    return q.longest_per_label(articles(spark, root))


def completeness(spark: SparkSession, root: str) -> DataFrame:
    return q.completeness(articles(spark, root))


def records_by_year(spark: SparkSession, root: str) -> DataFrame:
    return q.records_by_year(articles(spark, root))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    return q.label_balance(articles(spark, root))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_titles(articles(spark, root))


def summary_card(spark: SparkSession, root: str) -> DataFrame:
    return q.summary_card(articles(spark, root))


def fake_rate(spark: SparkSession, root: str) -> DataFrame:
    return q.fake_rate(articles(spark, root))


def trending_subjects(spark: SparkSession, root: str) -> DataFrame:
    return q.trending_subjects(articles(spark, root))


def weekly_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return q.weekly_snapshot(articles(spark, root))


def filter_articles(spark: SparkSession, root: str) -> DataFrame:
    return q.filter_articles(articles(spark, root))


def filtered_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.filtered_summary(articles(spark, root))
