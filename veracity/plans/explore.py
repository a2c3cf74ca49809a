"""Exploration jobs: the raw labelled feeds (or the cleaned table) fed to one statistic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veracity.operators import explore as e
from veracity.operators.clean import build_silver, raw_labelled
from veracity.sources.tables import STOP_WORDS, read_feeds, read_table


def raw(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds with labels, every row kept and columns as read."""
    fake, real = read_feeds(spark, root)
    return raw_labelled(fake, real)


def measured(spark: SparkSession, root: str) -> DataFrame:
    return e.add_text_measures(raw(spark, root))


def with_calendar(spark: SparkSession, root: str) -> DataFrame:
    return e.with_parsed_calendar(raw(spark, root))


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    return e.table_overview(raw(spark, root))


def add_text_measures(spark: SparkSession, root: str) -> DataFrame:
    return measured(spark, root)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return e.describe_numeric(measured(spark, root))


def describe_strings(spark: SparkSession, root: str) -> DataFrame:
    return e.describe_strings(raw(spark, root))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return e.missing_values(raw(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return e.duplicate_report(raw(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return e.class_balance(raw(spark, root))


def stats_by_label(spark: SparkSession, root: str) -> DataFrame:
    return e.stats_by_label(measured(spark, root))


def length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return e.length_histogram(measured(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return e.box_stats(measured(spark, root))


def length_density(spark: SparkSession, root: str) -> DataFrame:
    return e.length_density(measured(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return e.value_counts(with_calendar(spark, root))


def label_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return e.label_crosstab(with_calendar(spark, root))


def month_profile(spark: SparkSession, root: str) -> DataFrame:
    return e.month_profile(with_calendar(spark, root))


def label_time_series(spark: SparkSession, root: str) -> DataFrame:
    return e.label_time_series(with_calendar(spark, root))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return e.top_words(raw(spark, root), read_table(spark, root, STOP_WORDS))


def word_weights(spark: SparkSession, root: str) -> DataFrame:
    return e.word_weights(raw(spark, root), read_table(spark, root, STOP_WORDS))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return e.correlation_matrix(measured(spark, root))


def label_correlations(spark: SparkSession, root: str) -> DataFrame:
    return e.label_correlations(measured(spark, root))


def length_t_test(spark: SparkSession, root: str) -> DataFrame:
    return e.length_t_test(measured(spark, root))


def subject_chi_square(spark: SparkSession, root: str) -> DataFrame:
    return e.subject_chi_square(raw(spark, root))


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    return e.key_findings(with_calendar(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return e.column_profile(raw(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    fake, real = read_feeds(spark, root)
    return e.approx_distinct_counts({"fake": fake, "true": real})


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    fake, real = read_feeds(spark, root)
    return e.approx_length_quantiles(build_silver(fake, real))


def subject_mapping_audit(spark: SparkSession, root: str) -> DataFrame:
    from veracity.operators.audit import subject_mapping_audit as audit

    return audit(raw(spark, root))


def date_format_audit(spark: SparkSession, root: str) -> DataFrame:
    from veracity.operators.audit import date_format_audit as audit

    return audit(raw(spark, root))
