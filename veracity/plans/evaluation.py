"""Evaluation and model-comparison jobs over the logged classifier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veracity.operators import compare as c
from veracity.operators import evaluate as v
from veracity.sources.tables import MODEL_SCORES, SCORE_REQUESTS, read_table


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MODEL_SCORES)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return v.scored_rows(_scores(spark, root))


def accuracy_by_model(spark: SparkSession, root: str) -> DataFrame:
    return v.accuracy(_scored(spark, root))


def roc_auc_by_model(spark: SparkSession, root: str) -> DataFrame:
    return v.roc_auc(_scored(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return v.classification_report(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return v.confusion_matrix(_scored(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return v.roc_curve(_scored(spark, root))


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    scores = _scores(spark, root)
    return v.scorecard(v.scored_rows(scores), scores)


def score_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return v.score_diagnostics(_scored(spark, root))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    return v.best_threshold(_scored(spark, root))


def verdict_bands(spark: SparkSession, root: str) -> DataFrame:
    return c.verdict_bands(_scores(spark, root))


def score_probe_cases(spark: SparkSession, root: str) -> DataFrame:
    return c.score_probe_cases(_scores(spark, root), read_table(spark, root, SCORE_REQUESTS))


def predictions_by_type(spark: SparkSession, root: str) -> DataFrame:
    return c.predictions_by_type(_scores(spark, root))


def mean_probability_by_type(spark: SparkSession, root: str) -> DataFrame:
    return c.mean_probability_by_type(_scores(spark, root))


def prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    return c.prediction_counts(_scores(spark, root))


def side_by_side_scores(spark: SparkSession, root: str) -> DataFrame:
    return c.side_by_side_scores(_scores(spark, root))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    return c.model_agreement(_scores(spark, root))


def unanimous_agreement(spark: SparkSession, root: str) -> DataFrame:
    return c.unanimous_agreement(_scores(spark, root))
