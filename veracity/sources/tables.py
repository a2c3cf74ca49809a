"""Readers of the platform's input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veracity import schemas

FAKE_FEED = "fake_articles"
TRUE_FEED = "true_articles"
LANDING_OBJECTS = "landing_objects"
SCORE_REQUESTS = "score_requests"
MODEL_SCORES = "model_scores"
STOP_WORDS = "stop_words"

_DECLARED = {
    FAKE_FEED: schemas.RAW_ARTICLE,
    TRUE_FEED: schemas.RAW_ARTICLE,
    LANDING_OBJECTS: schemas.LANDING_OBJECT,
    SCORE_REQUESTS: schemas.SCORE_REQUEST,
    MODEL_SCORES: schemas.MODEL_SCORE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema where one exists."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(root, name))


def read_feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The fake and the real article feeds, as read (title, text, subject, date)."""
    return read_table(spark, root, FAKE_FEED), read_table(spark, root, TRUE_FEED)
