"""Declared schemas of the raw feeds, the landing listing and the cleaned article table."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_ARTICLE_COLUMNS = ["title", "text", "subject", "date"]

RAW_ARTICLE = StructType([StructField(c, StringType()) for c in RAW_ARTICLE_COLUMNS])

SILVER_COLUMNS = [
    "title",
    "text",
    "subject",
    "date",
    "label",
    "month",
    "year",
    "year_month",
    "text_length",
    "title_length",
]

SILVER = StructType(
    [
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("subject", StringType()),
        StructField("date", TimestampType()),
        StructField("label", IntegerType()),
        StructField("month", StringType()),
        StructField("year", StringType()),
        StructField("year_month", StringType()),
        StructField("text_length", IntegerType()),
        StructField("title_length", IntegerType()),
    ]
)

LANDING_OBJECT = StructType(
    [
        StructField("object_key", StringType()),
        StructField("size", LongType()),
        StructField("last_modified", TimestampType()),
        StructField("etag", StringType()),
        StructField("content", BinaryType()),
    ]
)

SCORE_REQUEST = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("channel", StringType()),
        StructField("text", StringType()),
        StructField("expected_type", StringType()),
    ]
)

MODEL_SCORE = StructType(
    [
        StructField("score_id", LongType()),
        StructField("model", StringType()),
        StructField("split", StringType()),
        StructField("item_id", LongType()),
        StructField("label", IntegerType()),
        StructField("expected_type", StringType()),
        StructField("probability_real", DoubleType()),
        StructField("scored_at", TimestampType()),
    ]
)
