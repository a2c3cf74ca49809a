"""Batch ingestion jobs: landing zone to bronze, feeds to silver, silver to the gold catalog table.

Every job writes under the cluster's shared folder (``spark.checkpoint.dir``). Each run writes a fresh
folder and then points the layer's catalog table (``bronze.landing_objects``, ``silver.articles``,
``gold.news_dataset``) at it, so a table always holds the newest run only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators.clean import build_silver as clean_feeds
from veracity.session import run_dir, shared_root
from veracity.sources import landing as lz
from veracity.sources import sinks
from veracity.sources.tables import LANDING_OBJECTS, read_feeds, read_table

log = logging.getLogger("veracity")

BRONZE_TABLE, SILVER_TABLE, GOLD_TABLE = "bronze.landing_objects", "silver.articles", "gold.news_dataset"


def gold_root(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/veracity/warehouse/gold"


def _replace(spark: SparkSession, name: str, path: str) -> None:
    """Make the data in ``path`` the whole content of catalog table ``name``."""
    sinks.register_table(spark, name, path, schema_location=f"{shared_root(spark)}/veracity/warehouse/{name.partition('.')[0]}")


def copy_to_bronze(spark: SparkSession, landing: DataFrame) -> DataFrame:
    """Replace the bronze table by a copy of the current landing objects and read it back."""
    path = run_dir(spark, "bronze")
    report = sinks.write_parquet_table(lz.bronze_copy(landing), path)
    log.info("bronze copy: %s", report)
    _replace(spark, BRONZE_TABLE, path)
    return spark.read.parquet(path)


def landing_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    return copy_to_bronze(spark, read_table(spark, root, LANDING_OBJECTS))


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    return lz.ingest_manifest(landing_to_bronze(spark, root))


def read_landing_articles(spark: SparkSession, root: str) -> DataFrame:
    return lz.read_landing_articles(lz.current_objects(read_table(spark, root, LANDING_OBJECTS)))


def write_and_read_silver(spark: SparkSession, silver: DataFrame) -> DataFrame:
    """Replace the silver table and read it back."""
    path = run_dir(spark, "silver")
    report = sinks.write_silver(silver, path)
    log.info("silver written: %s", report)
    _replace(spark, SILVER_TABLE, path)
    return sinks.read_silver(spark, path)


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    fake, real = read_feeds(spark, root)
    return write_and_read_silver(spark, clean_feeds(fake, real))


def silver_load_report(spark: SparkSession, root: str) -> DataFrame:
    return sinks.silver_load_report(build_silver(spark, root))


def publish_gold(spark: SparkSession, root: str) -> DataFrame:
    return sinks.publish_gold(build_silver(spark, root), gold_root(spark), GOLD_TABLE)


def landing_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Landing CSV files to bronze, parsed articles, the silver table and the published gold table."""
    bronze = copy_to_bronze(spark, read_table(spark, root, LANDING_OBJECTS))
    articles = lz.read_landing_articles(bronze)
    cols = ["title", "text", "subject", "date"]
    fake = articles.where(F.col("label") == 0).select(*cols)
    real = articles.where(F.col("label") == 1).select(*cols)
    silver = write_and_read_silver(spark, clean_feeds(fake, real))
    return sinks.publish_gold(silver, gold_root(spark), GOLD_TABLE)


def export_enriched_csv(spark: SparkSession, root: str) -> DataFrame:
    fake, real = read_feeds(spark, root)
    path = run_dir(spark, "export")
    sinks.export_csv(clean_feeds(fake, real), path)
    return sinks.read_csv_export(spark, path)


def _table_glob(root: str, name: str) -> str:
    """A glob naming exactly one table's Parquet data, usable as a streaming file source."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def landing_file_stream(spark: SparkSession, root: str) -> DataFrame:
    from veracity.streaming import landing as stream

    run = run_dir(spark, "landing-stream")
    return stream.landing_file_stream(spark, _table_glob(root, LANDING_OBJECTS), f"{run}/detected", f"{run}/checkpoint")


def bronze_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    from veracity.streaming import landing as stream

    run = run_dir(spark, "bronze-stream")
    return stream.bronze_stream_ingest(spark, _table_glob(root, LANDING_OBJECTS), f"{run}/bronze", f"{run}/checkpoint")
