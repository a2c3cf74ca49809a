"""Writing the silver, gold and bronze tables and CSV exports, and registering tables in the catalog.

Writers never modify their inputs and only ever write under the folder they are given. The gold
table is published by writing a new version folder and then repointing the catalog entry, so a
reader sees either the old or the new complete table, never a partial one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators.clean import SILVER_SQL
from veracity.schemas import RAW_ARTICLE, SILVER
from veracity.sources.landing import NULL_TOKENS


def folder_bytes(spark: SparkSession, path: str, pattern: str = "*.parquet") -> int:
    """Total size of the data files under ``path`` (metadata only; contents are not read)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(path)
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def write_parquet_table(df: DataFrame, path: str) -> dict:
    """Write ``df`` as Parquet to the new folder ``path``; report rows, bytes and columns written.

    Existing data is never replaced: callers pass a fresh folder per run (see ``session.run_dir``).

    The row count is read back from the written files (Parquet footers), not observed during the write.
    """
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    rows = spark.read.parquet(path).count()
    return {"path": path, "rows": rows, "bytes": folder_bytes(spark, path), "columns": list(df.columns)}


def write_silver(silver: DataFrame, path: str) -> dict:
    """Write the silver Parquet data to the new folder ``path``; report rows, bytes and columns written."""
    return write_parquet_table(silver.select(*SILVER.fieldNames()), path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER).parquet(path)


def silver_load_report(silver: DataFrame) -> DataFrame:
    """One row: the silver row count and its column names in table order."""
    return silver.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.array(*[F.lit(c) for c in silver.columns]).alias("columns")
    )


# Reference SQL (DuckDB) of the silver load report.
SILVER_LOAD_REPORT_SQL = (
    "SELECT count(*) AS row_count, ["
    + ", ".join(f"'{c}'" for c in SILVER.fieldNames())
    + f"] AS columns FROM ({SILVER_SQL})"
)


def register_table(spark: SparkSession, name: str, location: str, schema_location: str | None = None) -> None:
    """Point catalog table ``name`` (``db.table``) at the Parquet data in ``location``.

    Creates the schema if missing. An existing entry is repointed in one catalog update, so
    queries see either the previous or the new version; rerunning with the same location is a no-op.
    """
    db, _, table = name.rpartition(".")
    if db:
        where = f" LOCATION '{schema_location}'" if schema_location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`{where}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def publish_gold(df: DataFrame, root: str, name: str = "gold.news_dataset") -> DataFrame:
    """Write ``df`` as a new version under ``root`` and make catalog table ``name`` point at it."""
    spark = df.sparkSession
    table = name.rpartition(".")[2]
    version = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    register_table(spark, name, version, schema_location=root)
    return spark.table(name)


# CSV options that keep values verbatim: doubled quotes, no trimming, fixed timestamp text.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
# On reading, only unquoted empty fields are null and quoted empty fields stay empty strings.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "emptyValue": ""}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header to the new folder ``path``.

    Nulls are unquoted empty fields and empty strings are ``""``.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema=SILVER) -> DataFrame:
    # a null value that no field can have, so that every written field comes back as it was
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)


def read_articles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Article CSV files (header ``title,text,subject,date``) read with a declared schema.

    Quoted fields may hold line breaks, so files are not split; parallelism comes from files.
    Empty fields and the usual missing-value tokens become null.
    """
    raw = spark.read.schema(RAW_ARTICLE).options(**{**CSV_READ_OPTIONS, "nullValue": ""}).csv(path)
    tokens = sorted(NULL_TOKENS)
    return raw.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in RAW_ARTICLE.fieldNames()])
