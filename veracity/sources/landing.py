"""The landing zone: uploaded objects, their current versions, the bronze copy and the article CSVs.

A landing listing has one row per upload ``(object_key, size, last_modified, etag, content)``.
Re-uploads reuse a key, so the current state of the zone is the latest upload of each key.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.schemas import RAW_ARTICLE_COLUMNS

# Field values read as missing, exactly as written (the common CSV reader defaults), plus empty.
NULL_TOKENS = frozenset(
    [
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
        "",
    ]
)

# File-name prefixes (case-insensitive) that mark article files and the label they carry.
FEED_PREFIXES = [("fake", 0), ("true", 1)]

LANDING_ARTICLE_SCHEMA = (
    "object_key string, record_no bigint, title string, text string, subject string, date string, label int"
)


def current_objects(landing: DataFrame) -> DataFrame:
    """The current version of every key: its latest upload (ties: the greatest etag)."""
    latest = F.max_by(
        F.struct("size", "last_modified", "etag", "content"), F.struct("last_modified", "etag")
    )
    return landing.groupBy("object_key").agg(latest.alias("v")).select("object_key", "v.*")


def first_uploads(landing: DataFrame) -> DataFrame:
    """The first upload of every key: its earliest upload (ties: the smallest etag)."""
    first = F.min_by(F.struct("size", "last_modified", "etag", "content"), F.struct("last_modified", "etag"))
    return landing.groupBy("object_key").agg(first.alias("v")).select("object_key", "v.*")


def bronze_copy(landing: DataFrame) -> DataFrame:
    """Every current object, byte for byte, under the same relative name."""
    cur = current_objects(landing)
    return cur.select("object_key", F.col("object_key").alias("bronze_key"), "size", "content")


def ingest_manifest(bronze: DataFrame) -> DataFrame:
    """One row: files copied, total bytes, and (original name, bronze name, size) per file by name."""
    entry = F.struct(
        F.col("object_key").alias("original_name"), F.col("bronze_key").alias("bronze_name"), F.col("size").alias("size")
    )
    return bronze.agg(
        F.count_distinct("object_key").alias("files_processed"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_size"),
        F.sort_array(F.collect_list(entry)).alias("files"),
    )


# Reference SQL (DuckDB) of the bronze copy: the latest upload of every key.
LANDING_TO_BRONZE_SQL = """
SELECT object_key, object_key AS bronze_key, size, content FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, etag DESC) AS rk
  FROM landing_objects) WHERE rk = 1
"""

# Reference SQL (DuckDB) of the manifest of that copy.
INGEST_MANIFEST_SQL = f"""
SELECT count(*) AS files_processed, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_size,
  coalesce(list({{'original_name': object_key, 'bronze_name': bronze_key, 'size': size}} ORDER BY object_key), [])
    AS files
FROM ({LANDING_TO_BRONZE_SQL})
"""


def file_label(key: F.Column) -> F.Column:
    """0 or 1 for article files by the file name's prefix, null for every other object."""
    name = F.lower(F.regexp_extract(key, r"([^/]*)$", 1))
    out = None
    for prefix, label in FEED_PREFIXES:
        cond = name.startswith(prefix)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.cast("int")


def _field(values: list[str], i: int | None) -> str | None:
    if i is None or i >= len(values):
        return None
    v = values[i]
    return None if v in NULL_TOKENS else v


def parse_article_csv(content: bytes) -> Iterator[tuple[int, str | None, str | None, str | None, str | None]]:
    """Records of one article CSV file: (record_no, title, text, subject, date).

    The header names the columns; quoted fields may hold commas, line breaks and doubled
    quotes; blank lines are skipped; null tokens and empty fields become None.
    """
    if not content:
        return
    text = bytes(content).decode("utf-8-sig", errors="replace")
    # a carriage return ends a record only before a line feed; on its own it is part of a field
    mark = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(io.StringIO(re.sub("\r(?!\n)", mark, text), newline=""))
    header = next(reader, None)
    if header is None:
        return
    names = [h.strip().lower() for h in header]
    index = {c: (names.index(c) if c in names else pos) for pos, c in enumerate(RAW_ARTICLE_COLUMNS)}
    n = 0
    for values in reader:
        if not values:
            continue
        n += 1
        values = [v.replace(mark, "\r") for v in values]
        yield (n, *[_field(values, index[c]) for c in RAW_ARTICLE_COLUMNS])


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for key, content, label in zip(batch["object_key"], batch["content"], batch["label"]):
            records = [(key, *record, int(label)) for record in parse_article_csv(content)]
            yield pd.DataFrame(
                records, columns=["object_key", "record_no", "title", "text", "subject", "date", "label"]
            ).astype({"record_no": "int64", "label": "int32"})


def read_landing_articles(objects: DataFrame) -> DataFrame:
    """Typed article records from the article files among ``objects`` (object_key, content).

    Each object is parsed whole inside one Arrow batch (an object is one CSV file, bounded by
    the binary value limit); the objects themselves are spread over the cluster by key.
    """
    files = objects.select("object_key", "content", file_label(F.col("object_key")).alias("label")).where(
        F.col("label").isNotNull()
    )
    return files.mapInPandas(_parse_batches, LANDING_ARTICLE_SCHEMA)
