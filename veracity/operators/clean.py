"""Cleaning the raw feeds into the silver article table, and the training rows built from it.

Exact duplicates are found by a SHA-256 digest of a length-prefixed encoding of the row
(nulls encoded apart from empty strings). Only the 32-byte digest and the columns a
downstream query actually uses cross the shuffle: Catalyst prunes unused ``any_value``
aggregates, so dashboards over lengths and dates never move article bodies across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.functions.dates import add_calendar, parse_date
from veracity.functions.subjects import map_subject
from veracity.schemas import RAW_ARTICLE_COLUMNS, SILVER_COLUMNS

_DIGEST = "_row_digest"


def label_and_union(fake: DataFrame, real: DataFrame) -> DataFrame:
    """Tag the fake feed 0 and the real feed 1 and append them by column name, keeping duplicates."""
    label = F.col("label").cast("int")
    return (
        fake.select(*RAW_ARTICLE_COLUMNS, F.lit(0).alias("label"))
        .unionByName(real.select(*RAW_ARTICLE_COLUMNS, F.lit(1).alias("label")))
        .withColumn("label", label)
    )


def row_digest(*cols: str | Column) -> Column:
    """SHA-256 of an injective encoding of the values: ``<chars>:<value>`` per value, ``~`` for null."""
    parts = []
    for c in cols:
        v = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("~")))
    return F.sha2(F.concat_ws("|", *parts), 256)


def distinct_by_digest(df: DataFrame, key_cols: list[str], carry: tuple[str, ...] = ("title", "text")) -> DataFrame:
    """One row per distinct ``key_cols`` value (nulls equal), keeping all columns of ``df``.

    Columns outside ``key_cols`` must be functions of the key columns. Small columns join the
    digest as grouping keys (they cannot split a group), so the aggregate stays hash-based;
    the wide ``carry`` columns ride along as ``any_value`` and are pruned when unused.
    """
    keyed = df.withColumn(_DIGEST, row_digest(*key_cols))
    wide = [c for c in df.columns if c in carry]
    narrow = [c for c in df.columns if c not in carry]
    if wide:
        out = keyed.groupBy(_DIGEST, *narrow).agg(*[F.any_value(c).alias(c) for c in wide])
    else:
        out = keyed.select(_DIGEST, *narrow).distinct()
    return out.select(*df.columns)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct over all columns, nulls equal."""
    return distinct_by_digest(df, df.columns)


def add_lengths(df: DataFrame) -> DataFrame:
    """Characters (code points) of text and title; null for null."""
    return df.withColumn("text_length", F.length("text").cast("int")).withColumn(
        "title_length", F.length("title").cast("int")
    )


def build_silver(fake: DataFrame, real: DataFrame) -> DataFrame:
    """The silver article table: label, union, exact dedup, date parsing, calendar, subject mapping, lengths.

    Title and text are kept exactly as read. Lengths are computed before the dedup shuffle so
    that queries needing only lengths never ship the bodies.
    """
    raw = add_lengths(label_and_union(fake, real))
    unique = distinct_by_digest(raw, RAW_ARTICLE_COLUMNS + ["label"])
    out = unique.withColumn("date", parse_date("date")).withColumn("subject", map_subject("subject"))
    return add_calendar(out).select(*SILVER_COLUMNS)


def raw_labelled(fake: DataFrame, real: DataFrame) -> DataFrame:
    """The raw union with labels, every row kept and columns as read."""
    return label_and_union(fake, real)


def build_content(df: DataFrame, cols: tuple[str, ...] = ("title", "text", "subject")) -> Column:
    """Training text: the columns joined by single spaces, null taken as empty, so separators stay."""
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def dedup_silver(silver: DataFrame) -> DataFrame:
    """Second distinct, over all ten silver columns: merges rows equal only after normalising."""
    return distinct_by_digest(silver, ["title", "text", "subject", "date", "label"])


def training_rows(silver: DataFrame, content_cols: tuple[str, ...] = ("title", "text", "subject")) -> DataFrame:
    """Deduplicated training rows: ``content`` and ``label``."""
    return dedup_silver(silver).select(build_content(silver, content_cols).alias("content"), F.col("label"))


def dedup_counts(silver: DataFrame) -> DataFrame:
    """Rows before and after the second distinct, and the number removed (one row)."""
    keyed = silver.select(row_digest("title", "text", "subject", "date", "label").alias("d"))
    return keyed.agg(F.count(F.lit(1)).alias("rows_before"), F.count_distinct("d").alias("rows_after")).withColumn(
        "rows_removed", F.col("rows_before") - F.col("rows_after")
    )


# Reference SQL (DuckDB) of the raw labelled union, over views fake_articles and true_articles.
RAW_LABELLED_SQL = """
SELECT title, text, subject, date, CAST(0 AS INTEGER) AS label FROM fake_articles
UNION ALL
SELECT title, text, subject, date, CAST(1 AS INTEGER) AS label FROM true_articles
"""

_SHORT_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_LONG_MONTHS = (
    "['january','february','march','april','may','june','july','august','september','october',"
    "'november','december']"
)

# Reference SQL (DuckDB) of a parsed date, given the leading token t; same rules as parse_date.
PARSED_DATE_SQL = f"""
CAST(COALESCE(
  CASE WHEN regexp_full_match(t, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') THEN try(make_date(
    CAST(right(t, 4) AS INTEGER), list_position({_SHORT_MONTHS}, lower(left(t, 3))),
    CAST(regexp_extract(t, ' ([0-9]{{1,2}}),', 1) AS INTEGER))) END,
  CASE WHEN regexp_full_match(t, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') THEN try(make_date(
    CAST(right(t, 4) AS INTEGER), list_position({_LONG_MONTHS}, lower(regexp_extract(t, '^([A-Za-z]+)', 1))),
    CAST(regexp_extract(t, ' ([0-9]{{1,2}}),', 1) AS INTEGER))) END,
  CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try(make_date(
    CAST(split_part(t, '-', 1) AS INTEGER), CAST(split_part(t, '-', 2) AS INTEGER),
    CAST(split_part(t, '-', 3) AS INTEGER))) END,
  CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try(make_date(
    CAST(split_part(t, '/', 3) AS INTEGER), CAST(split_part(t, '/', 2) AS INTEGER),
    CAST(split_part(t, '/', 1) AS INTEGER))) END,
  CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try(make_date(
    CAST(split_part(t, '-', 3) AS INTEGER), CAST(split_part(t, '-', 1) AS INTEGER),
    CAST(split_part(t, '-', 2) AS INTEGER))) END,
  CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try(make_date(
    CAST(split_part(t, '/', 3) AS INTEGER), CAST(split_part(t, '/', 1) AS INTEGER),
    CAST(split_part(t, '/', 2) AS INTEGER))) END,
  CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}') THEN try(make_date(
    CASE WHEN CAST(split_part(t, '-', 3) AS INTEGER) >= 47 THEN 1900 ELSE 2000 END
      + CAST(split_part(t, '-', 3) AS INTEGER),
    list_position({_SHORT_MONTHS}, lower(split_part(t, '-', 2))), CAST(split_part(t, '-', 1) AS INTEGER))) END,
  CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN try(make_date(
    CAST(split_part(t, '-', 3) AS INTEGER), list_position({_SHORT_MONTHS}, lower(split_part(t, '-', 2))),
    CAST(split_part(t, '-', 1) AS INTEGER))) END
) AS TIMESTAMP)
"""

# Reference SQL (DuckDB) of the raw union with its date parsed (columns as read plus parsed_date).
RAW_PARSED_SQL = f"""
SELECT title, text, subject, date, label, {PARSED_DATE_SQL} AS parsed_date
FROM (
  SELECT *, regexp_extract(date, '^([A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}|[0-9]+[-/][0-9A-Za-z]+[-/][0-9]+)', 1) AS t
  FROM ({RAW_LABELLED_SQL})
)
"""

# Reference SQL (DuckDB) of the silver table, with the rules of build_silver.
SILVER_SQL = f"""
SELECT title, text,
  CASE subject
    WHEN 'Government News' THEN 'Politics' WHEN 'politics' THEN 'Politics'
    WHEN 'politicsNews' THEN 'Politics' WHEN 'left-news' THEN 'Politics'
    WHEN 'worldnews' THEN 'World' WHEN 'Middle-east' THEN 'World'
    WHEN 'US_News' THEN 'US' WHEN 'News' THEN 'General' ELSE subject END AS subject,
  parsed_date AS date, label,
  strftime(parsed_date, '%m') AS month, strftime(parsed_date, '%Y') AS year,
  strftime(parsed_date, '%Y-%m') AS year_month,
  CAST(length(text) AS INTEGER) AS text_length, CAST(length(title) AS INTEGER) AS title_length
FROM (
  SELECT *, {PARSED_DATE_SQL} AS parsed_date FROM (
    SELECT *, regexp_extract(date, '^([A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}|[0-9]+[-/][0-9A-Za-z]+[-/][0-9]+)', 1) AS t
    FROM (SELECT DISTINCT title, text, subject, date, label FROM ({RAW_LABELLED_SQL}))
  )
)
"""
