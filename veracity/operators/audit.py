"""Data-quality audits of the cleaning rules, over the raw labelled feeds.

- ``subject_mapping_audit``: every raw subject value with the canonical subject it becomes, so
  variant spellings and unknown categories that pass through unmapped are visible.
- ``date_format_audit``: raw date strings grouped by their shape (digits as 9, letter runs as A),
  with how many parse, so new or broken formats show up as shapes with unparsed rows.

Both are single aggregations over small keys with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.functions.dates import parse_date
from veracity.functions.subjects import SUBJECT_MAPPING, map_subject
from veracity.operators.clean import PARSED_DATE_SQL, RAW_LABELLED_SQL


def subject_mapping_audit(r: DataFrame) -> DataFrame:
    """Per raw subject (null is one group): canonical subject, rows, fake, real, whether a rule mapped it."""
    per = r.groupBy(F.col("subject").alias("raw_subject")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0).alias("fake"),
        F.count_if(F.col("label") == 1).alias("real"),
    )
    mapped = F.col("raw_subject").isin(list(SUBJECT_MAPPING))
    return per.select(
        "raw_subject", map_subject("raw_subject").alias("subject"), "rows", "fake", "real", F.coalesce(mapped, F.lit(False)).alias("mapped")
    )


_CASES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SUBJECT_MAPPING.items())
_KEYS = ", ".join(f"'{k}'" for k in SUBJECT_MAPPING)

SUBJECT_MAPPING_AUDIT_SQL = f"""
SELECT subject AS raw_subject, CASE subject {_CASES} ELSE subject END AS subject, count(*) AS rows,
  count_if(label = 0) AS fake, count_if(label = 1) AS real, coalesce(subject IN ({_KEYS}), false) AS mapped
FROM ({RAW_LABELLED_SQL}) GROUP BY subject
"""


def date_shape(col: Column | str) -> Column:
    """The shape of a raw date string: each digit as 9 and each run of ASCII letters as A."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, "[0-9]", "9"), "[A-Za-z]+", "A")


def date_format_audit(r: DataFrame) -> DataFrame:
    """Per date shape (null dates are one group): rows, parsed, unparsed, and the smallest example."""
    shaped = r.select(date_shape("date").alias("shape"), "date", parse_date("date").isNotNull().alias("ok"))
    return shaped.groupBy("shape").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ok")).alias("parsed"),
        F.count_if(~F.col("ok")).alias("unparsed"),
        F.min("date").alias("example"),
    )


DATE_FORMAT_AUDIT_SQL = f"""
SELECT regexp_replace(regexp_replace(date, '[0-9]', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape, count(*) AS rows,
  count_if(parsed_date IS NOT NULL) AS parsed, count_if(parsed_date IS NULL) AS unparsed, min(date) AS example
FROM (SELECT *, {PARSED_DATE_SQL} AS parsed_date FROM (
  SELECT *, regexp_extract(date, '^([A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}|[0-9]+[-/][0-9A-Za-z]+[-/][0-9]+)', 1) AS t
  FROM ({RAW_LABELLED_SQL})))
GROUP BY 1
"""
