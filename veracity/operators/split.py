"""Training rows, exact stratified splits and folds.

Each training row carries ``row_id``, an MD5 digest of the cleaned article's values, so split
membership depends only on a seed and the row itself, never on partitioning or order. Per
label, rows are ranked by a seeded 60-bit key and cut at exact counts.

A rank within a label is computed without sorting a whole label in one task: the key's top 16
bits pick one of 65,536 buckets, per-(label, bucket) counts (a table bounded by the label set
times the bucket count) give each bucket's offset, and rows are numbered only within their bucket.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veracity.operators.clean import RAW_ARTICLE_COLUMNS, build_content, dedup_silver

SPLITS = ["train", "validation", "test"]
SEED = 42
KEY_BITS = 60
BUCKET_BITS = 16


def _enc(c: Column) -> Column:
    v = c.cast("string")
    return F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("~"))


def row_md5(*cols: str) -> Column:
    """MD5 (hex) of an injective encoding of the values; the same text in the reference SQL."""
    return F.md5(F.concat_ws("|", *[_enc(F.col(c)) for c in cols]))


def seeded_key(row_id: Column, seed: int, salt: str = "") -> Column:
    """A 60-bit non-negative key from the seed and the row id."""
    digest = F.md5(F.concat(F.lit(f"{salt}{seed}|"), row_id))
    return F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("long")


def training_rows(silver: DataFrame, content_cols: tuple[str, ...] = ("title", "text", "subject")) -> DataFrame:
    """Deduplicated training rows ``(row_id, content, label)``: one per distinct silver row."""
    uniq = dedup_silver(silver)
    return uniq.select(
        row_md5(*RAW_ARTICLE_COLUMNS, "label").alias("row_id"), build_content(uniq, content_cols).alias("content"), "label"
    )


def exact_rank(df: DataFrame, key: Column, by: str = "label") -> DataFrame:
    """Adds ``rank`` (0-based position by ``key`` within ``by``) and ``group_rows`` (rows in the group)."""
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.shiftright(F.col("_key"), KEY_BITS - BUCKET_BITS))
    counts = keyed.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        by,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(by)).alias("group_rows"),
    )
    # At most (labels x 65,536) rows: a proven-small broadcast side.
    joined = keyed.join(F.broadcast(offsets), [by, "_bucket"])
    within = Window.partitionBy(by, "_bucket").orderBy("_key", "row_id")
    ranked = joined.withColumn("rank", F.col("_offset") + F.row_number().over(within) - 1)
    return ranked.drop("_key", "_bucket", "_offset")


def _ceil_mul(n: Column, frac: Fraction) -> Column:
    """ceil(n * frac) exactly, for a non-negative integer column."""
    a = n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)
    d = F.lit(frac.denominator)
    return ((a - F.pmod(a, d)) / d).cast("long")


def stratified_split(
    rows: DataFrame, test: Fraction = Fraction(1, 5), validation: Fraction = Fraction(1, 4), seed: int = SEED
) -> DataFrame:
    """Adds ``split``: per label, ceil(test n) rows to test, ceil(validation (n - test)) to validation."""
    ranked = exact_rank(rows, seeded_key(F.col("row_id"), seed))
    n_test = _ceil_mul(F.col("group_rows"), Fraction(test))
    n_val = _ceil_mul(F.col("group_rows") - n_test, Fraction(validation))
    split = (
        F.when(F.col("rank") < n_test, F.lit("test"))
        .when(F.col("rank") < n_test + n_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn("split", split).drop("rank", "group_rows")


def assign_folds(train: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` (0 .. folds-1): stratified by label, fold sizes per label differ by at most one."""
    ranked = exact_rank(train, seeded_key(F.col("row_id"), seed, salt="fold"))
    return ranked.withColumn("fold", F.pmod(F.col("rank"), F.lit(folds)).cast("int")).drop("rank", "group_rows")


def keep_folds(train: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """``assign_folds``, persisted in as many partitions as ``train`` has.

    Ranking leaves the rows in ``spark.sql.shuffle.partitions`` parts, which Spark does not join up in persisted data.
    A fit passes over its rows thousands of times, and every part costs a task and a set of partial sums each time.
    """
    return assign_folds(train, folds, seed).coalesce(max(train.rdd.getNumPartitions(), 1)).persist()


def split_summary(split: DataFrame) -> DataFrame:
    """Rows, share of all rows, fake and real per split; every split appears, with zeros if empty."""
    per = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0).alias("fake"),
        F.count_if(F.col("label") == 1).alias("real"),
    )
    folded = per.agg(F.map_from_entries(F.collect_list(F.struct("split", F.struct("rows", "fake", "real")))).alias("m"))
    total = F.aggregate(F.map_values("m"), F.lit(0).cast("long"), lambda acc, v: acc + v["rows"])
    names = F.array(*[F.lit(s) for s in SPLITS])
    out = folded.select("m", total.alias("total"), F.posexplode(names).alias("pos", "split"))
    hit = F.try_element_at(F.col("m"), F.col("split"))
    return out.select(
        "split",
        F.coalesce(hit["rows"], F.lit(0)).cast("long").alias("rows"),
        F.when(F.col("total") > 0, F.coalesce(hit["rows"], F.lit(0)) / F.col("total")).otherwise(F.lit(0.0)).alias("share"),
        F.coalesce(hit["fake"], F.lit(0)).cast("long").alias("fake"),
        F.coalesce(hit["real"], F.lit(0)).cast("long").alias("real"),
    )


def _enc_sql(c: str) -> str:
    return f"coalesce(CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR), '~')"


def _key_sql(row_id: str, seed: int, salt: str = "") -> str:
    return f"('0x' || substr(md5('{salt}{seed}|' || {row_id}), 1, {KEY_BITS // 4}))::BIGINT"


def training_rows_sql(silver_sql: str) -> str:
    """Reference SQL (DuckDB) of the training rows, with the same row ids."""
    enc = " || '|' || ".join(_enc_sql(c) for c in ["title", "text", "subject", "date", "label"])
    content = "coalesce(title, '') || ' ' || coalesce(text, '') || ' ' || coalesce(subject, '')"
    return f"SELECT md5({enc}) AS row_id, {content} AS content, label FROM (SELECT DISTINCT * FROM ({silver_sql}))"


def stratified_split_sql(silver_sql: str, seed: int = SEED) -> str:
    """Reference SQL (DuckDB) of the 60/20/20 split: same keys, ranks and exact cuts."""
    return f"""
SELECT row_id, content, label,
  CASE WHEN rk < (n + 4) // 5 THEN 'test' WHEN rk < (n + 4) // 5 + (n - (n + 4) // 5 + 3) // 4 THEN 'validation'
       ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {_key_sql('row_id', seed)}, row_id) - 1 AS rk,
        count(*) OVER (PARTITION BY label) AS n FROM ({training_rows_sql(silver_sql)}))
"""


def split_summary_sql(split_sql: str) -> str:
    """Reference SQL of the split summary."""
    return f"""
WITH s AS ({split_sql}), n AS (SELECT count(*) AS total FROM s)
SELECT name AS split, count(s.split) AS rows, CASE WHEN max(total) > 0 THEN count(s.split) / max(total) ELSE 0.0 END AS share,
  count_if(s.label = 0) AS fake, count_if(s.label = 1) AS real
FROM (VALUES ('train'), ('validation'), ('test')) v(name) CROSS JOIN n LEFT JOIN s ON s.split = v.name GROUP BY name
"""
