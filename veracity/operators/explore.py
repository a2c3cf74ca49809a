"""Exploratory statistics of the raw labelled feeds (the tables behind the notebook's charts).

Input ``r`` is the raw union with labels (title, text, subject, date as read, label), every row
kept. Each operator is one or two aggregations: per-row work happens map-side in native
expressions, only small aggregated rows cross the network, and windows run over aggregated
rows only. Operators whose grouping key is a text value (distinct texts or titles) group by a
SHA-256 digest of the value so the shuffle carries 32 bytes per row instead of the article.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions.dates import parse_date
from veracity.functions.distributions import chi_square_p, t_two_sided_p
from veracity.functions.numeric import percent, round_ratio, sql_percent, sql_round_ratio
from veracity.functions.text import WORD_PATTERN, char_length0, letter_words, word_count
from veracity.operators.clean import RAW_LABELLED_SQL, RAW_PARSED_SQL, row_digest

RAW_COLUMNS = ["title", "text", "subject", "date", "label"]
STRING_COLUMNS = ["title", "text", "subject", "date"]
MEASURES = ["text_length", "title_length", "word_count"]
NUMERIC_COLUMNS = ["label"] + MEASURES


def add_text_measures(r: DataFrame) -> DataFrame:
    """Text and title length and word count per row; nulls count as 0."""
    return (
        r.withColumn("text_length", char_length0("text"))
        .withColumn("title_length", char_length0("title"))
        .withColumn("word_count", word_count("text"))
    )


RAW_MEASURES_SQL = f"""
SELECT *, CAST(coalesce(length(text), 0) AS INTEGER) AS text_length,
  CAST(coalesce(length(title), 0) AS INTEGER) AS title_length,
  CAST(coalesce(len(regexp_extract_all(text, '{WORD_PATTERN}')), 0) AS INTEGER) AS word_count
FROM ({RAW_LABELLED_SQL})
"""

ADD_TEXT_MEASURES_SQL = RAW_MEASURES_SQL


def with_parsed_calendar(r: DataFrame) -> DataFrame:
    """Adds ``parsed_date``, ``year`` and ``month`` from the raw date string, as in the silver table."""
    d = parse_date("date")
    return (
        r.withColumn("parsed_date", d)
        .withColumn("year", F.date_format("parsed_date", "yyyy"))
        .withColumn("month", F.date_format("parsed_date", "MM"))
        .withColumn("year_month", F.date_format("parsed_date", "yyyy-MM"))
    )


RAW_CALENDAR_SQL = f"""
SELECT *, strftime(parsed_date, '%Y') AS year, strftime(parsed_date, '%m') AS month,
  strftime(parsed_date, '%Y-%m') AS year_month
FROM ({RAW_PARSED_SQL})
"""


def _unpivot_one_row(a: DataFrame, groups: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one aggregated row into one row per group: ``groups`` is [(key, [values...])]."""
    structs = [F.struct(F.lit(k).alias("_key"), *[v.alias(n) for v, n in zip(vals, names)]) for k, vals in groups]
    return a.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


# ---------------------------------------------------------------- overview and profile


def table_overview(r: DataFrame) -> DataFrame:
    """Per column: position, name, type, non-null count, plus the table's row and column counts."""
    cols = [f for f in r.schema.fields if f.name in RAW_COLUMNS]
    a = r.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn_{f.name}") for f in cols])
    structs = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{f.name}").alias("non_null"),
            F.col("_rows").alias("rows"),
            F.lit(len(cols)).alias("columns"),
        )
        for i, f in enumerate(cols, start=1)
    ]
    return a.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


TABLE_OVERVIEW_SQL = f"""
WITH r AS ({RAW_LABELLED_SQL}), a AS (
  SELECT count(*) AS n, count(title) AS t, count(text) AS x, count(subject) AS s, count(date) AS d, count(label) AS l
  FROM r)
SELECT * FROM (
  SELECT 1 AS position, 'title' AS "column", 'string' AS data_type, t AS non_null, n AS rows, 5 AS columns FROM a
  UNION ALL SELECT 2, 'text', 'string', x, n, 5 FROM a
  UNION ALL SELECT 3, 'subject', 'string', s, n, 5 FROM a
  UNION ALL SELECT 4, 'date', 'string', d, n, 5 FROM a
  UNION ALL SELECT 5, 'label', 'int', l, n, 5 FROM a)
"""


def describe_numeric(m: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of numeric columns."""
    cols = cols or NUMERIC_COLUMNS
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    a = m.agg(*aggs)
    groups = [
        (
            c,
            [
                F.col(f"{c}__count"),
                F.col(f"{c}__mean"),
                F.col(f"{c}__std"),
                F.col(f"{c}__min"),
                F.col(f"{c}__q")[0],
                F.col(f"{c}__q")[1],
                F.col(f"{c}__q")[2],
                F.col(f"{c}__max"),
            ],
        )
        for c in cols
    ]
    names = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    return _unpivot_one_row(a, groups, names).withColumnRenamed("_key", "column")


def _describe_numeric_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, "
            f"max({x}) AS max FROM m"
        )
    return f"WITH m AS ({RAW_MEASURES_SQL})\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_numeric_sql(NUMERIC_COLUMNS)


def _values_long(r: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, digest) for every non-null value of ``cols``, values as text."""
    long = r.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s")
    ).select("s.*")
    return long.where(F.col("value").isNotNull()).withColumn("digest", F.sha2(F.col("value"), 256))


def _most_frequent(r: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-null count, distinct count, most frequent value (ties: smallest) and its count.

    Values are counted by digest, so only 32-byte keys are shuffled; the actual text is fetched
    only for the digests tied at the top count.
    """
    long = _values_long(r, cols)
    freq = long.groupBy("column", "digest").agg(F.count(F.lit(1)).alias("cnt"))
    per = freq.groupBy("column").agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"), F.max("cnt").alias("freq")
    )
    # One row per profiled column: a proven-small broadcast side.
    tied = freq.join(F.broadcast(per.select("column", "freq")), "column").where(F.col("cnt") == F.col("freq"))
    top = long.join(tied.select("column", "digest"), ["column", "digest"], "left_semi").groupBy("column").agg(
        F.min("value").alias("top")
    )
    return per.join(top, "column", "left")


def describe_strings(r: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Non-null count, distinct values, most frequent value (ties: smallest) and its frequency."""
    cols = cols or STRING_COLUMNS
    top = _most_frequent(r, cols)
    base = r.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = base.join(F.broadcast(top), "column", "left")
    return out.select(
        "column",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        "top",
        F.coalesce("freq", F.lit(0)).cast("long").alias("freq"),
    )


def _describe_strings_sql(cols: list[str], source: str) -> str:
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{c}' AS \"column\", (SELECT count({c}) FROM r) AS count, (SELECT count(DISTINCT {c}) FROM r) AS unique,"
            f" (SELECT {c} FROM r WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,"
            f" coalesce((SELECT count(*) FROM r WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0)"
            f" AS freq"
        )
    return f"WITH r AS ({source})\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_STRINGS_SQL = _describe_strings_sql(STRING_COLUMNS, RAW_LABELLED_SQL)


def missing_values(r: DataFrame) -> DataFrame:
    """Columns with true nulls: count and percentage of rows, most missing first."""
    cols = [c for c in RAW_COLUMNS if c in r.columns]
    a = r.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m_{c}") for c in cols])
    groups = [(c, [F.col(f"_m_{c}"), F.col("_rows")]) for c in cols]
    long = _unpivot_one_row(a, groups, ["missing_count", "_rows"]).withColumnRenamed("_key", "column")
    return (
        long.where(F.col("missing_count") > 0)
        .select("column", "missing_count", percent("missing_count", "_rows").alias("missing_pct"))
        .orderBy(F.col("missing_count").desc(), "column")
    )


MISSING_VALUES_SQL = f"""
WITH r AS ({RAW_LABELLED_SQL}), a AS (
  SELECT count(*) AS n, count_if(title IS NULL) AS t, count_if(text IS NULL) AS x, count_if(subject IS NULL) AS s,
    count_if(date IS NULL) AS d, count_if(label IS NULL) AS l FROM r),
u AS (
  SELECT 'title' AS "column", t AS missing_count, n FROM a UNION ALL SELECT 'text', x, n FROM a
  UNION ALL SELECT 'subject', s, n FROM a UNION ALL SELECT 'date', d, n FROM a UNION ALL SELECT 'label', l, n FROM a)
SELECT "column", missing_count, {sql_percent('missing_count', 'n')} AS missing_pct FROM u WHERE missing_count > 0
ORDER BY missing_count DESC, "column"
"""

# Bases of the duplicate report: the whole row, the text, the title.
DUPLICATE_BASES = [("whole_row", RAW_COLUMNS), ("text", ["text"]), ("title", ["title"])]


def duplicate_report(r: DataFrame) -> DataFrame:
    """Surplus copies by whole row, by text and by title (nulls equal), with percentages."""
    a = r.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_distinct(row_digest(*cols)).alias(f"_d_{name}") for name, cols in DUPLICATE_BASES],
    )
    groups = [(name, [F.col("_rows") - F.col(f"_d_{name}"), F.col("_rows")]) for name, _ in DUPLICATE_BASES]
    long = _unpivot_one_row(a, groups, ["duplicates", "_rows"]).withColumnRenamed("_key", "basis")
    return long.select("basis", "duplicates", percent("duplicates", "_rows").alias("duplicate_pct"))


DUPLICATE_REPORT_SQL = f"""
WITH r AS ({RAW_LABELLED_SQL}),
a AS (SELECT count(*) AS n,
  (SELECT count(*) FROM (SELECT DISTINCT title, text, subject, date, label FROM r)) AS dw,
  (SELECT count(*) FROM (SELECT DISTINCT text FROM r)) AS dx,
  (SELECT count(*) FROM (SELECT DISTINCT title FROM r)) AS dt FROM r)
SELECT 'whole_row' AS basis, n - dw AS duplicates, {sql_percent('n - dw', 'n')} AS duplicate_pct FROM a
UNION ALL SELECT 'text', n - dx, {sql_percent('n - dx', 'n')} FROM a
UNION ALL SELECT 'title', n - dt, {sql_percent('n - dt', 'n')} FROM a
"""


def class_balance(r: DataFrame) -> DataFrame:
    """Count and percentage per label, and the ratio of real to fake rows (2 places)."""
    per = r.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    whole = Window.partitionBy()
    total = F.sum("count").over(whole)
    real = F.sum(F.when(F.col("label") == 1, F.col("count")).otherwise(0)).over(whole)
    fake = F.sum(F.when(F.col("label") == 0, F.col("count")).otherwise(0)).over(whole)
    return per.select(
        "label", "count", percent(F.col("count"), total).alias("percentage"), round_ratio(real, fake, 2).alias("real_to_fake")
    )


CLASS_BALANCE_SQL = f"""
WITH r AS ({RAW_LABELLED_SQL}),
p AS (SELECT label, count(*) AS count FROM r GROUP BY label),
t AS (SELECT sum(count) AS n, sum(CASE WHEN label = 1 THEN count ELSE 0 END) AS real,
        sum(CASE WHEN label = 0 THEN count ELSE 0 END) AS fake FROM p)
SELECT label, count, {sql_percent('count', 'n')} AS percentage, {sql_round_ratio('real', 'fake', 2)} AS real_to_fake
FROM p, t
"""

# ---------------------------------------------------------------- distributions of measures


def stats_by_label(m: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Mean, interpolated median, min, max and sample deviation of each measure per label."""
    measures = measures or MEASURES
    aggs = []
    for c in measures:
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"{c}__mean"),
            F.percentile(x, 0.5).alias(f"{c}__median"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.stddev_samp(x).alias(f"{c}__std"),
        ]
    per = m.groupBy("label").agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("measure"),
            *[F.col(f"{c}__{s}").alias(s) for s in ("mean", "median", "min", "max", "std")],
        )
        for c in measures
    ]
    return per.select("label", F.explode(F.array(*structs)).alias("s")).select("label", "s.*")


STATS_BY_LABEL_SQL = f"WITH m AS ({RAW_MEASURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT label, '{c}' AS measure, avg(CAST({c} AS DOUBLE)) AS mean, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,"
    f" CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, stddev_samp(CAST({c} AS DOUBLE)) AS std"
    f" FROM m GROUP BY label"
    for c in MEASURES
)


def _measures_long(m: DataFrame, measures: list[str]) -> DataFrame:
    return m.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in measures])).alias(
            "s"
        ),
    ).select("label", "s.measure", "s.v")


def length_histogram(m: DataFrame, measures: list[str] | None = None, bins: int = 50) -> DataFrame:
    """Counts per label in ``bins`` equal-width bins shared by both labels, zero-filled."""
    measures = measures or MEASURES
    long = _measures_long(m, measures)
    # One compact aggregate gives each measure's range and the labels present (bounded by the label set).
    ranges = long.groupBy("measure").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.sort_array(F.collect_set("label")).alias("labels")
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))), F.lit(bins - 1))
    ).cast("int")
    counted = (
        long.join(F.broadcast(ranges.select("measure", "lo", "hi")), "measure")
        .where(F.col("v").isNotNull())
        .groupBy("measure", b.alias("bin"), "label")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = (
        ranges.select("measure", "lo", "hi", F.explode("labels").alias("label"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .withColumn("_w", width)
    )
    out = grid.join(counted, ["measure", "bin", "label"], "left")
    return out.select(
        "measure",
        "bin",
        "label",
        (F.col("lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def _length_histogram_sql(bins: int) -> str:
    unions = " UNION ALL ".join(f"SELECT label, '{c}' AS measure, CAST({c} AS DOUBLE) AS v FROM m" for c in MEASURES)
    return f"""
WITH m AS ({RAW_MEASURES_SQL}), l AS ({unions}),
rg AS (SELECT measure, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / {float(bins)} AS w FROM l GROUP BY measure),
c AS (SELECT l.measure, l.label,
        CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) * {bins} / (hi - lo)), {bins - 1}) END AS INTEGER) AS bin, count(*) AS cnt
      FROM l JOIN rg USING (measure) WHERE v IS NOT NULL GROUP BY ALL),
g AS (SELECT rg.*, lb.label, CAST(b.range AS INTEGER) AS bin FROM rg
      JOIN (SELECT DISTINCT measure, label FROM l) lb USING (measure) CROSS JOIN range({bins}) b)
SELECT g.measure, g.bin, g.label, lo + g.bin * w AS bin_start, lo + (g.bin + 1) * w AS bin_end,
  CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.measure = c.measure AND g.bin = c.bin AND g.label = c.label
"""


LENGTH_HISTOGRAM_SQL = _length_histogram_sql(50)


def box_stats(m: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts per measure and label."""
    measures = measures or MEASURES
    long = _measures_long(m, measures).where(F.col("v").isNotNull())
    q = long.groupBy("measure", "label").agg(F.percentile("v", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(
        "measure", "label", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    # The quartile table has one row per (measure, label): bounded by 3 measures x the label set.
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    w = (
        long.join(F.broadcast(q), ["measure", "label"])
        .groupBy("measure", "label", "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
            F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        )
    )
    outliers = (
        long.join(F.broadcast(w.select("measure", "label", "lower_whisker", "upper_whisker")), ["measure", "label"])
        .groupBy("measure", "label")
        .agg(F.count_if((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker"))).alias("outliers"))
    )
    return w.join(outliers, ["measure", "label"]).select(
        "measure", "label", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def _box_stats_sql() -> str:
    unions = " UNION ALL ".join(f"SELECT label, '{c}' AS measure, CAST({c} AS DOUBLE) AS v FROM m" for c in MEASURES)
    return f"""
WITH m AS ({RAW_MEASURES_SQL}), l AS ({unions}),
q AS (SELECT measure, label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM l GROUP BY measure, label),
w AS (SELECT q.measure, q.label, q1, median, q3, q3 - q1 AS iqr,
        min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM l JOIN q USING (measure, label) GROUP BY ALL)
SELECT w.measure, w.label, q1, median, q3, iqr, lower_whisker, upper_whisker,
  (SELECT count(*) FROM l WHERE l.measure = w.measure AND l.label = w.label
     AND (v < lower_whisker OR v > upper_whisker)) AS outliers
FROM w
"""


BOX_STATS_SQL = _box_stats_sql()


def length_density(m: DataFrame, measure: str = "text_length", points: int = 100) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) of a measure per label on a 100-point grid.

    Values are first reduced to (value, count) pairs; each distinct value then adds its kernel
    to the fixed grid, and the partial sums combine map-side.
    """
    vals = m.where(F.col(measure).isNotNull()).groupBy("label", F.col(measure).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c")
    )
    stats = (
        m.where(F.col(measure).isNotNull())
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp(F.col(measure).cast("double")).alias("s"),
            F.min(F.col(measure).cast("double")).alias("lo"),
            F.max(F.col(measure).cast("double")).alias("hi"),
        )
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("start", F.col("lo") - 2 * F.col("h"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 4 * F.col("h")) / F.lit(float(points - 1)))
    )
    # One stats row per label: a proven-small broadcast side.
    joined = vals.join(F.broadcast(stats), "label")
    x = F.col("start") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    contrib = joined.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "k", F.col("c") * F.exp(-0.5 * z * z)
    )
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (
        contrib.groupBy("label", "point", "n", "h", "start", "step")
        .agg(F.sum("k").alias("_k"))
        .select("label", F.col("point").cast("int"), x.alias("x"), (F.col("_k") / norm).alias("density"))
    )


LENGTH_DENSITY_SQL = f"""
WITH m AS ({RAW_MEASURES_SQL}),
s AS (SELECT label, count(*) AS n, stddev_samp(text_length) AS sd, min(text_length) AS lo, max(text_length) AS hi
      FROM m GROUP BY label HAVING count(*) >= 2 AND stddev_samp(text_length) > 0),
p AS (SELECT label, n, sd * pow(n, -0.2) AS h, lo - 2 * sd * pow(n, -0.2) AS start,
        (hi - lo + 4 * sd * pow(n, -0.2)) / 99.0 AS step FROM s),
g AS (SELECT p.*, CAST(r.range AS INTEGER) AS point, start + r.range * step AS x FROM p CROSS JOIN range(100) r)
SELECT g.label, g.point, g.x,
  sum(exp(-0.5 * ((g.x - m.text_length) / g.h) * ((g.x - m.text_length) / g.h))) / (g.n * g.h * sqrt(2 * pi()))
    AS density
FROM g JOIN m ON m.label = g.label GROUP BY g.label, g.point, g.x, g.n, g.h
"""

# ---------------------------------------------------------------- categorical views


def value_counts(rc: DataFrame, cols: tuple[str, ...] = ("subject", "year"), k: int = 10) -> DataFrame:
    """Top k values of each column by count (ties: smallest value), with shares of the top k."""
    freq = (
        rc.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("s"))
        .select("s.*")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value"))
    ranked = freq.withColumn("rank", F.row_number().over(w)).withColumn(
        "distinct_values", F.count(F.lit(1)).over(Window.partitionBy("column"))
    )
    top = ranked.where(F.col("rank") <= k)
    kept = F.sum("count").over(Window.partitionBy("column"))
    return top.select(
        "column",
        "value",
        F.col("rank").cast("int"),
        "count",
        percent(F.col("count"), kept).alias("top_share"),
        F.col("distinct_values").cast("long"),
    )


VALUE_COUNTS_SQL = f"""
WITH rc AS ({RAW_CALENDAR_SQL}),
f AS (SELECT 'subject' AS "column", subject AS value, count(*) AS count FROM rc WHERE subject IS NOT NULL GROUP BY subject
      UNION ALL SELECT 'year', year, count(*) FROM rc WHERE year IS NOT NULL GROUP BY year),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS rank,
        count(*) OVER (PARTITION BY "column") AS distinct_values FROM f)
SELECT "column", value, CAST(rank AS INTEGER) AS rank, count,
  {sql_percent('count', 'sum(count) OVER (PARTITION BY "column")')} AS top_share, distinct_values
FROM r WHERE rank <= 10
"""


def label_crosstab(rc: DataFrame, dims: tuple[str, ...] = ("subject", "year")) -> DataFrame:
    """Zero-filled fake and real counts of each non-null value of subject and of parsed year."""
    long = rc.select(
        "label", F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("s")
    ).select("s.dimension", "s.value", "label")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count_if(F.col("label") == 0).alias("fake"), F.count_if(F.col("label") == 1).alias("real"))
    )


LABEL_CROSSTAB_SQL = f"""
WITH rc AS ({RAW_CALENDAR_SQL})
SELECT 'subject' AS dimension, subject AS value, count_if(label = 0) AS fake, count_if(label = 1) AS real
FROM rc WHERE subject IS NOT NULL GROUP BY subject
UNION ALL
SELECT 'year', year, count_if(label = 0), count_if(label = 1) FROM rc WHERE year IS NOT NULL GROUP BY year
"""


def month_profile(rc: DataFrame) -> DataFrame:
    """Rows per calendar month name (any year), overall and per label, all twelve months in order."""
    per = (
        rc.where(F.col("parsed_date").isNotNull())
        .groupBy(F.month("parsed_date").alias("m"))
        .agg(
            F.count(F.lit(1)).alias("t"),
            F.count_if(F.col("label") == 0).alias("f"),
            F.count_if(F.col("label") == 1).alias("r"),
        )
    )
    # At most twelve entries: fold them into one map, then read all twelve months from it.
    folded = per.agg(F.map_from_entries(F.collect_list(F.struct("m", F.struct("t", "f", "r")))).alias("mm"))
    months = folded.select("mm", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no"))
    hit = F.try_element_at(F.col("mm"), F.col("month_no"))
    return months.select(
        F.col("month_no").cast("int"),
        F.date_format(F.make_date(F.lit(2000), F.col("month_no"), F.lit(1)), "MMMM").alias("month"),
        F.coalesce(hit["t"], F.lit(0)).cast("long").alias("total"),
        F.coalesce(hit["f"], F.lit(0)).cast("long").alias("fake"),
        F.coalesce(hit["r"], F.lit(0)).cast("long").alias("real"),
    )


MONTH_PROFILE_SQL = f"""
WITH rc AS ({RAW_CALENDAR_SQL}),
c AS (SELECT month(parsed_date) AS m, count(*) AS t, count_if(label = 0) AS f, count_if(label = 1) AS r
      FROM rc WHERE parsed_date IS NOT NULL GROUP BY 1)
SELECT CAST(g.range AS INTEGER) AS month_no, strftime(make_date(2000, CAST(g.range AS INTEGER), 1), '%B') AS month,
  CAST(coalesce(t, 0) AS BIGINT) AS total, CAST(coalesce(f, 0) AS BIGINT) AS fake, CAST(coalesce(r, 0) AS BIGINT) AS real
FROM range(1, 13) g LEFT JOIN c ON c.m = g.range
"""


def label_time_series(rc: DataFrame) -> DataFrame:
    """Fake and real counts per parsed year-month with at least one row."""
    return (
        rc.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.count_if(F.col("label") == 0).alias("fake"), F.count_if(F.col("label") == 1).alias("real"))
        .orderBy("year_month")
    )


LABEL_TIME_SERIES_SQL = f"""
WITH rc AS ({RAW_CALENDAR_SQL})
SELECT year_month, count_if(label = 0) AS fake, count_if(label = 1) AS real
FROM rc WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month
"""

# ---------------------------------------------------------------- words


def word_frequencies(r: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(label, word, count) over all texts: letter words of 3+ ASCII letters, stop words removed."""
    words = r.select("label", F.explode(letter_words("text")).alias("word"))
    counts = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(stop_words.select("word"), "word", "left_anti")


def top_words(r: DataFrame, stop_words: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent non-stop-words per label (ties: word ascending)."""
    freq = word_frequencies(r, stop_words)
    w = Window.partitionBy("label").orderBy(F.col("count").desc(), F.col("word"))
    ranked = freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("label", F.col("rank").cast("int"), "word", "count")


def _words_sql(n: int, weights: bool) -> str:
    extra = ", CAST(count AS DOUBLE) / first_value(count) OVER (PARTITION BY label ORDER BY rank) AS weight" if weights else ""
    return f"""
WITH r AS ({RAW_LABELLED_SQL}),
w AS (SELECT label, unnest(regexp_extract_all(lower(text), '\\p{{L}}+')) AS word FROM r WHERE text IS NOT NULL),
c AS (SELECT label, word, count(*) AS count FROM w
      WHERE regexp_full_match(word, '[a-z]{{3,}}') AND word NOT IN (SELECT word FROM stop_words) GROUP BY label, word),
k AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY count DESC, word) AS rank FROM c)
SELECT label, CAST(rank AS INTEGER) AS rank, word, count{extra} FROM k WHERE rank <= {n}
"""


TOP_WORDS_SQL = _words_sql(20, False)


def word_weights(r: DataFrame, stop_words: DataFrame, n: int = 200) -> DataFrame:
    """Word-cloud weights: the n most frequent words per label over the label's top count."""
    top = top_words(r, stop_words, n)
    best = F.max("count").over(Window.partitionBy("label"))
    return top.withColumn("weight", F.col("count").cast("double") / best)


WORD_WEIGHTS_SQL = _words_sql(200, True)

# ---------------------------------------------------------------- correlation and tests


def _pair_corr(x: str, y: str) -> list[Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    return [
        F.covar_samp(xv, yv).alias(f"_cv_{x}_{y}"),
        F.stddev_samp(xv).alias(f"_sx_{x}_{y}"),
        F.stddev_samp(yv).alias(f"_sy_{x}_{y}"),
    ]


def _corr_value(x: str, y: str) -> Column:
    sx, sy, cv = F.col(f"_sx_{x}_{y}"), F.col(f"_sy_{x}_{y}"), F.col(f"_cv_{x}_{y}")
    ok = sx.isNotNull() & sy.isNotNull() & (sx > 0) & (sy > 0)
    if x == y:
        return F.when(ok, F.lit(1.0))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cv / (sx * sy))))


def correlation_matrix(m: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, nulls skipped pairwise."""
    cols = cols or NUMERIC_COLUMNS
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    agg = m.agg(*[e for a, b in pairs for e in _pair_corr(a, b)])
    structs = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), _corr_value(x, y).alias("correlation")))
    return agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def _correlation_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            ok = f"stddev_samp(CAST({a} AS DOUBLE)) > 0 AND stddev_samp(CAST({b} AS DOUBLE)) > 0"
            val = "1.0" if a == b else f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {ok} THEN {val} END AS correlation FROM m")
    return f"WITH m AS ({RAW_MEASURES_SQL})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql(NUMERIC_COLUMNS)


def label_correlations(m: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Measures ranked by Pearson correlation with the label (nulls last, ties by name)."""
    measures = measures or MEASURES
    corr = correlation_matrix(m, ["label"] + measures).where((F.col("column_a") == "label") & (F.col("column_b") != "label"))
    w = Window.partitionBy().orderBy(F.col("correlation").desc_nulls_last(), F.col("column_b"))
    return corr.select(F.col("column_b").alias("feature"), "correlation", F.row_number().over(w).cast("int").alias("rank"))


LABEL_CORRELATIONS_SQL = f"""
WITH c AS ({_correlation_sql(NUMERIC_COLUMNS)})
SELECT column_b AS feature, correlation,
  CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_b) AS INTEGER) AS rank
FROM c WHERE column_a = 'label' AND column_b <> 'label'
"""


def length_t_test(m: DataFrame, measures: tuple[str, ...] = ("text_length", "title_length"), alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled-variance t-test of fake minus real means for each measure."""
    aggs = []
    for c in measures:
        for lab in (0, 1):
            x = F.when(F.col("label") == lab, F.col(c).cast("double"))
            aggs += [F.count(x).alias(f"{c}_n{lab}"), F.avg(x).alias(f"{c}_m{lab}"), F.var_samp(x).alias(f"{c}_v{lab}")]
    a = m.agg(*aggs)
    structs = []
    for c in measures:
        n0, n1 = F.col(f"{c}_n0"), F.col(f"{c}_n1")
        dof = n0 + n1 - 2
        sp2 = ((n0 - 1) * F.col(f"{c}_v0") + (n1 - 1) * F.col(f"{c}_v1")) / dof
        ok = (n0 >= 2) & (n1 >= 2) & (sp2 > 0)
        t = F.when(ok, (F.col(f"{c}_m0") - F.col(f"{c}_m1")) / F.sqrt(sp2 * (1.0 / n0 + 1.0 / n1)))
        structs.append(F.struct(F.lit(c).alias("measure"), t.alias("t_statistic"), dof.cast("long").alias("dof")))
    tests = a.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    p = t_two_sided_p(F.col("t_statistic"), F.col("dof"))
    return tests.withColumn("p_value", p).withColumn("significant", F.col("p_value") < alpha)


def subject_chi_square(r: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence between raw subject and label (Yates' correction at 1 dof)."""
    cells = r.where(F.col("subject").isNotNull()).groupBy("subject", "label").agg(F.count(F.lit(1)).alias("o"))
    # Margins are bounded by the subject vocabulary and the label set; the table stays tiny.
    rows = cells.groupBy("subject").agg(F.sum("o").alias("row_total"))
    cols = cells.groupBy("label").agg(F.sum("o").alias("col_total"))
    labels = cells.agg(F.sort_array(F.collect_set("label"))).scalar()
    n_rows = cells.agg(F.count_distinct("subject")).scalar()
    n_cols = cells.agg(F.count_distinct("label")).scalar()
    n = cells.agg(F.sum("o")).scalar()
    # Every (subject, label) cell, empty ones included: each subject row fans out to the label set.
    grid = rows.select("subject", "row_total", F.explode(labels).alias("label"))
    full = (
        grid.join(F.broadcast(cols), "label")
        .join(cells, ["subject", "label"], "left")
        .withColumn("o", F.coalesce("o", F.lit(0)))
        .withColumn("n_rows", n_rows)
        .withColumn("n_cols", n_cols)
        .withColumn("n", n)
    )
    full = full.withColumn("dof", (F.col("n_rows") - 1) * (F.col("n_cols") - 1)).withColumn(
        "e", F.col("row_total") * F.col("col_total") / F.col("n").cast("double")
    )
    c = F.when(F.col("dof") == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    dev = F.greatest(F.abs(F.col("o") - F.col("e")) - c, F.lit(0.0))
    stat = full.agg(F.sum(dev * dev / F.col("e")).alias("statistic"), F.max("dof").alias("dof"))
    stat = stat.select(
        F.when(F.col("dof") > 0, F.col("statistic")).otherwise(F.lit(0.0)).alias("statistic"),
        F.coalesce(F.col("dof"), F.lit(0)).cast("long").alias("dof"),
    )
    p = chi_square_p(F.col("statistic"), F.col("dof"))
    return stat.withColumn("p_value", p).withColumn("significant", F.col("p_value") < alpha)


# ---------------------------------------------------------------- summaries


def key_findings(rc: DataFrame) -> DataFrame:
    """One-row summary: sizes, label shares, nulls, duplicates, mean lengths, subjects and years."""
    m = add_text_measures(rc)
    a = m.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 0).alias("_fake"),
        F.count_if(F.col("label") == 1).alias("_real"),
        sum(F.count_if(F.col(c).isNull()) for c in RAW_COLUMNS).alias("null_cells"),
        F.count_distinct(row_digest(*RAW_COLUMNS)).alias("_distinct_rows"),
        F.sum(F.when(F.col("label") == 0, F.col("text_length"))).alias("_tl0"),
        F.sum(F.when(F.col("label") == 1, F.col("text_length"))).alias("_tl1"),
        F.count_distinct("subject").alias("subjects"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    subj = rc.where(F.col("subject").isNotNull()).groupBy("subject").agg(F.count(F.lit(1)).alias("c"))
    top_subject = subj.agg(F.min_by("subject", F.struct(-F.col("c"), F.col("subject")))).scalar()
    yrs = rc.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("c"))
    busiest = yrs.agg(F.min_by("year", F.struct(-F.col("c"), F.col("year")))).scalar()
    return a.select(
        "rows",
        percent("_fake", "rows").alias("fake_pct"),
        percent("_real", "rows").alias("real_pct"),
        F.col("null_cells").cast("long"),
        (F.col("rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
        round_ratio("_tl0", "_fake", 2).alias("avg_text_length_fake"),
        round_ratio("_tl1", "_real", 2).alias("avg_text_length_real"),
        "subjects",
        top_subject.alias("top_subject"),
        "first_year",
        "last_year",
        busiest.alias("busiest_year"),
    )


KEY_FINDINGS_SQL = f"""
WITH rc AS ({RAW_CALENDAR_SQL}),
m AS (SELECT *, CAST(coalesce(length(text), 0) AS INTEGER) AS text_length FROM rc),
a AS (SELECT count(*) AS rows, count_if(label = 0) AS fake, count_if(label = 1) AS real,
  count_if(title IS NULL) + count_if(text IS NULL) + count_if(subject IS NULL) + count_if(date IS NULL)
    + count_if(label IS NULL) AS null_cells,
  (SELECT count(*) FROM (SELECT DISTINCT title, text, subject, date, label FROM rc)) AS distinct_rows,
  sum(CASE WHEN label = 0 THEN text_length END) AS tl0, sum(CASE WHEN label = 1 THEN text_length END) AS tl1,
  count(DISTINCT subject) AS subjects, min(year) AS first_year, max(year) AS last_year FROM m)
SELECT rows, {sql_percent('fake', 'rows')} AS fake_pct, {sql_percent('real', 'rows')} AS real_pct,
  CAST(null_cells AS BIGINT) AS null_cells, rows - distinct_rows AS duplicate_rows,
  {sql_round_ratio('tl0', 'fake', 2)} AS avg_text_length_fake, {sql_round_ratio('tl1', 'real', 2)} AS avg_text_length_real,
  subjects,
  (SELECT subject FROM rc WHERE subject IS NOT NULL GROUP BY subject ORDER BY count(*) DESC, subject LIMIT 1) AS top_subject,
  first_year, last_year,
  (SELECT year FROM rc WHERE year IS NOT NULL GROUP BY year ORDER BY count(*) DESC, year LIMIT 1) AS busiest_year
FROM a
"""


def column_profile(r: DataFrame) -> DataFrame:
    """Per column: type, nulls, distinct values, top value and count, string lengths, and flags."""
    cols = [f for f in r.schema.fields if f.name in RAW_COLUMNS]
    names = [f.name for f in cols]
    top = _most_frequent(r, names)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in cols:
        c = f.name
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if f.dataType.simpleString() == "string":
            aggs += [
                F.min(F.length(c)).alias(f"{c}__minl"),
                F.max(F.length(c)).alias(f"{c}__maxl"),
                F.avg(F.length(c)).alias(f"{c}__meanl"),
            ]
    a = r.agg(*aggs)
    structs = []
    for f in cols:
        c = f.name
        is_str = f.dataType.simpleString() == "string"
        structs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"{c}__nulls").alias("nulls"),
                (F.col(f"{c}__minl") if is_str else F.lit(None).cast("int")).alias("min_length"),
                (F.col(f"{c}__maxl") if is_str else F.lit(None).cast("int")).alias("max_length"),
                (F.col(f"{c}__meanl") if is_str else F.lit(None).cast("double")).alias("mean_length"),
                F.col("_rows").alias("_rows"),
            )
        )
    per = a.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    # One row per column on each side: a proven-small broadcast.
    out = per.join(F.broadcast(top), "column", "left")
    distinct = F.coalesce(F.col("unique"), F.lit(0)).cast("long")
    non_null = F.col("_rows") - F.col("nulls")
    return out.select(
        "column",
        "data_type",
        "nulls",
        distinct.alias("distinct"),
        F.col("top").alias("top_value"),
        F.coalesce(F.col("freq"), F.lit(0)).cast("long").alias("top_count"),
        "min_length",
        "max_length",
        "mean_length",
        (distinct <= 1).alias("is_constant"),
        ((distinct == non_null) & (F.col("nulls") == 0)).alias("is_unique"),
        (F.col("nulls") * 2 > F.col("_rows")).alias("is_sparse"),
    )


def _column_profile_sql() -> str:
    parts = []
    for c, t in [("title", "string"), ("text", "string"), ("subject", "string"), ("date", "string"), ("label", "int")]:
        v = f"CAST({c} AS VARCHAR)"
        lens = (
            f"min(length({c})) AS min_length, max(length({c})) AS max_length, avg(length({c})) AS mean_length"
            if t == "string"
            else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length, CAST(NULL AS DOUBLE) AS mean_length"
        )
        parts.append(
            f"SELECT '{c}' AS \"column\", '{t}' AS data_type, count_if({c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct,"
            f" (SELECT {v} FROM r WHERE {c} IS NOT NULL GROUP BY {v} ORDER BY count(*) DESC, {v} LIMIT 1) AS top_value,"
            f" coalesce((SELECT count(*) FROM r WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0)"
            f" AS top_count, {lens}, count(DISTINCT {c}) <= 1 AS is_constant,"
            f" count(DISTINCT {c}) = count({c}) AND count_if({c} IS NULL) = 0 AS is_unique,"
            f" count_if({c} IS NULL) * 2 > count(*) AS is_sparse FROM r"
        )
    return f"WITH r AS ({RAW_LABELLED_SQL})\n" + "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()

# ---------------------------------------------------------------- approximate profiles at scale


def approx_distinct_counts(
    feeds: dict[str, DataFrame], cols: tuple[str, ...] = ("title", "text", "subject", "date"), rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ distinct counts per feed and column (about 1% relative standard error).

    Values are unpivoted to (feed, column, value) so each group keeps a single sketch; many
    sketches side by side in one aggregate would bloat the generated aggregation code.
    """
    tagged = reduce(
        DataFrame.unionByName, [df.select(*cols).withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    )
    long = tagged.select(
        "feed", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("s")
    ).select("feed", "s.column", "s.value")
    return long.groupBy("feed", "column").agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))


QUANTILE_LEVELS = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_length_quantiles(g: DataFrame, levels: list[float] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate text-length percentiles per label (rank error about 1/accuracy) and exact counts."""
    levels = levels or QUANTILE_LEVELS
    per = g.where(F.col("text_length").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("text_length", levels, accuracy).alias("_v")
    )
    ps = F.array(*[F.lit(float(p)) for p in levels])
    exploded = per.select("label", "n", F.posexplode("_v").alias("i", "value"))
    return exploded.select("label", ps[F.col("i")].alias("p"), "n", F.col("value").cast("int"))
