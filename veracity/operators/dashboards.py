"""Dashboard queries over the gold article table ``g``.

Every function takes the article table (silver or gold schema) and returns a small result
DataFrame. All are single aggregations with map-side partial aggregation, so a hot key (one
subject or one publication day holding a large share of rows) is combined before the shuffle.
Windows only ever run over already-aggregated rows (one per subject, year or label), and
scalar thresholds are uncorrelated scalar subqueries rather than joins.

Each query has a reference SQL text (DuckDB dialect, over views ``fake_articles`` and
``true_articles``) that states what it returns; the tests compare both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions.numeric import percent, round_ratio, scaled_quotient, sql_percent, sql_round_ratio
from veracity.operators.clean import SILVER_SQL



def _fake() -> Column:
    return F.col("label") == 0


def _real() -> Column:
    return F.col("label") == 1


def _g(sql: str) -> str:
    return f"WITH g AS ({SILVER_SQL})\n{sql}"


def _news_type(label: Column, other: str | None = "Real News") -> Column:
    out = F.when(label == 0, F.lit("Fake News"))
    if other == "Real News":
        return out.otherwise(F.lit("Real News"))
    return out.when(label == 1, F.lit("Real News")).otherwise(F.lit("Unknown"))


def _as_of(as_of: _dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.to_date(F.lit(str(as_of)))


def _mean0(col: str) -> list[Column]:
    return [F.sum(col).alias(f"_{col}_sum"), F.count(col).alias(f"_{col}_n")]


def _mean_of(col: str, places: int) -> Column:
    return round_ratio(f"_{col}_sum", f"_{col}_n", places)


# ---------------------------------------------------------------- overview cards


def overview(g: DataFrame) -> DataFrame:
    """Headline figures: totals by label, their shares, distinct subjects and years, mean lengths."""
    a = g.agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_if(_fake()).alias("fake_news_count"),
        F.count_if(_real()).alias("real_news_count"),
        F.count_distinct("subject").alias("unique_subjects"),
        F.count_distinct("year").alias("year_span"),
        *_mean0("text_length"),
        *_mean0("title_length"),
    )
    return a.select(
        "total_articles",
        "fake_news_count",
        "real_news_count",
        percent("fake_news_count", "total_articles").alias("fake_percentage"),
        percent("real_news_count", "total_articles").alias("real_percentage"),
        "unique_subjects",
        "year_span",
        _mean_of("text_length", 2).alias("avg_text_length"),
        _mean_of("title_length", 2).alias("avg_title_length"),
    )


OVERVIEW_SQL = _g(
    f"""
SELECT total_articles, fake_news_count, real_news_count,
  {sql_percent('fake_news_count', 'total_articles')} AS fake_percentage,
  {sql_percent('real_news_count', 'total_articles')} AS real_percentage,
  unique_subjects, year_span,
  {sql_round_ratio('tl_sum', 'tl_n', 2)} AS avg_text_length,
  {sql_round_ratio('ttl_sum', 'ttl_n', 2)} AS avg_title_length
FROM (
  SELECT count(*) AS total_articles, count_if(label = 0) AS fake_news_count, count_if(label = 1) AS real_news_count,
    count(DISTINCT subject) AS unique_subjects, count(DISTINCT year) AS year_span,
    sum(text_length) AS tl_sum, count(text_length) AS tl_n, sum(title_length) AS ttl_sum, count(title_length) AS ttl_n
  FROM g)
"""
)


def label_distribution(g: DataFrame) -> DataFrame:
    """Count and share per label, named Fake News, Real News or Unknown."""
    per = g.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return per.select(
        _news_type(F.col("label"), other=None).alias("news_type"),
        "count",
        percent(F.col("count"), total).alias("percentage"),
    )


LABEL_DISTRIBUTION_SQL = _g(
    f"""
SELECT CASE label WHEN 0 THEN 'Fake News' WHEN 1 THEN 'Real News' ELSE 'Unknown' END AS news_type,
  count AS count, {sql_percent('count', 'total')} AS percentage
FROM (SELECT label, count(*) AS count, sum(count(*)) OVER () AS total FROM g GROUP BY label)
"""
)


def daily_summary(g: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Daily card over the whole table: report date, totals, subjects and text-length extremes."""
    a = g.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("subject").alias("active_subjects"),
        *_mean0("text_length"),
        F.max("text_length").alias("longest_article"),
        F.min("text_length").alias("shortest_article"),
    )
    return a.select(
        _as_of(as_of).alias("report_date"),
        "total_records",
        "active_subjects",
        _mean_of("text_length", 0).alias("avg_article_length"),
        "longest_article",
        "shortest_article",
    )


DAILY_SUMMARY_SQL = _g(
    f"""
SELECT current_date AS report_date, count(*) AS total_records, count(DISTINCT subject) AS active_subjects,
  {sql_round_ratio('sum(text_length)', 'count(text_length)', 0)} AS avg_article_length,
  max(text_length) AS longest_article, min(text_length) AS shortest_article
FROM g
"""
)

# ---------------------------------------------------------------- subjects


def subject_distribution(g: DataFrame) -> DataFrame:
    """Articles per subject (null is one group) with share of all articles and label counts."""
    per = g.groupBy("subject").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count_if(_fake()).alias("fake_count"),
        F.count_if(_real()).alias("real_count"),
    )
    total = F.sum("article_count").over(Window.partitionBy())
    return per.select(
        "subject", "article_count", percent(F.col("article_count"), total).alias("percentage"), "fake_count", "real_count"
    )


SUBJECT_DISTRIBUTION_SQL = _g(
    f"""
SELECT subject, article_count, {sql_percent('article_count', 'total')} AS percentage, fake_count, real_count
FROM (SELECT subject, count(*) AS article_count, count_if(label = 0) AS fake_count, count_if(label = 1) AS real_count,
        sum(count(*)) OVER () AS total FROM g GROUP BY subject)
"""
)


def subject_by_label(g: DataFrame) -> DataFrame:
    """Per subject: total, fake and real counts and their percentages within the subject."""
    per = g.groupBy("subject").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_fake()).alias("fake_news"),
        F.count_if(_real()).alias("real_news"),
    )
    return per.select(
        "subject",
        "total",
        "fake_news",
        "real_news",
        percent("fake_news", "total").alias("fake_percentage"),
        percent("real_news", "total").alias("real_percentage"),
    )


SUBJECT_BY_LABEL_SQL = _g(
    f"""
SELECT subject, total, fake_news, real_news,
  {sql_percent('fake_news', 'total')} AS fake_percentage, {sql_percent('real_news', 'total')} AS real_percentage
FROM (SELECT subject, count(*) AS total, count_if(label = 0) AS fake_news, count_if(label = 1) AS real_news
      FROM g GROUP BY subject)
"""
)


def top_fake_subjects(g: DataFrame, min_rows: int = 10, k: int = 10) -> DataFrame:
    """The k subjects with at least ``min_rows`` articles and the highest fake share."""
    per = g.groupBy("subject").agg(F.count_if(_fake()).alias("fake_count"), F.count(F.lit(1)).alias("total_count"))
    return (
        per.where(F.col("total_count") >= min_rows)
        .select("subject", "fake_count", "total_count", percent("fake_count", "total_count").alias("fake_rate"))
        .orderBy(F.col("fake_rate").desc(), F.col("total_count").desc(), F.col("subject").asc_nulls_last())
        .limit(k)
    )


TOP_FAKE_SUBJECTS_SQL = _g(
    f"""
SELECT subject, fake_count, total_count, {sql_percent('fake_count', 'total_count')} AS fake_rate
FROM (SELECT subject, count_if(label = 0) AS fake_count, count(*) AS total_count FROM g GROUP BY subject)
WHERE total_count >= 10
ORDER BY fake_rate DESC, total_count DESC, subject ASC NULLS LAST
LIMIT 10
"""
)


def subject_lengths(g: DataFrame) -> DataFrame:
    """Per subject: count, mean text and title length, text-length extremes and sample deviation."""
    per = g.groupBy("subject").agg(
        F.count(F.lit(1)).alias("total_articles"),
        *_mean0("text_length"),
        *_mean0("title_length"),
        F.min("text_length").alias("min_text_length"),
        F.max("text_length").alias("max_text_length"),
        F.stddev_samp("text_length").alias("_sd"),
    )
    return per.select(
        "subject",
        "total_articles",
        _mean_of("text_length", 0).alias("avg_text_length"),
        _mean_of("title_length", 0).alias("avg_title_length"),
        "min_text_length",
        "max_text_length",
        F.round("_sd", 0).alias("stddev_text_length"),
    )


SUBJECT_LENGTHS_SQL = _g(
    f"""
SELECT subject, count(*) AS total_articles,
  {sql_round_ratio('sum(text_length)', 'count(text_length)', 0)} AS avg_text_length,
  {sql_round_ratio('sum(title_length)', 'count(title_length)', 0)} AS avg_title_length,
  min(text_length) AS min_text_length, max(text_length) AS max_text_length,
  round(stddev_samp(text_length), 0) AS stddev_text_length
FROM g GROUP BY subject
"""
)

# ---------------------------------------------------------------- time


def _label_counts(prefix: str = "") -> list[Column]:
    return [F.count_if(_fake()).alias(f"{prefix}fake"), F.count_if(_real()).alias(f"{prefix}real")]


def by_year(g: DataFrame) -> DataFrame:
    """Per publication year: articles, fake, real and fake percentage."""
    per = (
        g.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("total_articles"), F.count_if(_fake()).alias("fake_news"), F.count_if(_real()).alias("real_news"))
    )
    return per.select(
        "year", "total_articles", "fake_news", "real_news", percent("fake_news", "total_articles").alias("fake_percentage")
    ).orderBy("year")


BY_YEAR_SQL = _g(
    f"""
SELECT year, total_articles, fake_news, real_news, {sql_percent('fake_news', 'total_articles')} AS fake_percentage
FROM (SELECT year, count(*) AS total_articles, count_if(label = 0) AS fake_news, count_if(label = 1) AS real_news
      FROM g WHERE year IS NOT NULL GROUP BY year)
ORDER BY year
"""
)


def by_month(g: DataFrame) -> DataFrame:
    """Per calendar month (all years): articles, fake, real and mean text length; ordered by month."""
    per = (
        g.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total_articles"),
            F.count_if(_fake()).alias("fake_news"),
            F.count_if(_real()).alias("real_news"),
            *_mean0("text_length"),
        )
    )
    return per.select(
        "month", "total_articles", "fake_news", "real_news", _mean_of("text_length", 0).alias("avg_text_length")
    ).orderBy("month")


BY_MONTH_SQL = _g(
    f"""
SELECT month, count(*) AS total_articles, count_if(label = 0) AS fake_news, count_if(label = 1) AS real_news,
  {sql_round_ratio('sum(text_length)', 'count(text_length)', 0)} AS avg_text_length
FROM g WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""
)


def monthly_series(g: DataFrame) -> DataFrame:
    """Per year-month: articles, fake, real and fake rate."""
    per = (
        g.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("total_articles"), F.count_if(_fake()).alias("fake_news"), F.count_if(_real()).alias("real_news"))
    )
    return per.select(
        "year_month", "total_articles", "fake_news", "real_news", percent("fake_news", "total_articles").alias("fake_rate")
    ).orderBy("year_month")


MONTHLY_SERIES_SQL = _g(
    f"""
SELECT year_month, total_articles, fake_news, real_news, {sql_percent('fake_news', 'total_articles')} AS fake_rate
FROM (SELECT year_month, count(*) AS total_articles, count_if(label = 0) AS fake_news, count_if(label = 1) AS real_news
      FROM g WHERE year_month IS NOT NULL GROUP BY year_month)
ORDER BY year_month
"""
)


def recent_months(g: DataFrame, k: int = 12) -> DataFrame:
    """The k latest year-months that have articles: articles, fake and real."""
    per = (
        g.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("articles"), F.count_if(_fake()).alias("fake"), F.count_if(_real()).alias("real"))
    )
    return per.orderBy(F.col("year_month").desc()).limit(k)


RECENT_MONTHS_SQL = _g(
    """
SELECT year_month, count(*) AS articles, count_if(label = 0) AS fake, count_if(label = 1) AS real
FROM g WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month DESC LIMIT 12
"""
)


def yearly_growth(g: DataFrame) -> DataFrame:
    """Year-over-year change of article counts against the previous year present in the data."""
    per = g.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("articles_count"))
    prev = F.lag("articles_count").over(Window.partitionBy().orderBy("year"))
    out = per.select("year", "articles_count", prev.alias("prev_year_count"))
    out = out.withColumn("growth", F.col("articles_count") - F.col("prev_year_count"))
    return out.withColumn("growth_percentage", percent("growth", "prev_year_count")).orderBy("year")


YEARLY_GROWTH_SQL = _g(
    f"""
SELECT year, articles_count, prev_year_count, articles_count - prev_year_count AS growth,
  {sql_percent('articles_count - prev_year_count', 'prev_year_count')} AS growth_percentage
FROM (SELECT year, count(*) AS articles_count, lag(count(*)) OVER (ORDER BY year) AS prev_year_count
      FROM g WHERE year IS NOT NULL GROUP BY year)
ORDER BY year
"""
)

# ---------------------------------------------------------------- lengths


def text_length_by_label(g: DataFrame) -> DataFrame:
    """Per label: count, mean lengths, extremes, sample deviation and interpolated median of text length."""
    per = g.groupBy("label").agg(
        F.count(F.lit(1)).alias("count"),
        *_mean0("text_length"),
        *_mean0("title_length"),
        F.min("text_length").alias("min_length"),
        F.max("text_length").alias("max_length"),
        F.stddev_samp("text_length").alias("_sd"),
        F.percentile("text_length", 0.5).alias("median_length"),
    )
    return per.select(
        _news_type(F.col("label")).alias("news_type"),
        "count",
        _mean_of("text_length", 0).alias("avg_length"),
        _mean_of("title_length", 0).alias("avg_title_length"),
        "min_length",
        "max_length",
        F.round("_sd", 0).alias("stddev_length"),
        F.col("median_length").cast("double"),
    )


TEXT_LENGTH_BY_LABEL_SQL = _g(
    f"""
SELECT CASE WHEN label = 0 THEN 'Fake News' ELSE 'Real News' END AS news_type, count(*) AS count,
  {sql_round_ratio('sum(text_length)', 'count(text_length)', 0)} AS avg_length,
  {sql_round_ratio('sum(title_length)', 'count(title_length)', 0)} AS avg_title_length,
  min(text_length) AS min_length, max(text_length) AS max_length,
  round(stddev_samp(text_length), 0) AS stddev_length,
  CAST(quantile_cont(text_length, 0.5) AS DOUBLE) AS median_length
FROM g GROUP BY label
"""
)

# Length buckets by exclusive upper edge; the last bucket also takes null lengths.
LENGTH_BUCKETS = [(500, "0-500"), (1000, "500-1000"), (2000, "1000-2000"), (3000, "2000-3000"), (5000, "3000-5000")]
LAST_LENGTH_BUCKET = "5000+"


def length_buckets(g: DataFrame) -> DataFrame:
    """Histogram of text length in fixed buckets with fake and real counts."""
    t = F.col("text_length")
    order = None
    name = None
    for i, (edge, label) in enumerate(LENGTH_BUCKETS, start=1):
        order = F.when(t < edge, F.lit(i)) if order is None else order.when(t < edge, F.lit(i))
        name = F.when(t < edge, F.lit(label)) if name is None else name.when(t < edge, F.lit(label))
    order = order.otherwise(F.lit(len(LENGTH_BUCKETS) + 1))
    name = name.otherwise(F.lit(LAST_LENGTH_BUCKET))
    per = g.groupBy(order.alias("bucket_order"), name.alias("length_bucket")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(_fake()).alias("fake_count"), F.count_if(_real()).alias("real_count")
    )
    return per.orderBy("bucket_order")


LENGTH_BUCKETS_SQL = _g(
    """
SELECT bucket_order, length_bucket, count(*) AS count, count_if(label = 0) AS fake_count, count_if(label = 1) AS real_count
FROM (SELECT label,
        CASE WHEN text_length < 500 THEN 1 WHEN text_length < 1000 THEN 2 WHEN text_length < 2000 THEN 3
             WHEN text_length < 3000 THEN 4 WHEN text_length < 5000 THEN 5 ELSE 6 END AS bucket_order,
        CASE WHEN text_length < 500 THEN '0-500' WHEN text_length < 1000 THEN '500-1000'
             WHEN text_length < 2000 THEN '1000-2000' WHEN text_length < 3000 THEN '2000-3000'
             WHEN text_length < 5000 THEN '3000-5000' ELSE '5000+' END AS length_bucket
      FROM g)
GROUP BY bucket_order, length_bucket ORDER BY bucket_order
"""
)


def title_length_by_label(g: DataFrame) -> DataFrame:
    """Per label: title-length mean, extremes, deviation, and counts of short, medium and long titles."""
    t = F.col("title_length")
    per = g.groupBy("label").agg(
        *_mean0("title_length"),
        F.min(t).alias("min_title_length"),
        F.max(t).alias("max_title_length"),
        F.stddev_samp(t).alias("_sd"),
        F.count_if(t < 50).alias("short_titles"),
        F.count_if(t.between(50, 100)).alias("medium_titles"),
        F.count_if(t > 100).alias("long_titles"),
    )
    return per.select(
        _news_type(F.col("label")).alias("news_type"),
        _mean_of("title_length", 2).alias("avg_title_length"),
        "min_title_length",
        "max_title_length",
        F.round("_sd", 2).alias("stddev_title_length"),
        "short_titles",
        "medium_titles",
        "long_titles",
    )


TITLE_LENGTH_BY_LABEL_SQL = _g(
    f"""
SELECT CASE WHEN label = 0 THEN 'Fake News' ELSE 'Real News' END AS news_type,
  {sql_round_ratio('sum(title_length)', 'count(title_length)', 2)} AS avg_title_length,
  min(title_length) AS min_title_length, max(title_length) AS max_title_length,
  round(stddev_samp(title_length), 2) AS stddev_title_length,
  count_if(title_length < 50) AS short_titles, count_if(title_length BETWEEN 50 AND 100) AS medium_titles,
  count_if(title_length > 100) AS long_titles
FROM g GROUP BY label
"""
)


def _type_col() -> Column:
    return F.when(_fake(), F.lit("Fake")).otherwise(F.lit("Real")).alias("type")


def long_outliers(g: DataFrame, p: float = 0.95, k: int = 50) -> DataFrame:
    """The k longest articles strictly above the interpolated p-th percentile of text length."""
    threshold = g.agg(F.percentile("text_length", p)).scalar()
    cand = g.where(F.col("text_length") > threshold)
    return (
        cand.select(_type_col(), "subject", "title", "text_length", "year_month")
        .orderBy(
            F.col("text_length").desc(),
            F.col("type").asc_nulls_last(),
            F.col("subject").asc_nulls_last(),
            F.col("title").asc_nulls_last(),
            F.col("year_month").asc_nulls_last(),
        )
        .limit(k)
    )


LONG_OUTLIERS_SQL = _g(
    """
SELECT CASE WHEN label = 0 THEN 'Fake' ELSE 'Real' END AS type, subject, title, text_length, year_month
FROM g WHERE text_length > (SELECT quantile_cont(text_length, 0.95) FROM g)
ORDER BY text_length DESC, type ASC NULLS LAST, subject ASC NULLS LAST, title ASC NULLS LAST, year_month ASC NULLS LAST
LIMIT 50
"""
)


def short_outliers(g: DataFrame, p: float = 0.05, k: int = 50) -> DataFrame:
    """The k shortest non-empty articles strictly below the p-th percentile (which counts empty texts)."""
    threshold = g.agg(F.percentile("text_length", p)).scalar()
    cand = g.where((F.col("text_length") > 0) & (F.col("text_length") < threshold))
    return (
        cand.select(_type_col(), "subject", "title", "text_length", "year_month")
        .orderBy(
            F.col("text_length").asc(),
            F.col("type").asc_nulls_last(),
            F.col("subject").asc_nulls_last(),
            F.col("title").asc_nulls_last(),
            F.col("year_month").asc_nulls_last(),
        )
        .limit(k)
    )


SHORT_OUTLIERS_SQL = _g(
    """
SELECT CASE WHEN label = 0 THEN 'Fake' ELSE 'Real' END AS type, subject, title, text_length, year_month
FROM g WHERE text_length > 0 AND text_length < (SELECT quantile_cont(text_length, 0.05) FROM g)
ORDER BY text_length ASC, type ASC NULLS LAST, subject ASC NULLS LAST, title ASC NULLS LAST, year_month ASC NULLS LAST
LIMIT 50
"""
)

# ---------------------------------------------------------------- cross views


def subject_year_matrix(g: DataFrame) -> DataFrame:
    """Counts per subject and non-null year (heatmap data)."""
    return (
        g.where(F.col("year").isNotNull())
        .groupBy("subject", "year")
        .agg(F.count(F.lit(1)).alias("article_count"), F.count_if(_fake()).alias("fake_count"), F.count_if(_real()).alias("real_count"))
    )


SUBJECT_YEAR_MATRIX_SQL = _g(
    """
SELECT subject, year, count(*) AS article_count, count_if(label = 0) AS fake_count, count_if(label = 1) AS real_count
FROM g WHERE year IS NOT NULL GROUP BY subject, year
"""
)

# Risk levels by rounded fake share: strictly above the first edge is High, above the second Medium.
RISK_LEVELS = [(60, "High Risk"), (40, "Medium Risk")]
LOWEST_RISK = "Low Risk"


def period_risk(g: DataFrame, min_rows: int = 10) -> DataFrame:
    """Risk level of each year-month with at least ``min_rows`` articles, by its fake share."""
    per = (
        g.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(_fake()).alias("fake_count"))
        .where(F.col("total") >= min_rows)
        .withColumn("fake_rate", percent("fake_count", "total"))
    )
    level = None
    for edge, name in RISK_LEVELS:
        cond = F.col("fake_rate") > edge
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return per.withColumn("risk_level", level.otherwise(F.lit(LOWEST_RISK))).orderBy("year_month")


PERIOD_RISK_SQL = _g(
    f"""
SELECT year_month, total, fake_count, fake_rate,
  CASE WHEN fake_rate > 60 THEN 'High Risk' WHEN fake_rate > 40 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level
FROM (SELECT year_month, count(*) AS total, count_if(label = 0) AS fake_count,
        {sql_percent('count_if(label = 0)', 'count(*)')} AS fake_rate
      FROM g WHERE year_month IS NOT NULL GROUP BY year_month HAVING count(*) >= 10)
ORDER BY year_month
"""
)


def subject_diversity(g: DataFrame) -> DataFrame:
    """Per label: distinct subjects, articles, and articles per subject."""
    per = g.groupBy("label").agg(
        F.count_distinct("subject").alias("unique_subjects"), F.count(F.lit(1)).alias("total_articles")
    )
    return per.select(
        _news_type(F.col("label")).alias("news_type"),
        "unique_subjects",
        "total_articles",
        round_ratio("total_articles", "unique_subjects", 2).alias("articles_per_subject"),
    )


SUBJECT_DIVERSITY_SQL = _g(
    f"""
SELECT CASE WHEN label = 0 THEN 'Fake News' ELSE 'Real News' END AS news_type,
  count(DISTINCT subject) AS unique_subjects, count(*) AS total_articles,
  {sql_round_ratio('count(*)', 'count(DISTINCT subject)', 2)} AS articles_per_subject
FROM g GROUP BY label
"""
)


def length_category_rates(g: DataFrame) -> DataFrame:
    """Fake share of short (<1000), medium (<3000) and long articles; null lengths count as long."""
    t = F.col("text_length")
    cat = F.when(t < 1000, F.lit("Short")).when(t < 3000, F.lit("Medium")).otherwise(F.lit("Long"))
    per = g.groupBy(cat.alias("length_category")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(_fake()).alias("fake"), F.count_if(_real()).alias("real")
    )
    return per.withColumn("fake_percentage", percent("fake", "total"))


LENGTH_CATEGORY_RATES_SQL = _g(
    f"""
SELECT length_category, count(*) AS total, count_if(label = 0) AS fake, count_if(label = 1) AS real,
  {sql_percent('count_if(label = 0)', 'count(*)')} AS fake_percentage
FROM (SELECT label, CASE WHEN text_length < 1000 THEN 'Short' WHEN text_length < 3000 THEN 'Medium' ELSE 'Long' END
        AS length_category FROM g)
GROUP BY length_category
"""
)


def longest_per_label(g: DataFrame, k: int = 10) -> DataFrame:
    """The k longest articles of each label, ranked, with a 100-character title preview.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the shuffle,
    so each label ships at most k rows per input partition.
    """
    w = Window.partitionBy("label").orderBy(
        F.col("text_length").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("subject").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
    )
    ranked = g.select("label", "subject", "title", "text_length", "year", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        _type_col(),
        F.col("rank").cast("int"),
        "subject",
        F.substring("title", 1, 100).alias("title_preview"),
        "text_length",
        "year",
    )


LONGEST_PER_LABEL_SQL = _g(
    """
SELECT CASE WHEN label = 0 THEN 'Fake' ELSE 'Real' END AS type, CAST(rank AS INTEGER) AS rank, subject,
  left(title, 100) AS title_preview, text_length, year
FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY text_length DESC NULLS LAST, title ASC NULLS LAST,
        subject ASC NULLS LAST, year ASC NULLS LAST) AS rank FROM g)
WHERE rank <= 10
"""
)

# ---------------------------------------------------------------- data quality


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def completeness(g: DataFrame) -> DataFrame:
    """Missing (null or empty) counts per column, zero-length texts, and the share of complete rows."""
    a = g.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(_missing(c)).alias(f"missing_{c}") for c in ("title", "text", "subject", "year", "month")],
        F.count_if(F.col("text_length") == 0).alias("zero_length_text"),
        F.count_if(_present("title") & _present("text") & _present("subject")).alias("_complete"),
    )
    return a.withColumn("data_completeness_pct", percent("_complete", "total_records")).drop("_complete")


COMPLETENESS_SQL = _g(
    f"""
SELECT total_records, missing_title, missing_text, missing_subject, missing_year, missing_month, zero_length_text,
  {sql_percent('complete', 'total_records')} AS data_completeness_pct
FROM (SELECT count(*) AS total_records,
  count_if(title IS NULL OR title = '') AS missing_title, count_if(text IS NULL OR text = '') AS missing_text,
  count_if(subject IS NULL OR subject = '') AS missing_subject, count_if(year IS NULL OR year = '') AS missing_year,
  count_if(month IS NULL OR month = '') AS missing_month, count_if(text_length = 0) AS zero_length_text,
  count_if(title <> '' AND text <> '' AND subject <> '') AS complete
  FROM g)
"""
)


def records_by_year(g: DataFrame) -> DataFrame:
    """Per year, newest first: record count and text-length minimum, maximum and mean."""
    per = (
        g.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("text_length").alias("min_length"),
            F.max("text_length").alias("max_length"),
            *_mean0("text_length"),
        )
    )
    return per.select(
        "year", "record_count", "min_length", "max_length", _mean_of("text_length", 0).alias("avg_length")
    ).orderBy(F.col("year").desc())


RECORDS_BY_YEAR_SQL = _g(
    f"""
SELECT year, count(*) AS record_count, min(text_length) AS min_length, max(text_length) AS max_length,
  {sql_round_ratio('sum(text_length)', 'count(text_length)', 0)} AS avg_length
FROM g WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC
"""
)

# Balance status by rounded share: within [low, high] inclusive is Balanced.
BALANCED_RANGE = (40, 60)


def label_balance(g: DataFrame) -> DataFrame:
    """Share per label and whether it is Balanced, Over-represented or Under-represented."""
    per = g.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    pct = percent(F.col("count"), F.sum("count").over(Window.partitionBy()))
    out = per.select("label", "count", pct.alias("percentage"))
    lo, hi = BALANCED_RANGE
    status = (
        F.when(F.col("percentage").between(lo, hi), F.lit("Balanced"))
        .when(F.col("percentage") > hi, F.lit("Over-represented"))
        .otherwise(F.lit("Under-represented"))
    )
    return out.withColumn("status", status)


LABEL_BALANCE_SQL = _g(
    f"""
SELECT label, count, percentage,
  CASE WHEN percentage BETWEEN 40 AND 60 THEN 'Balanced' WHEN percentage > 60 THEN 'Over-represented'
       ELSE 'Under-represented' END AS status
FROM (SELECT label, count, {sql_percent('count', 'total')} AS percentage
      FROM (SELECT label, count(*) AS count, sum(count(*)) OVER () AS total FROM g GROUP BY label))
"""
)


def duplicate_titles(g: DataFrame, k: int = 20) -> DataFrame:
    """The k most repeated titles with their distinct labels and subjects.

    Label and subject sets are bounded by their small vocabularies and are combined map-side,
    so a title shared by a third of the table is still one partial set per task.
    """
    per = g.groupBy("title").agg(
        F.count(F.lit(1)).alias("occurrence"),
        F.count_distinct("label").alias("different_labels"),
        F.array_join(F.sort_array(F.collect_set(F.col("label").cast("string"))), ", ").alias("labels"),
        F.sort_array(F.collect_set("subject")).alias("_subjects"),
    )
    subjects = F.when(F.size("_subjects") > 0, F.array_join("_subjects", ", "))
    return (
        per.where(F.col("occurrence") > 1)
        .select("title", "occurrence", "different_labels", "labels", subjects.alias("subjects"))
        .orderBy(F.col("occurrence").desc(), F.col("title").asc_nulls_last())
        .limit(k)
    )


DUPLICATE_TITLES_SQL = _g(
    """
SELECT title, count(*) AS occurrence, count(DISTINCT label) AS different_labels,
  array_to_string(list_sort(list(DISTINCT CAST(label AS VARCHAR))), ', ') AS labels,
  CASE WHEN count(subject) > 0 THEN array_to_string(list_sort(list(DISTINCT subject) FILTER (WHERE subject IS NOT NULL)), ', ')
  END AS subjects
FROM g GROUP BY title HAVING count(*) > 1
ORDER BY occurrence DESC, title ASC NULLS LAST LIMIT 20
"""
)

# ---------------------------------------------------------------- executive cards


def summary_card(g: DataFrame) -> DataFrame:
    """Four display strings: total articles, fake count with share, subjects, years."""
    a = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_fake()).alias("fake"),
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("year").alias("years"),
    )
    tenths = scaled_quotient("fake", "n", 1, scale=100)
    pct = F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string"))
    return a.select(
        F.concat(F.col("n").cast("string"), F.lit(" Total Articles")).alias("metric1"),
        F.concat(F.col("fake").cast("string"), F.lit(" Fake ("), pct, F.lit("%)")).alias("metric2"),
        F.concat(F.col("subjects").cast("string"), F.lit(" Subjects")).alias("metric3"),
        F.concat(F.col("years").cast("string"), F.lit(" Years")).alias("metric4"),
    )


SUMMARY_CARD_SQL = _g(
    f"""
SELECT CAST(n AS VARCHAR) || ' Total Articles' AS metric1,
  CAST(fake AS VARCHAR) || ' Fake (' || printf('%.1f', {sql_percent('fake', 'n', 1)}) || '%)' AS metric2,
  CAST(subjects AS VARCHAR) || ' Subjects' AS metric3, CAST(years AS VARCHAR) || ' Years' AS metric4
FROM (SELECT count(*) AS n, count_if(label = 0) AS fake, count(DISTINCT subject) AS subjects,
        count(DISTINCT year) AS years FROM g)
"""
)


def fake_rate(g: DataFrame) -> DataFrame:
    """One gauge value: percentage of fake articles (1 place); null on an empty table."""
    a = g.agg(F.count(F.lit(1)).alias("n"), F.count_if(_fake()).alias("fake"))
    return a.select(percent("fake", "n", 1).alias("fake_news_percentage"))


FAKE_RATE_SQL = _g(
    f"""
SELECT {sql_percent('count_if(label = 0)', 'count(*)', 1)} AS fake_news_percentage FROM g
"""
)


def trending_subjects(g: DataFrame, k: int = 10) -> DataFrame:
    """Top k subjects by article count in the latest year present, with fake counts."""
    latest = g.agg(F.max("year")).scalar()
    per = (
        g.where(F.col("year") == latest)
        .groupBy("subject")
        .agg(F.count(F.lit(1)).alias("article_count"), F.count_if(_fake()).alias("fake_count"))
    )
    return per.orderBy(F.col("article_count").desc(), F.col("subject").asc_nulls_last()).limit(k)


TRENDING_SUBJECTS_SQL = _g(
    """
SELECT subject, count(*) AS article_count, count_if(label = 0) AS fake_count
FROM g WHERE year = (SELECT max(year) FROM g)
GROUP BY subject ORDER BY article_count DESC, subject ASC NULLS LAST LIMIT 10
"""
)


def weekly_snapshot(g: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Weekly report row over the whole table: period label, totals, fake rate, coverage and mean length."""
    a = g.agg(
        F.count(F.lit(1)).alias("total_articles"),
        F.count_if(_fake()).alias("_fake"),
        F.count_distinct("subject").alias("subjects_covered"),
        *_mean0("text_length"),
        F.count_distinct("year_month").alias("active_periods"),
    )
    return a.select(
        F.concat(F.lit("Week of "), F.date_format(_as_of(as_of), "yyyy-MM-dd")).alias("period"),
        "total_articles",
        percent("_fake", "total_articles").alias("fake_rate"),
        "subjects_covered",
        _mean_of("text_length", 0).alias("avg_article_length"),
        "active_periods",
    )


WEEKLY_SNAPSHOT_SQL = _g(
    f"""
SELECT 'Week of ' || strftime(current_date, '%Y-%m-%d') AS period, count(*) AS total_articles,
  {sql_percent('count_if(label = 0)', 'count(*)')} AS fake_rate, count(DISTINCT subject) AS subjects_covered,
  {sql_round_ratio('sum(text_length)', 'count(text_length)', 0)} AS avg_article_length,
  count(DISTINCT year_month) AS active_periods
FROM g
"""
)

# ---------------------------------------------------------------- filters


def filter_articles(
    g: DataFrame,
    subject: str | None = None,
    year: str | None = None,
    label: int | None = None,
    year_from: str | None = None,
    year_to: str | None = None,
) -> DataFrame:
    """Rows matching the given filters (exact subject and year, label, inclusive year range)."""
    cond = F.lit(True)
    if subject is not None:
        cond = cond & (F.col("subject") == F.lit(subject))
    if year is not None:
        cond = cond & (F.col("year") == F.lit(str(year)))
    if label is not None:
        cond = cond & (F.col("label") == F.lit(int(label)))
    if year_from is not None:
        cond = cond & (F.col("year") >= F.lit(str(year_from)))
    if year_to is not None:
        cond = cond & (F.col("year") <= F.lit(str(year_to)))
    return g.where(F.coalesce(cond, F.lit(False)))


FILTER_ARTICLES_SQL = _g("SELECT * FROM g")


def filtered_summary(
    g: DataFrame, subject: str | None = None, year: str | None = None, label: int | None = None
) -> DataFrame:
    """Counts, fake and real per subject and year-month under optional filters."""
    kept = filter_articles(g, subject=subject, year=year, label=label)
    return kept.groupBy("subject", "year_month").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(_fake()).alias("fake"), F.count_if(_real()).alias("real")
    )


FILTERED_SUMMARY_SQL = _g(
    """
SELECT subject, year_month, count(*) AS count, count_if(label = 0) AS fake, count_if(label = 1) AS real
FROM g GROUP BY subject, year_month
"""
)
