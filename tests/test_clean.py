"""Cleaning rules on hand-written rows: dates, subjects, dedup, lengths, and empty tables."""

from __future__ import annotations

import datetime as dt

import pytest

from veracity.functions.dates import parse_date
from veracity.functions.numeric import percent, round_ratio
from veracity.functions.subjects import map_subject
from veracity.operators import dashboards as q
from veracity.operators.clean import build_silver
from veracity.schemas import RAW_ARTICLE

DATE_CASES = [
    ("Dec 4, 2017", dt.datetime(2017, 12, 4)),
    ("dec 4, 2017", dt.datetime(2017, 12, 4)),
    ("December 31, 2017 ", dt.datetime(2017, 12, 31)),
    ("2016-03-07", dt.datetime(2016, 3, 7)),
    ("2016-03-07 10:11:12", dt.datetime(2016, 3, 7)),
    ("03/04/2017", dt.datetime(2017, 4, 3)),
    ("3/4/2017", dt.datetime(2017, 4, 3)),
    ("12/25/2016", dt.datetime(2016, 12, 25)),
    ("03-04-2017", dt.datetime(2017, 3, 4)),
    ("12-25-2016", dt.datetime(2016, 12, 25)),
    ("19-Feb-18", dt.datetime(2018, 2, 19)),
    ("19-Feb-70", dt.datetime(1970, 2, 19)),
    ("1-Jan-46", dt.datetime(2046, 1, 1)),
    ("1-Jan-47", dt.datetime(1947, 1, 1)),
    ("19-Feb-2018", dt.datetime(2018, 2, 19)),
    (" May 5, 2016", None),
    ("Feb 30, 2017", None),
    ("Sept 4, 2017", None),
    ("Oct 2016", None),
    ("https://example.com/2017/12/04", None),
    ("", None),
    ("3/4/17", None),
    ("12/4/20171", None),
    (None, None),
]


def test_date_formats(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [want for _, want in DATE_CASES]


def test_subject_mapping_is_exact_and_passes_unknowns_through(spark):
    raw = ["Government News", "politics", "politicsNews", "left-news", "worldnews", "Middle-east", "US_News", "News"]
    raw += ["POLITICS", " News", "Science", None]
    want = ["Politics"] * 4 + ["World"] * 2 + ["US", "General", "POLITICS", " News", "Science", None]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    assert [r.m for r in df.select(map_subject("s").alias("m")).collect()] == want


def test_silver_dedups_per_label_and_keeps_text_verbatim(spark):
    # Made-up feed rows: an exact repeat, the same row in both feeds, rows equal only after parsing.
    fake = [("T", " padded text ", "News", "Dec 4, 2017"), ("T", " padded text ", "News", "Dec 4, 2017"), ("S", None, None, None)]
    real = [("T", " padded text ", "News", "Dec 4, 2017"), ("U", "x", "worldnews", "2017-12-04"), ("U", "x", "worldnews", "12-04-2017")]
    silver = build_silver(spark.createDataFrame(fake, RAW_ARTICLE), spark.createDataFrame(real, RAW_ARTICLE))
    rows = sorted((r.title, r.text, r.subject, r.label, r.year_month, r.text_length) for r in silver.collect())
    assert rows == sorted(
        [
            ("T", " padded text ", "General", 0, "2017-12", 13),
            ("S", None, None, 0, None, None),
            ("T", " padded text ", "General", 1, "2017-12", 13),
            ("U", "x", "World", 1, "2017-12", 1),
            ("U", "x", "World", 1, "2017-12", 1),
        ],
        key=str,
    )


@pytest.mark.parametrize(
    "num,den,places,scale,want",
    [(1, 3, 2, 100, 33.33), (2, 3, 2, 100, 66.67), (1005, 1000, 2, 1, 1.01), (1, 8, 2, 100, 12.5), (-1, 8, 1, 100, -12.5), (1, 0, 2, 100, None)],
)
def test_exact_rounding_half_away_from_zero(spark, num, den, places, scale, want):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(round_ratio("a", "b", places, scale).alias("r")).first().r == want


def test_percentages_at_the_risk_edges(spark):
    df = spark.createDataFrame([(6, 10), (4, 10), (2, 3)], "a long, b long")
    assert [r.p for r in df.select(percent("a", "b").alias("p")).collect()] == [60.0, 40.0, 66.67]


def test_dashboards_on_an_empty_table(spark):
    empty = build_silver(spark.createDataFrame([], RAW_ARTICLE), spark.createDataFrame([], RAW_ARTICLE))
    o = q.overview(empty).first()
    assert (o.total_articles, o.fake_news_count, o.fake_percentage, o.avg_text_length) == (0, 0, None, None)
    assert q.fake_rate(empty).first().fake_news_percentage is None
    assert q.completeness(empty).first().data_completeness_pct is None
    assert q.length_buckets(empty).count() == 0
    d = q.daily_summary(empty, as_of="2026-12-31").first()
    assert (d.report_date, d.total_records, d.avg_article_length) == (dt.date(2026, 12, 31), 0, None)
