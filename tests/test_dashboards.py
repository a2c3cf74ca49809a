"""Every dashboard query matches its reference SQL on the sample and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_frames_match, duck
from veracity.operators import dashboards as q
from veracity.plans import dashboards as jobs

CASES = [
    ("overview", q.OVERVIEW_SQL),
    ("label_distribution", q.LABEL_DISTRIBUTION_SQL),
    ("daily_summary", q.DAILY_SUMMARY_SQL),
    ("subject_distribution", q.SUBJECT_DISTRIBUTION_SQL),
    ("subject_by_label", q.SUBJECT_BY_LABEL_SQL),
    ("top_fake_subjects", q.TOP_FAKE_SUBJECTS_SQL),
    ("subject_lengths", q.SUBJECT_LENGTHS_SQL),
    ("by_year", q.BY_YEAR_SQL),
    ("by_month", q.BY_MONTH_SQL),
    ("monthly_series", q.MONTHLY_SERIES_SQL),
    ("recent_months", q.RECENT_MONTHS_SQL),
    ("yearly_growth", q.YEARLY_GROWTH_SQL),
    ("text_length_by_label", q.TEXT_LENGTH_BY_LABEL_SQL),
    ("length_buckets", q.LENGTH_BUCKETS_SQL),
    ("title_length_by_label", q.TITLE_LENGTH_BY_LABEL_SQL),
    ("long_outliers", q.LONG_OUTLIERS_SQL),
    ("short_outliers", q.SHORT_OUTLIERS_SQL),
    ("subject_year_matrix", q.SUBJECT_YEAR_MATRIX_SQL),
    ("period_risk", q.PERIOD_RISK_SQL),
    ("subject_diversity", q.SUBJECT_DIVERSITY_SQL),
    ("length_category_rates", q.LENGTH_CATEGORY_RATES_SQL),
    ("longest_per_label", q.LONGEST_PER_LABEL_SQL),
    ("completeness", q.COMPLETENESS_SQL),
    ("records_by_year", q.RECORDS_BY_YEAR_SQL),
    ("label_balance", q.LABEL_BALANCE_SQL),
    ("duplicate_titles", q.DUPLICATE_TITLES_SQL),
    ("summary_card", q.SUMMARY_CARD_SQL),
    ("fake_rate", q.FAKE_RATE_SQL),
    ("trending_subjects", q.TRENDING_SUBJECTS_SQL),
    ("weekly_snapshot", q.WEEKLY_SNAPSHOT_SQL),
    ("filter_articles", q.FILTER_ARTICLES_SQL),
    ("filtered_summary", q.FILTERED_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_dashboard_matches_reference_sql(spark, data_root, name, sql, which):
    root = str(data_root / which)
    assert_frames_match(getattr(jobs, name)(spark, root), duck(sql, root))


ROWS = [("Politics", "2016", 0), ("Politics", "2017", 1), ("World", "2017", 0), ("World", "2018", 1), (None, "2017", 1), ("World", None, 0)]
FILTERS = [
    ({"subject": "World"}, [2, 3, 5]),
    ({"year": "2017"}, [1, 2, 4]),
    ({"label": 0}, [0, 2, 5]),
    ({"year_from": "2017", "year_to": "2018"}, [1, 2, 3, 4]),
    ({"year_from": "2018"}, [3]),
    ({"year_to": "2016"}, [0]),
    ({"subject": "Politics", "year": 2017, "label": 1}, [1]),
    ({"subject": "Sports"}, []),
    ({}, [0, 1, 2, 3, 4, 5]),
]


@pytest.fixture(scope="module")
def filterable(spark):
    rows = [(i, s, y, y and f"{y}-0{i + 1}", label) for i, (s, y, label) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "i int, subject string, year string, year_month string, label int").persist()


@pytest.mark.parametrize("filters, kept", FILTERS)
def test_filters(filterable, filters, kept):
    assert sorted(r.i for r in q.filter_articles(filterable, **filters).collect()) == kept


def test_filtered_summary_counts_the_matching_rows(filterable):
    got = {tuple(r) for r in q.filtered_summary(filterable, year="2017").collect()}
    assert got == {("Politics", "2017-02", 1, 0, 1), ("World", "2017-03", 1, 1, 0), (None, "2017-05", 1, 0, 1)}
    assert {tuple(r) for r in q.filtered_summary(filterable, subject="World", label=1).collect()} == {("World", "2018-04", 1, 0, 1)}
