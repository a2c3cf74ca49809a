"""Exploratory statistics match their reference SQL; p-values and approximations obey their laws."""

from __future__ import annotations

import math

import pytest

from tests.compare import assert_frames_match, duck
from veracity.functions.distributions import chi_square_upper, student_t_two_sided
from veracity.operators import explore as e
from veracity.operators.clean import SILVER_SQL
from veracity.plans import explore as jobs

CASES = [
    ("table_overview", e.TABLE_OVERVIEW_SQL),
    ("add_text_measures", e.ADD_TEXT_MEASURES_SQL),
    ("describe_numeric", e.DESCRIBE_NUMERIC_SQL),
    ("describe_strings", e.DESCRIBE_STRINGS_SQL),
    ("missing_values", e.MISSING_VALUES_SQL),
    ("duplicate_report", e.DUPLICATE_REPORT_SQL),
    ("class_balance", e.CLASS_BALANCE_SQL),
    ("stats_by_label", e.STATS_BY_LABEL_SQL),
    ("length_histogram", e.LENGTH_HISTOGRAM_SQL),
    ("box_stats", e.BOX_STATS_SQL),
    ("length_density", e.LENGTH_DENSITY_SQL),
    ("value_counts", e.VALUE_COUNTS_SQL),
    ("label_crosstab", e.LABEL_CROSSTAB_SQL),
    ("month_profile", e.MONTH_PROFILE_SQL),
    ("label_time_series", e.LABEL_TIME_SERIES_SQL),
    ("top_words", e.TOP_WORDS_SQL),
    ("word_weights", e.WORD_WEIGHTS_SQL),
    ("correlation_matrix", e.CORRELATION_MATRIX_SQL),
    ("label_correlations", e.LABEL_CORRELATIONS_SQL),
    ("key_findings", e.KEY_FINDINGS_SQL),
    ("column_profile", e.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_statistic_matches_reference_sql(spark, data_root, name, sql, which):
    root = str(data_root / which)
    assert_frames_match(getattr(jobs, name)(spark, root), duck(sql, root))


def test_t_and_chi_square_tail_probabilities_match_published_tables():
    # Two-sided critical values of Student's t and upper critical values of chi-square.
    assert math.isclose(student_t_two_sided(2.228, 10), 0.05, abs_tol=2e-4)
    assert math.isclose(student_t_two_sided(1.96, 1e7), 0.05, abs_tol=2e-4)
    assert math.isclose(student_t_two_sided(0.0, 5), 1.0, abs_tol=1e-12)
    assert math.isclose(chi_square_upper(3.841, 1), 0.05, abs_tol=2e-4)
    assert math.isclose(chi_square_upper(18.307, 10), 0.05, abs_tol=2e-4)
    assert math.isclose(chi_square_upper(0.0, 3), 1.0, abs_tol=1e-12)


def test_t_test_statistic_matches_pooled_formula(spark, sf001):
    sql = f"""
    WITH m AS ({e.RAW_MEASURES_SQL}), s AS (
      SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
        avg(text_length) FILTER (WHERE label = 0) AS m0, avg(text_length) FILTER (WHERE label = 1) AS m1,
        var_samp(text_length) FILTER (WHERE label = 0) AS v0, var_samp(text_length) FILTER (WHERE label = 1) AS v1 FROM m)
    SELECT (m0 - m1) / sqrt(((n0 - 1) * v0 + (n1 - 1) * v1) / (n0 + n1 - 2) * (1.0 / n0 + 1.0 / n1)) AS t,
      n0 + n1 - 2 AS dof FROM s
    """
    want = duck(sql, sf001).iloc[0]
    got = jobs.length_t_test(spark, sf001).where("measure = 'text_length'").collect()[0]
    assert math.isclose(got.t_statistic, want.t, rel_tol=1e-9)
    assert got.dof == want.dof
    assert math.isclose(got.p_value, student_t_two_sided(want.t, want.dof), rel_tol=1e-9)
    assert got.significant == (got.p_value < 0.05)


def test_chi_square_with_yates_on_a_two_by_two_table(spark):
    # 2 x 2 table: a: 10 fake / 20 real, b: 30 fake / 5 real.
    rows = [("t", "x", "a", "d", 0)] * 10 + [("t", "x", "a", "d", 1)] * 20
    rows += [("t", "x", "b", "d", 0)] * 30 + [("t", "x", "b", "d", 1)] * 5 + [("t", "x", None, "d", 1)] * 7
    r = spark.createDataFrame(rows, "title string, text string, subject string, date string, label int")
    got = e.subject_chi_square(r).collect()[0]
    o = [[10, 20], [30, 5]]
    n = 65
    rt, ct = [30, 35], [40, 25]
    stat = sum((abs(o[i][j] - rt[i] * ct[j] / n) - 0.5) ** 2 / (rt[i] * ct[j] / n) for i in range(2) for j in range(2))
    assert got.dof == 1
    assert math.isclose(got.statistic, stat, rel_tol=1e-9)
    assert math.isclose(got.p_value, chi_square_upper(stat, 1), rel_tol=1e-9)


def test_chi_square_counts_empty_cells(spark):
    rows = [("t", "x", "a", "d", 0)] * 4 + [("t", "x", "b", "d", 1)] * 3 + [("t", "x", "c", "d", 0)] * 2
    rows += [("t", "x", "c", "d", 1)] * 2
    r = spark.createDataFrame(rows, "title string, text string, subject string, date string, label int")
    got = e.subject_chi_square(r).collect()[0]
    o = {"a": [4, 0], "b": [0, 3], "c": [2, 2]}
    n = 11
    ct = [6, 5]
    stat = sum((o[s][j] - sum(o[s]) * ct[j] / n) ** 2 / (sum(o[s]) * ct[j] / n) for s in o for j in range(2))
    assert got.dof == 2
    assert math.isclose(got.statistic, stat, rel_tol=1e-9)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.feed, r.column): r.approx_distinct for r in jobs.approx_distinct_counts(spark, sf001).collect()}
    for feed, table in (("fake", "fake_articles"), ("true", "true_articles")):
        for col in ("title", "text", "subject", "date"):
            exact = duck(f"SELECT count(DISTINCT {col}) AS n FROM {table}", sf001).n[0]
            assert abs(got[(feed, col)] - exact) <= 0.05 * exact


def test_approx_quantiles_within_rank_error(spark, sf001):
    lengths = duck(f"SELECT label, text_length FROM ({SILVER_SQL}) WHERE text_length IS NOT NULL", sf001)
    for row in jobs.approx_length_quantiles(spark, sf001).collect():
        vals = sorted(lengths[lengths.label == row.label].text_length.tolist())
        n = len(vals)
        assert row.n == n
        target = math.ceil(row.p * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == row.value]
        assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1e-9
