"""Score evaluation and model comparison match their reference SQL; edge cases hold."""

from __future__ import annotations

import math

import pytest
from veracity.operators import evaluate as v


SCHEMA = "score_id long, model string, split string, item_id long, label int, probability_real double"


def _brute_auc(rows):
    pos = [p for lab, p in rows if lab == 1]
    neg = [p for lab, p in rows if lab == 0]
    won = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return won / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties_and_bucket_edges(spark):
    # Scores on bucket edges, ties across classes, exact 0 and 1.
    pts = [(1, 0.5), (0, 0.5), (1, 0.2), (0, 0.8), (1, 1.0), (0, 0.0), (1, 0.4), (0, 0.4), (1, 0.6), (0, 0.6), (1, 0.6)]
    rows = [(i, "m", "test", i, lab, p) for i, (lab, p) in enumerate(pts)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = v.roc_auc(v.scored_rows(df)).collect()[0]
    assert math.isclose(got.auc, _brute_auc(pts), rel_tol=1e-12)
    # A tiny bucket count forces many scores into one bucket; the result must not change.
    ladder_small = v.score_ladder(v.scored_rows(df), buckets=2)
    won = ladder_small.selectExpr("sum(pos * (neg_below + 0.5 * neg)) AS w").collect()[0].w
    assert math.isclose(won / (6 * 5), _brute_auc(pts), rel_tol=1e-12)


def test_auc_is_null_for_one_class_and_duplicates_count_once(spark):
    rows = [(1, "m", "train", 1, 1, 0.3), (1, "m", "train", 1, 1, 0.3), (2, "m", "train", 2, 1, 0.9)]
    rows += [(3, "m", "train", 3, None, 0.5), (4, "m", "train", 4, 0, float("nan")), (5, "m", "probe", 5, 0, 0.1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = v.roc_auc(v.scored_rows(df)).collect()[0]
    assert (got.positives, got.negatives, got.auc) == (2, 0, None)
    acc = v.accuracy(v.scored_rows(df)).collect()[0]
    assert acc.rows == 2 and math.isclose(acc.accuracy, 0.5)
