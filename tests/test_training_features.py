"""Training rows, the exact split and the text features against reference SQL and brute force."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tests.compare import assert_frames_match, duck
from veracity.functions.text import RATIO_CHARACTERS, readability, surface_features
from veracity.operators import features as feat
from veracity.operators.split import stratified_split, training_rows
from veracity.plans import training as jobs
from veracity.plans.dashboards import articles

CASES = [
    ("training_rows", jobs.TRAINING_ROWS_SQL),
    ("stratified_split", jobs.STRATIFIED_SPLIT_SQL),
    ("split_summary", jobs.SPLIT_SUMMARY_SQL),
    ("handcrafted_features", jobs.HANDCRAFTED_FEATURES_SQL),
    ("readability_scores", jobs.READABILITY_SCORES_SQL),
    ("fit_vocabulary", jobs.FIT_VOCABULARY_SQL),
    ("standardize_features", jobs.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, which):
    root = str(data_root / which)
    assert_frames_match(getattr(jobs, name)(spark, root), duck(sql, root), places=6)


def test_split_sizes_are_exact_and_independent_of_partitioning(spark, odd_root):
    rows = training_rows(articles(spark, odd_root))
    a = stratified_split(rows.repartition(3))
    b = stratified_split(rows.repartition(11))
    key = ["row_id", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    for lab in (0, 1):
        n = rows.where(f"label = {lab}").count()
        test = math.ceil(0.2 * n - 1e-9)
        val = math.ceil(0.25 * (n - test) - 1e-9)
        got = {r.split: r["count"] for r in a.where(f"label = {lab}").groupBy("split").count().collect()}
        assert got.get("test", 0) == test and got.get("validation", 0) == val and got.get("train", 0) == n - test - val


def _brute_surface(x: str) -> list:
    ws = set(" \t\n\x0b\x0c\r\x85\x1c\x1d\x1e\x1f") | {chr(c) for c in range(0x10000) if chr(c).isspace()}
    words = [w for w in re.split("[" + re.escape("".join(sorted(ws))) + "]+", x) if w]
    n = len(x)
    out = [n, len(words), (sum(map(len, words)) / len(words)) if words else 0.0, x.count("."), sum(ch.isupper() for ch in x)]
    return out + [x.count(ch) / (n + 1) for ch, _ in RATIO_CHARACTERS]


def test_surface_features_on_awkward_text(spark):
    # Made-up texts: no-break and ideographic spaces, information separators, emoji, accents,
    # each counted character, and blank content.
    texts = [
        "Élan  vital NBSP　ideo\x1cSEP\x1fx 😀 naïve!?.,;:\"([\\|$%&*@#^~`",
        "   ",
        "",
        "ONE.two..THREE...",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    got = df.select("content", *surface_features("content")).collect()
    for row in got:
        want = _brute_surface(row.content)
        have = list(row)[1:]
        for a, b in zip(have, want):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (row.content, have, want)


def _brute_readability(x: str) -> float:
    words = re.findall(r"[^\W\d_'-]*(?:[^\W\d_]|['-])+", x)
    words = re.findall(r"(?:[^\W\d_]|['-])+", x)
    if not words:
        return 0.0
    sentences = max(1, len(re.findall(r"[.!?]+", x)))
    syl = 0
    for w in words:
        g = len(re.findall(r"[aeiouy]+", w.lower()))
        syl += max(1, g - (1 if w.lower().endswith("e") and g > 1 else 0))
    return 206.835 - 1.015 * len(words) / sentences - 84.6 * syl / len(words)


def test_readability_follows_the_vowel_group_rule(spark):
    texts = ["The cat sat on the mat. It was happy!", "Make free time; rhythm-and-blues isn't late", "12 34 !!", ""]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    for row in df.select("content", readability("content")).collect():
        assert math.isclose(row.readability, _brute_readability(row.content), rel_tol=1e-12, abs_tol=1e-12)


def test_tfidf_and_svd_match_numpy(spark, sf001):
    s = jobs.split(spark, sf001)
    train = s.where("split = 'train'")
    vocab = feat.fit_vocabulary(train, max_features=300)
    n = train.count()
    model = feat.tfidf_model(vocab, n)
    t = model.transform(train).select("row_id", "content", "tfidf")
    rows = t.select("content", vector_to_array("tfidf").alias("x")).collect()
    terms = {r.term: (r.term_index, r.doc_freq) for r in vocab.collect()}
    tok = re.compile(r"[^\W]{2,}", re.UNICODE)
    for r in rows[:25]:
        toks = [w for w in tok.findall(r.content.lower())]
        allterms = toks + [a + " " + b for a, b in zip(toks, toks[1:])]
        x = np.zeros(len(terms))
        for term in allterms:
            if term in terms:
                i, df = terms[term]
                x[i] += math.log((1 + n) / (1 + df)) + 1
        if np.linalg.norm(x) > 0:
            x /= np.linalg.norm(x)
        assert np.allclose(x, np.array(r.x), atol=1e-9)
    xmat = np.array([r.x for r in rows])
    proj = feat.fit_svd(t, k=40)
    got = np.array([r.svd for r in proj.transform(t).select("content", "svd").orderBy("content").collect()])
    ordered = np.array([r.x for r in sorted(rows, key=lambda r: r.content)])
    _, sv, vt = np.linalg.svd(xmat, full_matrices=False)
    v = vt[:40].T
    v *= np.sign(v[np.argmax(np.abs(v), axis=0), np.arange(40)])
    want = ordered @ v
    distinct = np.r_[True, np.abs(np.diff(sv[:41])) > 1e-8 * sv[0]][:40] & (np.abs(np.diff(sv[:41])) > 1e-8 * sv[0])
    norms = np.linalg.norm(ordered, axis=1, keepdims=True)
    err = np.abs(got[:, distinct] - want[:, distinct]) / np.maximum(norms, 1e-12)
    assert err.max() < 1e-6


def test_eigenvectors_of_close_eigenvalues_come_from_one_decomposition(monkeypatch):
    rng = np.random.default_rng(5)
    q, _ = np.linalg.qr(rng.standard_normal((60, 60)))
    values = np.linspace(2.0, 1.0, 60)
    matrix = (q * values) @ q.T
    calls, eigh = [], np.linalg.eigh
    monkeypatch.setattr(np.linalg, "eigh", lambda x: calls.append(len(x)) or eigh(x))
    got, vectors = feat.top_eigenvectors((matrix + matrix.T) / 2, 7)
    np.testing.assert_allclose(got, values[:7], rtol=1e-12)
    np.testing.assert_allclose(np.abs((vectors * q[:, :7]).sum(axis=0)), 1.0, rtol=1e-9)
    assert calls == [60]
