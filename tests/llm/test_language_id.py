import random

import numpy as np
from pyspark.sql import functions as F

from veracity.llm.language_id import codewords, fit, identify

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "ein", "ung", "ach"], "cc": ["éle", "oux", "que", "tre"], "dd": ["ción", "aña", "oso", "ue"], "ee": ["ый", "ов", "ени", "ка"]}


def text(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n))


def test_codewords_keep_their_distance():
    for n in range(2, 20):
        code = codewords(n)
        assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) * 2 == code.shape[1]


def test_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.randrange(3, 60)), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    rows += [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 --- ²", None), (1003, text(rng, "cc", 9).upper() + " 77!!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string")
    coder = fit(docs.where("doc_id % 3 > 0"), F.col("language"))
    got = {r.doc_id: r for r in identify(docs, coder).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0 and r[0] < 1000]
    assert np.mean([got[i].language == lang for i, _, lang in held_out]) > 0.98
    assert [got[i].language for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "cc"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_mixed_text_is_ambiguous(spark):
    rng = random.Random(5)
    learned = spark.createDataFrame([(text(rng, lang, 50), lang) for lang in ("aa", "bb") for _ in range(20)], "text string, language string")
    a, b = (" ".join([SYLLABLES[lang][i % 4] * 2 for i in range(40)]) for lang in ("aa", "bb"))
    docs = spark.createDataFrame([(1, a), (2, b), (3, a + " " + b[: len(a)])], "doc_id long, text string")
    got = {r.doc_id: r for r in identify(docs, fit(learned, F.col("language"))).collect()}
    assert not got[1].ambiguous and not got[2].ambiguous
    assert got[3].score < min(got[1].score, got[2].score)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, language string")
    assert [r.language for r in identify(docs, fit(docs, F.col("language"))).collect()] == ["und"]
    assert identify(docs.limit(0), fit(docs, F.col("language"))).collect() == []
