import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from veracity.llm.language_model import score_texts

TRAIN = ["the cat sat", "The cat ran\tfar", "a dog sat", "a dog sat", None, "É é"]
HELD_OUT = ["the cat sat", "the zebra sat", "", "dog dog dog", "cat", None, "a dog ran far away " * 50]
WEIGHT, DISCOUNT = 3.0, 0.75


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return ["<s>", *lower.split(), "</s>"]


def expected(text):
    counts = Counter()
    for t in map(tokens, TRAIN):
        for n in (1, 2, 3):
            counts.update(tuple(t[i : i + n]) for i in range(len(t) - n + 1) if n > 1 or i)
    total = sum(c for g, c in counts.items() if len(g) == 1)
    types = sum(len(g) == 1 for g in counts)
    history = lambda g: len(TRAIN) if g == ("<s>",) else counts[g]
    t, score = tokens(text), 0.0
    for i in range(1, len(t)):
        seen = counts[(t[i],)]
        p = (seen - DISCOUNT) / total if seen else DISCOUNT * types / total
        for n in (2, 3):
            if i >= n - 1:
                gram = tuple(t[i - n + 1 : i + 1])
                p = (counts[gram] + WEIGHT * p) / (history(gram[:-1]) + WEIGHT)
        score += math.log10(p)
    base = sum(math.log10((counts[(w,)] + 1) / (total + types + 1)) for w in t[1:])
    return len(t) - 1, sum(counts[(w,)] > 0 for w in t[1:]), total, base, score


def test_equals_counting_by_hand(spark):
    texts = [*TRAIN, *HELD_OUT]
    docs = spark.createDataFrame([(i, t, i < len(TRAIN), 0.5) for i, t in enumerate(texts)], "doc_id long, text string, known boolean, score double")
    got = {r.doc_id: r for r in score_texts(docs, F.col("known"), weight=WEIGHT, discount=DISCOUNT).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, known, total, base, score = expected(text)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.training) == (n, known, total, i < len(TRAIN))
        assert r.log_counts - n * math.log10(total + r.train_types + 1) == pytest.approx(base)
        assert r.score == pytest.approx(score)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.score for r in score_texts(docs, F.lit(None).cast("boolean")).collect()] == [0.0]
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
