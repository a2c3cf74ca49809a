import random

import numpy as np
import pytest

from veracity.llm.toxicity import DECAY, SPAN, bounded, fit_toxicity, score_toxicity, subsequences

# invented insults and prose, made up for the test
INSULTS = ["grumbold", "snirfle", "wozzlek", "plimpont", "drakkish"]


def prose(rng, n):
    return [("".join(rng.choices(["ka", "lo", "mi", "tu", "ren", "ós"], k=rng.randrange(1, 4)))) for _ in range(n)]


def rows(rng, n):
    out = []
    for i in range(n):
        words = prose(rng, rng.randrange(5, 60))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "!", ","])
        out.append((i, " ".join(words), int(i % 4 == 0)))
    return out


def brute_kernel(a, b):
    def weights(word):
        out = {}
        for i in range(len(word)):
            for k in range(i + 2, min(i + SPAN, len(word))):
                for j in range(i + 1, k):
                    key = word[i] + word[j] + word[k]
                    out[key] = out.get(key, 0) + DECAY ** (k - i + 1)
        return out

    x, y = weights(f"^{a}$"), weights(f"^{b}$")
    return sum(v * y.get(k, 0) for k, v in x.items()) / (sum(v * v for v in x.values()) * sum(v * v for v in y.values())) ** 0.5


def test_kernel_equals_listing_subsequences():
    for a, b in [("idle", "idol"), ("aaaaa", "aaba"), ("ós", "ósó"), ("x", "xyz"), ("banana", "bandana")]:
        owner, key, weight = subsequences(bounded([a, b]))
        x, y = (dict(zip(key[owner == i].tolist(), weight[owner == i])) for i in (0, 1))
        assert sum(v * y.get(k, 0) for k, v in x.items()) == pytest.approx(brute_kernel(a, b))


def test_held_out_texts_and_disguises(spark):
    rng = random.Random(6)
    data = rows(rng, 800)
    docs = [(i, t, "x") for i, t, _ in data]
    clean = " ".join(prose(rng, 20))
    docs += [(9000 + i, f"{clean} {w}", "x") for i, w in enumerate(["grum-bold", "s n i r f l e", "wozz*lek!!", "plimpoont", "DRAKKISH###", ""])]
    docs += [(9100, None, "x"), (9101, "", "x"), (9102, "?" * 5000, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, t) for i, _, t in data[:500]] + [(1, None), (None, 1), (77777, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert np.mean([(got[i] >= 0.3) == bool(t) for i, _, t in data[500:]]) > 0.97
    assert all(got[9000 + i] >= 0.3 for i in range(5))
    assert max(got[i] for i in (9005, 9100, 9101, 9102)) < 0.3


def test_without_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert len({r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}) == 1
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels.limit(0))).collect() == []
