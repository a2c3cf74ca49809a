import random
import re

from veracity.llm import benchmark_overlap
from veracity.llm.benchmark_overlap import find_benchmark_passages


def split(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, size):
    t, hit, found = split(text), set(), set()
    for name, item in items:
        w = split(item)
        for window in [w[i : i + size] for i in range(len(w) - size + 1)] or ([w] if w else []):
            for i in range(len(t) - len(window) + 1):
                if t[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= set() if name is None else {str(name)}
    return len(t), sorted(hit), sorted(found)


def rows(spark):
    rng = random.Random(2)
    vocabulary = ["a", "b", "é", "the", "x1", "longerword", "日本"]
    text = lambda n: "".join(rng.choice(vocabulary).upper() + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 5, 9]))) for i in range(30)] + [(None, text(6)), (3, text(7)), (99, None), (98, "!"), (4, "a")]
    items += [(1000 + i, items[5][1]) for i in range(2)]
    texts = [text(rng.randrange(60)) for _ in range(200)] + [None, "", "...", "a", "é" * 2000, items[7][1], items[7][1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    return texts, items, docs, spark.createDataFrame(items, "item_id long, text string")


def compare(found, texts, items):
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        hit = sorted(a + k for a, n in got[i].hit_spans for k in range(n))
        assert (got[i].n_words, hit, got[i].items) == expected(text, items, 4), text


def test_equals_comparing_all_positions(spark):
    texts, items, docs, benchmark = rows(spark)
    compare(find_benchmark_passages(docs, benchmark, size=4), texts, items)


def test_large_test_sets_take_several_passes(spark, monkeypatch):
    texts, items, docs, benchmark = rows(spark)
    monkeypatch.setattr(benchmark_overlap, "PASS_BYTES", 300)
    compare(find_benchmark_passages(docs, benchmark, size=4), texts, items)


def test_no_rows(spark):
    _, _, docs, benchmark = rows(spark)
    assert find_benchmark_passages(docs.limit(0), benchmark).collect() == []
    assert {r.n_words > 0 and bool(r.items) for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()} == {False}
