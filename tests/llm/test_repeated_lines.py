import random

import numpy as np
import pytest

from veracity.llm import repeated_lines
from veracity.llm.repeated_lines import drop_similar_lines


def tokens(line):
    return frozenset("".join(c.lower() if c.isascii() else c for c in line).split())


def expected(rows, threshold):
    """Rows are (id, text) with unique ids."""
    seen, out = [], {}
    for number, text in sorted(rows, key=lambda r: r[0]):
        left, removed = [], 0
        for line in (text or "").split("\n"):
            t = tokens(line)
            if t and any(len(t & s) >= threshold * len(t | s) for s in seen):
                removed += 1
            else:
                left.append(line)
            if t:
                seen.append(t)
        out[number] = (removed, None if text is None else "\n".join(left))
    return out


def corpus():
    rng = random.Random(8)
    vocabulary = ["the", "of", "And", "é"] + [f"w{i}" for i in range(150)]
    pool = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 9, 12, 20, 45]))] for _ in range(60)]

    def line():
        t = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            change = rng.randrange(3)
            if change == 0:
                t[rng.randrange(len(t))] = rng.choice(vocabulary)
            elif change == 1:
                t.insert(rng.randrange(len(t) + 1), rng.choice(vocabulary))
            elif len(t) > 1:
                t.pop(rng.randrange(len(t)))
        rng.shuffle(t)
        return rng.choice([" ", "  ", "\t"]).join(t)

    rows = [(i - 20, "\n".join(line() for _ in range(rng.randrange(1, 8)))) for i in range(150)]
    return rows + [(500, None), (501, ""), (502, "\n\n"), (503, "x" * 5000), (504, "\n" + rows[0][1] + "\r\n"), (505, "new words here\n\nnew words here")]


def check(spark, rows, threshold=0.8):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string")
    got = {r.doc_id: (r.n_removed, r.text) for r in drop_similar_lines(docs, threshold).collect()}
    want = expected(rows, threshold)
    assert {k for k in want if got[k] != want[k]} == set()
    assert len(got) == len(want)


def test_equals_comparing_all_lines(spark):
    check(spark, corpus())


@pytest.mark.parametrize("threshold", [0.3, 0.6, 8 / 11, 0.73])
def test_other_thresholds(spark, threshold):
    rng = random.Random(5)
    lines = []
    for i in range(400):
        line = [f"{i}w{j}" for j in range(11)]
        lines += [" ".join(line), " ".join(rng.sample(line, 8))]
    check(spark, corpus() + [(1000 + i, line) for i, line in enumerate(lines)], threshold)


def test_impossible_thresholds(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for threshold in (0, 1.01, float("nan")):
        with pytest.raises(ValueError):
            drop_similar_lines(docs, threshold)


def test_common_entries_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "BLOCK", 3)
    check(spark, corpus())


def test_repeated_rows_and_other_ids(spark):
    docs = spark.createDataFrame([("a", "one two"), ("a", "one two"), (None, "three four"), ("b", None)], "doc_id string, text string")
    got = sorted((str(r.doc_id), r.n_removed, r.text) for r in drop_similar_lines(docs).collect())
    assert got == [("None", 0, "three four"), ("a", 0, "one two"), ("a", 1, ""), ("b", 0, None)]
    assert drop_similar_lines(docs.limit(0)).collect() == []


def test_words_with_like_hashes_are_different_words(spark):
    # two made-up words whose hashes begin with the same 39 bits
    docs = spark.createDataFrame([(1, "dfmkxekl"), (2, "uhjpksuc"), (3, "DFMKXEKL")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_similar_lines(docs).collect()} == {1: "dfmkxekl", 2: "uhjpksuc", 3: ""}


def test_every_two_lines_of_a_common_entry_meet(monkeypatch):
    monkeypatch.setattr(repeated_lines, "BLOCK", 4)
    for n in (1, 4, 5, 40):
        row, cell = repeated_lines.in_blocks(np.arange(n, dtype=np.uint64), np.full(n, n))
        cells = [set(cell[row == i].tolist()) for i in range(n)]
        assert all(a & b for a in cells for b in cells)
        assert np.unique(cell, return_counts=True)[1].max() <= 8


def test_similar_lines_are_always_plausible():
    rng = random.Random(4)
    for _ in range(300):
        one = sorted(rng.sample(range(10**6), rng.randrange(3, 60)))
        other = sorted(set(one) - set(rng.sample(one, len(one) // 10)) | set(rng.sample(range(10**6), len(one) // 12)))
        if len(set(one) & set(other)) < 0.8 * len(set(one) | set(other)):
            continue
        shared = rng.choice(sorted(set(one) & set(other)))
        sketch = [np.bitwise_xor.reduce(np.uint64(1) << (np.array(s, np.uint64) & np.uint64(63))) for s in (one, other)]
        position = np.array([one.index(shared), other.index(shared)])
        entry, size = np.array([7, 7], np.uint64), np.array([len(one), len(other)])
        assert repeated_lines.plausible(entry, size, position, np.array(sketch), 0.8).all()
