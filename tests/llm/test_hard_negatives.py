import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from veracity.llm import hard_negatives as module
from veracity.llm.hard_negatives import embedding_negatives, hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def expected(rows, scale=256, positives=5, negatives=5):
    """All scores, one by one."""
    rows = {r[0]: r for r in sorted(rows, key=lambda r: (r[0] is None, r[0]), reverse=True) if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])}
    whole = {i: [math.floor(scale * float(np.float32(x))) for x in r[1]] for i, r in rows.items()}
    out = []
    for a in (i for i in rows if i % 100 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in rows if i != a)
        for score, p in [(-s, i) for s, i in ranked if rows[i][2] == rows[a][2]][:positives]:
            near = [(i, -s) for s, i in ranked if rows[i][2] != rows[a][2] and 80 * score <= -100 * s <= 100 * score]
            out += [(a, p, rank, i, score, s) for rank, (i, s) in enumerate(near[:negatives], 1)]
    return sorted(out)


def made(n, width=8, seed=1):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    return [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], rng.randrange(3), "x") for i in range(n)]


def test_equals_comparing_all_pairs(spark, monkeypatch):
    rows = made(700)
    rows += [(1000 + i, rows[i % 5][1], i % 3, None) for i in range(90)]  # ties
    rows += [(2000, None, 1, "x"), (2001, [1.0, None] * 4, 1, "x"), (2002, [math.nan] * 8, 1, "x"), (2003, [math.inf] * 8, 2, "x"), (2004, [1.0] * 8, None, "x"), (None, [1.0] * 8, 1, "x"), (2100, [0.0] * 8, 1, "x"), (2200, [1.0], 1, "x")]
    for frame in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows * 2, SCHEMA)):  # repeated rows count once
        got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 100 == 0).collect()]
        assert sorted(got) == expected(rows)
    monkeypatch.setattr(module, "BLOCK", 3)  # many blocks of anchors and of rows
    monkeypatch.setattr(module, "SCORES", 10)
    small = spark.createDataFrame(rows[:20] + rows[100:101] + rows[200:201] + rows[300:301] + rows[400:401], SCHEMA)
    got = [tuple(r) for r in hard_negatives(small, F.col("vec_id") % 100 == 0).collect()]
    assert sorted(got) == expected(rows[:20] + rows[100:101] + rows[200:201] + rows[300:301] + rows[400:401])


def test_empty_tables(spark):
    rows = spark.createDataFrame(made(50), SCHEMA)
    assert hard_negatives(rows.limit(0), F.col("vec_id") % 100 == 0).collect() == []
    assert hard_negatives(rows, F.col("vec_id") < 0).collect() == []
    assert hard_negatives(spark.createDataFrame([(0, [], 1, "x"), (1, [], 1, "x")], SCHEMA), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("size", [1, 100, 30_000, 1 << 22])
def test_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (7, 9)), rng.integers(-size, size + 1, (23, 9))
    a[0], b[0] = size, -size
    assert (packed_scores(a, b) == a @ b.T).all()
    assert (packed_scores(-np.abs(a), np.abs(b)) == -np.abs(a) @ np.abs(b).T).all()
    with pytest.raises(ValueError):
        packed_scores(a << 30, b << 30)


def test_labels_of_each_seventh_row_move_on(spark, tmp_path):
    rows = [(i, x, label * 9 % 10, s) for i, x, label, s in made(300)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = [(i, x, (label + 1) % 10 if i % 7 == 0 else label, s) for i, x, label, s in rows]
    assert sorted(map(tuple, embedding_negatives(spark, str(tmp_path)).collect())) == expected(moved)
