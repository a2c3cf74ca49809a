import random
import re
from itertools import combinations

import numpy as np
import xxhash

from veracity.llm.near_copies import components, links, near_copies


def expected_print(text):
    t = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [t[i : i + 3] for i in range(len(t) - 2)] or ([t] if t else [])
    hashed = [xxhash.xxh64_intdigest(" ".join(g), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def expected_groups(prints, distance):
    root = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            x, y = sorted((root[a], root[b]))
            root = [x if r == y else r for r in root]
    return root


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    base = [[f"W{rng.randrange(500)}É" for _ in range(rng.randrange(1, 150))] for _ in range(40)]
    texts = [None, "", " \n", "one", "One two", "a\x1cb c d e"]
    for i in range(250):
        t = list(rng.choice(base))
        if i % 3:
            t[rng.randrange(len(t))] = f"new{i % 7}"
        texts.append(" ".join(t))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    prints = [expected_print(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == expected_groups(prints, 3)
    assert near_copies(docs.limit(0)).collect() == []


def test_large_groups_connect_the_same_way():
    rng = np.random.default_rng(1)
    mask = 0xFFFFFFFFFFFFF000
    bits = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64))  # more than the 298 ways to flip 3 of 12 bits
    pairs = links(bits, mask, 3)
    assert len(pairs) == len(bits) - 1  # one component
    assert all((int(a) ^ int(b)).bit_count() <= 3 for a, b in pairs)


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (-5, 100)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {100: -5, 101: -5, 103: -5}
