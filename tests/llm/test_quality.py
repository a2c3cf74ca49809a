import random
import re
from collections import Counter

from veracity.llm.quality import fit_quality, judge_quality, measure


def expected(text):
    text = text or ""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    w, seen, later = split(text), set(), 0
    for line in text.split("\n"):
        if split(line):
            later += line in seen
            seen.add(line)
    runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    count = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(5)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), later, len(repeated), len(re.findall("[A-Z]", text)), len(re.findall("[!?]", text))


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefé", k=rng.randrange(1, 9))) for _ in range(n)) + "."


def test_measures(spark):
    import pyarrow as pa

    rng = random.Random(1)
    piece = lambda: rng.choice(["a b", "é", "\n", "\n", " ", "\r\n", "x y z\n", "\t", "###", "A! B?", "\x1c", "日本 ", "a b c d e "])
    texts = ["".join(piece() for _ in range(rng.randrange(60))) for _ in range(400)] + [None, "", "\n", "a\na", "w " * 3000, "\n".join(["same line"] * 3)]
    assert [tuple(r) for r in measure(pa.array(texts)).tolist()] == [expected(t) for t in texts]


def test_junk_is_told_from_held_out_prose(spark):
    rng = random.Random(2)
    junk = lambda n: rng.choice([lambda: prose(rng, n).replace(" ", "### "), lambda: prose(rng, n).upper().replace(" ", "!! "), lambda: prose(rng, n).replace(" ", " | ")])()
    rows = [(i, junk(rng.randrange(20, 200)) if i % 5 == 0 else prose(rng, rng.randrange(20, 200))) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, good int")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(450)] + [(None, 1), (3, None), (99999, 0)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, fit_quality(docs, labels)).where("doc_id >= 450").collect()}
    good = [kept[i] for i in kept if i % 5]
    assert sum(good) / len(good) > 0.97
    assert sum(kept[i] for i in kept if i % 5 == 0) <= 3


def test_every_label_counts(spark):
    rng = random.Random(6)
    ids = [r.id for r in spark.range(9000).orderBy("id").selectExpr("id", "xxhash64(id) AS h").orderBy("h").collect()]
    junk = set(ids[-60:])
    rows = [(i, prose(rng, 30).replace(" ", "### ") if i in junk else prose(rng, 30), int(i not in junk)) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.select("doc_id", "quality"))
    rejected = {r.doc_id for r in judge_quality(docs, model).where("not kept and not base_failed").collect()}
    assert junk <= rejected
    assert len(rejected - junk) <= 0.002 * (len(ids) - len(junk))


def test_without_labels_only_the_base_rules_hold(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c d e f g h i ###"), (3, "a b c d e " * 9), (4, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs, fit_quality(docs, none)).collect()}
    assert got == {1: (True, False), 2: (False, True), 3: (True, False), 4: (True, False)}
    assert judge_quality(docs.limit(0), fit_quality(docs.limit(0), none)).collect() == []
