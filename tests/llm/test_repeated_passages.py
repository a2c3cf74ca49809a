import random
from collections import Counter

from veracity.llm.repeated_passages import drop_repeated_passages

SPACE = " \t\n\v\f\r"


def split(text):
    return (text or "").translate(str.maketrans(SPACE, " " * len(SPACE))).split(" ")


def expected(texts, size):
    all_words = [[w for w in split(t) if w] for t in texts]
    starts = Counter(tuple(w[i : i + size]) for w in all_words for i in range(len(w) - size + 1))
    out = []
    for w in all_words:
        gone = {i + k for i in range(len(w) - size + 1) if starts[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


def test_equals_counting_all_windows(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé𝄞x") for _ in range(rng.choice([1, 2, 3, 9, 17])))
    passage = [word() for _ in range(12)]
    texts = []
    for i in range(120):
        body = [word() for _ in range(rng.randrange(0, 40))]
        if i % 4 == 0:
            at = rng.randrange(len(body) + 1)
            body[at:at] = passage[rng.randrange(4) :]
        texts.append(rng.choice([" ", "\n", " \t ", "\r\n"]).join(body))
    texts += [None, "", " ", "a " * 30, "y" * 3000 + " z", texts[3], texts[3], "\x1c".join(passage), " ".join(passage * 2)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = drop_repeated_passages(docs, size=5).collect()
    assert sorted((r.n_words, r.n_removed, r.text) for r in got) == expected(texts, 5)
    assert sorted(r.doc_id for r in got) == [i // 2 for i in range(len(texts))]


def test_no_rows(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
