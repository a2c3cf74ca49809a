import hashlib
import os
import random
from collections import Counter, deque

import pytest
import sentencepiece
from tokenizers import Tokenizer

from veracity.llm.byte_pair import byte_characters
from veracity.llm.token_alignment import align_tokens, aligned_documents

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# made-up texts: odd spaces, marks that a tokenizer changes, names of special tokens, characters without a piece
ODD = [None, "", " ", "x", "  two  spaces \n\t\r\n", "low▁line", "<s> </s> <|endoftext|> <0x41>", "日本語 🙂🇩🇪 \x00", "ﬁ é ½ İ", "z" * 3000, "hatherblees erenüsch onererwhble"]


def expected(texts):
    """Token by token, with all links counted in one table."""
    a_side, b_side = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_side.encode_special_tokens = True
    byte_of, rows, counts = {c: b for b, c in enumerate(byte_characters())}, [], Counter()
    for text in texts:
        encoded = a_side.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in a_side.id_to_token(i))) for i in encoded.ids]
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()) for i in b_side.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        groups, group, at = [], ([], []), [0, 0]
        left = [deque(a), deque(b)]
        while left[0] or left[1]:
            side = 0 if at[0] <= at[1] and left[0] else 1
            number, token = left[side].popleft()
            group[side].append(number)
            at[side] += len(token)
            if at[0] == at[1]:
                groups.append(group)
                group = ([], [])
        counts.update((x[-1], y[-1]) for x, y in groups)
        rows.append((len(a), len(b), groups))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for n_a, n_b, groups in rows:
        found = [counts[x[-1], y[-1]] for x, y in groups]
        named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield n_a, n_b, len(groups), len(groups), sum(n == best[g[1][-1]] for n, g in zip(found, groups)), sum(found), named


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    letters = "etaoin shrdlu the and ETA 012 .,!?'-\n\t èßñüÉ’“日µ🙂́"
    return ODD + ODD[3:6] + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(400)]


def test_equals_counting_one_by_one(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, a int").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokens(docs, A, B).collect()}
    assert [got[i] for i in range(len(texts))] == list(expected(texts))
    assert align_tokens(docs.limit(0), A, B).collect() == []
    assert [r.n_a for r in align_tokens(docs.where("text is null or text = ''"), A, B).collect()] == [0, 0]


def test_counts_are_exact_over_many_parts(spark):
    rng, b_side = random.Random(8), sentencepiece.SentencePieceProcessor(model_file=B)
    common = [p[1:] for p in map(b_side.id_to_piece, range(300, 3000)) if p[0] == "▁" and p[1:].isalpha()]
    texts = [" ".join(rng.choices(common, k=2000)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(53, "doc_id")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")  # a task for each file
    try:
        got = {r[0]: tuple(r)[1:] for r in align_tokens(docs, A, B).collect()}
    finally:
        spark.conf.set(size, before)
    assert [got[i] for i in range(len(texts))] == list(expected(texts))


def test_very_long_white_space(spark):
    texts = [" " * 1_200_000 + "x", "a" + "\n" * 1_100_000, "\t x"]
    got = align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), A, B).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(expected(texts))


def test_digests(spark, texts, tmp_path):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    wanted = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in expected(texts)]
    assert [tuple(r)[1:] for r in aligned_documents(spark, str(tmp_path)).orderBy("doc_id").collect()] == wanted
