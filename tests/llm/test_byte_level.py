import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken

from veracity.llm.byte_level import SPLIT, ByteCoder, PerfectHash, byte_level_documents, encode_bytes, read_ranks
from veracity.llm.words import mix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# made-up texts: odd spaces, contractions, unbroken runs, marks, a special token's name
ODD = [
    None, "", " ", "   a  b\n\n c \t", "It's we'll 'tis O'SHEA'S", "aaaaaaa aaaa !!!! ?!?!?!", "é 가 ﬁ ½ ² Ⅷ  12345 1,000.50",
    "a\x1cb\x85f g　h​", "<|endoftext|>x", "日本語のテキスト 👩‍👩‍👧 🇩🇪", "\x00 \x7f", "z" * 5000, "hatherblees erenüsch", "x" + " " * 300,
]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("words", pat_str=SPLIT.pattern, mergeable_ranks=read_ranks(PATH), special_tokens={})


def test_equals_the_library(spark, library):
    rng = random.Random(1)
    letters = "etaoin shrdlu ETA 0123 .,!?'-\n\t èßñüÉ'Σ’“日µ🙂́"
    texts = ODD + ODD[3:5] + ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode_bytes(docs, PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert (got[i].n_tokens, got[i].ids, bytes(got[i].decoded)) == (len(ids), ids, (text or "").encode()), text
    assert encode_bytes(docs.limit(0), PATH).collect() == []
    assert encode_bytes(docs, PATH, decode=False).where("decoded is not null").isEmpty()


def test_long_words_take_time_in_proportion(library):
    coder, word = ByteCoder(read_ranks(PATH)), "".join(random.Random(2).choices("abcdefgh", k=200_000))
    began = time.monotonic()
    ids = coder.merge(word.encode())
    assert time.monotonic() - began < 20
    assert ids == library.encode_ordinary(word)


def test_hash_is_perfect_and_minimal():
    keys = mix(np.arange(1, 5001, dtype=np.uint64))
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(5000))
    assert PerfectHash(keys[:0]).numbers(keys).tolist() == [-1] * 5000


def test_digests(spark, library, tmp_path):
    texts = ["One two  three", None, "", "ß!"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in byte_level_documents(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), text.encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
