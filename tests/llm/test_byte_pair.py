import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from veracity.llm.byte_pair import WordPairCoder, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", " ", "It's we'll 'tis O'SHEA'S", "aaaaaaa aaaa !!!! ?!?!?!", "ΑΣ ΣΑΣ İstanbul ǅ ß ẞ", "é 가 ﬁ ½ ² Ⅷ", "12345 1,000.50",
    "a b c​d\x1ce\x85f᠎g﻿h", "<|endoftext|>x <|startoftext|><|ENDOFTEXT|> <|end", "日本語のテキスト 👩‍👩‍👧 🇩🇪", "_a_b__ \x00 \x7f", "z" * 5000, "ͅ ́x",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_equals_the_library(library):
    rng, coder = random.Random(1), WordPairCoder(PATH)
    letters = "etaoin shrdlu ETA 0123 .,!?'-\n\téèßñüÉ'Σς’“日µ🙂́<|"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(300))) for _ in range(2000)]
    for text, ids in zip(texts, coder.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False), text


def test_rows_in_any_state(spark, library):
    texts = [*ODD, None, ODD[2], ODD[2]]
    docs = spark.createDataFrame([(str(i), t, b"x") for i, t in enumerate(texts)], "doc_id string, text string, ids binary")
    got = encode_texts(docs, PATH).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[int(row.doc_id)] or "", add_special_tokens=False).ids
        assert (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (len(ids), ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), PATH).collect() == []
