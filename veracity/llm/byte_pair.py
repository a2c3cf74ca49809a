"""Byte-pair encoding of texts with a public tokenizer's vocabulary file, and decoding."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text that are encoded at a time.
PART_CHARS = 2_000_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it has one, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordPairCoder:
    """Encoder for lower-casing vocabularies whose merges end words with a suffix.

    All merges are one sorted array of pair keys (left id * vocabulary size + right id). The symbols of
    many words lie in one flat array. Each round looks up all neighbouring pairs by binary search and
    joins, in every word at once, the pair that was learned first, until no word has a known pair.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.tokens = np.full(self.size, "", object)
        for token, number in chain(vocabulary.items(), self.special.items()):
            self.tokens[number] = token
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.merged = pairs[order], order, merged[order]
        letters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        self.words = regex.compile(next(s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def split(self, text: str) -> list[str]:
        """Words of the normalised text; special tokens stay as they are written."""
        if not self.specials.search(text):
            return self.words.findall(self.normalised(text))
        return [w for i, part in enumerate(self.specials.split(text)) for w in ([part] if i % 2 else self.words.findall(self.normalised(part)))]

    @staticmethod
    def normalised(text: str) -> str:
        """Composed and lower case, each character on its own, so that a sigma never becomes a final one."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, end to end, and the number of ids of each word."""
        encoded = [w.encode() for w in words]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words)), size)
        ends = np.cumsum(size) - 1
        symbols[ends] = self.last[raw[ends]]
        done_symbols, done_words = [], []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            known = (self.pairs[at] == key) & (word[:-1] == word[1:])
            rank = np.full(len(symbols), len(self.pairs), np.int64)
            rank[:-1][known] = self.ranks[at[known]]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            length = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(rank, starts)
            open_words = np.repeat(best < len(self.pairs), length)
            join = np.flatnonzero((rank == np.repeat(best, length)) & open_words)
            if len(join):  # of pairs that overlap, as in "aaa", every second one from the left
                run = np.flatnonzero(np.diff(join, prepend=-2) != 1)
                join = join[(np.arange(len(join)) - np.repeat(run, np.diff(run, append=len(join)))) % 2 == 0]
                symbols[join] = self.merged[at[join]]
            keep = np.ones(len(symbols), bool)
            keep[join + 1] = False
            done_symbols.append(symbols[~open_words])
            done_words.append(word[~open_words])
            symbols, word = symbols[keep & open_words], word[keep & open_words]
        ids, of = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_words, word])
        return ids[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split(t) for t in texts]
        index = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        ids, size = self.merge([*index])
        start = np.cumsum(size) - size
        for token in self.special.keys() & index.keys():
            ids[start[index[token]]], size[index[token]] = self.special[token], 1
        out = []
        for words in split:
            which = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
            n = size[which]
            out.append(ids[np.repeat(start[which] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the vocabulary, special ones too, joined by one space."""
        return " ".join(self.tokens[ids].tolist())


def encode_texts(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", decode: bool = True) -> DataFrame:
    """Encode every text, and with ``decode`` decode it again, with the vocabulary in ``tokenizer_file``.

    The file is read once, by the calling process, and sent to the tasks.

    Returns ``id``, ``n_tokens``, ``ids`` (each id as four bytes, lowest first) and ``decoded`` (the
    vocabulary's tokens joined by one space; null without ``decode``), one row for each row of ``docs``. Null and empty texts have
    no tokens. Special tokens that a text spells out become their own ids. Other columns are not read.
    """
    coder = WordPairCoder(tokenizer_file)
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // PART_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    ids = coder.encode(texts[part[0] : part[-1] + 1])
                    yield pa.record_batch(
                        {
                            "id": batch["id"].slice(part[0], len(part)),
                            "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                            "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                            "decoded": pa.array([coder.decode(i) if decode else None for i in ids], pa.string()),
                        }
                    )

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, decoded string").withColumnRenamed("id", id)


def encoded_documents(spark, root: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded text."""
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
