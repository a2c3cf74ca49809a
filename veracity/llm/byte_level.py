"""Byte-level byte-pair encoding of texts with a public vocabulary of ranks, and decoding."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import words

#: Where a text is split before encoding. Each match is encoded by itself, and the matches cover the whole text.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Bytes of text that are encoded at a time, and encoded words that a task remembers.
PART_BYTES, REMEMBERED = 4 << 20, 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token: lines of the token in base64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PerfectHash:
    """Numbers a fixed set of n keys from 0 to n - 1, without room for any other and without storing the keys.

    On each level, keys that are alone at their place stay; the others go on to the next level. A key of
    another set gets any number or -1, so callers compare what the number stands for.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, done = [], 0
        while len(keys):
            at = self.places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            self.levels.append((alone, (done - 1 + np.cumsum(alone)).astype(np.int32)))
            done += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (words.mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, number) in enumerate(self.levels):
            at = self.places(keys[left], level, len(alone))
            here = alone[at]
            out[left[here]] = number[at[here]]
            left = left[~here]
        return out


class ByteCoder:
    """Encoder and decoder for a vocabulary of ranked byte strings that holds every single byte.

    A word that is a token is found by its hash. Every other word starts as single bytes, linked to
    their neighbours, and a heap gives the pair of neighbours that forms the token of lowest rank, the
    leftmost first, until no pair forms one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.single = ranks, [ranks[bytes([b])] for b in range(256)]
        tokens = list(ranks)
        ends = np.cumsum([len(t) for t in tokens])
        data, starts = np.frombuffer(b"".join(tokens), np.uint8), ends - [len(t) for t in tokens]
        # of tokens with one hash only the first is in the table; the others are found in ``ranks``
        hashed, first = np.unique(words.hashes(data, starts, ends), return_index=True)
        self.table = PerfectHash(hashed)
        self.data, order = data, np.empty(len(first), np.int64)
        order[self.table.numbers(hashed)] = first
        self.starts, self.ends, self.ids = starts[order], ends[order], np.array(list(ranks.values()), np.int32)[order]
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.forget()

    def whole(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The id of each word that is one token, and -1 for all others."""
        number = self.table.numbers(words.hashes(data, starts, ends))
        left = np.flatnonzero((number >= 0) & (self.ends[number] - self.starts[number] == ends - starts))
        out = np.full(len(starts), -1, np.int32)
        out[left] = self.ids[number[left]]
        ours, theirs, place, token = words.eights(self.data), words.eights(data), starts[left], self.starts[number[left]]
        size = ends[left] - place
        while len(left):  # eight bytes a time
            unused = np.uint64(8) * (np.uint64(8) - np.minimum(size, 8).astype(np.uint64))
            same = (ours[token] ^ theirs[place]) << unused == 0
            out[left[~same]] = -1
            more = same & (size > 8)
            left, place, token, size = left[more], place[more] + 8, token[more] + 8, size[more] - 8
        return out

    def merge(self, word: bytes) -> list[int]:
        rank_of, n = self.ranks.get, len(word)
        if (whole := rank_of(word)) is not None:
            return [whole]
        end, before, token = list(range(1, n + 1)), list(range(-1, n - 1)), list(map(self.single.__getitem__, word))  # of the part that starts at a place
        pair = [rank_of(word[i : i + 2]) for i in range(n - 1)] + [None]  # what a part forms with the next one
        heap = [rank << 32 | i for i, rank in enumerate(pair) if rank is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFF
            rank = top >> 32
            if pair[i] != rank:
                continue  # one of the two has been joined meanwhile
            token[i] = rank
            middle = end[i]
            last = end[i] = end[middle]
            pair[i] = pair[middle] = None
            if last < n:
                before[last] = i
                rank = rank_of(word[i : end[last]])
                if rank is not None:
                    pair[i] = rank
                    heappush(heap, rank << 32 | i)
            if i:
                left = before[i]
                pair[left] = rank = rank_of(word[left:last])
                if rank is not None:
                    heappush(heap, rank << 32 | left)
        out, i = [], 0
        while i < n:
            out.append(token[i])
            i = end[i]
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        data, bounds = words.utf8(texts)
        split = [SPLIT.findall(t) if t else [] for t in texts.to_pylist()]
        each = [*chain.from_iterable(split)]
        # the words follow each other without a gap, so their lengths tell where they are
        letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        cuts = letters[np.cumsum(np.fromiter(chain([0], map(len, each)), np.int64, len(each) + 1))]
        ids = self.whole(data, cuts[:-1], cuts[1:])
        others = [*compress(each, (ids < 0).tolist())]
        if len(self.remembered) > REMEMBERED:
            self.forget()
        which = np.fromiter(map(self.remembered.get, others, repeat(-1)), np.int64, len(others))
        new = np.flatnonzero(which < 0)
        unknown = [others[i] for i in new.tolist()]
        for word in dict.fromkeys(unknown):
            self.remembered[word] = len(self.remembered)
            self.merged.extend(self.merge(word.encode()))
            self.bounds.append(len(self.merged))
        which[new] = np.fromiter(map(self.remembered.__getitem__, unknown), np.int64, len(new))
        merged, bounds = np.array(self.merged, np.int32), np.array(self.bounds, np.int64)
        size = np.diff(bounds)[which]
        n = np.ones(len(each), np.int64)
        n[ids < 0] = size
        out = np.repeat(ids, n)
        out[out < 0] = merged[np.repeat(bounds[which] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        ends = np.concatenate([[0], np.cumsum(n)])[np.cumsum([0, *map(len, split)])]
        return pa.ListArray.from_arrays(ends.astype(np.int32), out)

    def forget(self) -> None:
        """Start with no merged words; the ids of word number i lie between the bounds i and i + 1."""
        self.remembered: dict[str, int] = {}
        self.merged, self.bounds = array("i"), array("q", [0])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


def encode_bytes(docs: DataFrame, rank_file: str, id: str = "doc_id", text: str = "text", decode: bool = True) -> DataFrame:
    """Encode every text, and with ``decode`` decode it again, with the ranks in ``rank_file``.

    The file is read once, by the calling process, and sent to the tasks. Texts are encoded some at a
    time, long ones alone and whole, so a task's memory follows the longest text.

    Returns ``id``, ``n_tokens``, ``ids`` and ``decoded`` (bytes; null without ``decode``), one row for each row of
    ``docs``, repeated rows too. Null and empty texts have no tokens. The names of special tokens are
    ordinary text. Other columns are not read.
    """
    ranks = read_ranks(rank_file)
    coder = docs.sparkSession.sparkContext.broadcast(ByteCoder(ranks))
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.parts(batch["text"], PART_BYTES):
                ids = coder.value.encode(batch["text"].slice(a, b - a))
                bounds, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
                texts = [coder.value.decode(flat[i:j]) if decode else None for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch({"id": batch["id"].slice(a, b - a), "n_tokens": pa.array(np.diff(bounds), pa.int64()), "ids": ids, "decoded": pa.array(texts, pa.binary())})

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids array<int>, decoded binary").withColumnRenamed("id", id)


def byte_level_documents(spark, root: str) -> DataFrame:
    """Number of byte-level tokens of each document, with digests of its ids and of the decoded bytes."""
    encoded = encode_bytes(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
