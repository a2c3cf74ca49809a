"""How the tokens of two tokenizers correspond over a whole corpus."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import words
from veracity.llm.byte_level import SPLIT
from veracity.llm.byte_pair import byte_characters
from veracity.session import run_dir

#: Bytes of text and tokens that are worked on at a time.
PART_BYTES, PART_TOKENS = 4 << 20, 1 << 20

#: Texts over this many characters are split before tiktoken gets them; it fails on a million white spaces in a row.
LONG_TEXT = 1 << 18

#: How ids are stored between the steps; larger vocabularies are refused.
ID_TYPE = np.dtype("<u2")


def byte_vocabulary(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary in JSON form; special tokens have none, as texts can't hold them."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of, special = {c: b for b, c in enumerate(byte_characters())}, {t["id"] for t in spec["added_tokens"]}
    out = [b""] * (max(*spec["model"]["vocab"].values(), *special) + 1)
    for token, number in spec["model"]["vocab"].items():
        if number not in special:
            out[number] = bytes(map(byte_of.__getitem__, token))
    return out


def piece_vocabulary(model: bytes) -> list[bytes]:
    """The bytes of each id of a sentence-piece model: its text with spaces for U+2581, or the byte that it stands for."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(t[1:-1], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]


class Groups:
    """The shortest groups of tokens of both kinds that cover the same bytes, over some texts at once."""

    def __init__(self, table: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        flat = [words.utf8(table[side]) for side in "ab"]
        self.ids = [data.view(ID_TYPE) for data, _ in flat]
        self.sizes = [np.diff(bounds) // ID_TYPE.itemsize for _, bounds in flat]  # tokens of each text
        # both sides of a text have as many bytes, so places can be counted through all texts
        ends = [np.cumsum(size[ids]) for size, ids in zip(sizes, self.ids)]
        cut = np.zeros((2, (int(ends[0][-1]) if len(ends[0]) else 0) + 1), bool)
        cut[0, ends[0]] = cut[1, ends[1]] = True
        both = cut[0] & cut[1]
        self.last = [np.flatnonzero(both[e]) for e in ends]  # the last token of each group
        self.linked = [ids[last] for ids, last in zip(self.ids, self.last)]
        self.bounds = np.searchsorted(self.last[0], np.cumsum([0, *self.sizes[0]]))  # of the texts among the groups

    def irregular(self, same: np.ndarray) -> np.ndarray:
        """Whether a group is anything else than two tokens that the identity map holds."""
        one = [np.diff(last, prepend=-1) == 1 for last in self.last]
        return ~(one[0] & one[1] & (same[self.linked[0]] == self.linked[1]))

    def texts(self, names: list[np.ndarray]) -> list[str]:
        """For each text its groups, as ids: ``a1,a2|b1;a3|b2,b3``. See ``id_names``."""
        n = [np.diff(last, prepend=-1) for last in self.last]
        before = [np.cumsum(x) - x for x in n]
        out = np.empty(len(self.ids[0]) + len(self.ids[1]), object)
        for ids, last, size, shift, name in zip(self.ids, self.last, n, (before[1], before[0] + n[0]), names):
            ends = np.zeros(len(ids), np.int64)
            ends[last] = 1
            out[np.arange(len(ids)) + np.repeat(shift, size)] = name[ends, ids]
        begin = np.append(before[0] + before[1], len(out))[self.bounds]
        return ["".join(out[i:j].tolist())[:-1] for i, j in zip(begin[:-1], begin[1:])]


def id_names(size: int, end: str) -> np.ndarray:
    """Each id as text, followed by a comma, and followed by ``end`` for the last of its kind in a group."""
    return np.array([[f"{i}{after}" for i in range(size)] for after in (",", end)], object)


def byte_encoder(vocabulary: list[bytes]) -> Callable[[str], list[int]]:
    """Encodes texts of any length with a byte-level vocabulary, whose ids follow the order of its merges."""
    ranks = {t: i for i, t in enumerate(vocabulary) if t}
    coder, whole = (tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for pattern in (SPLIT.pattern, r"(?s:.+)"))

    def encode(text: str) -> list[int]:
        if len(text) <= LONG_TEXT:
            return coder.encode_ordinary(text)
        return [i for match in SPLIT.finditer(text) for i in whole.encode_ordinary(match[0])]

    return encode


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about PART_TOKENS tokens, or of one text that has more."""
    for batch in batches:
        for start, end in words.parts(batch["a"], PART_TOKENS * ID_TYPE.itemsize):
            yield batch.slice(start, end - start)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the tokens of two tokenizers by the bytes that they cover, and count which tokens end together in the corpus.

    Tokenizer a is the byte-level vocabulary in ``byte_file`` (JSON) and gets a space and the text; tokenizer b is
    the sentence-piece model in ``piece_file``, which adds that space itself. Places where tokens of both
    end cut a text into groups. The last tokens of a group are linked; a pair's count is the number of its links in all rows.

    Most groups are one token of each kind with the same bytes. An identity map from a's ids to b's finds them, and a task
    counts them in a vector as long as the vocabulary. In other groups the bytes of one linked token end in the other, so
    there are fewer pairs than the vocabularies have bytes, however large the corpus; that bounds the table of counts that all tasks get. Texts are encoded once, into a table in the shared folder.

    Returns one row for each row of ``docs``: ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count is
    the highest of their token b, ties included), ``count_sum`` (of the links' counts) and ``groups`` (their ids, as
    ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and those that a tokenizer changes, have no tokens, zeros and empty
    groups. Names of special tokens are ordinary text. Repeated rows count each time. Texts are encoded whole, so memory follows the longest. Other columns are not read.
    """
    with open(piece_file, "rb") as file:
        model = file.read()
    tokens = byte_vocabulary(byte_file), piece_vocabulary(model)
    if max(map(len, tokens)) > np.iinfo(ID_TYPE).max + 1:
        raise ValueError("vocabularies of over 65,536 ids can't be aligned")
    sizes = tuple(np.array([len(t) for t in side], np.int64) for side in tokens)
    id_of = {t: i for i, t in reversed([*enumerate(tokens[1])]) if t}
    same = np.array([id_of.get(t, -1) for t in tokens[0]], np.int64)
    spark, kind = docs.sparkSession, docs.schema[id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_bytes = byte_encoder(tokens[0])
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start, end in words.parts(batch["text"], PART_BYTES):
                texts = [t or "" for t in batch["text"].slice(start, end - start).to_pylist()]
                sides = [encode_bytes(" " + t) for t in texts], pieces.encode(texts, num_threads=1)
                for i, t in enumerate(texts):
                    if not t or any(b"".join(map(names.__getitem__, side[i])) != b" " + t.encode() for names, side in zip(tokens, sides)):
                        sides[0][i] = sides[1][i] = []
                yield pa.record_batch({"id": batch["id"].slice(start, end - start)} | {n: pa.array([np.array(ids, ID_TYPE).tobytes() for ids in side], pa.binary()) for n, side in zip("ab", sides)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of irregular groups, and at the end those of all others."""
        regular = np.zeros(len(same), np.int64)
        for batch in parts(batches):
            groups = Groups(batch, sizes)
            odd = groups.irregular(same)
            regular += np.bincount(groups.linked[0][~odd], minlength=len(same))
            pair, n = np.unique(groups.linked[0][odd].astype(np.int64) << 32 | groups.linked[1][odd], return_counts=True)
            yield pa.record_batch({"pair": pair, "n": n})
        seen = np.flatnonzero(regular)
        yield pa.record_batch({"pair": seen << 32 | same[seen], "n": regular[seen]})

    folder = run_dir(spark, "alignment")
    docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(encode, f"id {kind}, a binary, b binary").write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)
    pairs = encoded.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    pair, n = pairs["pair"].to_numpy(), pairs["n"].to_numpy()
    plain = same[pair >> 32] == pair & 0xFFFFFFFF
    regular = np.zeros(len(same), np.int64)
    regular[pair[plain] >> 32] = n[plain]
    best = np.zeros(len(sizes[1]), np.int64)
    np.maximum.at(best, pair & 0xFFFFFFFF, n)
    tables = spark.sparkContext.broadcast((regular, pair, n, best))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regular, pair, n, best = tables.value
        names = [id_names(len(side), end) for side, end in zip(sizes, "|;")]
        for batch in parts(batches):
            groups = Groups(batch, sizes)
            odd = groups.irregular(same)
            counts = regular[groups.linked[0]]
            counts[odd] = n[np.searchsorted(pair, groups.linked[0][odd].astype(np.int64) << 32 | groups.linked[1][odd])]
            within = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[groups.bounds])
            links = pa.array(np.diff(groups.bounds), pa.int64())
            columns = [*groups.sizes, links, links, within(counts == best[groups.linked[1]]), within(counts), pa.array(groups.texts(names), pa.string())]
            yield pa.record_batch({"id": batch["id"]} | dict(zip(("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"), columns)))

    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return encoded.mapInArrow(finish, f"id {kind}, {numbers}, groups string").withColumnRenamed("id", id)


def aligned_documents(spark, root: str) -> DataFrame:
    """Token alignment of each document between two public tokenizers, with a digest of its groups."""
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(spark.read.parquet(f"{root}/documents.parquet"), byte_file, piece_file)
    return aligned.select("*", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")).drop("groups")
