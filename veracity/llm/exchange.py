"""Corpus-wide counts for things that are too many to shuffle one by one or to broadcast.

Documents are dealt into chunks of a few megabytes. A chunk asks about what it holds (windows,
n-grams, line entries) with one packed row for each shard of the key space: its own keys, unique
and ascending, with their local counts. A shard adds up what all chunks sent and answers each chunk
about just the keys that it asked about. So no table of all keys is ever in one place, a key that
occurs in a third of all documents is one entry per chunk, and a key costs a few bytes on the way.

The keys of a chunk follow from the texts in it and not from their order, so a chunk computed
again after an executor is lost asks and understands the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk, about; the longest text is the other bound.
CHUNK_BYTES = 8 << 20

PACKED = "chunk long, shard long, keys binary, counts binary"


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def chunked(docs: DataFrame, total_bytes: int, by: list[str]) -> DataFrame:
    """``docs`` with the column ``chunk``, which follows from the columns ``by``."""
    return docs.withColumn("chunk", F.expr(f"pmod(xxhash64({', '.join(f'`{c}`' for c in by)}), {math.ceil(total_bytes / CHUNK_BYTES) or 1})"))


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers as compressed byte planes, without the planes that are all zero."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8) if len(numbers) else 1
    planes = np.ascontiguousarray(numbers.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + zstandard.compress(planes, 1)


def unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(blob[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : blob[0]] = planes.T
    return out.view("<u8").ravel()


def pack_ascending(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_ascending(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob), dtype=np.uint64)


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The unique keys, ascending, and how often each occurs, or the sum of its weights."""
    if weights is not None:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    else:
        keys = np.sort(keys)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    if weights is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def packed_rows(chunk: int, shards: Iterable[int], keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """One row for each shard, which gets the keys and counts between its bounds. ``counts`` may have several rows of numbers."""
    shards, parts = list(shards), list(zip(bounds[:-1], bounds[1:]))
    return pa.table(
        {
            "chunk": pa.array([chunk] * len(shards), pa.int64()),
            "shard": pa.array(shards, pa.int64()),
            "keys": pa.array([pack_ascending(keys[a:b]) for a, b in parts], pa.binary()),
            "counts": pa.array([pack(counts[..., a:b].ravel()) for a, b in parts], pa.binary()),
        }
    )


def answers(questions: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str = PACKED) -> DataFrame:
    """``answer`` gets all rows that the chunks sent to one shard."""
    return questions.groupBy("shard").applyInArrow(answer, schema)


def told(chunks: DataFrame, replies: DataFrame, act: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``act`` gets the documents of a chunk and the answers sent to it."""
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(act, schema)
