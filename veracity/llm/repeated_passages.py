"""Removal of passages that occur more than once in a corpus."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import exchange, words

#: Hash rows of the count-min sketch, and the cells (as a power of two) that one shard adds up.
DEPTH, SHARD_BITS = 2, 22


def drop_repeated_passages(docs: DataFrame, size: int = 35, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by ``size`` consecutive words that also start anywhere else.

    Every chunk of documents sketches its windows: for each of ``DEPTH`` hashes, the cells that its
    windows fall into, with counts up to two. The merged sketch never counts a window too low, so a
    window with a cell below two is unique. The rest, the repeated windows and the few that share
    all their cells with others, are then grouped by 96 bits of hash. The sketch has about eight
    cells for each word of the corpus, whatever its size, and is spread over the cluster.

    Returns ``id``, ``n_words``, ``n_removed`` and ``text`` (the words left, joined by one space), one row
    for each row of ``docs``. All rows are judged on the input, so both copies of a passage go, also within one
    text, and so do rows that repeat a whole row. Null and empty texts have no words and come back
    empty; texts under ``size`` words come back whole. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    total = exchange.text_bytes(docs, "text")
    bits = max(SHARD_BITS, math.ceil(math.log2(total or 1)))
    shards = max(1, total // (16 << 20))
    chunks = exchange.chunked(docs, total, ["id", "text"])

    def windows(table: pa.Table):
        data, bounds = words.utf8(table["text"])
        starts, ends, at = words.spans(data, bounds, words.BETWEEN_SPACES)
        hashed = words.hashes(data, starts, ends)
        found = words.sequence_starts(at, size)
        return data, starts, ends, at, found, words.sequences(hashed, size)[found] if len(found) else hashed[:0], hashed

    def cells(window: np.ndarray, row: int) -> np.ndarray:
        return (words.mix(window + np.uint64(row)) >> np.uint64(64 - bits)) + np.uint64(row << bits)

    def sketch(table: pa.Table) -> pa.Table:
        window = windows(table)[5]
        keys, counts = exchange.counted(np.concatenate([cells(window, row) for row in range(DEPTH)]))
        shard = np.arange(DEPTH << (bits - SHARD_BITS))
        bounds = np.searchsorted(keys, np.append(shard, len(shard)).astype(np.uint64) << np.uint64(SHARD_BITS))
        asked = np.flatnonzero(np.diff(bounds))
        return exchange.packed_rows(table["chunk"][0].as_py(), asked, keys, np.minimum(counts, 2), np.append(bounds[asked], len(keys)))

    def merge_sketches(table: pa.Table) -> pa.Table:
        start = np.uint64(table["shard"][0].as_py() << SHARD_BITS)
        merged = np.zeros(1 << SHARD_BITS, np.uint32)
        sent = [exchange.unpack_ascending(k.as_py()) - start for k in table["keys"]]
        for keys, counts in zip(sent, table["counts"]):
            merged[keys] += exchange.unpack(counts.as_py()).astype(np.uint32)
        full = [exchange.pack_ascending(keys[merged[keys] > 1] + start) for keys in sent]
        return table.set_column(2, "keys", pa.array(full, pa.binary())).set_column(3, "counts", pa.nulls(len(full), pa.binary()))

    def told(table: pa.Table) -> np.ndarray:
        """The keys that all shards named to this chunk, ascending."""
        table = table.sort_by("shard")
        return np.concatenate([np.empty(0, np.uint64), *(exchange.unpack_ascending(k.as_py()) for k in table["keys"])])

    def ask_exactly(table: pa.Table, full: pa.Table) -> pa.Table:
        _, _, _, _, found, window, hashed = windows(table)
        full = told(full)
        for row in range(DEPTH):
            likely = member(cells(window, row), full)
            found, window = found[likely], window[likely]
        check = words.mix(words.sequences(hashed ^ np.uint64(0x5851F42D4C957F2D), size)[found]) >> np.uint64(32) if len(found) else window
        shard = shard_of(window)
        order = np.lexsort((check, window))
        window, check, shard = window[order], check[order], shard[order]
        first = np.flatnonzero((np.diff(window, prepend=~window[:1]) != 0) | (np.diff(check, prepend=~check[:1]) != 0))
        counts = np.minimum(np.diff(first, append=len(window)), 2).astype(np.uint64)
        window, check, shard = window[first], check[first], shard[first]
        bounds = np.searchsorted(shard, np.arange(shards + 1))
        asked = np.flatnonzero(np.diff(bounds))
        return exchange.packed_rows(table["chunk"][0].as_py(), asked, window, (check << np.uint64(2)) | counts, np.append(bounds[asked], len(window)))

    def shard_of(window: np.ndarray) -> np.ndarray:
        return ((window >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)

    def group_exactly(table: pa.Table) -> pa.Table:
        sent = [exchange.unpack_ascending(k.as_py()) for k in table["keys"]]
        rest = np.concatenate([exchange.unpack(c.as_py()) for c in table["counts"]])
        window, check, counts = np.concatenate(sent), rest >> np.uint64(2), rest & np.uint64(3)
        order = np.lexsort((check, window))
        first = np.flatnonzero((np.diff(window[order], prepend=~window[order[:1]]) != 0) | (np.diff(check[order], prepend=~check[order[:1]]) != 0))
        total = np.add.reduceat(counts[order], first) if len(first) else counts
        repeated = np.empty(len(window), bool)
        repeated[order] = np.repeat(total > 1, np.diff(first, append=len(window)))
        cuts = np.cumsum([len(keys) for keys in sent])[:-1]
        keys = [exchange.pack_ascending(k[r]) for k, r in zip(sent, np.split(repeated, cuts))]
        return table.set_column(2, "keys", pa.array(keys, pa.binary())).set_column(3, "counts", pa.nulls(len(keys), pa.binary()))

    def remove(table: pa.Table, repeated: pa.Table) -> pa.Table:
        data, starts, ends, at, found, window, _ = windows(table)
        hit = found[member(window, told(repeated))]
        open_windows = np.zeros(len(starts) + size + 1, np.int64)
        np.add.at(open_windows, hit, 1)
        np.add.at(open_windows, hit + size, -1)
        gone = np.cumsum(open_windows)[: len(starts)] > 0
        return pa.table(
            {
                "id": table["id"],
                "n_words": pa.array(np.diff(at), pa.int64()),
                "n_removed": pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[at]), pa.int64()),
                "text": words.joined(data, starts[~gone], ends[~gone], np.concatenate([[0], np.cumsum(~gone)])[at]),
            }
        )

    full = exchange.answers(chunks.groupBy("chunk").applyInArrow(sketch, exchange.PACKED), merge_sketches)
    repeated = exchange.answers(exchange.told(chunks, full, ask_exactly, exchange.PACKED), group_exactly)
    kind = docs.schema["id"].dataType.simpleString()
    return exchange.told(chunks, repeated, remove, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id)


def member(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values are among the ascending ones."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def repeated_passages(spark, root: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur twice or more."""
    kept = drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
