"""Groups of documents whose SimHash fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import exchange, words
from veracity.session import shared_root

#: Shingles whose bits are counted at a time.
PART = 1 << 16


def fingerprint(tokens: list[bytes], size: int, seed: int = 42) -> int:
    """The bits that are set in over half of the XXH64 hashes of all runs of ``size`` tokens; 0 without tokens."""
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(tokens))
    bounds = list(zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(bounds), PART):
        hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in bounds[i : i + PART]], "<u8")
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bounds), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``bits``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = words.utf8(batch["text"])
            data = words.LOWER[data]
            bits = [fingerprint(data[a:b].tobytes().split(), size) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"id": batch["id"], "bits": pa.array(np.array(bits, np.uint64).view(np.int64))})

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, bits long")


class Forest:
    """Components of numbered nodes; ``join`` returns which of the links joined two components."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        used, left = [], np.arange(len(a))
        while True:
            x, y = self.root[a[left]], self.root[b[left]]
            apart = x != y
            left, low, high = left[apart], np.minimum(x, y)[apart], np.maximum(x, y)[apart]
            if not len(left):
                return np.concatenate([np.empty(0, np.int64), *used])
            high, first = np.unique(high, return_index=True)
            self.root[high] = low[first]
            used.append(left[first])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def links(bits: np.ndarray, mask: int, distance: int) -> np.ndarray:
    """Pairs that connect all ``bits`` (unique) that are equal under ``mask`` and differ in at most ``distance`` bits.

    Each group is compared neighbour by neighbour: first with the next fingerprint, then with the one
    after it, and so on. A group that is longer than the number of ways to flip that many of the bits
    outside the mask looks up those instead, so its cost stays in proportion to its size.
    """
    bits = np.sort(bits)
    key = bits & np.uint64(mask)
    order = np.argsort(key, kind="stable")
    bits, key = bits[order], key[order]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    size = np.diff(first, append=len(key))
    bits, left = bits[np.repeat(size, size) > 1], np.concatenate([np.arange(n - 1, -1, -1) for n in size[size > 1]] or [size[:0]])
    free = [1 << b for b in range(64) if not mask >> b & 1]
    flips = [sum(c) for n in range(1, distance + 1) for c in combinations(free, n)]
    forest, pairs = Forest(len(bits)), [np.empty((0, 2), np.uint64)]

    def found(a: np.ndarray, b: np.ndarray) -> None:
        used = forest.join(a, b)
        pairs.append(np.column_stack([bits[a[used]], bits[b[used]]]))

    group = np.repeat(size[size > 1], size[size > 1]) if len(bits) else size[:0]
    near = np.flatnonzero(group <= len(flips))
    for step in range(1, int(group[near].max()) if len(near) else 0):
        near = near[left[near] >= step]
        close = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        found(close, close + step)
    far = np.flatnonzero(group > len(flips))
    if len(far):
        order = far[np.argsort(bits[far])]
        for flip in flips:
            other = bits[far] ^ np.uint64(flip)
            at = np.minimum(np.searchsorted(bits[order], other), len(order) - 1)
            hit = bits[order[at]] == other
            found(far[hit], order[at[hit]])
    return np.concatenate(pairs)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``bits``, each once) within ``distance`` bits.

    At most ``distance`` of the eight byte positions can differ, so close fingerprints share the
    other positions: the tally of equal positional bytes reaches 8 - distance. The inverted index has
    an entry for each choice of that many positions and the bytes there. A pair therefore meets in
    an entry exactly if its tally is high enough, without a tally being kept for any other pair.
    An entry holds at most 2^(8 * distance) fingerprints, as each is there once.
    """
    masks = [sum(0xFF << 8 * p for p in kept) for kept in combinations(range(8), 8 - distance)]
    shards = max(1, prints.count() * len(masks) // 500_000)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.sort(batch["bits"].to_numpy().view(np.uint64))
            for number, mask in enumerate(masks):
                shard = words.mix((bits & np.uint64(mask)) + np.uint64(number)) % np.uint64(shards)
                order = np.argsort(shard, kind="stable")
                bounds = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(bounds))
                yield pa.record_batch(
                    {
                        "shard": pa.array(full * len(masks) + number, pa.int64()),
                        "keys": pa.array([exchange.pack_ascending(bits[order[bounds[i] : bounds[i + 1]]]) for i in full], pa.binary()),
                    }
                )

    def connect(table: pa.Table) -> pa.Table:
        mask = masks[table["shard"][0].as_py() % len(masks)]
        pairs = links(np.concatenate([exchange.unpack_ascending(k.as_py()) for k in table["keys"]]), mask, distance).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return prints.select("bits").mapInArrow(index, "shard long, keys binary").groupBy("shard").applyInArrow(connect, "a long, b long").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node that links lead to) for every node of the links ``a``, ``b``.

    Every round, each node takes its least neighbour, and its other neighbours are linked to that one
    instead. Rounds end when all links lead to a least node. Each round is a checkpoint.
    """
    shared_root(pairs.sparkSession)
    pairs = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).checkpoint()
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
        after = small.distinct().checkpoint()
        if after.exceptAll(pairs).isEmpty() and pairs.exceptAll(after).isEmpty():
            return after
        pairs = after


def near_copies(docs: DataFrame, size: int = 3, distance: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints link, directly or over others, at up to ``distance`` differing bits.

    Fingerprints are of runs of ``size`` white-space words with A-Z in lower case.

    Returns ``id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the least id of the group),
    one row for each row of ``docs``. Null and empty texts have fingerprint zero and link like all others.
    Repeated rows are in one group. A group whose ids are all null has none. Other columns are not read.
    """
    shared_root(docs.sparkSession)
    marked = fingerprints(docs, size, id, text).checkpoint()
    prints = marked.groupBy("bits").agg(F.min("id").alias("first")).checkpoint()
    roots = components(near_links(prints, distance)).withColumnRenamed("node", "bits")
    grouped = prints.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = marked.join(grouped.join(least, "root").select("bits", "component_id"), "bits")
    return named.select(F.col("id").alias(id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_copy_groups(spark, root: str) -> DataFrame:
    """The near-copy group of each document."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
