"""Language identification by error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.llm import exchange, words

#: Counters for hashed letter sequences, for each length of sequence.
BUCKET_BITS, LENGTHS = 15, (2, 3, 4)
#: Bytes of text that are counted or scored at a time.
PART_BYTES = 1 << 20
UNKNOWN = "und"


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with a space for each ASCII character that is no letter, and the bounds of the texts.

    Every text begins with as many spaces as a sequence can reach back.
    """
    before = pa.scalar(" " * (max(LENGTHS) - 1), pa.large_string())
    lower = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    data, bounds = words.utf8(pc.binary_join_element_wise(before, lower, pa.scalar("", pa.large_string())))
    return np.where((data >= 0x61) & (data <= 0x7A) | (data >= 0x80), data, 0x20).astype(np.uint8), bounds


def sequences(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, the bucket of the byte sequence that ends at each place."""
    code = data.astype(np.uint32)
    for row, length in enumerate(LENGTHS):
        whole = np.zeros(len(data), np.uint32)
        for back in range(length):
            whole[back:] |= code[: len(code) - back] << np.uint32(8 * back)
        yield ((whole * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64) + (row << BUCKET_BITS)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n classes; any two rows differ in half of the first power of two from 2n on."""
    code = np.ones((1, 1), int)
    while len(code) < 2 * n:
        code = np.block([[code, code], [code, -code]])
    return code[1 : n + 1] if n > 1 else np.ones((n, 1), int)


class LanguageCoder:
    """One binary classifier for each bit of the codewords, from counts of letter sequences by language."""

    def __init__(self, languages: list[str], counts: np.ndarray, sharpness: float):
        self.languages, self.code, self.sharpness = languages, codewords(len(languages)), sharpness
        share = counts.reshape(len(counts), len(LENGTHS), 1 << BUCKET_BITS) + 0.5
        share = (share / share.sum(2, keepdims=True)).reshape(counts.shape)
        bits = self.code.T
        self.weights = np.zeros((len(LENGTHS) << BUCKET_BITS, len(bits)), np.float32)
        for bit, side in enumerate(bits):
            if len(set(side.tolist())) == 2:
                self.weights[:, bit] = np.log(share[side > 0].mean(0) / share[side < 0].mean(0))
        # a bit counts as much as its classifier tells the two sides of the training counts apart
        margins = (share @ self.weights / len(LENGTHS)) * self.code
        self.trust = np.maximum(margins.min(0, initial=1.0), 1e-3)
        self.trust = self.trust / self.trust.sum()

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, its share of the belief, and the runner-up's, from the mean margin of every bit."""
        loss = np.log1p(np.exp(-self.sharpness * margins[:, None, :] * self.code[None])) @ self.trust
        belief = np.exp(-self.sharpness * (loss - loss.min(1, keepdims=True)))
        belief /= belief.sum(1, keepdims=True)
        order = np.argsort(-belief, axis=1, kind="stable")
        rows = np.arange(len(belief))
        second = belief[rows, order[:, 1]] if belief.shape[1] > 1 else np.zeros(len(belief))
        return order[:, 0], belief[rows, order[:, 0]], second

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean log-odds of each bit over the letter sequences of each text."""
        data, bounds = letters(texts)
        total = np.zeros((len(texts), self.weights.shape[1]))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            spoken = (data != 0x20).astype(np.float32)
            for bucket in sequences(data):
                total[full] += np.add.reduceat(self.weights[bucket] * spoken[:, None], bounds[full], axis=0)
            total[full] /= np.maximum(np.add.reduceat(spoken, bounds[full]), 1)[:, None] * len(LENGTHS)
        return total


def fit(docs: DataFrame, language: Column, sharpness: float = 6.0, text: str = "text") -> LanguageCoder:
    """Learn from every row of ``docs`` that has a text and a language. Only one table of counts per language is gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, end in words.parts(batch["text"], PART_BYTES):
                texts = batch["text"].slice(start, end - start)
                data, bounds = letters(texts)
                names, number = np.unique(batch["language"].slice(start, len(texts)).to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                where = np.repeat(number, np.diff(bounds))[data != 0x20]
                for name in names:
                    sums.setdefault(name, np.zeros(len(LENGTHS) << BUCKET_BITS, np.int64))
                for bucket in sequences(data):
                    table = np.bincount((where * (len(LENGTHS) << BUCKET_BITS)) + bucket[data != 0x20], minlength=len(names) * (len(LENGTHS) << BUCKET_BITS))
                    for name, row in zip(names, table.reshape(len(names), -1)):
                        sums[name] += row
        if sums:
            yield pa.record_batch({"language": [*sums], "counts": pa.array(map(exchange.pack, sums.values()), pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(exchange.unpack(c.as_py()) for c in table["counts"])
        return pa.table({"language": table["language"][:1], "counts": pa.array([exchange.pack(total)], pa.binary())})

    known = docs.select(F.col(text).alias("text"), language.alias("language")).dropna()
    # two levels, so that no task gets the counts of all partitions
    level = known.mapInArrow(count, "language string, counts binary").withColumn("part", F.spark_partition_id() % 64)
    level = level.groupBy("language", "part").applyInArrow(add, "language string, counts binary")
    rows = sorted(level.groupBy("language").applyInArrow(add, "language string, counts binary").collect())
    table = np.array([exchange.unpack(r.counts) for r in rows], float).reshape(len(rows), len(LENGTHS) << BUCKET_BITS)
    return LanguageCoder([r.language for r in rows], table, sharpness)


def identify(docs: DataFrame, coder: LanguageCoder, closeness: float = 0.5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language whose codeword has the least weighted loss against the classifiers' margins.

    Returns ``id``, ``language``, ``score`` (0 to 1, the belief in it) and ``ambiguous`` (the runner-up has
    more than ``closeness`` of that belief), one row for each row of ``docs``. Null texts and texts
    without a letter are ``und`` with score 0, as is every text if nothing was learned. Other columns are not read.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in words.parts(batch["text"], PART_BYTES):
                texts = batch["text"].slice(start, end - start)
                silent = np.array([not any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool) | (not coder.languages)
                best = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
                if coder.languages:
                    best = coder.decode(coder.margins(texts))
                names = np.array([*coder.languages, UNKNOWN], object)[np.where(silent, -1, best[0])]
                yield pa.record_batch(
                    {
                        "id": batch["id"].slice(start, len(texts)),
                        "language": pa.array(names, pa.string()),
                        "score": np.where(silent, 0.0, best[1]),
                        "ambiguous": pa.array(~silent & (best[2] > closeness * best[1])),
                    }
                )

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, language string, score double, ambiguous boolean").withColumnRenamed("id", id)


def document_languages(spark, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that state one."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, fit(docs.where(~held_out), F.col("lang")))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous")
