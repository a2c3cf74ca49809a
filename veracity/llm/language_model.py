"""Log-probabilities of texts under an n-gram model of the corpus that they are part of."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.llm import exchange, words

#: Stand for the start and the end of a text among the word hashes.
START, END = np.uint64(0x8C2E1F0A5B3D4967), np.uint64(0x3A94D7E6C8B1520F)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def score_texts(docs: DataFrame, training: Column, order: int = 3, weight: float = 60.0, discount: float = 0.75, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a backoff automaton of the n-grams in the rows where ``training`` is true.

    Tokens are white-space words with A-Z in lower case, then one end for each text. A state of the
    automaton is a history of up to ``order - 1`` tokens that training holds. It has an arc for each
    token seen after it, with probability (count + weight * p(token | shorter history)) / (count of the
    history + weight), and a failure arc with weight / (count of the history + weight) to the shorter
    history for all other tokens. At the empty history, each known token gives ``discount`` of its
    count to the unknown ones. The counts are of all training rows, however many there are; a chunk
    of documents gets the part of the automaton that its own texts can reach.

    Returns ``id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``log_counts``
    (sum of log10(count + 1)), ``score`` (log10 of the text's probability), and the same for every row
    ``train_tokens`` and ``train_types``. Null and empty texts are one end. A null in ``training`` is
    false. Repeated rows count each time. Without training rows every token is unknown, with probability 1.
    Higher orders are counted by a hash that has 10 bits more than the corpus needs to name its
    bytes, so about one unseen n-gram in ten thousand is taken for a rare one; single tokens have 64 bits.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    total = exchange.text_bytes(docs, "text")
    shard_bits = max(0, math.ceil(math.log2(total / (16 << 20)))) if total else 0
    key_bits = [64] + [min(64, math.ceil(math.log2(total or 1)) + 10 + shard_bits)] * (order - 1)

    def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token hashes with start and end, the place of each in its text, and where texts begin."""
        data, bounds = words.utf8(table["text"])
        data = words.LOWER[data]
        starts, ends, at = words.spans(data, bounds, words.BETWEEN_SPACES)
        n = np.diff(at) + 2
        begin = np.cumsum(n) - n
        out = np.full(n.sum(), END)
        out[begin] = START
        place = np.arange(len(out)) - np.repeat(begin, n)
        inner = (place > 0) & (place < np.repeat(n, n) - 1)
        out[inner] = words.hashes(data, starts, ends)
        return out, place, begin

    def grams(token: np.ndarray, place: np.ndarray):
        """For each order, where its n-grams end and their keys."""
        key = token
        for n in range(1, order + 1):
            if n > 1:
                key = np.concatenate([key[:1], words.mix(key[:-1] * _ODD + token[1:])])
            ending = np.flatnonzero(place >= max(1, n - 1))
            yield ending, key[ending] >> np.uint64(64 - key_bits[n - 1])

    def rows(chunk: int, n: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        cuts = np.searchsorted(keys, np.arange(1, 1 << shard_bits, dtype=np.uint64) << np.uint64(key_bits[n] - shard_bits)) if shard_bits else []
        bounds = np.concatenate([[0], cuts, [len(keys)]]).astype(np.int64)
        asked = np.flatnonzero(np.diff(bounds))
        return exchange.packed_rows(chunk, asked + (n << shard_bits), keys, counts, np.append(bounds[asked], len(keys)))

    def ask(table: pa.Table) -> pa.Table:
        token, place, begin = tokens(table)
        learned = np.repeat(table["training"].to_numpy(), np.diff(begin, append=len(token))).astype(np.int64)
        found = ((n, exchange.counted(keys, learned[ending])) for n, (ending, keys) in enumerate(grams(token, place)))
        return pa.concat_tables([rows(table["chunk"][0].as_py(), n, *unique) for n, unique in found])

    def add_up(table: pa.Table) -> pa.Table:
        sent = [exchange.unpack_ascending(k.as_py()) for k in table["keys"]]
        keys, counts = np.concatenate(sent), np.concatenate([exchange.unpack(c.as_py()) for c in table["counts"]])
        unique, total = exchange.counted(keys, counts)
        told = [exchange.pack(total[np.searchsorted(unique, k)]) for k in sent]
        # a chunk knows what it asked, so the keys needn't travel back
        return table.set_column(2, "keys", pa.nulls(len(told), pa.binary())).set_column(3, "counts", pa.array(told, pa.binary()))

    def vocabulary(batches):
        """Tokens of training rows, packed for the shard that counts them."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            token, place, _ = tokens(table.filter(table["training"]))
            yield from rows(0, 0, *exchange.counted(token[place > 0])).to_batches()

    def size(table: pa.Table) -> pa.Table:
        keys = np.concatenate([exchange.unpack_ascending(k.as_py()) for k in table["keys"]])
        count = sum(int(exchange.unpack(c.as_py()).sum()) for c in table["counts"])
        return pa.table({"tokens": pa.array([count], pa.int64()), "types": pa.array([len(exchange.counted(keys)[0])], pa.int64())})

    sizes = exchange.answers(docs.mapInArrow(vocabulary, exchange.PACKED), size, "tokens long, types long")
    train_tokens, train_types = (x or 0 for x in sizes.agg(F.sum("tokens"), F.sum("types")).first())

    def traverse(table: pa.Table, told: pa.Table) -> pa.Table:
        token, place, begin = tokens(table)
        told = told.sort_by("shard")
        shard = told["shard"].to_numpy() >> shard_bits
        probability = before = known = None
        for n, (ending, keys) in enumerate(grams(token, place)):
            mine = told.filter(pa.array(shard == n))
            counts = np.concatenate([np.empty(0, np.uint64), *(exchange.unpack(c.as_py()) for c in mine["counts"])])
            seen = np.zeros(len(token))
            seen[ending] = counts[np.searchsorted(exchange.counted(keys)[0], keys)]
            if n == 0:
                known = seen
                unknown = discount * train_types / train_tokens if train_tokens else 1.0
                probability = np.where(seen > 0, (seen - discount) / max(train_tokens, 1), unknown)
                texts = seen[begin - 1] if len(begin) else seen  # every text ends once, so this is how many begin
                seen[begin] = texts
            else:  # the state reached by the last n tokens, left over an arc or over its failure arc
                history = before[ending - 1]
                probability[ending] = (seen[ending] + weight * probability[ending]) / (history + weight)
            before = seen
        real = place > 0
        sums = lambda x: np.add.reduceat(np.where(real, x, 0), begin) if len(begin) else x
        return pa.table(
            {
                "id": table["id"],
                "training": table["training"],
                "n_tokens": pa.array(sums(np.ones(len(token), np.int64)), pa.int64()),
                "n_known": pa.array(sums(known > 0), pa.int64()),
                "log_counts": pa.array(sums(np.log10(known + 1)), pa.float64()),
                "score": pa.array(sums(np.log10(probability, where=real, out=np.zeros(len(token)))), pa.float64()),
            }
        )

    chunks = exchange.chunked(docs, total, ["id", "text"])
    replies = exchange.answers(chunks.groupBy("chunk").applyInArrow(ask, exchange.PACKED), add_up)
    kind = docs.schema["id"].dataType.simpleString()
    scored = exchange.told(chunks, replies, traverse, f"id {kind}, training boolean, n_tokens long, n_known long, log_counts double, score double")
    return scored.withColumnRenamed("id", id).withColumns({"train_tokens": F.lit(train_tokens).cast("long"), "train_types": F.lit(train_types).cast("long")})


def language_model_scores(spark, root: str) -> DataFrame:
    """Log-probability of each document, next to an add-one unigram score; a seventh is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("train_types") + 1)
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score"
    )
