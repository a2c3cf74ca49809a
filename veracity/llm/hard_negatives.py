"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most rows of a block, fewest rows that are worth a block of their own, and scores that are held at a time.
BLOCK, LEAST, SCORES = 1 << 16, 1 << 10, 1 << 22


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all ``anchors`` with all ``rows`` (whole numbers), several rows in one multiplication.

    Components are made positive by a bias and those of some rows put into separate fields of one 64-bit
    integer, so that one multiplication with an anchor's component serves them all. A field is as wide as
    the largest possible score, the product of the largest norms. What the bias adds is the same for all
    fields of an anchor and is taken off before the fields are read, so scores are exact.
    """
    norms = [int(np.sqrt(np.square(x.astype(float)).sum(1)).max(initial=0) * (1 + 1e-9)) + 1 for x in (anchors, rows)]
    half = norms[0] * norms[1]
    width = half.bit_length() + 1
    if width > 52:
        raise ValueError("scores of over 51 bits: take a smaller scale")
    fields = 64 // width
    bias = -min(0, int(rows.min(initial=0)))
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1]), np.uint64)
    for field in range(fields):
        part = (rows[field::fields] + bias).astype(np.uint64)
        packed[: len(part)] += part << np.uint64(width * field)
    total = np.einsum("ad,pd->ap", anchors.astype(np.uint64), packed)  # overflow takes off whole multiples of 2^64
    total += (half - bias * anchors.sum(1)).astype(np.uint64)[:, None] * np.uint64(sum(1 << width * f for f in range(fields)))
    scores = np.empty((len(anchors), len(rows)), np.int64)
    for field in range(fields):
        part = scores[:, field::fields]
        part[:] = (total[:, : part.shape[1]] >> np.uint64(width * field) & np.uint64((1 << width) - 1)).astype(np.int64) - half
    return scores


class Block:
    """Rows sorted by id, each id once, with vectors of whole numbers."""

    def __init__(self, table: pa.Table, width: int, scale: float):
        table = table.combine_chunks()
        vectors = table["vector"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float64()))
        n = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
        self.vectors = np.zeros((len(n), width), np.int64)
        flat = np.floor(scale * pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64))
        if np.abs(flat).max(initial=0) >= 1 << 52:
            raise ValueError("components of over 52 bits: take a smaller scale")
        self.vectors[np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)] = flat
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort((self.labels, self.ids))
        if len(np.unique(self.ids)) < len(order):  # vectors matter only where ids repeat
            order = np.lexsort((*self.vectors.T[::-1], self.labels, self.ids))
            order = order[np.diff(self.ids[order], prepend=self.ids[order[:1]] - 1) != 0]
        self.table, self.vectors, self.ids, self.labels = table.take(pa.array(order)), self.vectors[order], self.ids[order], self.labels[order]

    def parts(self, which: np.ndarray, others: int) -> Iterator[np.ndarray]:
        """The rows ``which``, so many at a time that their scores with the others fit in memory."""
        step = min(512, max(1, SCORES // max(others, 1)))
        return (which[a : a + step] for a in range(0, len(which), step))


def blocks(n: int, cores: int) -> int:
    """Blocks for n rows: large ones travel less often, but all cores have some."""
    return max(math.ceil(n / BLOCK), min(2 * cores, math.ceil(n / LEAST)), 1)


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
    scale: float = 256.0, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    Vectors are taken times ``scale`` and rounded down; a score is the inner product, exact. Positives are the
    other rows of the anchor's label with the highest scores. Negatives have other labels and between
    ``percent`` of the positive's score; the highest come first. Ties go to the smaller id. Every anchor
    (a row where ``anchor`` is true) is compared with every row: both are dealt into blocks by their id, and
    each pair of blocks is a task's group, which keeps only the best few of each anchor.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``;
    nothing for anchors without positives or negatives. Rows with a null id, label or vector, or a null or
    non-finite component take no part. Of rows with the same id the one with the least label, then vector, counts. A
    vector that is shorter than others goes on with zeros. ``id`` and ``label`` are whole numbers. Other columns are not read.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    n, n_anchors, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts, groups = blocks(n, cores), math.ceil(n_anchors / BLOCK) or 1
    deal = lambda count: F.expr(f"pmod(xxhash64(id), {count})")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    candidates = rows.select("id", "label", "vector", deal(parts).alias("part")).select("*", every(groups).alias("group"))
    anchors = rows.where("anchor").select("id", "label", "vector", deal(groups).alias("group"))

    def compared(anchors: DataFrame, act, schema: str) -> DataFrame:
        dealt = anchors.select("*", every(parts).alias("part"))
        dealt = dealt.toDF(*dealt.columns)  # own columns, as both sides come from the same rows
        return candidates.groupBy("part", "group").cogroup(dealt.groupBy("part", "group")).applyInArrow(act, schema)

    def best_positives(table: pa.Table, asked: pa.Table) -> pa.Table:
        rows, asked, found = Block(table, width, scale), Block(asked, width, scale), [np.empty((0, 3), np.int64)]
        by_label = np.argsort(rows.labels, kind="stable")
        for label in np.unique(asked.labels):
            same = by_label[slice(*np.searchsorted(rows.labels[by_label], [label, label + 1]))]
            for part in asked.parts(np.flatnonzero(asked.labels == label), len(same)) if len(same) else ():
                scores = packed_scores(asked.vectors[part], rows.vectors[same])
                none = np.iinfo(np.int64).min
                scores[asked.ids[part][:, None] == rows.ids[same]] = none
                for _ in range(min(positives, len(same))):  # the first of equal scores has the smallest id
                    best = scores.argmax(1)
                    score = scores[np.arange(len(part)), best]
                    found.append(np.column_stack([asked.ids[part], rows.ids[same[best]], score])[score > none])
                    scores[np.arange(len(part)), best] = none
        found = np.concatenate(found)
        return pa.table({"anchor_id": found[:, 0], "positive_id": found[:, 1], "positive_score": found[:, 2]})

    def best_negatives(table: pa.Table, asked: pa.Table) -> pa.Table:
        rows, asked = Block(table, width, scale), Block(asked, width, scale)
        pairs = asked.table["positives"].combine_chunks()
        of, pairs = pc.list_parent_indices(pairs).to_numpy(), pc.list_flatten(pairs)
        positive, high = (pc.struct_field(pairs, f).to_numpy() for f in ("id", "score"))
        low = -(-percent[0] * high // 100)  # the least and the highest whole scores within the percentages
        top = percent[1] * high // 100
        found = [np.empty((0, 5), np.int64)]
        for part in asked.parts(np.arange(len(asked.ids)), len(rows.ids)):
            scores = packed_scores(asked.vectors[part], rows.vectors)
            mine = np.flatnonzero((of >= part[0]) & (of <= part[-1]) & (low <= top))
            least, most = np.full(len(part), np.iinfo(np.int64).max), np.full(len(part), np.iinfo(np.int64).min)
            np.minimum.at(least, of[mine] - part[0], low[mine])
            np.maximum.at(most, of[mine] - part[0], top[mine])
            who, row = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]) & (asked.labels[part][:, None] != rows.labels))
            score = scores[who, row]
            # by anchor, then from the highest score down, as one number; equal ones stay in the order of their ids
            span = int(np.abs(scores).max(initial=0)) + int(np.abs(top[mine]).max(initial=0)) + 1
            key = who * 2 * span - score
            order = np.argsort(key, kind="stable")
            first, last = (np.searchsorted(key[order], (of[mine] - part[0]) * 2 * span - bound, side) for bound, side in ((top[mine], "left"), (low[mine], "right")))
            for rank in range(negatives):
                there = first + rank < last
                hit, asks = order[first[there] + rank], mine[there]
                found.append(np.column_stack([asked.ids[of[asks]], positive[asks], high[asks], rows.ids[row[hit]], score[hit]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), np.concatenate(found).T)))

    def first(frame: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    chosen = first(compared(anchors, best_positives, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    found = compared(anchors.join(chosen, "id"), best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; each seventh row moves on to the next of the ten labels."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
