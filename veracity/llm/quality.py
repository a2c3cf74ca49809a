"""Rejection of junk documents by fixed rules and an isolation forest over their statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import words

#: Bytes of text that are measured at a time.
PART_BYTES = 1 << 21
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
#: What the forest sees, each a share, so that long and short texts compare.
RATIOS = ["symbols", "repeated lines", "repeated words", "capitals", "marks"]

#: Trees of the forest, and the good points that each is grown on.
TREES, TREE_POINTS = 100, 256
#: Steps between 0 and 1 in which the scores of labelled texts are counted; a power of two, so that their bounds are exact.
SCORE_STEPS = 1 << 16


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more with the same owner, and which of those are not the first."""
    keys = words.mix(keys ^ words.mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order], prepend=~keys[order[:1]]) == 0
    repeated, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    later[order] = same
    repeated[order] = same | np.append(same[1:], False)[: len(same)]
    return repeated, later


def measure(texts: pa.Array, window: int = 5) -> np.ndarray:
    """A row of COUNTS for each text; a null text has none of anything."""
    data, bounds = words.utf8(texts)
    starts, ends, at = words.spans(data, bounds, words.BETWEEN_SPACES)
    n = np.diff(at)

    def in_text(flag: np.ndarray, cuts: np.ndarray = bounds) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flag)])[cuts])

    breaks = np.flatnonzero(data == 0x0A)
    first = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    last = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    line_text = np.searchsorted(bounds[1:], first, "right")
    line_text = np.minimum(line_text, len(n) - 1) if len(n) else line_text
    spoken = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last, line_text = first[spoken], last[spoken], line_text[spoken]
    _, later = _repeats(words.hashes(data, first, last), line_text)

    found = words.sequence_starts(at, window)
    cover = np.zeros(len(starts) + window + 1, np.int64)
    if len(found):
        runs = words.sequences(words.hashes(data, starts, ends), window)[found]
        hit = found[_repeats(runs, np.searchsorted(at, found, "right"))[0]]
        cover += np.bincount(hit, minlength=len(cover)) - np.bincount(hit + window, minlength=len(cover))
    byte = lambda *values: np.isin(np.arange(256), [v for group in values for v in group])[data]
    columns = [
        n,
        in_text(words.BETWEEN_SPACES[data] & ((data & 0xC0) != 0x80)),
        in_text(byte(SYMBOLS)),
        np.bincount(line_text[later], minlength=len(n)),
        in_text(np.cumsum(cover)[: len(starts)] > 0, at),
        in_text(byte(range(0x41, 0x5B))),
        in_text(byte(b"!?")),
    ]
    return np.column_stack(columns).astype(np.int64)


def ratios(counts: np.ndarray) -> np.ndarray:
    """RATIOS of each text, as fourth roots, since small shares matter most."""
    n_words, chars, symbols, lines, repeats, capitals, marks = counts.T.astype(float)
    chars, n_words = np.maximum(chars, 1), np.maximum(n_words, 1)
    return np.column_stack([symbols / chars, lines / n_words, repeats / n_words, capitals / chars, marks / chars]) ** 0.25


def breaks_base_rules(counts: np.ndarray) -> np.ndarray:
    """Under 10 words, or over a fifth of them in runs that the text repeats."""
    n_words, repeats = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    return (n_words < 10) | (100 * repeats > 20 * n_words)


def average_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random binary tree of n points ends."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Trees of random splits over good points; a point that is alone at a low depth in most trees is unlike them.

    Splits are drawn from the whole box of a node, which at the root holds all labelled points, so a
    tree also cuts off the space where no good point lies.
    """

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, sample: int = TREE_POINTS, depth: int = 10, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.sample, self.depth = min(sample, len(points)), depth
        self.trees = [self._grow(points[rng.choice(len(points), self.sample, replace=False)], low, high, rng) for _ in range(trees)]

    def _grow(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature, split and mean path length of each node; node i has the children 2i + 1 and 2i + 2; a leaf has feature -1."""
        n = 2 ** (self.depth + 1) - 1
        feature, split, path = np.full(n, -1), np.zeros(n), np.zeros(n)
        todo = [(0, 0, points, low, high)]
        while todo:
            node, depth, here, low, high = todo.pop()
            wide = np.flatnonzero(high > low)
            if depth == self.depth or len(here) < 2 or not len(wide):
                path[node] = depth + average_path(len(here))
                continue
            feature[node] = chosen = rng.choice(wide)
            split[node] = cut = rng.uniform(low[chosen], high[chosen])
            left, edge = here[:, chosen] < cut, np.arange(len(low)) == chosen
            todo.append((2 * node + 1, depth + 1, here[left], low, np.where(edge, cut, high)))
            todo.append((2 * node + 2, depth + 1, here[~left], np.where(edge, cut, low), high))
        return feature, split, path

    def score(self, points: np.ndarray) -> np.ndarray:
        """Near 1: isolated at once. About 0.5 and less: like the others."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, split, path in self.trees:
            node = np.zeros(len(points), int)
            for _ in range(self.depth):
                inner = feature[node] >= 0
                node = np.where(inner, 2 * node + 1 + (points[rows, feature[node]] >= split[node]), node)
            total += path[node]
        return 2.0 ** (-total / max(len(self.trees), 1) / max(average_path(self.sample), 1e-9))


@dataclass
class QualityModel:
    """The forest and the score from which a document counts as junk; without a forest none does."""

    forest: IsolationForest | None = None
    limit: float = np.inf


def best_limit(steps: np.ndarray, good: np.ndarray, junk: np.ndarray, lost: float) -> float:
    """The score with the fewest errors of both kinds among those that lose at most the share ``lost`` of good texts.

    ``good`` and ``junk`` are the numbers of texts in each of the ascending ``steps``.
    """
    from_here = lambda n: np.cumsum(n[::-1])[::-1] / n.sum()
    gain = np.where(from_here(good) <= lost, from_here(junk) - from_here(good), -1)
    best = int(gain.argmax())
    if gain[best] <= 0:
        return np.inf
    below = steps[best - 1] + 1 if best else steps[0]
    return (steps[best] + below) / 2 / SCORE_STEPS


def fit_quality(docs: DataFrame, labels: DataFrame, lost: float = 0.002, id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on all labelled documents (label 1 is good) that pass the base rules.

    The space that the trees split and the threshold come from every one of them. Each tree is grown on a few good
    points, as isolation forests are, drawn from the TREES * TREE_POINTS good ones with the lowest hashes of their ids. Only those, and the
    numbers of documents by score, are gathered. ``lost`` is the share of good ones that the threshold may reject.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.parts(batch["text"], PART_BYTES):
                counts = measure(batch["text"].slice(a, b - a))
                left = ~breaks_base_rules(counts)
                arrays = {"counts": pa.array([*counts[left]], pa.list_(pa.int64())), "point": pa.array([*ratios(counts[left])], pa.list_(pa.float64()))}
                yield pa.record_batch({"id": batch["id"].slice(a, b - a).filter(pa.array(left))} | arrays)

    chosen = labels.select(F.col(id).alias("id"), F.col("quality").alias("good")).dropna()
    points = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, counts array<long>, point array<double>")
    points = points.join(chosen, "id").withColumn("good", F.col("good") == 1).persist(StorageLevel.MEMORY_AND_DISK)
    ends = [end(F.col("point")[i]) for end in (F.min, F.max) for i in range(len(RATIOS))]
    n_good, n_junk, *box = points.agg(F.count_if("good"), F.count_if(~F.col("good")), *ends).first()
    if not n_good or not n_junk:
        points.unpersist()
        return QualityModel()
    drawn = points.where("good").orderBy(F.xxhash64("id"), "id", "counts").limit(TREES * TREE_POINTS).orderBy("counts").select("point").toArrow()
    forest = IsolationForest(np.array(drawn["point"].to_pylist()), *np.array(box).reshape(2, -1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.score(batch["point"].flatten().to_numpy().reshape(-1, len(RATIOS)))
            yield pa.record_batch({"step": (found * SCORE_STEPS).astype(np.int64), "good": batch["good"]})

    scored = points.select("point", "good").mapInArrow(score, "step long, good boolean")
    table = scored.groupBy("step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("junk")).toArrow().sort_by("step")
    points.unpersist()
    return QualityModel(forest, best_limit(*(table[c].to_numpy() for c in ("step", "good", "junk")), lost))


def judge_quality(docs: DataFrame, model: QualityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics of every text and the verdict on it.

    A text fails the base rules with under 10 words, or if over a fifth of its words lie in runs of five
    words that it repeats. Others are judged by the forest.

    Returns ``id``, the COUNTS, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``, one row for each row of
    ``docs``. Null and empty texts have no words and fail. A model without labels of both kinds rejects
    nothing besides the base rules. Other columns are not read.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.parts(batch["text"], PART_BYTES):
                counts = measure(batch["text"].slice(a, b - a))
                failed = breaks_base_rules(counts)
                score = model.forest.score(ratios(counts)) if model.forest else np.zeros(b - a)
                verdict = {"base_failed": pa.array(failed), "anomaly": score, "kept": pa.array(~failed & (score < model.limit))}
                yield pa.record_batch({"id": batch["id"].slice(a, b - a), **dict(zip(COUNTS, counts.T)), **verdict})

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, anomaly double, kept boolean"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id)


def document_quality(spark, root: str) -> DataFrame:
    """Statistics of each document, and whether it is good enough to learn from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    judged = judge_quality(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly")
