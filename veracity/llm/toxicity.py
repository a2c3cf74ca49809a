"""Toxicity of texts by a support vector machine over a subsequence string kernel."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.llm import words

#: Bytes of text that are scored at a time, and words compared with the landmarks at a time.
PART_BYTES, WORDS = 1 << 23, 1 << 14
#: Letters that a compared subsequence of three may span, and the weight of each letter spanned.
SPAN, DECAY = 5, 0.6


def letters(word: str) -> str:
    """The word without what is no letter, which is how marks between or after letters are seen through."""
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def bounded(plain: list[str]) -> list[str]:
    """The words with marks for their start and end, so that a word inside another one is less like it."""
    return [f"^{w}$" for w in plain]


def places(texts: list[str]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray, float]]]:
    """The text that each letter belongs to, and for each way to place three letters within SPAN, where they begin, their keys and weight."""
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))

    def ways() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for last in range(2, min(SPAN, len(code))):
            whole = np.flatnonzero(text[:-last] == text[last:])
            ends = (code[whole] << np.uint64(42)) | code[whole + last]
            for middle in range(1, last):
                yield whole, ends | (code[whole + middle] << np.uint64(21)), DECAY ** (last + 1)

    return text, ways()


def subsequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every subsequence of three letters within SPAN: text, key and weight, each key once in a text.

    The weight is the sum of DECAY ** span over all places, so letters that lie apart count less. The weights
    of a text have length one.
    """
    text, ways = places(texts)
    found = [(text[whole], key, np.full(len(whole), weight)) for whole, key, weight in ways]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0)
    owner, key, weight = map(np.concatenate, zip(*found))
    order = np.lexsort((key, owner))
    owner, key, weight = owner[order], key[order], weight[order]
    first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(key, prepend=~key[:1]) != 0))
    owner, key, weight = owner[first], key[first], np.add.reduceat(weight, first) if len(first) else weight
    return owner, key, weight / np.sqrt(np.bincount(owner, weight**2, len(texts)))[owner]


class Landmarks:
    """Words that others are compared with; a similarity is 1 for the same letters and 0 for no common subsequence."""

    def __init__(self, chosen: list[str], sharpness: int = 4, least: float = 0.5):
        self.chosen, self.sharpness, self.least = chosen, sharpness, least
        owner, key, weight = subsequences(bounded(chosen))
        order = np.argsort(key, kind="stable")
        self.keys, self.first, self.count = np.unique(key[order], return_index=True, return_counts=True)
        self.landmark, self.weight = owner[order], weight[order]
        self.most = np.zeros(1 << 16, np.float32)
        np.maximum.at(self.most, self.short(key), weight)

    @staticmethod
    def short(key: np.ndarray) -> np.ndarray:
        return (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def possible(self, texts: list[str]) -> np.ndarray:
        """Which texts can reach the least similarity, by an upper bound that takes little time."""
        text, ways = places(texts)
        shared, length = np.zeros(len(text)), np.zeros(len(text))
        for whole, key, weight in ways:
            shared[whole] += weight * self.most[self.short(key)]
            length[whole] += weight**2
        return np.flatnonzero(np.bincount(text, shared, len(texts)) > self.least * np.sqrt(np.bincount(text, length, len(texts))))

    def compare(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the texts that resemble any landmark, and their kernel values: a power of the similarity."""
        texts, m = bounded(texts), len(self.chosen)
        found, values = [np.empty(0, np.int64)], [np.empty((0, m))]
        for start in range(0, len(texts) if m else 0, WORDS):
            likely = self.possible(texts[start : start + WORDS]) + start
            owner, key, weight = subsequences([texts[i] for i in likely.tolist()])
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[at] == key)
            n = self.count[at[known]]  # landmarks that have the subsequence
            entry = np.arange(n.sum()) + np.repeat(self.first[at[known]] - np.cumsum(n) + n, n)
            cell = np.repeat(owner[known] * m, n) + self.landmark[entry]
            similar = np.bincount(cell, np.repeat(weight[known], n) * self.weight[entry], len(likely) * m).reshape(-1, m)
            close = np.flatnonzero(similar.max(1) >= self.least)
            found.append(likely[close])
            values.append(np.minimum(similar[close], 1) ** self.sharpness)
        return np.concatenate(found), np.concatenate(values)

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text and landmark, the kernel value of the word most like it."""
        data, bounds = words.utf8(texts)
        starts, ends, at = words.spans(data, bounds, words.BETWEEN_SPACES)
        _, first, word = np.unique(words.hashes(data, starts, ends), return_index=True, return_inverse=True)
        plain = [letters(data[a:b].tobytes().decode("utf-8", "replace").lower()) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        text = np.repeat(np.arange(len(texts)), np.diff(at))
        # letters spelled one by one are one more word
        single = np.fromiter((len(p) == 1 for p in plain), bool, len(plain))[word] if len(plain) else np.empty(0, bool)
        run = np.cumsum(~single | (np.diff(text, prepend=-1) != 0))
        spelled: dict[int, list[int]] = {}
        for i in np.flatnonzero(single).tolist():
            spelled.setdefault(int(run[i]), []).append(i)
        spelled = {r: w for r, w in spelled.items() if len(w) > 2}
        owner = np.concatenate([text, np.array([text[w[0]] for w in spelled.values()], np.int64)])
        word = np.concatenate([word, np.arange(len(plain), len(plain) + len(spelled))])
        found, values = self.compare(plain + ["".join(plain[word[i]] for i in w) for w in spelled.values()])
        place = np.full(len(plain) + len(spelled) + 1, -1)
        place[found] = np.arange(len(found))
        pairs = np.unique(np.column_stack([owner, place[word]])[place[word] >= 0], axis=0)
        out = np.zeros((len(texts), len(self.chosen)), np.float32)
        if len(pairs):
            first = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1))
            out[pairs[first, 0]] = np.maximum.reduceat(values[pairs[:, 1]], first, axis=0)
        return out


def choose_landmarks(texts: list[str], toxic: np.ndarray, n: int) -> list[str]:
    """The words that toxic texts have most clearly more often than others, by the log-likelihood ratio."""
    bad, fine = Counter(), Counter()
    for text, is_toxic in zip(texts, toxic.tolist()):
        (bad if is_toxic else fine).update({letters(w) for w in text.lower().split()})
    n_bad, n_fine = toxic.sum(), (~toxic).sum()
    gain = {}
    for word, a in bad.items():
        b, share = fine[word], (a + fine[word]) / (n_bad + n_fine)
        if len(word) > 2 and a / n_bad > b / max(n_fine, 1):
            gain[word] = a * np.log(a / n_bad / share) + (b * np.log(b / n_fine / share) if b else 0)
    gain = {w: g for w, g in gain.items() if g > 9}  # rarer words are toxic by chance
    return sorted(gain, key=lambda w: (-gain[w], w))[:n]


class ToxicityModel:
    """Linear support vector machine on the Nyström map of the landmarks' kernel, with scores made probabilities."""

    def __init__(self, texts: list[str], toxic: np.ndarray, landmarks: int, cost: float = 30.0):
        self.landmarks = Landmarks(choose_landmarks(texts, toxic, landmarks) if toxic.any() else [])
        self.base = (toxic.sum() + 1) / (len(toxic) + 20)
        m = len(self.landmarks.chosen)
        self.weights, self.scale = np.zeros(m + 1), (0.0, np.log(self.base / (1 - self.base)))
        if not m:
            return
        within = np.zeros((m, m))
        found, values = self.landmarks.compare(self.landmarks.chosen)
        within[found] = values
        value, vector = np.linalg.eigh((within + within.T) / 2)
        kept = value > 1e-4
        nystrom = vector[:, kept] / np.sqrt(value[kept])
        x = np.concatenate([self.landmarks.features(pa.array(texts[i : i + 500], pa.string())) for i in range(0, len(texts), 500)]) @ nystrom
        x, y = np.column_stack([x, np.ones(len(x))]), np.where(toxic, 1.0, -1.0)
        w = np.zeros(x.shape[1])
        for _ in range(50):  # Newton steps on the squared hinge loss
            margin = 1 - y * (x @ w)
            inside = margin > 0
            ridge = np.append(np.ones(len(w) - 1), 1e-3) / cost
            step = np.linalg.solve(x[inside].T @ x[inside] + np.diag(ridge), x[inside].T @ (y[inside] * margin[inside]) - ridge * w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        self.weights = np.append(nystrom @ w[:-1], w[-1])
        decision, a, b = x @ w, 1.0, 0.0
        target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
        for _ in range(100):  # logistic curve through the decisions
            p = 1 / (1 + np.exp(-(a * decision + b)))
            d = np.column_stack([decision, np.ones(len(decision))])
            a, b = np.array([a, b]) + np.linalg.solve((d * (p * (1 - p) + 1e-6)[:, None]).T @ d + 1e-3 * np.eye(2), d.T @ (target - p)).clip(-2, 2)
        self.scale = (a, b)

    def score(self, texts: pa.Array) -> np.ndarray:
        decision = self.landmarks.features(texts) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-(self.scale[0] * decision + self.scale[1])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, landmarks: int = 160, id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from up to ``sample`` toxic and as many other labelled texts, chosen by a hash of their ids and gathered whole."""
    known = labels.select(F.col(id).alias("id"), (F.col("toxic") == 1).alias("toxic")).dropna()
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.where("toxic").orderBy(order).limit(sample).unionByName(known.where("not toxic").orderBy(order).limit(sample))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(chosen, "id")
    found = rows.select("toxic", "text").toPandas().sort_values(["toxic", "text"])
    return ToxicityModel(found["text"].tolist(), found["toxic"].to_numpy(bool), landmarks)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by its words' likeness to the landmarks, also with letters left out, put in or apart.

    Returns ``id`` and ``score`` (0 to 1), one row for each row of ``docs``. Null and empty texts, and those without a
    word like any landmark, get the same low score. Without toxic labels all texts do. Other columns are not read.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.parts(batch["text"], PART_BYTES):
                yield pa.record_batch({"id": batch["id"].slice(a, b - a), "score": model.score(batch["text"].slice(a, b - a)).astype(float)})

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id)


def document_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
