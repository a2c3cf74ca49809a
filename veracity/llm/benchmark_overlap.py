"""Passages of test sets that occur in documents, found by Wu-Manber search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import words
from veracity.session import shared_root

#: Bytes in a block of the shift tables, if the strings are that long, and the binary logarithm of a table's size.
BLOCK, TABLE_BITS = 6, 18
#: Bytes of test texts whose strings are searched for in one pass over the documents.
PASS_BYTES = 16 << 20
#: Bytes of documents that are searched at a time, and that one cursor walks through.
PART_BYTES, LANE = 1 << 21, 1 << 9


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as lower-case words between single spaces; where words start and end there, and the bounds of texts among them.

    Each text begins with a space and each word ends with one, so two texts have two spaces between them.
    """
    data, bounds = words.utf8(texts)
    data = words.LOWER[data]
    starts, ends, at = words.spans(data, bounds, words.LETTERS_AND_DIGITS)
    size = ends - starts
    place = np.cumsum(size + 1) - size - 1 + np.repeat(np.arange(1, len(at)), np.diff(at))
    out = np.full(int(size.sum()) + len(starts) + len(at) - 1, 0x20, np.uint8)
    kept = np.flatnonzero(words.LETTERS_AND_DIGITS[data])
    out[kept + np.repeat(place - starts, size)] = data[kept]
    return out, place, place + size, at


class Patterns:
    """Strings of similar length with their shift table and suffix buckets.

    ``shift`` tells, for the block of bytes under the end of the window, how far the window can move
    without missing a string. Zero means that a string of the window's length may end here; the
    hash of that whole window then selects a bucket of strings, which are compared byte by byte.
    """

    def __init__(self, strings: list[bytes]):
        self.window = min(map(len, strings))
        heads = np.frombuffer(b"".join(s[: self.window] for s in strings), np.uint8).reshape(len(strings), self.window)
        self.width = min(BLOCK, self.window)
        self.shift = np.full(1 << TABLE_BITS, self.window - self.width + 1, np.uint32)
        eights, last = words.eights(heads.ravel()), np.arange(1, len(strings) + 1) * self.window - self.width
        for shift in range(self.window - self.width, -1, -1):  # shorter shifts come later and replace longer ones
            self.shift[self.places(eights, last - shift)] = shift
        suffix = self.suffix(heads.ravel(), np.arange(1, len(strings) + 1) * self.window)
        order = np.argsort(suffix, kind="stable")
        self.suffixes, self.first = np.unique(suffix[order], return_index=True)
        self.size = np.diff(self.first, append=len(order))
        self.strings = [strings[i] for i in order]
        self.order = order

    def places(self, eights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Places in the shift table of the blocks that start there."""
        code = eights[starts] << np.uint64(64 - 8 * self.width)
        return (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def suffix(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return words.hashes(data, ends - self.window, ends)

    def find(self, data: np.ndarray) -> list[tuple[int, int]]:
        """Start and string number of every occurrence. Many cursors walk through the data side by side."""
        at = np.arange(self.window, len(data) + 1, LANE)
        stop = np.minimum(at + LANE, len(data) + 1)
        eights, ends = words.eights(data), []
        while len(at):
            step = self.shift[self.places(eights, at - self.width)]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1).astype(np.int64)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate([np.empty(0, np.int64), *ends])
        suffix = self.suffix(data, ends)
        bucket = np.minimum(np.searchsorted(self.suffixes, suffix), len(self.suffixes) - 1)
        hit = np.flatnonzero(self.suffixes[bucket] == suffix)
        found = []
        for end, b in zip(ends[hit].tolist(), bucket[hit].tolist()):
            start = end - self.window
            for i in range(self.first[b], self.first[b] + self.size[b]):
                if data[start : start + len(self.strings[i])].tobytes() == self.strings[i]:
                    found.append((start, int(self.order[i])))
        return found


class Windows:
    """All distinct runs of words of some test texts, in groups of similar length so that short ones don't hold up the search."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        data, starts, ends, at = plain(pa.array([text for _, text in items], pa.string()))
        found: dict[bytes, set[str]] = {}
        for (name, _), a, b in zip(items, at[:-1].tolist(), at[1:].tolist()):
            for first in range(a, max(b - size + 1, min(a + 1, b))):
                string = data[starts[first] - 1 : ends[min(first + size, b) - 1] + 1].tobytes()
                found.setdefault(string, set()).update([] if name is None else [name])
        groups: dict[int, list[bytes]] = {}
        for string in found:
            groups.setdefault(len(string).bit_length(), []).append(string)
        self.groups = [(Patterns(g), [found[s] for s in g], [s.count(b" ") - 1 for s in g]) for g in groups.values()]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Find every run of ``size`` consecutive words of a test text (or all its words, if fewer) in the documents.

    Words are letters, digits and all characters beyond ASCII, with A-Z in lower case. Test texts are taken to the
    tasks PASS_BYTES at a time; a larger test set takes more passes over the documents, with a checkpoint after each.

    Returns ``id``, ``n_words``, ``hit_spans`` (first word and number of words of each stretch
    covered by occurrences) and ``items`` (ids, as strings, of the test texts found, sorted), one row for each row
    of ``docs``. Texts without words, null ones too, have no hits and give no strings to search for. A test text without an id marks
    words, but is not listed. Repeated rows on either side change nothing. Other columns are not read.
    """
    kind = docs.schema[id].dataType.simpleString()
    result = f"id {kind}, n_words long, hit_spans array<array<bigint>>, items array<string>"
    none = {"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<array<long>>"), "items": F.array().cast("array<string>")}
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).withColumns(none)
    lists = _bounded(benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("string")).dropna(subset=[item_text]))
    items = next(lists)
    for following in lists:
        shared_root(docs.sparkSession)
        found = found.mapInArrow(_search(docs, items, size, ["text"]), f"{result}, text string").checkpoint()
        items = following
    return found.mapInArrow(_search(docs, items, size, []), result).withColumnRenamed("id", id)


def _bounded(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The test texts in lists of about PASS_BYTES; always one list at least."""
    items, held = [], 0
    for row in benchmark.distinct().toLocalIterator():
        items.append((row[0], row[1]))
        held += len(row[1])
        if held > PASS_BYTES:
            yield items
            items, held = [], 0
    yield items


def _search(docs: DataFrame, items: list[tuple[str | None, str]], size: int, kept: list[str]):
    windows = Windows(items, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in words.parts(batch["text"], PART_BYTES):
                part = batch.slice(a, b - a)
                yield pa.record_batch({"id": part["id"], **_mark(part, windows), **{c: part[c] for c in kept}})

    return run


def _mark(part: pa.RecordBatch, windows: Windows) -> dict[str, pa.Array]:
    """Words under occurrences and items found, with those of earlier passes."""
    data, starts, _, at = plain(part["text"])
    edge = np.zeros(len(starts) + 1, np.int64)
    items = {i: set(found) for i, found in enumerate(part["items"].to_pylist()) if found}

    def cover(first: int, n: int) -> None:
        edge[first] += 1
        edge[first + n] -= 1

    for i, spans in enumerate(part["hit_spans"].to_pylist()):
        for first, n in spans:
            cover(at[i] + first, n)
    for patterns, names, lengths in windows.groups:
        for start, string in patterns.find(data):
            word = int(np.searchsorted(starts, start + 1))
            cover(word, lengths[string])
            items.setdefault(int(np.searchsorted(at, word, "right")) - 1, set()).update(names[string])
    hit = np.cumsum(edge[:-1]) > 0
    cut = np.zeros(len(starts) + 1, bool)
    cut[at] = True
    first = np.flatnonzero(hit & (cut[:-1] | ~np.concatenate([[False], hit])[:-1]))
    last = np.flatnonzero(hit & (cut[1:] | ~np.concatenate([hit, [False]])[1:]))
    text = np.searchsorted(at, first, "right") - 1
    spans: dict[int, list[list[int]]] = {}
    for i, a, n in zip(text.tolist(), (first - at[text]).tolist(), (last - first + 1).tolist()):
        spans.setdefault(i, []).append([a, n])
    return {
        "n_words": pa.array(np.diff(at), pa.int64()),
        "hit_spans": pa.array([spans.get(i, []) for i in range(len(part))], pa.list_(pa.list_(pa.int64()))),
        "items": pa.array([sorted(items.get(i, ())) for i in range(len(part))], pa.list_(pa.string())),
    }


def benchmark_overlap(spark, root: str) -> DataFrame:
    """How many words of each document belong to passages of test items, and which items they are."""
    found = find_benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span[1])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
