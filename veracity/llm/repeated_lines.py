"""Removal of lines whose words are nearly those of an earlier line anywhere in a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm import exchange, words
from veracity.llm.repeated_passages import member

#: Counters that tell frequent tokens from rare ones, and bits of a token: its frequency, then its hash.
COUNTERS, RANK_BITS, TOKEN_BITS = 1 << 18, 5, 44
#: Distinct words from which on a line is indexed by runs of three, which share less by chance, and not of two.
LONG = 8
#: Up to this similarity lines can share no run (8 words are 8 of 11 without three neighbours in common), so single words are the index entries.
RUNS_OVER = 8 / 11 + 1e-9
#: Lines of a very common entry are compared in blocks of this many.
BLOCK = 2048


def token_ranks(docs: DataFrame, text: str) -> np.ndarray:
    """For each counter, the binary logarithm of how many tokens of the corpus fall into it. The table's size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for a, b in words.parts(batch["text"], 1 << 21):
                data, bounds = words.utf8(batch["text"].slice(a, b - a))
                data = words.LOWER[data]
                starts, ends, _ = words.spans(data, bounds, words.BETWEEN_SPACES)
                total += np.bincount(words.hashes(data, starts, ends) % np.uint64(COUNTERS), minlength=COUNTERS)
        yield pa.record_batch({"shard": pa.array(range(16), pa.int64()), "counts": pa.array(map(exchange.pack, total.reshape(16, -1)), pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"shard": table["shard"][:1], "counts": pa.array([exchange.pack(sum(exchange.unpack(c.as_py()) for c in table["counts"]))], pa.binary())})

    schema = "shard long, counts binary"
    parts = sorted(exchange.answers(docs.select(F.col(text).alias("text")).mapInArrow(count, schema), add, schema).collect())
    total = np.concatenate([exchange.unpack(p.counts) for p in parts]) if parts else np.zeros(COUNTERS)
    return np.minimum(np.log2(total + 1), (1 << RANK_BITS) - 1).astype(np.uint64)


class Texts:
    """The lines with words of some documents, in the order of the documents."""

    def __init__(self, table: pa.Table):
        # equal rows are alike, so their order doesn't matter
        self.table = table = table.sort_by([("place", "ascending"), ("text", "ascending")])
        data, bounds = words.utf8(table["text"])
        breaks = np.flatnonzero(data == 0x0A)
        first = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
        last = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
        self.line_doc = np.repeat(np.arange(len(table)), np.bincount(np.searchsorted(bounds[1:], breaks, "right"), minlength=len(table)) + 1) if len(table) else first
        lower = words.LOWER[data]
        starts, ends, _ = words.spans(lower, bounds, words.BETWEEN_SPACES)
        at = np.searchsorted(starts, np.append(first, len(data)))
        self.full = np.flatnonzero(np.diff(at))
        self.first, self.last, self.data = first, last, data
        self.read_words(lower, starts, ends, at)

    def read_words(self, lower: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> None:
        """``at`` are the bounds of all lines among the words."""

    def text(self, i: int) -> bytes:
        return self.data[self.first[self.full[i]] : self.last[self.full[i]]].tobytes()

    def places(self, which: np.ndarray) -> np.ndarray:
        return self.table["place"].to_numpy()[self.line_doc[self.full[which]]]


class Lines(Texts):
    """Lines with their sets of tokens, rarest first."""

    def __init__(self, table: pa.Table, ranks: np.ndarray):
        self.ranks = ranks
        super().__init__(table)

    def read_words(self, lower: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> None:
        whole = words.hashes(lower, starts, ends)
        hashed = (self.ranks[whole % np.uint64(COUNTERS)] << np.uint64(TOKEN_BITS - RANK_BITS)) | whole >> np.uint64(64 - TOKEN_BITS + RANK_BITS)
        token, line, names = [hashed[:0]], [np.empty(0, np.int64)], [hashed[:0]]
        step = 1 << (64 - TOKEN_BITS)
        for a in range(0, len(at) - 1, step):
            b = min(a + step, len(at) - 1)
            here = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(at[a : b + 1]))
            both, name = (here << np.uint64(TOKEN_BITS)) | hashed[at[a] : at[b]], whole[at[a] : at[b]]
            order = np.argsort(both)
            both, name = both[order], name[order]
            first = np.diff(both, prepend=~both[:1]) != 0
            both = both[first]
            names.append(name[first])
            token.append(both & np.uint64((1 << TOKEN_BITS) - 1))
            line.append((both >> np.uint64(TOKEN_BITS)).astype(np.int64) + a)
        self.token, line = np.concatenate(token), np.concatenate(line)
        self.begin = np.flatnonzero(np.diff(line, prepend=-1))
        self.size = np.diff(self.begin, append=len(line))
        # a set is named by its words' full hashes, as the shortened ones are alike for a few pairs of words
        self.sets = words.mix(np.add.reduceat(words.mix(np.concatenate(names)), self.begin)) if len(line) else self.token
        # 64 bits, of which each token flips one
        self.sketch = np.bitwise_xor.reduceat(np.uint64(1) << (self.token & np.uint64(63)), self.begin) if len(line) else self.token

    def entries(self, which: np.ndarray, threshold: float, key_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, position and key of the first runs of neighbouring tokens of the lines ``which``.

        Their number is such that a similar line has one of them at least among its own entries.
        """
        found = []
        size = self.size[which]
        for run, size in ((2, threshold * size < LONG), (3, size >= LONG)) if threshold > RUNS_OVER else ((1, size > 0),):
            some = which[size]
            n = np.maximum(self.size[some] - run + 2 - shared_runs(self.size[some], threshold, run), 0)
            line = np.repeat(some, n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            key = np.full(len(line), run, np.uint64)
            for i in range(run if len(line) else 0):
                key = words.mix(key * np.uint64(0x9E3779B97F4A7C15) + self.token[self.begin[line] + place + i])
            found.append((line, place, key >> np.uint64(64 - key_bits)))
        return tuple(map(np.concatenate, zip(*found)))


def shared_runs(size: np.ndarray, threshold: float, run: int) -> np.ndarray:
    """How many runs of neighbouring tokens a set of this size has in common with every similar one, at least.

    Sets with n tokens in all and a similarity of at least t share t / (1 + t) * n tokens. Each token that only one of them
    has breaks fewer shared runs than a run has tokens; the others are the same in both.
    """
    both, breaks = size + np.ceil(threshold * size - 1e-9), run - 1
    return np.maximum(np.ceil(both * ((1 + 2 * breaks) * threshold / (1 + threshold) - breaks) - breaks - 1e-9), 1).astype(np.int64)


def in_blocks(line_hash: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to send for each line of an entry that ``counts`` lines have, and the cell that each row is for.

    Up to BLOCK lines share cell 0. The lines of a commoner entry are dealt into blocks, with one cell for each two blocks, so
    that every two lines meet in a cell and no cell gets many more than two blocks.
    """
    bits = np.ceil(np.log2(np.maximum(counts / BLOCK, 1))).astype(np.int64)
    blocks = 1 << bits
    mine = (line_hash % blocks.astype(np.uint64)).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), blocks)
    other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return row, (bits[row] << 58 | np.minimum(mine[row], other) << 29 | np.maximum(mine[row], other)).astype(np.uint64)


def plausible(entry: np.ndarray, size: np.ndarray, position: np.ndarray, sketch: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows, sorted by entry, could be similar to another row of their entry.

    With n and m words, similar lines share a part t / (1 + t) of n + m. Only so many can be shared before and after the entry's
    positions. Words that only one line has flip a bit of the sketch each, so there are at least as many as bits that differ.
    """
    first = np.flatnonzero(np.diff(entry, prepend=~entry[:1]))
    end = np.repeat(np.append(first[1:], len(entry)), np.diff(first, append=len(entry)))
    found, i, step = np.zeros(len(entry), bool), np.arange(len(entry)), 1
    while len(i := i[i + step < end[i]]):
        j = i + step
        n, m = size[i], size[j]
        least = threshold / (1 + threshold) * (n + m) - 1e-9
        good = np.minimum(n, m) >= threshold * np.maximum(n, m) - 1e-9
        good &= np.minimum(position[i], position[j]) + np.minimum(n - position[i], m - position[j]) >= least
        good &= np.bitwise_count(sketch[i] ^ sketch[j]) <= n + m - 2 * least
        found[i[good]] = found[j[good]] = True
        step += 1
    return found


def add_similar(rows: list[tuple], threshold: float, found: set) -> None:
    """Add to ``found`` the names of the rows, pairs of name and text in order, that share enough words with an earlier row.

    Names found before are not compared again. The row that matched last is tried first, as copies of one line follow each other.
    """
    seen = []
    for name, line in rows:
        tokens = set(line.lower().split())
        for i, other in enumerate(seen if name not in found else ()):
            if min(len(tokens), len(other)) >= threshold * max(len(tokens), len(other)) - 1e-9:
                if len(tokens & other) >= threshold / (1 + threshold) * (len(tokens) + len(other)) - 1e-9:
                    found.add(name)
                    seen.insert(0, seen.pop(i))
                    break
        seen.append(tokens)


def drop_similar_lines(docs: DataFrame, threshold: float = 0.8, id: str = "doc_id", text: str = "text", order: str | None = None) -> DataFrame:
    """Remove each line whose set of words has a Jaccard similarity of ``threshold`` or more with an earlier line's.

    Earlier is a lower ``order``, by default ``id`` (of values that are no whole numbers: a lower hash), then a lower line number. Removed lines count as earlier
    lines too. Words lie between white space, with A-Z in lower case. Each distinct set is looked at once. Its tokens are put in order of
    rarity, and the first runs of neighbours in this order are its index entries: similar sets have one in common. For each entry that
    occurs twice, a line sends a few numbers, not its text. Only where lengths, positions of the entry and a sketch of the words allow
    the similarity, the texts meet and are compared word by word. Such lines of an entry meet at the lowest sketch among them, which
    is mostly the same for all entries that they share, so a text is sent about once and not for each entry.
    ``threshold`` is over 0 and at most 1. Up to 8/11, entries are single tokens, which more lines have in common, so more are compared.

    Returns ``id``, ``n_lines`` (with words), ``n_removed`` and ``text`` (the lines left; those without words stay), one row for each row
    of ``docs``. Null texts stay null. Of repeated rows, one keeps its lines. Other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be over 0 and at most 1, not {threshold}")
    order = order or id
    whole = docs.schema[order].dataType.typeName() in ("long", "integer", "short", "byte")
    place = F.coalesce(F.col(order).cast("long"), F.lit(-(2**63))) if whole else F.xxhash64(F.col(order))
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), place.alias("place"))
    total = exchange.text_bytes(docs, "text")
    ranks = docs.sparkSession.sparkContext.broadcast(token_ranks(docs, "text"))
    chunks = exchange.chunked(docs, total, ["id", "text"])
    shard_bits = max(0, math.ceil(math.log2(total / (32 << 20)))) if total else 0
    key_bits = min(64, math.ceil(math.log2(total or 1)) + 8 + shard_bits)
    cuts = np.arange(1 << shard_bits, dtype=np.uint64)

    def ask(chunk: int, kind: int, keys: np.ndarray, values: np.ndarray, bits: int) -> pa.Table:
        bounds = np.append(np.searchsorted(keys, cuts << np.uint64(bits - shard_bits)) if shard_bits else [0], len(keys))
        asked = np.flatnonzero(np.diff(bounds))
        return exchange.packed_rows(chunk, asked * 4 + kind, keys, values, np.append(bounds[asked], len(keys)))

    def told(table: pa.Table, kind: int) -> np.ndarray:
        mine = table.filter(pa.array(table["shard"].to_numpy() % 4 == kind))
        return np.sort(np.concatenate([np.empty(0, np.uint64), *(exchange.unpack_ascending(k.as_py()) for k in mine["keys"])]))

    def ask_first(table: pa.Table) -> pa.Table:
        """Each set of this chunk with the place of the document that has it first."""
        lines = Lines(table, ranks.value)
        keys, first = np.unique(lines.sets, return_index=True)
        return ask(table["chunk"][0].as_py(), 0, keys, lines.places(first).view(np.uint64) ^ np.uint64(1 << 63), 64)

    def name_late(table: pa.Table) -> pa.Table:
        """Tell each chunk which of its sets another chunk has earlier."""
        table = table.sort_by("chunk")
        sent = [exchange.unpack_ascending(k.as_py()) for k in table["keys"]]
        keys, places = np.concatenate(sent), np.concatenate([exchange.unpack(c.as_py()) for c in table["counts"]])
        order = np.lexsort((places, keys))
        late = np.empty(len(keys), bool)
        late[order] = np.diff(keys[order], prepend=~keys[order[:1]]) == 0
        parts = np.split(late, np.cumsum([len(k) for k in sent])[:-1])
        return reply(table, [k[p] for k, p in zip(sent, parts)], None)

    def reply(table: pa.Table, keys: list[np.ndarray], counts: list[np.ndarray] | None) -> pa.Table:
        counts = pa.array(map(exchange.pack, counts), pa.binary()) if counts else pa.nulls(len(keys), pa.binary())
        return table.set_column(2, "keys", pa.array(map(exchange.pack_ascending, keys), pa.binary())).set_column(3, "counts", counts)

    def leading(lines: Lines, late: np.ndarray) -> np.ndarray:
        """The first line of each set that no other chunk has earlier."""
        keys, first = np.unique(lines.sets, return_index=True)
        return np.sort(first[~member(keys, late)])

    def ask_entries(table: pa.Table, replies: pa.Table) -> pa.Table:
        lines = Lines(table, ranks.value)
        _, _, key = lines.entries(leading(lines, told(replies, 0)), threshold, key_bits)
        return ask(table["chunk"][0].as_py(), 1, *exchange.counted(key), key_bits)

    def name_common(table: pa.Table) -> pa.Table:
        """Tell each chunk which of its entries occur twice or more, and how often."""
        sent = [exchange.unpack_ascending(k.as_py()) for k in table["keys"]]
        keys, counts = exchange.counted(np.concatenate(sent), np.concatenate([exchange.unpack(c.as_py()) for c in table["counts"]]))
        found = [counts[np.searchsorted(keys, k)] for k in sent]
        twice = [n > 1 for n in found]
        return reply(table, [k[t] for k, t in zip(sent, twice)], [n[t] for n, t in zip(found, twice)])

    def send_numbers(table: pa.Table, replies: pa.Table) -> pa.Table:
        """Line, position, size, sketch and cell for each entry that occurs twice."""
        lines = Lines(table, ranks.value)
        line, position, key = lines.entries(leading(lines, told(replies, 0)), threshold, key_bits)
        replies = replies.filter(pa.array(replies["shard"].to_numpy() % 4 == 1)).sort_by("shard")
        keys = np.concatenate([np.empty(0, np.uint64), *(exchange.unpack_ascending(k.as_py()) for k in replies["keys"])])
        counts = np.concatenate([np.empty(0, np.uint64), *(exchange.unpack(c.as_py()) for c in replies["counts"])])
        common = np.flatnonzero(member(key, keys))
        line, position, key = line[common], position[common], key[common]
        row, cell = in_blocks(lines.sets[line], counts[np.searchsorted(keys, key)])
        entry = words.mix(key[row] + words.mix(cell))
        order = np.argsort(entry)
        row, line = row[order], line[row[order]]
        numbers = np.stack([line.astype(np.uint64), position[row].astype(np.uint64), lines.size[line].astype(np.uint64), lines.sketch[line], cell[order]])
        return ask(table["chunk"][0].as_py(), 1, entry[order], numbers, 64)

    def arrange_meetings(table: pa.Table) -> pa.Table:
        """Tell each chunk which lines may be similar to others, and where they meet."""
        sent = [exchange.unpack_ascending(k.as_py()) for k in table["keys"]]
        entry, chunk = np.concatenate(sent), np.repeat(table["chunk"].to_numpy(), [len(k) for k in sent])
        numbers = np.concatenate([exchange.unpack(c.as_py()).reshape(5, -1) for c in table["counts"]], axis=1)
        order = np.argsort(entry)
        entry, chunk, (line, position, size, sketch, cell) = entry[order], chunk[order], numbers[:, order]
        found = np.flatnonzero(plausible(entry, size.astype(np.int64), position.astype(np.int64), sketch, threshold))
        entry, chunk, line, sketch, cell = entry[found], chunk[found], line[found], sketch[found], cell[found]
        first = np.flatnonzero(np.diff(entry, prepend=~entry[:1]))
        lowest = np.minimum.reduceat(sketch, first) if len(first) else sketch
        meeting = words.mix(np.repeat(lowest, np.diff(first, append=len(entry))) + words.mix(cell))
        order = np.lexsort((meeting, line, chunk))
        chunk, line, meeting = chunk[order], line[order], meeting[order]
        once = (np.diff(chunk, prepend=-1) != 0) | (np.diff(line, prepend=~line[:1]) != 0) | (np.diff(meeting, prepend=~meeting[:1]) != 0)
        chunk, line, meeting = chunk[once], line[once], meeting[once]
        bounds = np.append(np.flatnonzero(np.diff(chunk, prepend=-1)), len(chunk))
        return pa.concat_tables([exchange.packed_rows(chunk[a], [3], line, meeting, [a, b]) for a, b in zip(bounds[:-1], bounds[1:])] or [table[:0]])

    def send_texts(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts, chunk = Texts(table), table["chunk"][0].as_py()
        line = np.concatenate([np.empty(0, np.uint64), *(exchange.unpack_ascending(k.as_py()) for k in replies["keys"])]).astype(np.int64)
        meeting = np.concatenate([np.empty(0, np.uint64), *(exchange.unpack(c.as_py()) for c in replies["counts"])])
        order = np.lexsort((line, meeting))  # lines that are alike travel side by side, which compresses well
        line, meeting = line[order], meeting[order]
        once = (np.diff(line, prepend=-1) != 0) | (np.diff(meeting, prepend=~meeting[:1]) != 0)
        line, meeting = line[once], meeting[once]
        return pa.table(
            {
                "shard": (meeting % np.uint64(8 << shard_bits)).astype(np.int64),
                "meeting": meeting.view(np.int64),
                "place": texts.places(line),
                "chunk": np.full(len(line), chunk),
                "line": line,
                "words": pa.array(map(texts.text, line.tolist()), pa.binary()),
            }
        )

    def compare(table: pa.Table) -> pa.Table:
        """The lines that have an earlier similar one, for the chunks that they came from."""
        table = table.sort_by([(c, "ascending") for c in ("meeting", "place", "chunk", "line")])
        found: set[tuple[int, int]] = set()
        for _, rows in groupby(zip(*(table[c].to_pylist() for c in ("meeting", "chunk", "line", "words"))), key=lambda r: r[0]):
            add_similar([((chunk, line), text) for _, chunk, line, text in rows], threshold, found)
        chunk, line = np.array(sorted(found), np.int64).reshape(-1, 2).T
        parts = np.flatnonzero(np.diff(chunk, prepend=-1))
        keys = np.split(line.astype(np.uint64), parts[1:]) if len(chunk) else []
        return pa.table({"chunk": chunk[parts], "shard": np.full(len(parts), 2), "keys": pa.array(map(exchange.pack_ascending, keys), pa.binary()), "counts": pa.nulls(len(parts), pa.binary())})

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        lines = Lines(table, ranks.value)
        _, first = np.unique(lines.sets, return_index=True)
        gone = np.ones(len(lines.sets), bool)
        gone[first] = False
        gone |= member(lines.sets, told(replies, 0))
        gone[told(replies, 2).astype(np.int64)] = True
        doc = lines.line_doc[lines.full]
        n, removed = (np.bincount(d, minlength=len(table)) for d in (doc, doc[gone]))
        texts = lines.table["text"].to_pylist()
        left = np.ones(len(lines.first), bool)
        left[lines.full[gone]] = False
        bounds = np.searchsorted(lines.line_doc, np.arange(len(table) + 1))
        for i in np.flatnonzero(removed).tolist():
            texts[i] = "\n".join(line for line, stays in zip(texts[i].split("\n"), left[bounds[i] : bounds[i + 1]].tolist()) if stays)
        return pa.table({"id": lines.table["id"], "n_lines": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})

    late = exchange.answers(chunks.groupBy("chunk").applyInArrow(ask_first, exchange.PACKED), name_late)
    common = exchange.answers(exchange.told(chunks, late, ask_entries, exchange.PACKED), name_common)
    meetings = exchange.answers(exchange.told(chunks, late.unionByName(common), send_numbers, exchange.PACKED), arrange_meetings)
    texts = exchange.told(chunks, meetings, send_texts, "shard long, meeting long, place long, chunk long, line long, words binary")
    matched = exchange.answers(texts, compare)
    kind = docs.schema["id"].dataType.simpleString()
    return exchange.told(chunks, late.unionByName(matched), remove, f"id {kind}, n_lines long, n_removed long, text string").withColumnsRenamed({"id": id, "text": text})


def repeated_lines(spark, root: str) -> DataFrame:
    """Each document without the lines that nearly repeat an earlier one."""
    return drop_similar_lines(spark.read.parquet(f"{root}/documents.parquet"))
