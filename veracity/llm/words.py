"""Words of many texts at once, as spans and hashes in flat numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of words that white space (0x20, 0x09 to 0x0D) separates.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Keeps the first n bytes of eight.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

#: Words over this many bytes are hashed one by one.
_LONG = 256


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the n + 1 bounds between them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 bounds of the texts among the words."""
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[:-1].copy()
    after[: len(data) - 1] = inside[1:]
    after[-1:] = False
    before = before[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def eights(data: np.ndarray) -> np.ndarray:
    """For each position, the end too, the eight bytes from there on as one number, lowest first; zeros follow the data."""
    return np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    numbers = eights(data)
    left = ends - starts
    out = mix(left.astype(np.uint64))
    for i in np.flatnonzero(left > _LONG):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    which = np.flatnonzero(left <= _LONG)
    at, left = starts[which], left[which]
    while len(which):
        out[which] = mix(out[which] ^ (numbers[at] & _FIRST[np.minimum(left, 8)]))
        more = left > 8
        which, at, left = which[more], at[more] + 8, left[more] - 8
    return out


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes, by joining runs of 1, 2, 4, ... words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    odd = np.uint64(0xA0761D6478BD642F)
    n, run, width, out, done = len(words) - size + 1, words, 1, None, 0
    while True:
        if size & width:
            part = run[done : done + n]
            out = part if out is None else mix(out * odd + part)
            done += width
        if 2 * width > size:
            return mix(out)
        run = mix(run[:-width] * odd + run[width:])
        width *= 2


def sequence_starts(word_bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` words lie within one text."""
    n = np.maximum(np.diff(word_bounds) - size + 1, 0)
    first = np.cumsum(n) - n
    return np.arange(n.sum()) + np.repeat(word_bounds[:-1] - first, n)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_bounds: np.ndarray) -> pa.Array:
    """The texts that the words between the bounds form, joined by one space."""
    size = ends - starts + 1
    size[word_bounds[1:][np.diff(word_bounds) > 0] - 1] -= 1
    after = np.concatenate([[0], np.cumsum(size)])
    out = np.full(after[-1], 0x20, np.uint8)
    for a in range(0, len(starts), 1 << 17):  # in parts, so that the positions take little memory
        part = slice(a, a + (1 << 17))
        n = ends[part] - starts[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[np.repeat(after[:-1][part], n) + within] = data[np.repeat(starts[part], n) + within]
    buffers = [None, pa.py_buffer(after[word_bounds].astype(np.int64)), pa.py_buffer(out)]
    return pa.Array.from_buffers(pa.large_string(), len(word_bounds) - 1, buffers).cast(pa.string())


def parts(texts: pa.Array, part_bytes: int) -> list[tuple[int, int]]:
    """Bounds that cut the texts into runs of about ``part_bytes``, or of one text that is longer."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // part_bytes))
    bounds = [0, *(cuts + 1).tolist(), len(texts)]
    return [(a, b) for a, b in zip(bounds[:-1], bounds[1:]) if b > a]
