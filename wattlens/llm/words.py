"""Words and word shingles of whole text columns as 64-bit hashes, computed in numpy per Arrow batch.

Texts are handled as UTF-8 bytes. Separators are ASCII characters and A-Z are
lower-cased, so splitting bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, equal on every machine."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * _GOLDEN)


def byte_class(separators: bytes) -> np.ndarray:
    """Table of 256 flags: whether a byte belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words end at white space: space, tab, line ends, vertical tab and form feed.
SPACED = byte_class(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EXACT_VALUE = random_words(256, 1)
_BYTE_VALUE = _EXACT_VALUE[_LOWER]
_PLACE = random_words(4096, 2) | np.uint64(1)


@dataclass
class Words:
    """Hashes of all words of a slice; words of text ``i`` are ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text starts (nulls are empty)."""
    column = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, one row at least."""
    _, ends = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def place_weights(lengths: np.ndarray) -> np.ndarray:
    """A factor for every byte of runs of the given lengths, by its place in its run."""
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weight = _PLACE[place & 4095]
    if lengths.max() > 4096:
        weight = weight + (place >> 12).astype(np.uint64) * (_GOLDEN + np.uint64(1))
    return weight


def word_starts(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where each word starts."""
    inside = kind[data]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[firsts] = False
    return inside, np.flatnonzero(inside & ~before)


def split_words(texts: pa.Array, kind: np.ndarray, fold: bool = True) -> Words:
    """Hash every word of every text, in order; ``fold`` makes A-Z equal to a-z."""
    data, bounds = text_bytes(texts)
    inside, starts = word_starts(data, bounds, kind)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    kept = np.flatnonzero(inside)
    heads = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(heads, len(kept)))
    values = _BYTE_VALUE if fold else _EXACT_VALUE
    hashes = np.add.reduceat(values[data[kept]] * place_weights(lengths), heads)
    return Words(mix(hashes + lengths.astype(np.uint64)), np.searchsorted(starts, bounds))


def shingles(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words; a shorter text that has words gives one hash of them all."""
    counts = np.diff(words.offsets)
    factors = random_words(size, 3) | np.uint64(1)
    n = len(words.hashes)
    runs = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for k in range(size):
        runs += words.hashes[k : k + len(runs)] * factors[k]
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(words.offsets[:-1], made) + np.arange(offsets[-1]) - np.repeat(offsets[:-1], made)
    out = np.zeros(offsets[-1], dtype=np.uint64)
    whole = np.repeat(counts >= size, made)
    out[whole] = runs[first[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
        out[offsets[i]] = (own * factors[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return Words(mix(out), offsets)


def distinct(found: Words) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    return [np.unique(found.hashes[a:b]) for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True)]
