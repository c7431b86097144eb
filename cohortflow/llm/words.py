"""Words, hashes and shingles of many texts at once, as numpy arrays.

The functions work on Arrow string columns inside Spark tasks. A column's
texts lie in one byte buffer, so words of all its rows are found and hashed
with a few array operations instead of a loop over words. A word is a longest
run of characters other than space and the five ASCII control spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; the arrays made for them take about 40 times as much.
SLICE_BYTES = 1 << 20
# Bytes hashed at once, besides a longer word.
HASH_BYTES = 1 << 18

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(maxsize=1)
def _common_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * HASH_BYTES)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a column's texts hold ``most_bytes`` or are one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's first byte, with the end last; nulls are empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a column's rows, in order."""

    data: np.ndarray     # bytes of all rows
    offsets: np.ndarray  # first byte of each row, and the end
    start: np.ndarray    # first byte of each word
    end: np.ndarray      # byte after each word
    bounds: np.ndarray   # first word of each row, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, after lowering A-Z if asked."""
        return span_hashes(LOWER[self.data] if lower else self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans in order: a polynomial taken from prefix sums, then mixed.

    Long texts are hashed in blocks. A span's hash does not depend on its place.
    """
    out, first = np.empty(len(start), dtype=np.uint64), 0
    while first < len(start):
        base = start[first]
        last = int(np.searchsorted(start, base + HASH_BYTES))
        block = data[base:end[last - 1]]
        power, inverse = _common_powers() if len(block) < 2 * HASH_BYTES else _powers(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * power[:len(block)], out=sums[1:])
        at = start[first:last] - base
        out[first:last] = (sums[end[first:last] - base] - sums[at]) * inverse[at]
        first = last
    return mix(out)


def find_words(column: pa.Array, gaps: np.ndarray = IS_SPACE) -> Words:
    """The words between the bytes that ``gaps`` marks."""
    data, offsets = text_buffer(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~gaps[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]  # a row's end also ends a word
    begins[cuts] = inside[cuts]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


@np.errstate(over="ignore")
def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and the first window of each row.

    A row with fewer words has one window of all of them, a row without words none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(hashes), dtype=np.uint64)
    factor = np.uint64(1)
    for k in range(size):
        total += padded[k:k + len(hashes)] * factor
        factor = factor * _STEP
    first = bounds[:-1]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        part, factor = np.uint64(counts[row]), np.uint64(1)
        for h in hashes[first[row]:bounds[row + 1]]:
            part, factor = part + h * factor, factor * _STEP
        total[first[row]] = part
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(number)])
    within = np.arange(starts[-1]) - np.repeat(starts[:-1], number)
    return mix(total[np.repeat(first, number) + within]), starts


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's lower-cased word windows."""
    words = find_words(column)
    found, starts = windows(words.hashes(lower=True), words.bounds, size)
    return [np.unique(found[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]


_CLOSING = np.isin(_BYTES, np.frombuffer(b".,;:!?", np.uint8))
_ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)


def part_closing(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Makes a span of its own of one closing mark after a letter or digit."""
    last = end - 1
    at = np.flatnonzero((last > start) & _CLOSING[data[last]] & _ALPHANUMERIC[data[last - 1]])
    return np.insert(start, at + 1, last[at]), np.insert(end, at, last[at])


class KnownIds:
    """Token ids of spans by their hash: each distinct span is encoded once and remembered."""

    def __init__(self, most: int):
        self._most = most
        self._clear()

    def _clear(self) -> None:
        self._index: dict[int, int] = {}
        self._sizes, self._flat = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def look_up(self, data: np.ndarray, hashed: np.ndarray, start: np.ndarray, end: np.ndarray,
                encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans in a row, and the first id of each span with the end last."""
        if len(self._index) > self._most:
            self._clear()
        distinct, at, which = np.unique(span_hashes(hashed, start, end), return_index=True, return_inverse=True)
        keys, get = distinct.tolist(), self._index.get
        places = np.array([get(k, -1) for k in keys], dtype=np.int64)
        new = np.flatnonzero(places < 0)
        if len(new):
            text = data.tobytes()
            ids = encode([text[a:b].decode() for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist(),
                                                             strict=True)])
            places[new] = np.arange(len(self._sizes), len(self._sizes) + len(new))
            self._index.update(zip(distinct[new].tolist(), places[new].tolist(), strict=True))
            self._sizes = np.concatenate([self._sizes, np.fromiter(map(len, ids), np.int64, len(ids))])
            self._flat = np.concatenate([self._flat, np.fromiter(chain.from_iterable(ids), np.uint32)])
        place = places[which]
        size = self._sizes[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        first = (np.cumsum(self._sizes) - self._sizes)[place]
        return self._flat[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])], ends
