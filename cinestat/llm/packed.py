"""Many texts as one byte array, hashed and scanned with numpy.

An Arrow string column already is one byte buffer plus offsets.  The
functions here find words in it, hash every word, and hash any stretch of
items in constant time from running sums, so no text is cut into Python
strings.  All arithmetic on hashes wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SPACES)] = False
#: A batch is cut into runs of rows of about this many bytes, to bound a task's memory.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Texts:
    """Texts laid end to end; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


def texts_of(column: pa.Array) -> Texts:
    """The strings of an Arrow column; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return Texts(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def runs(batch: pa.RecordBatch, column: str, limit: int = RUN_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of whole rows with about ``limit`` bytes of text each."""
    bounds = texts_of(batch.column(column)).bounds
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        part = batch.slice(start, stop - start)
        yield part, texts_of(part.column(column))
        start = stop


@dataclass
class Words:
    """Words of texts in order; text i owns words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words_of(texts: Texts, is_word: np.ndarray = _IS_WORD) -> Words:
    """Maximal runs of bytes that ``is_word`` marks (all but white space), never across two texts."""
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    inside[:-1] = is_word[texts.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = texts.bounds[:-1]
    first[cuts] = inside[cuts]
    last = np.zeros_like(inside)
    last[1:] = inside[:-1] & (~inside[1:] | first[1:])
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last), np.searchsorted(starts, texts.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(16, int(len(codes)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def byte_codes(texts: Texts) -> np.ndarray:
    return _BYTE_CODES[texts.data]


def word_codes(texts: Texts, words: Words) -> np.ndarray:
    """One 64-bit code for each word, equal for equal words."""
    return Stretches(byte_codes(texts)).hashes(words.starts, words.ends)


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of ``values[i:i + width]`` for each i, the leftmost one if tied.

    Only the upper 38 bits of a value count, which leaves room for the index.
    Longer arrays are scanned in overlapping pieces, so as many bits count there.
    """
    if len(values) < width:
        return np.empty(0, np.int64)
    low = np.uint64(26)
    piece = 1 << int(low)
    if len(values) > piece:
        return np.concatenate([smallest_in_window(values[at:at + piece], width) + at
                               for at in range(0, len(values) - width + 1, piece - width + 1)])
    best = ((values >> low) << low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    rest = width - span
    if rest:
        best = np.minimum(best[:-rest], best[rest:])
    return (best & np.uint64(piece - 1)).astype(np.int64)
