"""Words, shingles and windows of whole texts, hashed with numpy over Arrow string buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are 64-bit, so equal word runs always hash alike and different
ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters other than letters separate plain words.
NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * _BASE) | np.uint64(1)


_STEP = seeds(64, 1000)


@dataclass
class Texts:
    """A slice of texts: their bytes end to end, and where each text starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_bounds(self, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the index of each text's first word.

        ``between`` says of each byte value whether it separates words.
        """
        inside = ~between[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = np.unique(self.offsets[:-1][self.offsets[:-1] < len(self.data)])
        first[edges] = inside[edges]
        ends = edges[edges > 0] - 1
        last[ends] = inside[ends]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        if len(_powers[0]) <= len(self.data):
            size = len(self.data) * 5 // 4 + 1024
            for i, base in enumerate((_BASE, _INVERSE)):
                _powers[i] = np.full(size, base, np.uint64)
                _powers[i][0] = 1
                np.cumprod(_powers[i], out=_powers[i])
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * _powers[0][: len(self.data)], out=total[1:])
        return mix((total[ends] - total[starts]) * _powers[1][starts])

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(self.first, _LOWER[self.data], self.offsets)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of about ``size`` bytes; NULL is an empty text.

    A text longer than ``size`` makes a slice of its own: texts are never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = column.cast(pa.large_string())
    buffers = wide.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)
    at = 0
    while at < len(wide):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def windows(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` consecutive words inside one text.

    ``bounds`` holds the index of each text's first word. Returns the hashes, and the index of
    each text's first hash; hash ``i`` of a text starts at its word ``i``.
    """
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if len(words) < n:
        return np.zeros(0, np.uint64), starts
    run = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        run += words[i : len(words) - n + 1 + i] * _STEP[i]
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
    return mix(run[at]), starts


def shingle_sets(texts: Texts, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``n``-word shingles as sorted hashes.

    A text of fewer words has its whole word sequence as one shingle; one without words has none.
    """
    start, end, bounds = texts.word_bounds()
    words = texts.hashes(start, end)
    runs, at = windows(words, bounds, n)
    for i in range(len(texts)):
        if at[i + 1] > at[i]:
            yield np.unique(runs[at[i] : at[i + 1]])
        else:
            few = words[bounds[i] : bounds[i + 1]]
            yield mix(np.array([np.sum(few * _STEP[: len(few)]) + np.uint64(len(few))], np.uint64)) if len(few) else few
