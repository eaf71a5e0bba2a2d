"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than ASCII white space.  Nothing here loops over words or
characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MARKS = np.zeros(256, bool)
MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
# Odd bases for hashes modulo 2**64; an odd number has an inverse there.
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread uint64 values over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASE) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair, all from one running sum."""
    size = 1 << max(len(values), 2).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(base, size)[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(pow(base, -1, 1 << 64), size)[start])


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about 2 MB of text each; a longer text has one of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + CHUNK_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


class Words:
    """The words of a column of texts.

    data: all bytes, with one space after each text.  start, end: byte range of each word.
    doc: index of its text.  first: index of each text's first word, and one past the last.
    """

    def __init__(self, texts: pa.Array):
        spaced = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
        offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        self.data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        gap = np.empty(len(self.data) + 1, bool)
        gap[0] = True
        np.take(SPACES, self.data, out=gap[1:])
        turns = np.flatnonzero(gap[1:] != gap[:-1])
        self.start, self.end = turns[::2], turns[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def trim(self, marks: np.ndarray) -> None:
        """Leave out the bytes flagged in `marks` (by byte value) at both ends of each word.

        A word of marks alone stays as it is.
        """
        place = np.arange(len(self.data))
        other = ~marks[self.data] & ~SPACES[self.data]
        last = np.maximum.accumulate(np.where(other, place, -1))[self.end - 1]
        following = np.minimum.accumulate(np.where(other, place, len(place))[::-1])[::-1][self.start]
        some = last >= self.start
        self.start, self.end = np.where(some, following, self.start), np.where(some, last + 1, self.end)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes; `data` may stand in for them, for example in lower case."""
        return range_hashes(self.data if data is None else data, self.start, self.end)

    def runs_of(self, hashes: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
        """A hash of the `length` words from each word on; runs past a text's end mean nothing."""
        start = np.arange(max(len(hashes) - length + 1, 0))
        return range_hashes(hashes, start, start + length, base)

    def spaced(self) -> np.ndarray:
        """The bytes of all words in turn, each followed by one space."""
        gap = SPACES[self.data]
        keep = ~gap
        keep[self.end] = True
        return np.where(gap, np.uint8(32), self.data)[keep]
