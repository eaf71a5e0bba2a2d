"""Golomb-Rice coding of sorted 64-bit numbers, vectorised over a whole list.

A sorted list of n uniform numbers below 2**64 has gaps near 2**64 / n.  Each gap is stored
as a quotient in unary and a remainder in `shift` bits, about 1.5 bits more than the remainder.
"""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<QBQ")


def encode(numbers: np.ndarray) -> bytes:
    """The bytes of a sorted uint64 array without repeats."""
    numbers = numbers.astype(np.uint64)
    if not len(numbers):
        return HEADER.pack(0, 0, 0)
    gaps = np.diff(numbers)
    mean = float(numbers[-1] - numbers[0]) / max(len(gaps), 1)
    shift = max(0, int(np.log2(max(mean, 1.0))))
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    # Unary part: each quotient is that many 0 bits and a closing 1.
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(shift, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    head = HEADER.pack(len(numbers), shift, int(numbers[0]))
    return head + np.packbits(rest.ravel()).tobytes() + np.packbits(unary).tobytes()


def decode(data: bytes) -> np.ndarray:
    """The array that `encode` was given."""
    n, shift, first = HEADER.unpack_from(data)
    if not n:
        return np.zeros(0, np.uint64)
    gaps, rest_bytes = n - 1, -(-(n - 1) * shift // 8)
    body = np.frombuffer(data, np.uint8, offset=HEADER.size)
    rest = np.unpackbits(body[:rest_bytes], count=gaps * shift).reshape(gaps, shift).astype(np.uint64)
    ends = np.flatnonzero(np.unpackbits(body[rest_bytes:]))[:gaps]
    quotients = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    low = (rest << np.arange(shift, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    steps = (quotients << np.uint64(shift)) + low
    return np.concatenate([[np.uint64(first)], np.uint64(first) + np.cumsum(steps, dtype=np.uint64)])
