"""Words of whole texts as numpy arrays, read straight from Arrow string buffers.

A batch of texts is one run of UTF-8 bytes with row offsets, so finding and
hashing all of its words takes a few vectorised passes instead of a Python
loop per word. A word is a maximal run of word bytes; every byte of a
multi-byte character counts as a word byte, so byte classes give the same
words as the character classes they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32


def byte_class(*excluded: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, false for the bytes of the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for first, last in excluded:
        table[first:last + 1] = False
    return table


#: Everything but the six ASCII white-space characters.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and every character beyond ASCII.
ALNUM = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Words of consecutive texts: byte positions in ``data``, the text each belongs to, and its hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]
    hashes: np.ndarray

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Hashes of the words cut to their first bytes."""
        return hash_spans(self.data, self.start, np.minimum(self.end, self.start + n_bytes))

    def text(self, i: int, n: int = 1) -> bytes:
        """Words i to i + n - 1, separated by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i:i + n], self.end[i:i + n]))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all of their bits depend on each other."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD = _powers(_BASE, SLICE_BYTES + 1)
_BACK = _powers(np.uint64(pow(int(_BASE), -1, 2**64)), SLICE_BYTES + 1)


class SpanHashes:
    """64-bit polynomial hashes of any stretches of ``data``, from its running sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        forward, self.back = (_FORWARD, _BACK) if n <= SLICE_BYTES else (
            _powers(_BASE, n + 1), _powers(np.uint64(pow(int(_BASE), -1, 2**64)), n + 1))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * forward[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch ``start`` to ``end`` of ``data``, in ascending order, summing over at most SLICE_BYTES at a time."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        first = start[i]
        j = max(i + 1, int(np.searchsorted(end, first + SLICE_BYTES, side="right")))
        out[i:j] = SpanHashes(data[first:end[j - 1]]).of(start[i:j] - first, end[i:j] - first)
        i = j
    return out


def words_of(column: pa.Array, word_bytes: np.ndarray, case: np.ndarray = LOWER) -> Iterator[Words]:
    """The words of every text, in slices of whole texts; null texts have none.

    A slice holds about SLICE_BYTES of text, or one longer text. A-Z are
    lower-cased unless ``case`` is AS_IS.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        at = offsets[row:last + 1] - offsets[row]
        part = case[data[offsets[row]:offsets[last]]]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = word_bytes[part]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        full = at[:-1] < at[1:]  # a word ends where its text ends
        begins[at[:-1][full]] = inside[1:-1][at[:-1][full]]
        ends[at[1:][full] - 1] = inside[1:-1][at[1:][full] - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        yield Words(part, start, end, at, np.searchsorted(start, at), hash_spans(part, start, end))
        row = last


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words; windows that cross texts must be left out by the caller."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, factor = np.zeros(n, dtype=np.uint64), np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(width):
            out += hashes[k:k + n] * factor
            factor = factor * _STEP
    return mix(out)
