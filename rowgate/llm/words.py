"""Vectorised word and shingle fingerprints of Arrow text columns.

A word is a maximal run of word bytes of the UTF-8 text; A-Z count as a-z.
Its fingerprint is a 64-bit polynomial of its bytes, mixed.  Everything runs
on whole columns with numpy, in bounded slices, so a task's memory follows the
slice and its longest text, never the batch that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_WINDOW_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xC2B2AE3D27D4EB4F | 1


def word_bytes(separators: str) -> np.ndarray:
    """Byte table of a word class: 0 for the ASCII ``separators``, else the lower-cased byte plus one."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[65:91] += 32
    table[[ord(c) for c in separators]] = 0
    return table


#: Words end at the six ASCII blanks.
NON_BLANK = word_bytes(" \t\n\v\f\r")
#: Words hold ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = word_bytes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """Words of one slice: fingerprints, the row each belongs to, and byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.offsets) - 1)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``size`` words within one row, and each run's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        first = np.flatnonzero(self.rows[:n] == self.rows[size - 1 :])
        h = np.zeros(n, np.uint64)
        for j in range(size):
            h = h * np.uint64(_STEP) + self.hashes[j : j + n]
        return mix(h[first]), first


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """All words of a text column, in order."""
    data, offsets = text_buffers(texts)
    return words_of_bytes(data, offsets, table)


def words_of_bytes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = table[data] > 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    opens[cuts] = inside[cuts]  # a text never continues the word that ended the one before
    starts = np.flatnonzero(opens)
    closes = ~inside
    closes[1:] &= inside[:-1]
    closes[0] = False
    joined = cuts[cuts > 0]
    closes[joined] |= inside[joined - 1]
    ends = np.flatnonzero(closes)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, offsets, hash_ranges(data, starts, ends, table), rows, starts, ends)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Fingerprints of non-empty byte ranges in order, each byte valued by ``table``."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # windows bound the eight-byte temporaries below
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + _WINDOW_BYTES, "right")))
        s, e = starts[done:upto], ends[done:upto]
        lengths = e - s
        first = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        values = table[data[within + np.repeat(s, lengths)]].astype(np.uint64)
        hashes[done:upto] = np.add.reduceat(values * _powers(int(lengths.max()))[within], first)
        done = upto
    return mix(hashes)


_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        factors = np.full(max(n, 2 * len(_POWERS)), _BASE, np.uint64)
        factors[0] = 1
        _POWERS = np.multiply.accumulate(factors)
    return _POWERS


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            limit = (ends[at - 1] if at else 0) + size
            upto = max(at + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(at, upto - at)
            at = upto
        pa.default_memory_pool().release_unused()  # worker processes outlive their tasks and would keep it


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and their inverses, modulo 2^64."""
    def of(base: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        return np.multiply.accumulate(factors)
    return of(_STEP), of(pow(_STEP, -1, 1 << 64))
