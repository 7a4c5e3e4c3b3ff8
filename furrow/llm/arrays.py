"""Texts of an Arrow batch as one byte array, with hashes of words and spans, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that each bit of the result depends on all bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Texts:
    """Texts end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each run of word bytes; runs don't cross texts."""
        inside = is_word[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        heads, tails = self.offsets[:-1][full], self.offsets[1:][full] - 1
        first[heads] |= inside[heads]
        last[tails] |= inside[tails]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, starts, side="right") - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        size = 1 << max(16, int(len(self.data)).bit_length())
        values = mix(np.arange(256, dtype=np.uint64) + np.uint64(1 + 256 * seed))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * _powers(_BASE, size)[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts] + (ends - starts).astype(np.uint64))


def texts_of(column: pa.Array) -> Texts:
    """A text column as bytes; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), "" if kind == pa.large_string() else b"")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], text: str, rows: int = 1 << 16, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of at most ``rows`` rows with a bounded amount of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        ends = texts_of(batch.column(text)).offsets
        at = 0
        while at < batch.num_rows:
            upto = min(at + rows, max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1))
            part = batch.slice(at, upto - at)
            yield part, texts_of(part.column(text))
            at = upto


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks the byte values in any of the inclusive ranges."""
    marks = np.zeros(256, dtype=bool)
    for lo, hi in ranges:
        marks[lo : hi + 1] = True
    return marks


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


#: Everything but space, tab, newline, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
