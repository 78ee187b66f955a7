"""Vectorised word splitting and hashing of Arrow text columns.

Tasks read texts as Arrow batches.  The functions here work on a batch's byte
buffer with numpy, so no Python code runs per word.  A word is a run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15 | 5
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(sign: int, size: int) -> np.ndarray:
    """Powers of the hash factor (or of its inverse) modulo 2**64."""
    if len(_powers[sign]) < size:
        factor = _FACTOR if sign > 0 else pow(_FACTOR, -1, 1 << 64)
        steps = np.full(max(size, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign]


@dataclass
class Words:
    """The words of some texts: byte ranges in ``data`` and their text's row.

    Words ``first[r]`` to ``first[r + 1]`` belong to row ``r``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            stop = max(at + 1, int(np.searchsorted(self.end, low + BLOCK_BYTES, "right")))
            size = int(self.end[stop - 1] - low)
            codes = _BYTE_CODES[self.data[low:low + size]] * _power_table(1, size)[:size]
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(codes, out=sums[1:])
            begin = self.start[at:stop] - low
            out[at:stop] = ((sums[self.end[at:stop] - low] - sums[begin])
                            * _power_table(-1, size)[begin])
            at = stop
        return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and each row's offsets in them; a null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts that lie back to back in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]                       # a text's end also ends its last word
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = edges[inside[edges] & inside[edges + 1]]
    starts[joined] = True
    ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, bounds))


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's ``kept`` words, joined by one space."""
    start, size = words.start[kept], (words.end - words.start)[kept]
    count = np.diff(np.concatenate(([0], np.cumsum(kept)))[words.first])
    place = np.concatenate(([0], np.cumsum(size + 1)))
    out = np.full(place[-1], 32, np.uint8)
    spot = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
    gap = np.repeat(place[:-1] - np.cumsum(size) + size, size) + np.arange(size.sum())
    out[gap] = words.data[spot]
    ends = place[np.cumsum(count)]
    begins = np.concatenate(([0], ends[:-1]))
    last = np.maximum(ends - (count > 0), begins)          # no space after the last word
    drop = np.zeros(len(out), bool)
    drop[ends[count > 0] - 1] = True
    offsets = np.concatenate(([0], np.cumsum(last - begins)))
    return pa.LargeStringArray.from_buffers(
        len(count), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[~drop])).cast(pa.string())


def ngrams(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words and the index of each run's first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:count].copy()
    for step in range(1, size):
        total *= np.uint64(_FACTOR)
        total += hashes[step:step + count]
    whole = np.ones(count, bool)
    for back in range(1, size):                # runs that would cross into the next text
        cut = first[1:-1] - back
        whole[cut[(cut >= 0) & (cut < count)]] = False
    short = np.flatnonzero(np.diff(first) < size)
    for row in short:
        whole[first[row]:first[row + 1]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def row_slices(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text stands alone."""
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        yield at, stop
        at = stop


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into slices that hold about a megabyte of text."""
    for batch in batches:
        for at, stop in row_slices(batch.column(column)):
            yield batch.slice(at, stop - at)


def by_slices(texts: pa.Array, function: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``function`` over slices of about a megabyte of text, put together again."""
    parts = [function(texts.slice(at, stop - at)) for at, stop in row_slices(texts)]
    return pa.concat_arrays(parts) if parts else function(texts)
