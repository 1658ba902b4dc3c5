"""Vectorised helpers over the texts of one Arrow batch.

A batch is handled in slices of half a megabyte, so the arrays of a task stay
small whatever the batch size; one text is never split.  Null texts count as
empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column end to end, and the offsets of each text (one more than texts)."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _valid, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows that hold about ``limit`` bytes together, at least one row each."""
    data, offsets = flat_bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        last = min(last, row + 65536, len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def runs(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of one non-zero class inside each text.

    Returns the starts and ends of the runs and, per text, the number of its
    first run (one more entry than texts).
    """
    size = len(classes)
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.empty(size, bool)
    edge[0] = True
    np.not_equal(classes[1:], classes[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < size]] = True
    at = np.flatnonzero(edge)
    ends = np.append(at[1:], size)
    full = classes[at] != 0
    starts, ends = at[full], ends[full]
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept per process and grown when a longer slice comes."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of one array, each in constant time from prefix sums."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * _powers(_INVERSE, len(symbols)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _powers(_BASE, len(self.sums))
        spans = (self.sums[ends] - self.sums[starts]) * shift[starts]
        return mix(spans + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def rolling(self, width: int) -> np.ndarray:
        """Hashes of all spans of one width."""
        count = len(self.sums) - width
        if count <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:count]) * _powers(_BASE, count))
