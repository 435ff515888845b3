"""Hashes of words and word shingles for whole Arrow text columns, by numpy.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, so results equal those of splitting the decoded text at these characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_table(fold_case: bool) -> np.ndarray:
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def slices(column: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column with about ``max_bytes`` of text each, one row at least."""
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield start, end
        start = end


def words(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a text column.

    Returns the hashes in order and, for each row, where its words begin (one
    entry more than rows). A null text has no words. With ``fold_case``, A-Z
    count as a-z.
    """
    column = pa.compute.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    text = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    solid = np.empty(len(text) + 1, bool)
    solid[:-1] = (text != 32) & ((text < 9) | (text > 13))
    solid[-1] = False
    first = solid[:-1].copy()
    first[1:] &= ~solid[:-2]
    row_starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[row_starts] = solid[row_starts]
    last = solid[:-1] & ~solid[1:]
    row_ends = row_starts[1:] - 1
    last[row_ends] = solid[row_ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_byte_table(fold_case)[text] * _powers(_BASE, len(text)), out=sums[1:])
    hashes = (sums[ends + 1] - sums[starts]) * _powers(_BASE_INVERSE, len(text))[starts]
    return mix(hashes), np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` words of one text, in order.

    With fewer words, the whole sequence is the only shingle; without words
    there is none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)
