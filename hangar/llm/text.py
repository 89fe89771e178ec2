"""Array operations on the UTF-8 bytes of many texts at once.

Texts arrive as Arrow columns. Their bytes lie back to back in one buffer, so
word splitting and hashing run over the buffer without a Python object per
text. A null text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
WORD_SEPARATORS = b" \t\n\x0b\x0c\r"

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(WORD_SEPARATORS)] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the column's bytes and the offsets at which its texts begin and end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8, bounds[-1] - bounds[0], bounds[0]), bounds - bounds[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``size`` bytes.

    Memory for the arrays made from a block stays bounded. A text longer than
    ``size`` forms a block of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum an array over each text's range."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def separators(data: np.ndarray) -> np.ndarray:
    """Mark the bytes that separate words."""
    return _IS_SEPARATOR[data]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of marked bytes within each text."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    first = np.zeros(len(inside), bool)
    first[bounds[:-1][bounds[:-1] < len(inside)]] = True
    last = np.zeros(len(inside), bool)
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (first | ~before))
    ends = np.flatnonzero(inside & (last | ~after)) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        table = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:size]


class RangeHasher:
    """Hash any range of a sequence of 64-bit values in constant time.

    Equal ranges hash alike wherever they stand; different ones collide with
    a chance of about 2**-60.
    """

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)) if len(values) else values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _power_table(_BASE_INVERSE, len(self._sums))[starts]
        return mix((self._sums[ends] - self._sums[starts]) * shift + (ends - starts).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Hashes of all ranges of one size, in order. They serve for comparing such ranges with each other only."""
        sums = self._sums
        return mix((sums[size:] - sums[:-size]) * _power_table(_BASE_INVERSE, len(sums))[:len(sums) - size])


def byte_hasher(data: np.ndarray) -> RangeHasher:
    """A hasher for ranges of bytes."""
    return RangeHasher(_BYTE_VALUES[data])


def take_runs(values: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Join the runs of ``values`` that begin at ``begins`` and have ``counts`` entries."""
    total = np.cumsum(counts)
    return values[np.repeat(begins - total + counts, counts) + np.arange(total[-1] if len(total) else 0)]
