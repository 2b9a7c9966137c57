"""Text columns as flat numpy arrays: bytes, words and 64-bit hashes.

The corpus operators work on whole Arrow batches at once.  A batch's texts lie
end to end in one byte array with row offsets beside it, so that splitting into
words and hashing cost a few array passes instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one round of array work takes at most, unless one row is longer.
SLICE_BYTES = 1 << 18

#: Words separated by a space or the control characters from tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Words of ASCII letters and digits and of every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[np.r_[48:58, 65:91, 97:123, 128:256]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and each row's offsets; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def row_slices(batch: pa.RecordBatch, column: str = "text",
               limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, batch.num_rows]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(lo, hi - lo)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each row's words."""
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    rows = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[rows] = inside[rows]          # a word never runs on into the next row
    closes[rows - 1] = inside[rows - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def _product(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_table = cache(_product)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64.

    The usual ones are kept; a longer list, for a very long text, is made anew, so that it doesn't stay in memory."""
    return _table(base, 1 << 20)[:count] if count <= 1 << 20 else _product(base, count)


@cache
def letter_values(lower: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; ``lower`` gives A-Z those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``lower`` reads A-Z as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letter_values(lower)[data] * _powers(_BASE, len(data)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every ``gram`` consecutive symbols, given a hash of each symbol."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
    spans = sums[gram:] - sums[:-gram]
    return mix(spans * _powers(_INVERSE, len(spans)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every integer of ``[start, start + length)``, range after range."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)
