"""Remove repeated byte strings, found by merging Burrows-Wheeler transforms.

The pieces of text that may repeat are split into two shards.  Each shard is sorted
and transformed on its own; the transforms are then merged by refining how their
rows interleave, a few bytes further each round, without sorting the suffixes of
both shards again.  Rows that agree in a whole window end up side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import letter_values, ranges, row_slices, text_bytes
from .repeats import Symbols, binary_array, covered, with_earlier_windows

#: A byte that UTF-8 never uses; it ends every piece.
END = 255
#: Bytes that a round of the merge sorts by.
STEP = 2
#: Neighbours that are compared at once.
COMPARED = 1 << 16


def read_bytes(column: pa.Array) -> Symbols:
    data, rows = text_bytes(column)
    return Symbols(data, np.arange(len(data) + 1), rows, letter_values()[data])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a shard's suffixes in the order of their first ``depth`` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    around = np.resize(text, len(text) + depth)          # the text is read as a circle
    keys = np.lib.stride_tricks.sliding_window_view(around, depth)[:len(text)]
    return np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").reshape(-1), kind="stable")


def interleave(first: np.ndarray, second: np.ndarray, rounds: int) -> np.ndarray:
    """Rows of two transforms, one after the other, in merged order.

    A transform holds, for each suffix in sorted order, the ``STEP`` bytes before
    it as one number.  Each round sorts the merged rows by ``STEP`` more bytes; it
    only moves the marks that say which transform the next row comes from.
    """
    symbols = np.concatenate([first, second])
    later = np.arange(len(symbols)) >= len(first)
    row = np.arange(len(symbols), dtype=np.int32)
    for _ in range(rounds):
        refined = later[np.argsort(symbols[row], kind="stable")]
        if np.array_equal(refined, later):
            break
        later = refined
        row[later] = np.arange(len(first), len(symbols), dtype=np.int32)
        row[~later] = np.arange(len(first), dtype=np.int32)
    return row


def transform(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The Burrows-Wheeler transform of a circular text over pairs of bytes."""
    last, before = np.roll(text, 1).astype(np.uint16), np.roll(text, 2).astype(np.uint16)
    return ((before << np.uint16(8)) | last)[order]


def first_documents(window: int):
    def index(content: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The first document that has each window of the pieces."""
        sizes = np.diff(offsets)
        if not len(sizes):
            return np.zeros(0, np.int64)
        ends = offsets[1:] + np.arange(len(sizes))       # where each piece's end mark goes
        text = np.full(len(content) + len(sizes), END, np.uint8)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = content
        middle = ends[len(ends) // 2 - 1] + 1 if len(ends) > 1 else len(text)
        shards = text[:middle], text[middle:]
        orders = [suffix_order(shard, int(sizes.max()) + 1) for shard in shards]
        merged = interleave(*map(transform, shards, orders), -(-window // STEP))
        place = np.r_[orders[0], middle + orders[1]][merged]

        starts = ranges(offsets[:-1] + np.arange(len(sizes)), sizes - window + 1)
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        place = place[is_start[place]]
        windows = np.lib.stride_tricks.sliding_window_view(text, window)
        differs = np.ones(len(place), bool)
        for lo in range(1, len(place), COMPARED):           # common prefixes of neighbours
            rows = place[lo - 1:lo + COMPARED]
            differs[lo:lo + COMPARED] = (windows[rows[1:]] != windows[rows[:-1]]).any(axis=1)
        first = np.flatnonzero(differs)
        owner = np.zeros(len(text), np.int64)
        owner[starts] = np.repeat(docs, sizes - window + 1)
        least = np.zeros(len(text), np.int64)
        least[place] = np.repeat(np.minimum.reduceat(owner[place], first), np.diff(np.r_[first, len(place)]))
        return least[starts]
    return index


def remove_repeated_bytes(documents: DataFrame, length: int = 50, gram: int = 20) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that an earlier document has.

    Documents are ordered by ``doc_id``.  Returns ``doc_id``, ``n_bytes``,
    ``removed`` (runs of removed bytes as ``start`` and ``end``) and ``kept``,
    the remaining UTF-8 bytes, which may end inside a character.

    A NULL text is empty.  Rows without a ``doc_id`` stay whole and are no
    source; rows that share one keep what only they repeat.  Texts shorter than
    ``length`` stay whole.  An empty table gives an empty table.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                gone = covered(offsets, part.column("repeats"), length)
                before, after = np.r_[False, gone[:-1]], np.r_[gone[1:], False]
                first, last = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
                before[first] = after[last] = False                    # runs end with their text
                starts, ends = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
                at = np.searchsorted(starts, offsets)
                origin = np.repeat(offsets[:-1], np.diff(at))
                runs = pa.StructArray.from_arrays([pa.array(starts - origin), pa.array(ends - origin)], ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(at.astype(np.int32), runs),
                     binary_array(data, ~gone, offsets).cast(pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return with_earlier_windows(documents, read_bytes, first_documents(length), length, gram).mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
