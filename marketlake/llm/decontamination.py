"""Find benchmark texts inside training documents by suffix arrays.

Each task turns the documents of a batch into word numbers and sorts the word
suffixes that could hold a benchmark window into a suffix array.  Every window
of the benchmark is then found by binary search, which gives all places where it
occurs verbatim.  Words outside the benchmark's vocabulary end a suffix, so the
arrays stay small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .arrays import ALPHANUMERIC, ranges, row_slices, text_bytes, word_hashes, word_spans
from .store import folded, stored, unfolded

#: Bytes of documents that share one suffix array.
SHARD_BYTES = 8 << 20


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of each row's words and a hash of every word, whatever the case of A-Z.

    Hashing takes many times the memory of its text, so it goes slice by slice."""
    counts, hashes = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
    for part in row_slices(pa.record_batch([texts], ["text"])):
        data, offsets = text_bytes(part.column("text"))
        starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
        counts.append(np.diff(rows))
        hashes.append(word_hashes(data, starts, ends, lower=True))
    return np.concatenate(counts).cumsum(), np.concatenate(hashes)


class BenchmarkBlock:
    """The distinct windows of some benchmark items, ready to be searched for.

    An item of fewer than ``window`` words is one window as a whole.
    """

    def __init__(self, item_ids: list[str], texts: pa.Array, window: int):
        rows, hashes = hashed_words(texts)
        self.item_ids, self.window = np.array(item_ids, object), window
        self.vocabulary = np.unique(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.vocabulary >> np.uint64(44)] = True
        numbers = np.r_[self.numbered(hashes), np.zeros(window, ">u4")]
        words = np.diff(rows)
        item = np.repeat(np.arange(len(words)), np.where(words > window, words - window + 1, words > 0))
        at = ranges(rows[:-1], np.bincount(item, minlength=len(words)).astype(np.int64))
        length = np.minimum(words[item], window)
        keys = suffix_keys(numbers, at, length, window)
        self.keys, number = np.unique(keys, return_inverse=True)
        self.lengths = np.zeros(len(self.keys), np.int64)
        self.lengths[number] = length
        pairs = np.unique(np.c_[number, item], axis=0)   # the items of each window
        self.items = pairs[:, 1]
        self.item_starts = np.searchsorted(pairs[:, 0], np.arange(len(self.keys) + 1))

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1, and 0 for words that the benchmark lacks."""
        out = np.zeros(len(hashes), ">u4")
        known = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[known]), len(self.vocabulary) - 1)
        exact = self.vocabulary[place] == hashes[known]
        out[known[exact]] = place[exact] + 1
        return out


def suffix_keys(numbers: np.ndarray, at: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """The first ``window`` words of suffixes as byte strings that sort like them."""
    words = numbers[at[:, None] + np.arange(window)]
    words[np.arange(window) >= length[:, None]] = 0
    return np.ascontiguousarray(words, ">u4").view(f"S{4 * window}").reshape(-1)


def find_in_shard(texts: pa.Array, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word offsets of the rows, whether each word is hit, and (row, item) of the matches."""
    rows, hashes = hashed_words(texts)
    hit = np.zeros(len(hashes) + 1, np.int64)
    none = np.zeros(0, np.int64)
    if not len(block.keys) or not len(hashes):
        return rows, hit[:-1] > 0, none, none
    numbers = np.r_[block.numbered(hashes), np.zeros(block.window, ">u4")]
    known = np.flatnonzero(numbers)
    stops = np.union1d(np.flatnonzero(numbers == 0), rows)      # a suffix ends at its row's end
    length = stops[np.searchsorted(stops, known, side="right")] - known
    at, length = known[length >= block.lengths.min()], length[length >= block.lengths.min()]
    keys = suffix_keys(numbers, at, length, block.window)
    order = np.argsort(keys)
    keys = keys[order]
    low = np.searchsorted(keys, block.keys)
    high = np.searchsorted(keys, _last_with_prefix(block), side="right")
    counts = high - low
    places = at[order[ranges(low, counts)]]
    window = np.repeat(np.arange(len(counts)), counts)
    np.add.at(hit, places, 1)
    np.add.at(hit, places + block.lengths[window], -1)
    found = np.unique(np.c_[np.searchsorted(rows, places, side="right") - 1, window], axis=0)
    per_window = block.item_starts[found[:, 1] + 1] - block.item_starts[found[:, 1]]
    items = block.items[ranges(block.item_starts[found[:, 1]], per_window)]
    return rows, np.cumsum(hit)[:-1] > 0, np.repeat(found[:, 0], per_window), items


def _last_with_prefix(block: BenchmarkBlock) -> np.ndarray:
    """For each window, a string above every suffix that starts with it."""
    words = block.keys.view(">u4").reshape(-1, block.window).copy()
    words[np.arange(block.window) >= block.lengths[:, None]] = 0xFFFFFFFF
    return np.ascontiguousarray(words).view(block.keys.dtype).reshape(-1)


def _marker(block: BenchmarkBlock) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, limit=SHARD_BYTES):
                rows, hit, row, item = find_in_shard(part.column("text"), block)
                masks = part.column("hit_words").to_pylist()
                n_hit = part.column("n_hit").to_pylist()
                found = [set(x or ()) for x in part.column("items").to_pylist()]
                for r, i in set(zip(row.tolist(), item.tolist())):
                    found[r].add(str(block.item_ids[i]))
                for r in np.unique(row).tolist():
                    own = hit[rows[r]:rows[r + 1]]
                    if masks[r]:
                        own = own | np.unpackbits(np.frombuffer(masks[r], np.uint8), count=len(own)).astype(bool)
                    masks[r], n_hit[r] = np.packbits(own).tobytes(), int(own.sum())
                columns = {
                    "n_words": pa.array(np.diff(rows), pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                    "hit_words": pa.array(masks, pa.binary()),
                    "items": pa.array([sorted(x) for x in found], pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(
                    [columns.get(n, part.column(n)) for n in part.schema.names], names=part.schema.names)
    return mark


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[BenchmarkBlock]:
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL")
    ids: list[str] = []
    texts: list[str] = []
    size = 0
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text or "")
        size += len(texts[-1])
        if size >= block_bytes:
            yield BenchmarkBlock(ids, pa.array(texts, pa.string()), window)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkBlock(ids, pa.array(texts, pa.string()), window)


def mark_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_bytes: int = 16 << 20) -> DataFrame:
    """Every document row with the benchmark items found in its text.

    Next to ``text`` and ``rest``, a struct of the other columns, come ``n_words``, ``n_hit`` (words inside a match), ``hit_words`` (a bit per word, first word first; NULL if
    no word is hit) and ``items`` (sorted item ids).
    Words are runs of ASCII letters and digits, read in lower case, and of
    characters beyond ASCII.

    The benchmark reaches the tasks in blocks of ``block_bytes``.  One block
    serves the usual benchmark; each further block is one more pass over the
    stored documents, so memory stays bounded for any benchmark.  A NULL or
    empty text has no words; items without an id or without words match nothing;
    repeated items and repeated rows are each reported; an empty table on either
    side gives no matches.
    """
    marked = folded(documents).select(
        "text", "rest", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.lit(None).cast("binary").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    for number, block in enumerate(_blocks(benchmark, window, block_bytes)):
        if number:
            marked = stored(marked, "contamination")
        marked = marked.mapInArrow(_marker(block), marked.schema)
    return marked


def without_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no word is hit, with all their columns."""
    return unfolded(mark_contamination(documents, benchmark, window).where("n_hit = 0"), documents)
