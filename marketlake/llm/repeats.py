"""Find passages that an earlier document has already, without comparing documents.

A window is a fixed number of consecutive symbols (bytes or words) of one text.
Every window contains short grams; the one with the smallest hash is its anchor.
Equal windows have the same anchor, and neighbouring windows mostly share theirs,
so a text falls into pieces with one anchor each.

1. Anchors travel as hashes.  Those that two documents have are repeated.
2. The pieces at repeated anchors travel as text, each to the task of its anchor,
   where equal windows meet.  Equal pieces are settled at once.  Where pieces
   differ, at the edges of shared passages, a caller's index compares windows.
3. The windows that an earlier document has go back to their documents.

An anchor that a third of all documents have still goes to one task, but only
as hashes and, once per group of documents, as one piece of text.  The anchors are
dealt into more groups the more text there is, so that a group stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .arrays import gram_hashes, ranges, row_slices, word_hashes

#: Bits of a packed value that hold a position in a slice of texts.
PLACE_BITS = 28
#: Anchors that a task gathers before it sends them on.
GATHERED = 1 << 20
#: Bytes of pieces that it gathers.
SENT_BYTES = 8 << 20
#: Bytes of pieces that one index holds, unless one anchor has more.
INDEXED_BYTES = 1 << 17
#: Bytes of differing pieces at one anchor from which windows are compared by hash, without an index.
LARGEST_INDEX = 2 << 20
#: Bytes of all texts for each group of anchors.
GROUP_BYTES = 4 << 20
#: Windows that are looked up at once.
LOOKED_UP = 1 << 20


class Symbols(NamedTuple):
    """The texts of some rows as symbols."""
    data: np.ndarray       # bytes of all symbols
    at: np.ndarray         # first byte of each symbol, and the end
    rows: np.ndarray       # first symbol of each row, and the end
    hashes: np.ndarray     # a 64-bit hash of each symbol


#: Reads symbols from a text column.
Reader = Callable[[pa.Array], Symbols]
#: Takes pieces (bytes, offsets) and the first document of each; gives, for all
#: windows of all pieces in turn, the first document that has the window.
Index = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Pieces(NamedTuple):
    """Runs of neighbouring windows that share an anchor."""
    row: np.ndarray
    start: np.ndarray      # symbol in the slice
    windows: np.ndarray
    anchor: np.ndarray


def cut(symbols: Symbols, window: int, gram: int) -> Pieces:
    """The pieces of every row; rows shorter than a window have none."""
    grams, rows = gram_hashes(symbols.hashes, gram), symbols.rows
    low = (np.uint64(1) << np.uint64(PLACE_BITS)) - np.uint64(1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    reach, wanted = 1, window - gram + 1
    while reach < wanted:                          # the minimum over 2, 4, 8, ... grams
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    counts = np.maximum(np.diff(rows) - window + 1, 0)
    starts = ranges(rows[:-1], counts)
    if not len(starts):
        return Pieces(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    least = least[starts]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(starts) != 1)])
    return Pieces(np.repeat(np.arange(len(counts)), counts)[first], starts[first],
                  np.diff(np.r_[first, len(starts)]), grams[(least[first] & low).astype(np.int64)])


def _keys(anchor: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """The task of each anchor and a 63-bit key that starts with the task."""
    task = ((anchor >> np.uint64(32)) * np.uint64(tasks)) >> np.uint64(32)
    return task.astype(np.int32), ((task << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF))).astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.concatenate([np.zeros(0, dtype), *(
        np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(dtype).reshape(-1) for x in column.to_pylist())])


def _by_task(task: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(task, kind="stable")
    cuts = np.flatnonzero(np.diff(task[order])) + 1
    for own in np.split(order, cuts):
        if len(own):
            yield int(task[own[0]]), own


def _send_anchors(read: Reader, window: int, gram: int, tasks: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def sent() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            anchor, doc = (np.concatenate(x) for x in zip(*held))
            held.clear()
            task, key = _keys(anchor, tasks)
            rows = [(t, _planes(key[own].astype(np.uint32)), _planes(doc[own])) for t, own in _by_task(task)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    names=["task", "anchors", "docs"])

        size = 0
        for batch in batches:
            for part in row_slices(batch):
                pieces = cut(read(part.column("text")), window, gram)
                held.append((pieces.anchor, part.column("doc_id").to_numpy(zero_copy_only=False)[pieces.row]))
                size += len(pieces.anchor)
                if size > GATHERED:
                    yield from sent()
                    size = 0
        yield from sent()
    return send


def _repeated(table: pa.Table) -> pa.Table:
    """The anchors of one task that several documents have, with these documents."""
    anchor, doc = _from_planes(table.column("anchors"), np.uint32), _from_planes(table.column("docs"), np.int64)
    order = np.argsort(anchor)
    anchor, doc = anchor[order], doc[order]
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][:len(anchor)])
    if not len(first):
        return pa.table({"doc_id": pa.array([], pa.int64()), "anchor": pa.array([], pa.int64())})
    several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
    kept = np.repeat(several, np.diff(np.r_[first, len(anchor)]))
    task = np.int64(table.column("task")[0].as_py())
    return pa.table({"doc_id": doc[kept], "anchor": (task << 32) | anchor[kept].astype(np.int64)})


PIECE_COLUMNS = ("keys", "docs", "versions", "starts", "windows", "sizes")


def _send_pieces(read: Reader, window: int, gram: int, tasks: int):
    def wanted_pieces(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        symbols = read(part.column("text"))
        pieces = cut(symbols, window, gram)
        task, key = _keys(pieces.anchor, tasks)
        wanted = np.isin(key, np.unique(part.column("anchors").flatten().to_numpy(zero_copy_only=False)))
        pieces, task, key = Pieces(*(x[wanted] for x in pieces)), task[wanted], key[wanted]
        begin = symbols.at[pieces.start]
        size = symbols.at[pieces.start + pieces.windows + window - 1] - begin
        doc, version = (part.column(c).to_numpy(zero_copy_only=False)[pieces.row] for c in ("doc_id", "version"))
        return (task, symbols.data[ranges(begin, size)], key, doc, version,
                (pieces.start - symbols.rows[pieces.row]).astype(np.int32), pieces.windows.astype(np.int32), size.astype(np.int32))

    def sent(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        task, content, *values = (np.concatenate(x) for x in zip(*held))
        size = values[-1].astype(np.int64)
        begin = np.cumsum(size) - size
        for t, own in _by_task(task):
            yield pa.RecordBatch.from_arrays(
                [pa.array([t], pa.int32()), *(pa.array([_planes(v[own])], pa.binary()) for v in values),
                 pa.array([pa.compress(content[ranges(begin[own], size[own])].tobytes(), "zstd", asbytes=True)], pa.binary())],
                names=["task", *PIECE_COLUMNS, "content"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in row_slices(batch.filter(batch.column("anchors").is_valid())):
                held.append(wanted_pieces(part))
                size += len(held[-1][1])
                if size > SENT_BYTES:
                    yield from sent(held)
                    held, size = [], 0
        if held:
            yield from sent(held)
    return send


def _earlier(read: Reader, window: int, index: Index):
    def indexed(content: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """What the index says of all windows; pieces of which no window recurs are not indexed."""
        hashes, counts = _window_hashes(read, window, content, offsets)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        recurs = np.zeros(len(hashes), bool)
        recurs[order[1:][same]] = recurs[order[:-1][same]] = True
        owner = np.repeat(np.arange(len(docs)), counts)
        if len(content) > LARGEST_INDEX:
            first = np.flatnonzero(np.r_[True, ~same])
            minima = np.empty(len(hashes), np.int64)
            minima[order] = np.repeat(np.minimum.reduceat(docs[owner[order]], first), np.diff(np.r_[first, len(order)]))
            return minima
        shares = np.bincount(owner[recurs], minlength=len(docs)) > 0
        minima = docs[owner]
        if shares.any():
            sizes = np.diff(offsets)[shares]
            minima[shares[owner]] = index(content[ranges(offsets[:-1][shares], sizes)], np.r_[0, np.cumsum(sizes)], docs[shares])
        return minima

    def find(table: pa.Table) -> pa.Table:
        """Runs of windows, among the pieces of one task, that an earlier document has."""
        key, doc, version, start, windows, size = (
            _from_planes(table.column(c), t) for c, t in zip(PIECE_COLUMNS, (np.int64,) * 3 + (np.int32,) * 3))
        ends = np.cumsum(size, dtype=np.int64)
        rows = np.cumsum([len(x) // 4 for x in table.column("sizes").to_pylist()])
        content = np.frombuffer(b"".join(
            pa.decompress(x, int(n), "zstd", asbytes=True)
            for x, n in zip(table.column("content").to_pylist(), np.diff(np.r_[0, ends[rows - 1]]))), np.uint8)
        hashes = np.concatenate([np.zeros(0, np.uint64), *(
            word_hashes(content[ends[lo] - size[lo]:ends[hi - 1]], (ends - size)[lo:hi] - (ends - size)[lo], ends[lo:hi] - (ends - size)[lo])
            for lo, hi in _runs_of_bytes(ends))])
        _, one, text = np.unique(hashes, return_index=True, return_inverse=True)
        earliest = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(earliest, text, doc)

        texts_of_key = np.unique(key[one], return_inverse=True, return_counts=True)
        contested = np.flatnonzero(texts_of_key[2][texts_of_key[1]] > 1)      # texts whose anchor has others
        contested = contested[np.argsort(key[one[contested]], kind="stable")]
        at = one[contested]
        minima = np.concatenate([np.zeros(0, np.int64), *(
            indexed(content[ranges((ends - size)[at[lo:hi]], size[at[lo:hi]].astype(np.int64))],
                    np.r_[0, np.cumsum(size[at[lo:hi]], dtype=np.int64)], earliest[contested[lo:hi]])
            for lo, hi in _whole_keys(key[at], size[at]))])

        plain = np.ones(len(one), bool)
        plain[contested] = False
        whole = plain[text] & (earliest[text] < doc)
        place = np.full(len(one), -1)                      # where a contested text's windows begin in minima
        place[contested] = np.cumsum(windows[at], dtype=np.int64) - windows[at]
        mixed = np.flatnonzero(~plain[text])
        runs = [(np.flatnonzero(whole), start[whole], windows[whole])]
        for lo, hi in _runs_of_bytes(np.cumsum(windows[mixed], dtype=np.int64), LOOKED_UP):
            part = mixed[lo:hi]
            counts = windows[part].astype(np.int64)
            owner, offset = np.repeat(part, counts), ranges(np.zeros(len(part), np.int64), counts)
            early = minima[ranges(place[text[part]], counts)] < doc[owner]
            begins = np.flatnonzero(early & np.r_[True, ~early[:-1] | (offset[1:] == 0)][:len(early)])
            closes = np.flatnonzero(early & np.r_[~early[1:] | (offset[1:] == 0), True][:len(early)])
            runs.append((owner[begins], start[owner[begins]] + offset[begins], closes - begins + 1))
        at, starts, counts = (np.concatenate(x) for x in zip(*runs))
        return pa.table({"doc_id": doc[at], "version": version[at],
                         "start": starts.astype(np.int32), "windows": counts.astype(np.int32)})
    return find


def _whole_keys(key: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of sorted keys with about ``INDEXED_BYTES`` of text each, no key in two of them."""
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    before = np.r_[0, np.cumsum(size, dtype=np.int64)][first]
    cuts = first[np.flatnonzero(np.diff(before // INDEXED_BYTES)) + 1]
    edges = [0, *cuts.tolist(), len(key)] if len(key) else [0]
    yield from zip(edges[:-1], edges[1:])


def _window_hashes(read: Reader, window: int, content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every window of some pieces, and how many each piece has."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _runs_of_bytes(offsets[1:]):
        part = slice(offsets[lo], offsets[hi])
        symbols = read(binary_array(content[part], np.ones(part.stop - part.start, bool), offsets[lo:hi + 1] - part.start))
        counts.append(np.diff(symbols.rows) - window + 1)
        hashes.append(gram_hashes(symbols.hashes, window)[ranges(symbols.rows[:-1], counts[-1])])
    return np.concatenate(hashes), np.concatenate(counts)


def _runs_of_bytes(ends: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    cuts = np.r_[0, np.flatnonzero(np.diff(ends // limit)) + 1, len(ends)] if len(ends) else np.zeros(1, int)
    yield from zip(cuts[:-1].tolist(), cuts[1:].tolist())


def with_earlier_windows(documents: DataFrame, read: Reader, index: Index, window: int, gram: int) -> DataFrame:
    """``doc_id``, ``text`` and ``repeats``: the windows that a smaller ``doc_id`` has.

    ``repeats`` lists runs of window starts (``start``, ``windows``), counted in
    symbols, in no order; it is NULL for a document without any.  Rows without a
    ``doc_id`` neither lose windows nor count as earlier.  Windows shared only by
    rows with the same ``doc_id`` are not repeated.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    named = rows.where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    anchors = (named.select("doc_id", "text")
               .mapInArrow(_send_anchors(read, window, gram, tasks), "task int, anchors binary, docs binary")
               .groupBy("task").applyInArrow(_repeated, "doc_id bigint, anchor bigint")
               .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    columns = ", ".join(f"{c} binary" for c in (*PIECE_COLUMNS, "content"))
    # Both joins keep all rows, so that Spark moves the texts once and reads them twice.
    found = (rows.join(anchors, "doc_id", "left")
             .mapInArrow(_send_pieces(read, window, gram, tasks), f"task int, {columns}")
             .groupBy("task").applyInArrow(_earlier(read, window, index), "doc_id bigint, version bigint, start int, windows int")
             .groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "windows")).alias("found")))
    own = F.transform(F.filter("found", lambda r: r["version"] == F.col("version")),
                      lambda r: F.struct(r["start"].alias("start"), r["windows"].alias("windows")))
    return rows.join(found, "doc_id", "left").select("doc_id", "text", own.alias("repeats"))


def covered(rows: np.ndarray, repeats: pa.Array, window: int) -> np.ndarray:
    """Which symbols of some rows lie in one of their repeated windows."""
    runs = repeats.flatten()
    counts = pc.fill_null(pc.list_value_length(repeats), 0).to_numpy(zero_copy_only=False)
    start = np.repeat(rows[:-1], counts) + runs.field("start").to_numpy(zero_copy_only=False)
    change = np.zeros(rows[-1] + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + runs.field("windows").to_numpy(zero_copy_only=False) + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def binary_array(data: np.ndarray, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept bytes of each row."""
    ends = np.r_[0, np.cumsum(kept)][offsets]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[kept])])
