"""Group near-duplicate documents by SuperMinHash and exact confirmation.

1. Each document becomes a set of word shingles.  Documents with the same set
   are represented by one of them.
2. SuperMinHash signatures are cut into bands; sets that agree in a band are
   candidates, and candidates that hang together form a family.
3. Within a family the sets are compared in full.  A family of any size is cut
   into blocks, and every pair of blocks meets in a task of its own.
4. Union-find over the confirmed links gives the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .arrays import SPACED, mix, ranges, row_slices, text_bytes, word_hashes, word_spans
from .components import connected_components
from .store import stored
from .superminhash import SLOTS, signatures

#: Values of a band.  32 bands of 4 miss a pair at a similarity of 0.8 once in 10**7.
BAND = 4
#: Members of a family that one task compares with as many others.
BLOCK_ROWS = 2000
#: Rows of a slice, and with it the bits that number them beside a shingle's hash.
ROW_BITS = 11


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every row, sorted, and their offsets.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets, SPACED)
    hashes = np.r_[word_hashes(data, starts, ends, lower=True), np.zeros(words, np.uint64)]
    counts = np.diff(rows)
    shingles = np.where(counts >= words, counts - words + 1, counts > 0)
    at = ranges(rows[:-1], shingles)
    owner = np.repeat(np.arange(len(counts)), shingles)
    length = np.minimum(counts, words)[owner]
    value = length.astype(np.uint64)
    for i in range(words):
        value = np.where(i < length, mix(value * np.uint64(0x9E3779B97F4A7C15) + hashes[at + i]), value)
    keyed = np.unique((owner.astype(np.uint64) << np.uint64(64 - ROW_BITS)) | (value >> np.uint64(ROW_BITS)))
    return (keyed & np.uint64((1 << 64 - ROW_BITS) - 1),
            np.searchsorted(keyed, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(64 - ROW_BITS)))


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices that ``shingle_sets`` can number the rows of."""
    for batch in batches:
        for part in row_slices(batch):
            for start in range(0, part.num_rows, (1 << ROW_BITS) - 1):
                yield part.slice(start, (1 << ROW_BITS) - 1)


def _signer(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_rows(batches):
            elements, offsets = shingle_sets(part.column("text"), words)
            sizes = np.diff(offsets)
            slots = signatures(elements, offsets)
            bands = np.arange(SLOTS // BAND, dtype=np.uint64) * np.ones((len(slots), 1), np.uint64)
            for i in range(BAND):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + slots[:, i::BAND])
            sums = [np.r_[np.uint64(0), np.cumsum(mix(elements + np.uint64(salt)), dtype=np.uint64)] for salt in (1, 2)]
            keys = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sizes.astype(np.int64)),
                 pa.FixedSizeListArray.from_arrays(keys.reshape(-1).view(np.int64), 2).cast(pa.list_(pa.int64())),
                 pa.FixedSizeListArray.from_arrays(bands.reshape(-1).view(np.int64), SLOTS // BAND).cast(pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"])
    return sign


def joined_sets(elements: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray,
                  percent: int) -> np.ndarray:
    """For each set, the first set that similar pairs between ``left`` and ``right`` lead to.

    The sets are compared through the sets that hold each element.  After the
    first set, those linked with it need no comparison among themselves, so only
    the others are compared with everything.
    """
    sizes = np.diff(offsets)
    _, element = np.unique(elements, return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    kept = right[owner]
    holders = owner[kept][np.argsort(element[kept], kind="stable")]
    holds = np.bincount(element[kept], minlength=element.max(initial=-1) + 1)
    first = np.cumsum(holds) - holds
    settled, group = np.zeros(len(sizes), bool), np.arange(len(sizes))
    order = np.flatnonzero(left)
    for number, x in enumerate(order):
        if settled[x]:
            continue
        own = element[offsets[x]:offsets[x + 1]]
        shared = np.bincount(holders[ranges(first[own], holds[own])], minlength=len(sizes))
        similar = 100 * shared >= percent * (sizes + sizes[x] - shared)
        similar &= right & (shared > 0)
        similar[x] = False
        if not number and right[order].all():
            settled = similar.copy()
        similar[x] = True
        roots = np.unique(group[similar])
        group[np.isin(group, roots)] = roots[0]
    return group


def _linker(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(table: pa.Table) -> pa.Table:
        """Links among the members of one family, or between two of its blocks."""
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        sets, sizes = [], []
        for part in few_rows(table.combine_chunks().to_batches()):
            elements, offsets = shingle_sets(part.column("text"), words)
            sets.append(elements)
            sizes.append(np.diff(offsets))
        offsets = np.r_[0, np.concatenate(sizes).cumsum()]
        block = table.column("block").to_numpy()
        left = block == block.min()
        right = left if left.all() else ~left
        group = joined_sets(np.concatenate(sets), offsets, left, right, percent)
        linked = group != np.arange(len(group))
        return pa.table({"a": ids[group[linked]], "b": ids[linked]})
    return link


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document row.

    Two documents are linked if their sets of ``words``-word shingles, A-Z read
    in lower case, share at least ``percent`` of their union; groups follow
    links.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept``, true for that document.

    NULL, empty and blank texts have no shingles and stand alone.  A row without
    ``doc_id`` is linked with nothing, has a NULL ``component_id`` and is kept.
    Rows that share a ``doc_id`` are one document with several texts.  An empty
    table gives an empty table.
    """
    rows = documents.select("doc_id", "text")
    signed = stored(rows.mapInArrow(
        _signer(words), "doc_id bigint, n_shingles bigint, set_key array<bigint>, bands array<bigint>"), "signatures")
    sets = signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    filled = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = stored(sets, "sets")
    same = filled.join(sets, "set_key").where("doc_id > node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))

    banded = stored(filled.join(sets, "set_key").where("doc_id = node").select("node", F.explode("bands").alias("band")), "bands")
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most")
    candidates = banded.join(shared, "band").select("a", F.col("node").alias("b"))
    family = stored(connected_components(candidates), "families")

    blocks = family.groupBy("component").count().select(
        "component", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    member = family.join(blocks, "component").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    meeting = F.explode(F.transform(others, lambda o: F.struct(F.least(o, "block").alias("i"), F.greatest(o, "block").alias("j"))))
    member = member.select(F.col("node").alias("doc_id"), "component", "block", meeting.alias("meet"))
    links = (rows.where("doc_id IS NOT NULL").join(member.hint("merge"), "doc_id")   # members grow with the documents
             .select("component", "meet", "block", F.col("doc_id").cast("long"), "text")
             .groupBy("component", "meet").applyInArrow(_linker(words, percent), "a bigint, b bigint"))
    groups = stored(connected_components(links.union(same)), "groups")
    return signed.join(groups, signed.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))
