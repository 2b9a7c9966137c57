"""Align the tokens that two tokenizers make of the same texts.

Tokens of A and B are linked if they share a byte.  Where tokens of both end at
the same byte, the text is cut into groups.  How often two ids are linked in the
whole corpus tells which token of A stands for which of B.

Texts are encoded once; their token ids are stored, two bytes each for usual
vocabularies.  Links are walked again where they are needed, which is cheaper
than to store them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

from .arrays import ranges, row_slices, text_bytes
from .spelling import Spelling
from .store import stored

#: Bytes after which a long text is walked from several places at once.
LANE_BYTES = 256
#: Bytes of text that are encoded together.
BATCH_BYTES = 1 << 20
#: Id pairs that a task counts before it passes them on.
COUNTED_PAIRS = 1 << 21
#: Places for frequent id pairs in the table that every task holds, 16 bytes each.
SLOTS = 1 << 20
_SPREAD = 1_327_217

#: How byte-level vocabularies split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with so long a blank go to the slower library; the faster one's search would exhaust its stack.
LONG_BLANK = re.compile(r"\s{5000}")


class ByteLevel:
    """A byte-level BPE tokenizer file; special tokens inside texts are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}         # how the file writes bytes: the others from 256 on
        letters |= {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        pieces = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if all(c in letters for c in piece)}
        self.spelling = Spelling({i: piece for piece, i in pieces.items()})
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [model["vocab"][left + right] for left, right in merges]
        merged = set(made)
        ranks = {p: i for p, i in pieces.items() if len(p) == 1 or i in merged}
        # Merging by id is the same as merging in the file's order if ids rise in that order.
        self.fast = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}) if made == sorted(merged) else None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.fast.encode_to_numpy(t) if self.fast and not (len(t) > 5000 and LONG_BLANK.search(t))
                else np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]


class Pieces:
    """A SentencePiece model."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelling = Spelling.of_pieces((self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(len(self.model)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


def walk(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Walk the tokens of A and B over the same bytes from all ``starts`` at once.

    Takes the byte offsets where tokens end, and where the walks start, each of which
    ends where the next one starts.  Returns the places of linked tokens in A and B,
    and those of the tokens that end together.
    """
    stops = np.r_[starts[1:], a_ends[-1:]]
    a, b = np.searchsorted(a_ends, starts, "right"), np.searchsorted(b_ends, starts, "right")
    begins = np.maximum(np.r_[0, a_ends][a], np.r_[0, b_ends][b])
    own = begins == starts                # else the walk before links these two
    links, cuts = [], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a[own], b[own]))
        together = (a_end == b_end) & own
        cuts.append((a[together], b[together]))
        going = np.minimum(a_end, b_end) < stops
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        if not going.all():               # finished walks leave the state
            a, b, stops = a[going], b[going], stops[going]
        own = np.ones(len(a), bool)
    joined = [np.concatenate(part) for pairs in (links, cuts) for part in zip(*pairs)]
    return tuple(joined) if joined else (np.zeros(0, np.int64),) * 4


class Aligned:
    """The tokens of several texts, end to end, and their links."""

    def __init__(self, batch: pa.RecordBatch, a_spelling: Spelling, b_spelling: Spelling):
        (a, self.a_at), (b, self.b_at) = (ids_of(batch.column(name)) for name in ("a", "b"))
        self.a, self.b = a, b
        a_ends, b_ends = a_spelling.lengths[a].cumsum(), b_spelling.lengths[b].cumsum()
        texts = np.r_[0, a_ends][self.a_at]
        lanes = -(-np.diff(texts) // LANE_BYTES)
        starts = np.repeat(texts[:-1], lanes) + ranges(np.zeros(len(lanes), np.int64), lanes) * LANE_BYTES
        self.left, self.right, a_cut, b_cut = walk(a_ends, b_ends, starts)
        self.a_cut, self.b_cut = np.zeros(len(a), bool), np.zeros(len(b), bool)       # whether a group ends with each token
        self.a_cut[a_cut] = self.b_cut[b_cut] = True
        self.pairs = self.a[self.left].astype(np.int64) << 32 | self.b[self.right]
        self.text_of_a = np.repeat(np.arange(batch.num_rows), np.diff(self.a_at))
        self.text = self.text_of_a[self.left]      # of each link

    def groups(self) -> list[bytes]:
        """The groups of each text, ids in decimal: ``a1,a2|b1;a3|b2,b3``."""
        a_ends, b_ends = np.flatnonzero(self.a_cut) + 1, np.flatnonzero(self.b_cut) + 1
        place_a = np.arange(len(self.a)) + np.r_[0, b_ends][self.a_cut.cumsum() - self.a_cut]
        place_b = np.arange(len(self.b)) + np.r_[a_ends, 0][self.b_cut.cumsum() - self.b_cut]
        ids, mark = np.empty(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = self.a, self.b
        mark[place_a[self.a_cut]], mark[place_b[self.b_cut]] = ord("|"), ord(";")
        letters, used = decimals()
        written = letters[ids]
        written[:, -1] = mark
        at = np.r_[0, used.sum(axis=1)[ids].cumsum()][self.a_at + self.b_at]
        written = written[used[ids]].tobytes()
        return [written[lo:max(hi - 1, lo)] for lo, hi in zip(at[:-1].tolist(), at[1:].tolist())]


@cache
def decimals() -> tuple[np.ndarray, np.ndarray]:
    """Every 16-bit number in decimal with room for a mark behind it, and which letters are in use."""
    digits = np.arange(1 << 16)[:, None] // 10 ** np.arange(4, -1, -1)
    used = np.c_[digits > 0, np.ones(1 << 16, bool)]
    used[0, -2] = True
    return np.c_[digits % 10 + 48, np.zeros(1 << 16)].astype(np.uint8), used


def ids_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stored token ids of all rows, and each row's offsets."""
    data, at = text_bytes(column)
    return data.view(np.uint16).astype(np.int64), at // 2


def packed(ids: list[np.ndarray]) -> pa.Array:
    return pa.array([i.astype(np.uint16).tobytes() for i in ids], pa.binary())


def slots(pairs: np.ndarray | Column, places: int) -> np.ndarray | Column:
    """The place of each id pair in the table of frequent ones."""
    return ((pairs >> 32) * _SPREAD + (pairs & 0xFFFFFFFF)) & places - 1 if isinstance(pairs, np.ndarray) else (
        F.shiftright(pairs, 32) * _SPREAD + pairs.bitwiseAND(0xFFFFFFFF)).bitwiseAND(places - 1)


def encode(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``doc_id``, a number of its own for each row, and the token ids by A and B.

    Texts whose tokens don't spell a space and the text have none.
    """
    names = [os.path.basename(f) for f in (a_file, b_file)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevel(SparkFiles.get(names[0])), Pieces(SparkFiles.get(names[1]))
        row = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in row_slices(whole, limit=BATCH_BYTES)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spelled = [f" {t}".encode() if t else b"" for t in texts]
            a_ids, b_ids = a.encode([f" {t}" if t else "" for t in texts]), b.encode(texts)
            same = [x == y == z for x, y, z in zip(a.spelling.join(a_ids), b.spelling.join(b_ids), spelled)]
            none = np.zeros(0, np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(range(row, row + len(texts)), pa.int64()),
                 *(packed([i if s else none for i, s in zip(ids, same)]) for ids in (a_ids, b_ids))], names=["doc_id", "row", "a", "b"])
            row += len(texts)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, row bigint, a binary, b binary")


def pair_counts(tokens: DataFrame, a: Spelling, b: Spelling) -> DataFrame:
    """How many links join each pair of ids, and whether no other id of A has more with that of B."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ready = lambda: pa.RecordBatch.from_arrays([pa.array(known), pa.array(counts)], names=["pair", "n"])
        waiting, size = [], 0

        def merged():
            pairs, times = np.unique(np.concatenate(waiting), return_counts=True) if waiting else (known[:0], counts[:0])
            together, at = np.unique(np.r_[known, pairs], return_inverse=True)
            total = np.zeros(len(together), np.int64)
            total[at[:len(known)]] = counts
            total[at[len(known):]] += times
            return together, total

        for batch in (part for whole in batches for part in row_slices(whole, "a", BATCH_BYTES)):
            waiting.append(Aligned(batch, a, b).pairs)
            size += len(waiting[-1])
            if size > COUNTED_PAIRS:
                (known, counts), waiting, size = merged(), [], 0
                if len(known) > COUNTED_PAIRS:
                    yield ready()
                    known, counts = known[:0], counts[:0]
        known, counts = merged()
        yield ready()

    counted = stored(tokens.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")), "id-pairs")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counted.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))       # one row for each id of B
    return counted.join(most, b_id == F.col("b_id")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokens(documents: DataFrame, a_file: str, b_file: str, places: int = SLOTS) -> DataFrame:
    """How the tokens of each document by A and B fit together.

    ``a_file`` is a byte-level BPE tokenizer of the tokenizers library and encodes a
    space and the text; ``b_file`` is a SentencePiece model, which adds the space itself.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of the
    groups as ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links to the id of A that the id of B is linked with most
    often in the corpus, ties included) and ``count_sum`` (corpus-wide counts of the linked ids, over all links).

    Texts that are NULL or empty, or that a tokenizer changes, have no tokens: all
    numbers are 0 and the hash is ''.  Every row counts and is answered by itself,
    repeated or not.  An empty table gives an empty table.

    Every task holds the most frequent id pair of each place in a table of fixed size
    (``places``, a power of two).
    Links of other pairs are counted by a join.
    """
    spark = documents.sparkSession
    for file in (a_file, b_file):
        spark.sparkContext.addFile(file)
    a, b = ByteLevel(a_file).spelling, Pieces(b_file).spelling
    if max(len(a.lengths), len(b.lengths)) > 1 << 16:
        raise ValueError("vocabularies of more than 65,536 ids are not supported")
    tokens = stored(encode(documents, a_file, b_file), "token-ids")
    counts = stored(pair_counts(tokens, a, b), "id-pair-counts")
    frequent = counts.groupBy(slots(F.col("pair"), places).alias("place")).agg(F.max(F.struct("n", "pair", "best")).alias("top")).select(
        "top.pair", (F.col("top.n") * 2 + F.col("top.best").cast("long")).alias("n")).toArrow()
    table = np.full((2, places), -1, np.int64)
    held = frequent["pair"].to_numpy()
    table[:, slots(held, places)] = held, frequent["n"].to_numpy()
    shared = spark.sparkContext.broadcast(table)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, values = shared.value
        for batch in (part for whole in batches for part in row_slices(whole, "a", BATCH_BYTES)):
            found = Aligned(batch, a, b)
            at = slots(found.pairs, places)
            known = pairs[at] == found.pairs
            value = np.where(known, values[at], 0)
            total, best = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(total, found.text, value >> 1)
            np.add.at(best, found.text, value & 1)
            rare, text = found.pairs[~known], found.text[~known]
            order = np.argsort(text, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"),
                 *(pa.array(x.astype(np.int64)) for x in (np.diff(found.a_at), np.diff(found.b_at), np.bincount(found.text_of_a[found.a_cut], minlength=batch.num_rows),
                                                             np.bincount(found.text, minlength=batch.num_rows))),
                 pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in found.groups()], pa.string()), pa.array(best), pa.array(total),
                 pa.ListArray.from_arrays(np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32), rare[order])],
                names=["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "best", "total", "rare"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(tokens.mapInArrow(measure, (
        f"doc_id {id_type}, row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "best bigint, total bigint, rare array<bigint>")), "aligned")
    rest = (rows.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
            .groupBy("row").agg(F.sum("n").alias("n"), F.count_if("best").alias("also_best")))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
        (F.col("best") + F.coalesce("also_best", F.lit(0))).alias("n_best"), (F.col("total") + F.coalesce("n", F.lit(0))).alias("count_sum"))
