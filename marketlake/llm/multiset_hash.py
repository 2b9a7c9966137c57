"""Homomorphic fingerprints of documents as multisets of paragraphs.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of its
paragraphs' vectors modulo 2**32.  The order of paragraphs does not matter, and a
paragraph is inserted or deleted by adding or subtracting its vector.  Equal
multisets have equal fingerprints; a sentence that moves within or between
paragraphs changes them.

A second part of each vector tells how alike two documents are.  It sums a vector
of signs for every sentence, scaled by the square root of the sentence's length.
Because the signs of different sentences are independent, the squared length of
the difference of two sums estimates how much text lies in sentences that only one
of the documents has.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Sums modulo 2**32 over whole paragraphs, by which fingerprints are equal or not.
PARAGRAPH_LANES = 64

#: Sums modulo 2**32 over sentences, one bit of SHA-256 each, which tell likeness.
LANES = 256

#: Paragraphs or sentences whose vectors are in memory at once.
BLOCK = 4096

SENTENCE_END = re.compile(r"(?<=[.!?|]) ")


def _paragraph_sum(paragraphs: list[bytes]) -> np.ndarray:
    wide = b"".join(hashlib.shake_256(p).digest(4 * PARAGRAPH_LANES) for p in paragraphs)
    return np.frombuffer(wide, "<u4").reshape(-1, PARAGRAPH_LANES).sum(axis=0, dtype=np.uint32)


def _sentence_sum(sentences: list[bytes]) -> np.ndarray:
    digests = np.frombuffer(b"".join(hashlib.sha256(s).digest() for s in sentences), np.uint8)
    signs = np.unpackbits(digests).reshape(-1, LANES).astype(np.float64) * 2 - 1
    weights = np.sqrt([len(s) for s in sentences]).round()
    return (weights @ signs).astype(np.int64).astype(np.uint32)


def vectors(paragraphs: list[str]) -> np.ndarray:
    """The summed vectors of some paragraphs; blank ones count for nothing."""
    filled = [p for p in paragraphs if p and not p.isspace()]
    sentences = [s.encode() for p in filled for s in SENTENCE_END.split(p) if s and not s.isspace()]
    total = np.zeros(PARAGRAPH_LANES + LANES, np.uint32)
    for start in range(0, len(filled), BLOCK):
        total[:PARAGRAPH_LANES] += _paragraph_sum([p.encode() for p in filled[start:start + BLOCK]])
    for start in range(0, len(sentences), BLOCK):
        total[PARAGRAPH_LANES:] += _sentence_sum(sentences[start:start + BLOCK])
    return total


def fingerprint(text: str | None) -> np.ndarray:
    return vectors((text or "").split("\n"))


def inserted(total: np.ndarray, paragraph: str) -> np.ndarray:
    return total + vectors([paragraph])


def deleted(total: np.ndarray, paragraph: str) -> np.ndarray:
    return total - vectors([paragraph])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: the estimated share of text in sentences that both have."""
    a, b = a[PARAGRAPH_LANES:], b[PARAGRAPH_LANES:]
    apart, own, other = (float(np.square(x.view(np.int32).astype(np.float64)).sum()) for x in (a - b, a, b))
    return max(0.0, 1.0 - apart / (own + other)) if own + other else 1.0


@dataclass
class _Document:
    """A document that waits for the next one, from which its edit takes text."""
    doc_id: int | None
    text: str
    total: np.ndarray = field(init=False)

    def __post_init__(self):
        self.total = fingerprint(self.text)

    def row(self, after: _Document) -> tuple:
        cut = len(self.text) // 4
        edited = self.text[:len(self.text) - cut] + after.text[:cut]
        total = fingerprint(edited)
        return (self.doc_id, len(self.text), hashlib.sha256(edited.encode()).hexdigest(),
                self.total.astype(">u4").tobytes().hex(), total.astype(">u4").tobytes().hex(),
                likeness(self.total, total), likeness(self.total, after.total))


COLUMNS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and place; each range ends with the first document after it."""
    waiting, waiting_range = None, None
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    for batch in batches:
        rows = []
        for at, after, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if at == waiting_range and waiting is None:
                continue                      # a repeated id after the range
            document = _Document(doc_id, text or "")
            if at == waiting_range:
                rows.append(waiting.row(document))
            waiting, waiting_range = None if after else document, at
        columns = list(zip(*rows)) or [()] * len(names)
        types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare it with both neighbours.

    The edit replaces the last quarter of a text by the beginning of the next
    document's text, in order of ``doc_id`` and after the last one the first.
    The ids are cut into ranges at exact values, and the first document of a
    range is also sent to the range before it, so that no task needs another's
    rows and each text moves once.

    A NULL text is empty.  Rows without an id come first; rows that share an id
    are ordered by their text.  An empty table gives an empty table.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
                            F.col("doc_id").cast("long"), "text")
    first, cuts = rows.agg(F.min("place"), F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5])).first()
    borders = sorted({first, *(cuts or ())} - {None}) or [0]
    own = F.size(F.filter(F.lit(borders), lambda border: border <= F.col("place"))) - 1
    before = F.pmod(F.col("own") - 1, F.lit(len(borders)))
    sent = rows.withColumn("own", own).select("*", F.explode(F.when(
        F.lit(borders)[F.col("own")] == F.col("place"),
        F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("after")),
                F.struct(before.alias("range"), F.lit(True).alias("after")))
    ).otherwise(F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("after"))))).alias("to"))
    return (sent.select("to.range", "to.after", "doc_id", "text", "place")
            .repartitionById(ranges, "range").sortWithinPartitions("range", "after", "place", "text")
            .drop("place").mapInArrow(_compare, COLUMNS))
