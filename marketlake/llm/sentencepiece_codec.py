"""Encode and decode texts with a SentencePiece model on the tokenizers library.

The model file is a protobuf message.  It is parsed here and rebuilt as a
tokenizer: the normaliser with its marker for spaces, unigram scores or the
merges that a BPE model implies, and the byte pieces for unknown characters.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from tokenizers import AddedToken, Tokenizer, decoders, models, normalizers

from .arrays import row_slices
from .spelling import MARK, Spelling

UNIGRAM, BPE = 1, 2                 # model types
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6   # piece types

#: Bytes of the texts that are encoded together, which bounds memory.
BATCH_BYTES = 500_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What the model file says about pieces and normalisation."""
    kind: int = UNIGRAM
    pieces: list[tuple[str, float, int]] = field(default_factory=list)   # text, score, type
    charsmap: bytes = b""
    leading_space: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, message: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(message):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                spec = dict(_fields(value))
                model.charsmap = spec.get(2, b"")
                model.leading_space, model.squeeze_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, best score first."""
        scores = {text: score for text, score, kind in self.pieces if kind in (NORMAL, USER)}
        found = [(-score, len(text), text[:i], text[i:]) for text, score in scores.items()
                 for i in range(1, len(text)) if text[:i] in scores and text[i:] in scores]
        return [(left, right) for *_, left, right in sorted(found, key=lambda m: m[:2])]

    def tokenizer(self) -> Tokenizer:
        """A tokenizer for text that is normalised already."""
        texts = [text for text, *_ in self.pieces]
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        fallback = any(kind == BYTE for *_, kind in self.pieces)
        if self.kind == BPE:
            core = models.BPE({t: i for i, t in enumerate(texts)}, self.merges(), unk_token=texts[unknown],
                              fuse_unk=True, byte_fallback=fallback)
        elif self.kind == UNIGRAM:
            core = models.Unigram([(t, s) for t, s, _ in self.pieces], unknown, fallback)
        else:
            raise ValueError(f"model type {self.kind} is neither unigram nor BPE")
        tokenizer = Tokenizer(core)
        if self.kind == BPE:                           # user-defined pieces are never split or merged
            tokenizer.add_tokens([AddedToken(t, normalized=False) for t, _, kind in self.pieces if kind == USER])
        tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        return tokenizer


class Codec:
    """Encodes and decodes whole texts."""

    def __init__(self, message: bytes):
        self.model = PieceModel.parse(message)
        self.tokenizer = self.model.tokenizer()
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.spelling = Spelling.of_pieces((text, kind == BYTE) for text, _, kind in self.model.pieces)

    def normalised(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze_spaces:
            text = re.sub(" {2,}", " ", text).strip(" ")
        return (MARK if self.model.leading_space and text else "") + text.replace(" ", MARK)

    def restored(self, decoded: str) -> str:
        return decoded[1:] if self.model.leading_space else decoded

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Token ids of each text, and whether what they spell is the text itself."""
        encoded = self.tokenizer.encode_batch_fast([self.normalised(t) for t in texts], add_special_tokens=False)
        ids = [np.array(e.ids, np.int32) for e in encoded]
        return ids, [s[self.model.leading_space:] == t.encode() for s, t in zip(self.spelling.join(ids), texts)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [self.restored(t) for t in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]


def task_cores(spark: SparkSession) -> int:
    """The cores that each task of a session has."""
    return int(spark.sparkContext.getConf().get("spark.task.cpus", "1"))


def encode_documents(documents: DataFrame, model_file: str, threads: int | None = None) -> DataFrame:
    """Token ids of every document, with the text that they decode to checked.

    Adds ``n_tokens``, ``token_ids`` and ``round_trip``, whether decoding gives
    the text back, to ``doc_id``.  It is false for a text that the model's
    normaliser changes.  ``threads`` encode each batch, by default as many as
    a task has cores (``spark.task.cpus``).  The model file is sent to every executor.

    A NULL or empty text has no tokens.  Rows are encoded one by one, whatever
    their ``doc_id``; an empty table gives an empty table.
    """
    threads = threads or task_cores(documents.sparkSession)
    documents.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(TOKENIZERS_PARALLELISM=str(threads > 1).lower(), RAYON_NUM_THREADS=str(threads))
        with open(SparkFiles.get(name), "rb") as file:
            codec = Codec(file.read())
        for batch in batches:
            for part in row_slices(batch, limit=BATCH_BYTES):
                ids, exact = codec.encode([t or "" for t in part.column("text").to_pylist()])
                sizes = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()].astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), lists, pa.array(exact, pa.bool_())],
                    names=["doc_id", "n_tokens", "token_ids", "round_trip"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, n_tokens bigint, token_ids array<int>, round_trip boolean")


def decode_documents(tokens: DataFrame, model_file: str) -> DataFrame:
    """The text of every row's ``token_ids``, with its ``doc_id``; NULL ids give NULL."""
    tokens.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            codec = Codec(file.read())
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            texts = [t if i is not None else None for i, t in zip(ids, codec.decode([i or [] for i in ids]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {id_type}, text string")
