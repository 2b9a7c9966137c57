"""The bytes that token ids stand for, many ids at a time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np

from .arrays import ranges

MARK = "▁"                     # stands for a space in SentencePiece models


class Spelling:
    """A vocabulary's bytes, laid end to end."""

    def __init__(self, pieces: Mapping[int, bytes]):
        listed = [pieces.get(i, b"") for i in range(max(pieces, default=-1) + 1)]
        self.lengths = np.array([len(p) for p in listed], np.int64)
        self.starts = self.lengths.cumsum() - self.lengths
        self.data = np.frombuffer(b"".join(listed), np.uint8)

    @classmethod
    def of_pieces(cls, pieces: Iterable[tuple[str, bool]]) -> Spelling:
        """From the pieces of a SentencePiece model, and whether each is written ``<0xHH>`` for a byte."""
        return cls({i: bytes([int(text[3:5], 16)]) if byte else text.replace(MARK, " ").encode() for i, (text, byte) in enumerate(pieces)})

    def join(self, texts: list[np.ndarray]) -> list[bytes]:
        """What the ids of each text spell."""
        ids = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
        joined = self.data[ranges(self.starts[ids], self.lengths[ids])].tobytes()
        ends = np.r_[0, self.lengths[ids].cumsum()][np.cumsum([0, *map(len, texts)])].tolist()
        return [joined[lo:hi] for lo, hi in zip(ends[:-1], ends[1:])]
