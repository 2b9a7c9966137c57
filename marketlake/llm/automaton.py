"""Remove repeated word passages, found by suffix automata.

The pieces of text that may repeat form a suffix automaton.  Each piece is then
streamed through it; the state after every word stands for the longest match that
ends there, and knows the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrays import SPACED, ranges, row_slices, text_bytes, word_hashes, word_spans
from .repeats import Symbols, binary_array, covered, with_earlier_windows


def read_words(column: pa.Array) -> Symbols:
    """The words of each row, each followed by one space."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets, SPACED)
    sizes = ends - starts + 1
    at = np.r_[0, np.cumsum(sizes)]
    words = np.r_[data, np.uint8(32)][ranges(starts, sizes)] if len(starts) else data[:0]
    words = words.copy()
    words[at[1:] - 1] = 32
    return Symbols(words, at, rows, word_hashes(data, starts, ends))


#: Comes after every document.
NO_DOCUMENT = np.iinfo(np.int64).max


class SuffixAutomaton:
    """All substrings of some word sequences, with the first document of each."""

    def __init__(self, sequences: Iterable[tuple[list[int], int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.doc = [-1], [0], [NO_DOCUMENT]
        for words, doc in sequences:
            state = 0
            for word in words:
                state = self._extended(state, word)
                if doc < self.doc[state]:
                    self.doc[state] = doc
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            parent = self.link[state]
            if self.doc[state] < self.doc[parent]:
                self.doc[parent] = self.doc[state]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.doc.append(NO_DOCUMENT)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` and one more word, which may so far stand for longer strings too."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._state(self.length[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extended(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def first_documents(self, words: list[int], window: int) -> Iterator[int]:
        """For each window of a sequence, the first document that has it, or ``NO_DOCUMENT``."""
        state = matched = 0
        for count, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if count >= window:
                yield self.doc[state] if matched >= window else NO_DOCUMENT


def first_documents(window: int):
    def index(content: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The first document that has each window of the pieces."""
        starts, ends, rows = word_spans(content, offsets, SPACED)
        _, words = np.unique(word_hashes(content, starts, ends), return_inverse=True)
        pieces = [x.tolist() for x in np.split(words, rows[1:-1])] if len(docs) else []
        automaton = SuffixAutomaton(zip(pieces, docs.tolist()))
        return np.fromiter((d for p in pieces for d in automaton.first_documents(p, window)), np.int64)
    return index


def remove_repeated_passages(documents: DataFrame, words: int = 13, gram: int = 5) -> DataFrame:
    """Each text without the words of any ``words``-word passage that an earlier document has.

    Documents are ordered by ``doc_id``; words are what ASCII white space
    separates.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space.

    A NULL text has no words.  Rows without a ``doc_id`` stay whole and are no
    source; rows that share one keep what only they repeat.  Texts of fewer
    words stay whole.  An empty table gives an empty table.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                data, at, rows, _ = read_words(part.column("text"))
                gone = covered(rows, part.column("repeats"), words)
                kept = np.repeat(~gone, np.diff(at))
                left = np.flatnonzero(~gone)
                last = np.searchsorted(left, rows[1:]) - 1             # the last word left of each row or one before
                ends = left[last[last >= 0]]
                kept[at[ends + 1] - 1] = False                         # no space after it
                removed = np.diff(np.r_[0, np.cumsum(gone)][rows])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(rows)), pa.array(removed),
                     binary_array(data, kept, at[rows]).cast(pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return with_earlier_windows(documents, read_words, first_documents(words), words, gram).mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
