"""Removed passages against a search of every window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from marketlake.llm import repeats
from marketlake.llm.automaton import SuffixAutomaton, remove_repeated_passages
from marketlake.llm.interleave import first_documents, interleave, read_bytes, remove_repeated_bytes, suffix_order, transform

from .conftest import ODD_TEXTS


def removed_symbols(rows, split, size):
    """Per row, whether each symbol lies in a window that a smaller id has."""
    first = {}
    for doc, text in rows:
        own = split(text or "")
        for i in range(len(own) - size + 1) if doc is not None else ():
            key = own[i:i + size] if isinstance(own, bytes) else tuple(own[i:i + size])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text in rows:
        own, gone = split(text or ""), set()
        for i in range(len(own) - size + 1) if doc is not None else ():
            key = own[i:i + size] if isinstance(own, bytes) else tuple(own[i:i + size])
            if first[key] < doc:
                gone.update(range(i, i + size))
        out.append((own, gone))
    return out


def cases(copied_texts):
    ids = list(range(len(copied_texts)))
    yield copied_texts, ids
    odd = ODD_TEXTS + copied_texts[:30] + ODD_TEXTS
    yield odd, [None if i % 9 == 5 else i // 2 if i < 20 else i for i in range(len(odd))]


def test_bytes(table, copied_texts):
    for texts, ids in cases(copied_texts):
        rows = remove_repeated_bytes(table(texts, ids)).collect()
        expected = removed_symbols(list(zip(ids, texts)), lambda t: t.encode(), 50)
        wanted = sorted((str(i), len(own), bytes(b for k, b in enumerate(own) if k not in gone))
                        for i, (own, gone) in zip(ids, expected))
        assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in rows) == wanted
        assert all(sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in rows)


def test_words(table, copied_texts):
    split = lambda t: [w.decode() for w in t.encode().split()]
    for texts, ids in cases(copied_texts):
        rows = remove_repeated_passages(table(texts, ids)).collect()
        expected = removed_symbols(list(zip(ids, texts)), split, 13)
        wanted = sorted((str(i), len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
                        for i, (own, gone) in zip(ids, expected))
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in rows) == wanted


def test_no_rows(table):
    assert remove_repeated_bytes(table([])).collect() == []
    assert remove_repeated_passages(table([])).collect() == []


def test_merged_transforms_are_sorted():
    rng = np.random.default_rng(1)
    for pieces in (1, 2, 7):
        texts = [np.concatenate([np.r_[rng.integers(97, 99, rng.integers(5, 60)), 255] for _ in range(pieces)]).astype(np.uint8)
                 for _ in range(2)]
        orders = [suffix_order(t, 80) for t in texts]
        suffixes = [bytes(t[i:]).split(b"\xff")[0] for t, o in zip(texts, orders) for i in o]
        merged = [suffixes[i] for i in interleave(*map(transform, texts, orders), 40)]
        assert merged == sorted(merged, key=lambda s: s + b"\xff")


def test_automaton_knows_the_first_document_of_every_window():
    rng = np.random.default_rng(3)
    pieces = [(rng.integers(0, 3, 20).tolist(), doc) for doc in (5, 3, 9, 1, 7)]
    automaton = SuffixAutomaton(pieces)
    for words, _ in pieces:
        expected = [min(d for p, d in pieces if any(p[j:j + 4] == words[i:i + 4] for j in range(17))) for i in range(17)]
        assert list(automaton.first_documents(words, 4)) == expected


def test_groups_of_anchors_grow_in_number_not_in_size(table, copied_texts, monkeypatch):
    """However few partitions a session has; the results stay the same."""
    texts, ids, groups = copied_texts, list(range(len(copied_texts))), []
    expected = sorted((r.doc_id, bytes(r.kept)) for r in remove_repeated_bytes(table(texts, ids)).collect())
    send = repeats._send_anchors
    monkeypatch.setattr(repeats, "_send_anchors", lambda *a: groups.append(a[-1]) or send(*a))
    monkeypatch.setattr(repeats, "GROUP_BYTES", 1000)
    rows = remove_repeated_bytes(table(texts, ids))
    assert groups[0] >= sum(len(t.encode()) for t in texts if t) / 1000
    assert sorted((r.doc_id, bytes(r.kept)) for r in rows.collect()) == expected


def test_an_anchor_with_very_many_surroundings(monkeypatch):
    """Windows compared by hash have the first documents that the index finds."""
    rng = np.random.default_rng(5)
    lines = [bytes(rng.integers(97, 99, 9).astype(np.uint8)) + b"a line that very many documents have, word for word" +
             bytes(rng.integers(97, 99, 9).astype(np.uint8)) for _ in range(300)]

    def found():
        sent = []
        for batch in repeats._send_pieces(read_bytes, 50, 20, 1)(iter([pieces])):
            sent.append(batch)
        rows = repeats._earlier(read_bytes, 50, first_documents(50))(pa.Table.from_batches(sent))
        return sorted(map(tuple, (r.values() for r in rows.to_pylist())))

    anchors = repeats._keys(repeats.cut(read_bytes(pa.array(lines)), 50, 20).anchor, 1)[1]
    pieces = pa.record_batch({"doc_id": pa.array(range(300)), "version": pa.array(range(300)), "text": pa.array(lines).cast(pa.string()),
                              "anchors": pa.array([np.unique(anchors).tolist()] * 300)})
    by_index = found()
    monkeypatch.setattr(repeats, "LARGEST_INDEX", 0)
    monkeypatch.setattr(repeats, "LOOKED_UP", 100)
    assert by_index and found() == by_index
