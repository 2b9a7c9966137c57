"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np

from marketlake.llm import near_duplicates
from marketlake.llm.components import connected_components
from marketlake.llm.near_duplicates import near_duplicate_groups, shingle_sets
from marketlake.llm.superminhash import SLOTS, signatures

from .conftest import ODD_TEXTS


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def expected_groups(rows, n, percent):
    sets = [(i, shingles(t, n)) for i, t in rows]
    group = {i: i for i, _ in rows if i is not None}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return sorted((str(i), len(s), str(None if i is None else root(i)), i is None or root(i) == i) for i, s in sets)


def found_groups(df):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in df.collect())


def test_groups(table, copied_texts):
    rows = list(enumerate(copied_texts))
    for n in (2, 5):
        assert found_groups(near_duplicate_groups(table(copied_texts), n)) == expected_groups(rows, n, 80)


def test_family_of_several_blocks(table, copied_texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    rows = list(enumerate(copied_texts))
    assert found_groups(near_duplicate_groups(table(copied_texts), 2)) == expected_groups(rows, 2, 80)


def test_odd_rows(table):
    texts = ODD_TEXTS + ["one TWO", "a b c d e f g", "a b c d e f g"]
    ids = [None if i in (3, 5) else i // 2 for i in range(len(texts))]
    assert found_groups(near_duplicate_groups(table(texts, ids), 2)) == expected_groups(list(zip(ids, texts)), 2, 80)
    assert near_duplicate_groups(table([])).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size, shared in ((1, 1), (5, 4), (60, 48), (2000, 1600)):
        agree = []
        for _ in range(30):
            common, a, b = (rng.integers(0, 1 << 63, k).astype(np.uint64) for k in (shared, size - shared, size - shared))
            both = signatures(np.r_[common, a, common, b], np.array([0, size, 2 * size]))
            agree.append((both[0] == both[1]).mean())
        similarity = shared / (2 * size - shared)
        assert abs(np.mean(agree) - similarity) < 5 * np.sqrt(0.25 / (SLOTS * 30)) + 1e-9


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 150)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in (*range(100, 160), 200)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []
