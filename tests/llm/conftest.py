"""Small document tables for the corpus operators, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ODD_TEXTS = [None, "", " ", "\n\t", "one", "one two", "é", "ß" * 300, "a b " * 3000, "x" * 20000, "tab\tand\x0bfeed\x0c", "nul\x00byte",
             "日本語のテキスト と 言葉", "one two"]


@pytest.fixture(scope="session")
def table(spark):
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", "web", len(t or "")) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def copied_texts() -> list[str]:
    """Texts that share passages, with whole, edited and shortened copies."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    fresh = lambda n: rng.choices(words, k=n)
    passages = [fresh(rng.choice([8, 12, 13, 14, 30, 60])) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [fresh(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), fresh(rng.randint(0, 25))]
        texts.append([w for p in parts for w in p])
    for _ in range(60):
        copy = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 2, 5])):
            if copy:
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
        texts.append(copy[rng.choice([0, 0, 3]):])
    rng.shuffle(texts)
    return [" ".join(t) if rng.random() < 0.7 else "\n".join(t) for t in texts]
