"""Aligned tokens against a plain walk over bytes with the libraries' own encoders."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlake.llm import token_alignment

from .conftest import DOCUMENTS, ODD_TEXTS

A_FILE, B_FILE = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(ids, lengths):
    ends = [sum(lengths[:i + 1]) for i in range(len(lengths))]
    return [(i, end - size, end) for i, size, end in zip(ids, lengths, ends)]


def by_hand(texts):
    """The expected rows, from the byte range of every token."""
    a_model = Tokenizer.from_file(A_FILE)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    all_links, rows = [], []
    for text in texts:
        a, b = [], []
        if text:
            encoding = a_model.encode(" " + text, add_special_tokens=False)
            sizes = [len(t) for t in encoding.tokens]          # one letter stands for one byte
            b_ids = b_model.encode(text)
            pieces = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b_model.id_to_piece, b_ids)]
            if sum(sizes) == len((" " + text).encode()) and b"".join(pieces) == (" " + text).encode():
                a, b = spans(encoding.ids, sizes), spans(b_ids, [len(p) for p in pieces])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)] for lo, hi in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        written = ";".join("|".join(g) for g in groups)
        all_links.append(links)
        rows.append([len(a), len(b), len(groups), len(links), hashlib.sha256(written.encode()).hexdigest() if a else ""])
    counts = Counter(x for links in all_links for x in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*row, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for row, links in zip(rows, all_links)]


@pytest.mark.parametrize("places", [1 << 20, 8])
def test_alignment(spark, table, copied_texts, places):
    """Also with a table of frequent pairs so small that most pairs are counted by the join."""
    odd = [t if t is None or len(t) < 900 else t[:900] for t in ODD_TEXTS]
    texts = [t[:900] for t in copied_texts[:40]] + odd + ["<|endoftext|>", "a <s> b</s><unk>", "▁ ▁a", "<0x41>", "  two  blanks ", " 　", "👩‍👩‍👧 é é", " " * 5500]
    found = token_alignment.align_tokens(table(texts), A_FILE, B_FILE, places).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == by_hand(texts)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "one two", None, None, None)] * 2 + [(None, None, "x", "y", 1)]
    found = sorted(tuple(r)[1:] for r in token_alignment.align_tokens(spark.createDataFrame(rows, DOCUMENTS), A_FILE, B_FILE).collect())
    assert found == sorted(by_hand(["one two", "one two", None]))
    assert token_alignment.align_tokens(spark.createDataFrame([], DOCUMENTS), A_FILE, B_FILE).collect() == []
