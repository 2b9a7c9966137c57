"""Range splitting for parallel database imports: every value, NULL
included, falls in exactly one range."""

from __future__ import annotations

import re

from hypothesis import given
from hypothesis import strategies as st

from marketlake.sources.jdbc import range_predicates


def _matches(pred: str, v):
    if pred.endswith("IS NULL") and " OR " not in pred:
        return v is None
    if " OR " in pred:
        return True
    a, b = map(int, re.findall(r"-?\d+", pred))
    return v is not None and a <= v < b


@given(st.integers(-50, 50), st.integers(0, 60), st.integers(1, 20))
def test_each_value_in_exactly_one_range(lo, width, parts):
    hi = lo + width
    preds = range_predicates("c", lo, hi, parts)
    for v in list(range(lo, hi + 1)) + [None]:
        assert sum(_matches(p, v) for p in preds) == 1


def test_empty_table_reads_everything_once():
    assert range_predicates("c", None, None, 4) == ["c IS NULL OR c IS NOT NULL"]
