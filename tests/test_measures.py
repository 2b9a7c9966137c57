"""Half-up percentages against decimal arithmetic on generated counts."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.functions import percent_half_up

PAIRS = st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)).map(
    lambda t: (min(t), max(t)) if t[0] <= t[1] else (t[1], t[0])), min_size=40, max_size=40)


def _expected(part: int, whole: int) -> float:
    return float((Decimal(part) * 100 / Decimal(whole)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@settings(max_examples=3, deadline=None)
@given(PAIRS)
def test_percent_half_up_matches_decimal_rounding(spark, pairs):
    # Exact ties (x.xx5) are included on purpose: 1/8 = 12.5%, 1/16 = 6.25%.
    pairs = pairs + [(1, 8), (1, 16), (1, 3), (2, 3), (0, 7), (5, 5), (1, 400)]
    df = spark.createDataFrame(pairs, "p bigint, w bigint")
    got = [r[0] for r in df.select(percent_half_up("p", "w")).collect()]
    assert got == [_expected(p, w) for p, w in pairs]


def test_percent_of_nothing_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "p bigint, w bigint")
    assert df.select(percent_half_up("p", "w")).first()[0] is None
