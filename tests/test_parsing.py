"""Strict text parsing against a plain statement of the accepted shapes, on
generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.functions import strict_decimal, strict_int, strict_timestamp, trimmed_int

PIECES = st.sampled_from(["0", "7", "12", "-", "+", ".", " ", "\t", ":", "2023", "-02-", "29",
                          "30", "10", "00", "4.0", "５", "e3", "2147483648", "24", "a"])
TEXT = st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=50, max_size=50)


def _int(v):
    if re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31:
        return int(v)
    return None


def _trimmed(v):
    t = re.sub(r"^\s+|\s+$", "", v)
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def _decimal(v):
    if re.fullmatch(r"-?[0-9]+(\.[0-9]{0,2})?", v) and abs(float(v)) < 1e8:
        return round(float(v), 2)
    return None


def _timestamp(v):
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
                         (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, v):
            try:
                return dt.datetime.strptime(v, fmt)
            except ValueError:
                return None
    return None


@settings(max_examples=4, deadline=None)
@given(TEXT)
def test_parsers_match_their_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", strict_int("v").alias("i"), trimmed_int("v").alias("t"),
                     strict_decimal("v").alias("d"),
                     strict_timestamp("v", allow_date=True).alias("ts")).collect()
    for r in rows:
        assert r.i == _int(r.v), r.v
        assert r.t == _trimmed(r.v), r.v
        assert (float(r.d) if r.d is not None else None) == _decimal(r.v), r.v
        assert r.ts == _timestamp(r.v), r.v


def test_known_values(spark):
    # Made-up dirty scores and dates of the kinds a review feed carries.
    cases = [(" 4", 4), ("4.0", None), ("n/a", None), ("", None), ("５", None), ("0", 0),
             ("+6", 6), ("five", None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [r[0] for r in df.select(trimmed_int("v")).collect()]
    assert got == [e for _, e in cases]
    dates = spark.createDataFrame([("2023-02-29 00:00:00",), ("2024-02-29",), ("31/12/2023",)], "v string")
    got = [r[0] for r in dates.select(strict_timestamp("v", allow_date=True)).collect()]
    assert got == [None, dt.datetime(2024, 2, 29), None]
