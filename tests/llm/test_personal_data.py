"""Personal data against plain searches with the standard library's expressions."""

from __future__ import annotations

import random
import re

import pytest

from marketlake.llm import personal_data
from marketlake.llm.personal_data import Judge, find_personal_data, taught_candidates

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def judge(spark):
    return Judge.fitted(spark)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_form(text):
    """What the four forms alone find."""
    size = lambda m: len(re.sub("[^0-9]", "", m[0]))
    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= size(m) <= 15)]
    return [(kind, *m.span()) for kind, form, holds in forms for m in re.finditer(form, text or "") if holds(m)]


def found(spark, texts, judge):
    rows = spark.createDataFrame(list(enumerate(texts)), "spans int, text string")
    return {r.spans: [tuple(s) for s in r[1]] for r in find_personal_data(rows, judge).select("rest.spans", "spans").collect()}


def test_forms_equal_plain_searches(spark, judge):
    """Random strings of the characters that matter; made up for the test."""
    rng = random.Random(5)
    letters = list("0123456789" * 2 + "  ..--@@+()_%aZé\n") + ["4111111111111111", "@a.b", "+49 (30) 12", "1.2.3.4", "255", "😀"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)] + ODD_TEXTS
    texts += ["a@b.cc " * 700, "1.2.3.4.5.6.7.8 " * 300, "x" * 100_000 + "@y.z", "1" * 100_000, "1 " * 50_000, "+1" * 1000 + "2345678"]
    for i, spans in found(spark, texts, judge).items():
        base = [s for s in spans if s[0] in personal_data.BASE_KINDS]
        assert base == by_form(texts[i]), texts[i][:200]
        added = [s for s in spans if s[0] not in personal_data.BASE_KINDS]
        assert not [(a, b) for a in added[:50] for b in base if a[1] < b[2] and b[1] < a[2]], texts[i][:200]


@pytest.mark.parametrize("text, span", [
    ("call (212) 555-0187 now", ("number", 5, 19)), ("Tel. 030 1234567.", ("number", 5, 16)),
    ("mail jane.doe (at) example (dot) com today", ("written", 5, 36)), ("contact bob at example dot org", ("written", 8, 30)),
    ("on 2021-03-04 we", None), ("order 4512345678", None), ("we met at home. The end", None), ("isbn 978-3-1614-8410-0", None), ("1234567890123456", None)])
def test_judged_candidates(spark, judge, text, span):
    assert found(spark, [text], judge)[0] == ([span] if span else [])


def test_held_out_accuracy(spark, judge):
    """On candidates that no fit has seen: nearly all that are selected are right, and most are found."""
    new = taught_candidates(spark, 20_000).where("id >= 10000").select("kind", "label", judge.probability(personal_data.F.col("seen")).alias("p")).toPandas()
    chosen = new[new.p >= new.kind.map(judge.thresholds)]
    assert chosen.label.mean() > 0.97 and chosen.label.sum() > 0.8 * new.label.sum()


def test_empty_table(spark, judge):
    assert find_personal_data(spark.createDataFrame([], "doc_id int, text string, kind string"), judge).collect() == []
