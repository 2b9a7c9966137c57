"""Judge URLs by host rules and by a weighted vocabulary.

A rule names a host and a path prefix and covers the host's subdomains; the
longest fitting rule decides.  Other URLs are searched with one Aho-Corasick
automaton for strict and soft terms that stand alone between non-letters: one
strict term, or several distinct soft terms, block the URL.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Terms that block a URL on their own.
STRICT = ("casino", "escort", "hardcore", "hentai", "jackpot", "milf", "poker", "porn", "porno", "roulette",
          "sportsbook", "torrent", "viagra", "warez", "xxx")
#: Terms that block a URL only together.
SOFT = ("adult", "bet", "bets", "betting", "bonus", "cam", "cheap", "crack", "dating", "deal", "free", "gamble",
        "girls", "hot", "loan", "lucky", "nude", "pills", "prize", "sex", "sexy", "slots", "win", "winner")
DISTINCT_SOFT = 2

URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)


class Rule(NamedTuple):
    """``site`` is a host followed by a path prefix, such as ``example.com/en/``."""
    site: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z only) and path; both empty without ``://``."""
    found = URL.search(url or "")
    if not found:
        return "", ""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]


class Judge:
    """The rules by host and the automaton of all terms."""

    def __init__(self, rules: Sequence[Rule], strict: Sequence[str], soft: Sequence[str], distinct_soft: int):
        self.by_host: dict[str, list[tuple[str, Rule]]] = defaultdict(list)
        for rule in rules:
            host, _, path = rule.site.partition("/")
            self.by_host[host].append((f"/{path}", rule))
        self.distinct_soft = distinct_soft
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (distinct_soft, strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        labels = host.split(".")
        fits = [r for i in range(len(labels)) for prefix, r in self.by_host.get(".".join(labels[i:]), ())
                if path.startswith(prefix)]
        return max(fits, key=lambda r: len(r.site), default=None)

    def by_terms(self, url: str) -> str:
        found = {}
        for end, (term, weight) in self.terms.iter(url) if len(self.terms) else ():
            before, after = url[end - len(term):end - len(term) + 1] if end >= len(term) else "", url[end + 1:end + 2]
            if not before.isalpha() and not after.isalpha():
                found[term] = weight
        return "block" if sum(found.values()) >= self.distinct_soft else "allow"


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), strict: Sequence[str] = STRICT,
               soft: Sequence[str] = SOFT, distinct_soft: int = DISTINCT_SOFT) -> DataFrame:
    """Each page row with its url's host, path, deciding rule and verdict.

    ``rule`` is NULL where the terms decide.  A NULL url, or one without
    ``://``, has an empty host and path and is judged by its terms; NULL has none
    and is allowed.  Rows are judged one by one, whatever their ``page_id``.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(rules, strict, soft, distinct_soft)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule = judge.rule(host, path)
                rows.append((host, path, rule and rule.site, rule.verdict if rule else judge.by_terms((url or "").lower())))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns)],
                names=["page_id", "host", "path", "rule", "verdict"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {id_type}, host string, path string, rule string, verdict string")
