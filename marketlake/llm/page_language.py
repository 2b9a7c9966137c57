"""The language of web pages, by fusing what their text, markup, address and host say.

A page's text gives likelihoods under a letter model of each language.  The
language that its markup declares and the suffix of its host's name are judged by
how the pages that carry them are written; so are other pages of the same host,
shrunk towards those of the same site and of all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .arrays import letter_values, gram_hashes, row_slices, text_bytes
from .store import stored
from .url_filter import split_url

#: Cells of a language's table of letter triples.
CELLS = 1 << 16
#: Letters that stand for one independent observation; neighbouring triples overlap and depend on each other.
DEPENDENT = 12.0
#: Pages that a parent's mean is worth.
PRIOR_PAGES = 8.0

DECLARED = re.compile(r"""<html\b[^<>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", re.I)
ARTICLE = re.compile(r"<(/?)(article|main)\b[^<>]*+>", re.I)
CODE, MENUS = ("script", "style"), ("nav", "footer", "head")
OPENINGS = {names: re.compile(rf"<!--|<({'|'.join(names)})\b", re.I) for names in (CODE, MENUS)}
CLOSINGS = {"": re.compile("-->")} | {name: re.compile(rf"</{name}\s*+>", re.I) for name in CODE + MENUS}
LETTER = re.compile(r"[^\W\d_]")


def without(page: str, names: tuple[str, ...]) -> str:
    """A page without comments and some elements; what is never closed stays.

    Each kind is searched for its end until that fails once, so that a page full of
    openings takes no longer than others.
    """
    parts, at, start, endless = [], 0, 0, set()
    while opening := OPENINGS[names].search(page, start):
        name, start = (opening[1] or "").lower(), opening.end()
        closing = None if name in endless else CLOSINGS[name].search(page, start)
        if closing:
            parts.append(page[at:opening.start()])
            at = start = closing.end()
        else:
            endless.add(name)
    return " ".join([*parts, page[at:]])


def plain(markup: str) -> str:
    """The text between tags."""
    last = markup.rfind(">") + 1
    return html.unescape(re.sub("<[^>]*>", " ", markup[:last]) + markup[last:])


def articles(page: str) -> list[str]:
    """The markup inside each outermost article or main element; one that is left open ends with the page."""
    found, opened, start = [], [], 0
    for tag in ARTICLE.finditer(page):
        name = tag[2].lower()
        if not tag[1]:
            start = start if opened else tag.end()
            opened.append(name)
        elif name in opened:
            while opened.pop() != name:         # elements left open inside end here too
                pass
            if not opened:
                found.append(page[start:tag.start()])
    return found + [page[start:]] if opened else found


def readable(page: str) -> str:
    """The text of all articles of a page, or of all but its menus and scripts if they hold none."""
    page = without(page, CODE)
    text = " ".join(plain(without(a, MENUS)) for a in articles(page))
    return text if LETTER.search(text) else plain(without(page, MENUS))


def declared_language(page: str) -> str:
    """The language that a page's html element names, in lower case, or an empty string."""
    found = DECLARED.search(without(page, CODE))
    return found[1].lower() if found else ""


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table cell of every three bytes of each row, A-Z in lower case, and row offsets."""
    data, offsets = text_bytes(column)
    cells = (gram_hashes(letter_values(True)[data], 3) >> np.uint64(48)).astype(np.int64) if len(data) > 2 else np.zeros(0, np.int64)
    inside = np.ones(len(cells), bool)
    for back in (1, 2):                       # triples do not reach into the next row
        ends = offsets[1:-1] - back
        inside[ends[(ends >= 0) & (ends < len(cells))]] = False
    return cells[inside], np.r_[0, np.cumsum(inside)][np.minimum(offsets, len(cells))]


def letter_model(documents: DataFrame, sample_rows: int = 4000) -> tuple[list[str], np.ndarray]:
    """Every language of the documents and its log frequencies of letter triples.

    Each language is learned from about ``sample_rows`` of its documents, those
    with the smallest hashes, or from all if it has fewer.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in row_slices(batch):
                cells, at = triples(part.column("text"))
                for i, lang in enumerate(part.column("lang").to_pylist()):
                    totals[lang] = totals.get(lang, 0) + np.bincount(cells[at[i]:at[i + 1]], minlength=CELLS)
        for lang, cells in totals.items():
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(cells[used], pa.int64())],
                names=["lang", "cell", "n"])

    taught = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "text").alias("place"))
    sizes = taught.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")).toArrow()
    languages = sorted(sizes["lang"].to_pylist())
    if not languages:
        return [], np.zeros((0, CELLS), np.float32)
    # The hash up to which a language's documents are taken; the first one always is.
    last = {lang: max(first, min(sample_rows * (1 << 64) // n, (1 << 64) - 1) - (1 << 63)) for lang, n, first in zip(
        *(sizes[c].to_pylist() for c in ("lang", "n", "first")))}
    limits = documents.sparkSession.createDataFrame(list(last.items()), "lang string, last bigint")
    sample = taught.join(F.broadcast(limits), "lang").where("place <= last").select("lang", "text")
    found = sample.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), CELLS), 0.1)
    row = np.searchsorted(languages, found["lang"].to_pylist())
    counts[row, found["cell"].to_numpy()] += found["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_languages(pages: DataFrame, documents: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """The most likely language of each page and its probability.

    Returns ``page_id``, ``language``, ``probability``, ``text_language`` (by the
    text alone) and ``declared``.  ``documents`` with ``lang`` teach the languages.

    A page without text is judged by its markup and address; NULL html or url
    count as empty.  Without documents to learn from, all languages are NULL.
    Rows are judged one by one, but each counts once for its host, repeated or
    not.  An empty table gives an empty table.
    """
    languages, logs = letter_model(documents, sample_rows)
    id_type = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "html"):
                sources = [h or "" for h in part.column("html").to_pylist()]
                cells, at = triples(pa.array([readable(h) for h in sources], pa.string()))
                sums = np.concatenate([np.zeros((len(languages), 1)), np.cumsum(logs[:, cells], axis=1, dtype=np.float64)], axis=1)
                odds = (sums[:, at[1:]] - sums[:, at[:-1]]).T / DEPENDENT
                share = np.exp(odds - odds.max(axis=1, keepdims=True, initial=-np.inf)) if languages else odds
                share /= share.sum(axis=1, keepdims=True)
                hosts = [split_url(u)[0].partition(":")[0] for u in part.column("url").to_pylist()]
                declared = [declared_language(h) for h in sources]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), *(pa.array(c, pa.string()) for c in (
                        hosts, [".".join(h.split(".")[-2:]) for h in hosts], [h.rpartition(".")[2] for h in hosts], declared)),
                     pa.array(list(share), pa.list_(pa.float64()))], names=["page_id", "host", "site", "suffix", "declared", "by_text"])

    seen = stored(pages.select("page_id", "url", "html").mapInArrow(
        read, f"page_id {id_type}, host string, site string, suffix string, declared string, by_text array<double>"), "pages")
    if not languages:
        return seen.selectExpr("page_id", "string(NULL) AS language", "double(NULL) AS probability",
                               "string(NULL) AS text_language", "declared")
    each = range(len(languages))
    total = lambda: F.array(*(F.sum(F.col("by_text")[i]) for i in each))
    overall = seen.agg(F.count("*"), total()).first()
    mean = F.lit([(s or 0) / max(overall[0], 1) for s in overall[1]])

    def group(*keys: str) -> DataFrame:
        return stored(seen.groupBy(*keys).agg(F.count("*").alias(f"{keys[0]}_n"), total().alias(f"{keys[0]}_sum")), "groups")

    rows = seen
    for keys in (("host", "site"), ("site",), ("suffix",), ("declared",)):
        rows = rows.join(group(*keys), list(keys))

    def others(name: str, parent, i: int):
        """The mean of the group's other pages, shrunk towards the parent's."""
        return ((F.col(f"{name}_sum")[i] - F.col("by_text")[i] + PRIOR_PAGES * parent) / (F.col(f"{name}_n") - 1 + PRIOR_PAGES))

    def evidence(i: int):
        prior = others("host", others("site", mean[i], i), i)
        return sum((F.log(others(name, mean[i], i) + 1e-6) - F.log(mean[i] + 1e-6) for name in ("suffix", "declared")),
                   F.log(F.col("by_text")[i] + 1e-12) + F.log(prior + 1e-6))

    best = lambda column: F.array_max(F.transform(column, lambda x, i: F.struct(x.alias("x"), F.lit(languages)[i].alias("lang"))))
    scores = rows.select("page_id", "declared", "by_text", F.array(*(evidence(i) for i in each)).alias("scores"))
    top = F.array_max("scores")
    return scores.select(
        "page_id", best(F.col("scores"))["lang"].alias("language"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - top))).alias("probability"),
        best(F.col("by_text"))["lang"].alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"))
