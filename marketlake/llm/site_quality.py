"""Document quality from the text and from the site, by hierarchical empirical Bayes.

A logistic model of surface features judges each text.  Its verdicts, averaged
over each host and over each path of a host, become site posteriors: sparse paths
are shrunk towards their host and sparse hosts towards the global mean.  A
document's odds are those of its text, moved by the odds of its site.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .arrays import ALPHANUMERIC, text_bytes
from .fusion import log_odds, rate_of_others, shrunk_rates
from .near_duplicates import few_rows, shingle_sets
from .store import folded, unfolded

#: Classes of bytes whose shares of a text are features.
CLASSES = {"space": b" \n\t\r", "digit": b"0123456789", "upper": bytes(range(65, 91)), "stop": b".,;:!?'\"()-",
           "mark": b"#$%&*+/<=>@[\\]^_`{|}~"}
#: How far a text can move from even odds, so that a site's odds still count.
FURTHEST = 12.0


def features(texts: pa.Array) -> np.ndarray:
    """A row of surface features per text: an empty text has only zeros."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = []
    for members in CLASSES.values():
        inside = np.zeros(256, bool)
        inside[list(members)] = True
        counts.append(np.diff(np.r_[0, np.cumsum(inside[data])][offsets]))
    opens = np.r_[0, np.cumsum(ALPHANUMERIC[data] & ~np.r_[False, ALPHANUMERIC[data[:-1]]])]
    words = np.diff(opens[offsets])
    distinct = np.diff(shingle_sets(texts, 1)[1])
    per_byte = np.stack(counts, 1) / np.maximum(sizes, 1)[:, None]
    return np.c_[per_byte, distinct / np.maximum(words, 1), distinct / np.maximum(words, 1) * np.log1p(words),
                 words / np.maximum(sizes, 1), np.log1p(words)]


class LogisticModel:
    """Logistic regression on standardised features, fitted by Newton's method."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 30):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = self._standard(x)
        self.weights = np.zeros(z.shape[1])
        ridge = penalty * np.eye(z.shape[1])
        ridge[-1, -1] = 1e-6
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            slope = z.T @ (y - p) - ridge @ self.weights
            self.weights += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, slope)

    def _standard(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.c_[z, z[:, :len(CLASSES) + 1] ** 2, np.ones(len(z))]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._standard(x) @ self.weights, -FURTHEST, FURTHEST)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in few_rows(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("good"), pa.array(list(features(part.column("text"))), pa.list_(pa.float64()))],
            names=["good", "features"])


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 5000) -> LogisticModel | None:
    """A model of ``labels.quality`` from at most ``sample_rows`` labelled documents.

    The sample takes the ids with the smallest hashes.  Without labels of both
    kinds there is no model.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", F.col("quality").cast("double").alias("good")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("good", "text").mapInArrow(
        _features_of, "good double, features array<double>").toPandas()
    if rows.good.nunique() < 2:
        return None
    return LogisticModel(np.stack(rows.features), (rows.good > 0).to_numpy(float))


def score_documents(documents: DataFrame, labels: DataFrame, levels: Sequence[str],
                    sample_rows: int = 5000) -> DataFrame:
    """Every document row with ``text_odds``, ``site_prior`` and ``p_good``.

    ``levels`` are SQL expressions of the nested groups of a site, such as host
    and path.  All columns but ``text`` are in the struct ``rest``, whatever
    their names.

    A NULL text counts as empty; a NULL host or path is a site of its own.  Rows
    are judged one by one, whatever their ``doc_id``.  Without usable labels every
    text is at even odds.  An empty table gives an empty table.
    """
    model = fit(documents, labels, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_rows(batches):
            odds = model.log_odds(features(part.column("text"))) if model else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(odds)], names=["text", "rest", "text_odds"])

    sites = {f"level_{i}": f"string({level})" for i, level in enumerate(levels)}
    rows = folded(documents)
    scored = rows.mapInArrow(judge, rows.withColumn("text_odds", F.lit(0.0)).schema)
    scored = scored.select("text", "rest", "text_odds", *(F.expr(level).alias(n) for n, level in sites.items()))
    verdicts = scored.select(*sites, (1 / (1 + F.exp(-F.col("text_odds")))).alias("p"))
    priors = shrunk_rates(verdicts, list(sites), "p")
    overall = priors.agg(F.sum(F.col("prior") * F.col("n_rows")) / F.sum("n_rows")).first()[0]
    overall = 0.5 if overall is None else overall
    priors = priors.select(*(F.col(n).alias(f"{n}_") for n in sites), "chain")
    # A document counts by its text already, so its site speaks through the others.
    others = rate_of_others(F.col("chain"), 1 / (1 + F.exp(-F.col("text_odds"))), overall)
    odds = F.col("text_odds") + log_odds(F.col("site_prior")) - log_odds(F.lit(overall))
    return scored.join(priors, [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in sites], "left").withColumn("site_prior", others).select(
        "text", "rest", "text_odds", "site_prior", (1 / (1 + F.exp(-F.coalesce(odds, "text_odds")))).alias("p_good"))


def good_documents(documents: DataFrame, labels: DataFrame, levels: Sequence[str], least: float = 0.5) -> DataFrame:
    """The documents that are good with a probability of ``least``, with all their columns."""
    return unfolded(score_documents(documents, labels, levels).where(F.col("p_good") >= least), documents)
