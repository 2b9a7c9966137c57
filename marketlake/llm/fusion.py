"""Hierarchical empirical Bayes: rates of nested groups, shrunk towards their parents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from .store import stored


#: Rows, sum of rates and prior strength of a group and of those it lies in, outermost first.
CHAIN = "array<struct<n: double, t: double, strength: double>>"


def rate_of_others(chain: Column, own: Column, mean: float) -> Column:
    """The prior that a row's group has without the row itself, whose rate is ``own``; ``mean`` is that of all rows."""
    return F.aggregate(chain, F.lit(mean), lambda parent, group: (
        F.greatest(group["t"] - own, F.lit(0.0)) + group["strength"] * parent) / (group["n"] - 1 + group["strength"]))


def shrunk_rates(rows: DataFrame, levels: Sequence[str], rate: str) -> DataFrame:
    """For every group of the deepest level, the mean of ``rate`` shrunk level by level.

    ``levels`` nest: ("host", "path") gives posteriors for hosts towards the
    global mean and for the paths of a host towards that host.  A level's prior
    strength is the number of rows at which a group's own mean weighs as much as
    its parent's.  It follows from how much more the groups' means differ than
    chance explains (method of moments), so sparse groups stay close to their
    parents.  Returns the level columns, ``prior``, ``n_rows`` and ``chain``, from which
    ``rate_of_others`` tells the prior without one row.  NULL is a group of its own;
    rows with a NULL rate count for nothing.

    Sums are combined before the shuffle, so a group of any size is one row.
    """
    sums = stored(rows.where(F.col(rate).isNotNull()).groupBy(*levels).agg(
        F.count("*").alias("n_rows"), F.sum(rate).alias("total")), "groups")
    n, total = sums.agg(F.sum("n_rows"), F.sum("total")).first()
    mean = total / n if n else 0.5
    groups, parent = None, F.lit(float(mean))
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        own = sums.groupBy(*keys).agg(F.sum("n_rows").alias("n"), F.sum("total").alias("t"))
        if groups is None:
            joined = own.withColumns({"parent": parent, "chain": F.array().cast(CHAIN)})
        else:
            above = groups.select(*(F.col(k).alias(f"{k}_") for k in keys[:-1]), F.col("prior").alias("parent"), "chain")
            joined = own.join(above, [own[k].eqNullSafe(above[f"{k}_"]) for k in keys[:-1]]).select(*keys, "n", "t", "parent", "chain")
        strength = _prior_strength(joined)
        groups = stored(joined.select(
            *keys, ((F.col("t") + strength * F.col("parent")) / (F.col("n") + strength)).alias("prior"),
            F.col("n").alias("n_rows"), F.concat("chain", F.array(F.struct(
                F.col("n").cast("double").alias("n"), F.col("t").cast("double").alias("t"), F.lit(strength).alias("strength")))).alias("chain")), "posteriors")
    return groups


def _prior_strength(groups: DataFrame) -> float:
    """Rows that a parent's mean is worth, from the spread of the groups' means."""
    mean, chance = F.col("t") / F.col("n"), F.col("parent") * (1 - F.col("parent"))
    count, rows, spread, noise, variance = groups.agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n") * F.pow(mean - F.col("parent"), 2)),
        F.sum(chance), F.avg(chance)).first()
    if not count or not variance:
        return 1.0
    between = max((spread - noise) / rows, variance * 1e-4)
    return float(variance / between)


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))
