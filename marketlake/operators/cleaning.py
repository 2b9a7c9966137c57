"""Cleaning operators: typing, dropping incomplete rows, deduplication, fills.

Each returns a new lazy DataFrame.  Deduplication keeps the first row per key
under an explicit total order, so reruns and different partitionings choose
the same survivor.  Spark plans a rank-one window filter as a window group
limit that also runs before the shuffle, so even a key holding a large share
of the rows is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def coerce_types(df: DataFrame, converters: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace columns in place by converted values (for example text to int)."""
    return df.withColumns({c: fn(F.col(c)) for c, fn in converters.items()})


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is NULL (or NaN); empty text stays."""
    return df.na.drop(how="any", subset=list(required))


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by``.

    NULL keys form one group of their own, as in SQL GROUP BY.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rank = "__keep_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def fill_defaults(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN) by a per-column default; other values unchanged."""
    return df.na.fill(dict(fills)) if fills else df
