"""Tables between steps: stored ones, and rows that carry columns along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.session import stored

__all__ = ["folded", "stored", "unfolded"]


def folded(documents: DataFrame) -> DataFrame:
    """``text``, and all other columns in the struct ``rest``, where no name can clash."""
    return documents.select("text", F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("rest"))


def unfolded(rows: DataFrame, like: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``like`` from folded rows, with new values for some that it has."""
    return rows.select(*(changed.get(c, F.col("text") if c == "text" else F.col("rest")[c]).alias(c) for c in like.columns))
