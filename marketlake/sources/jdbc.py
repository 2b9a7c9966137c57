"""Imports from an operational database over JDBC.

Whole tables, tables split into parallel ranges of one numeric column, and
the results of SQL queries.  Credentials and driver settings are passed in
``properties`` and never stored.  The incremental import of
``marketlake.sources.incremental`` works on any of these DataFrames: its
filter on the mark column is pushed down into the database query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.files import write_delimited


def import_table(spark: SparkSession, url: str, table: str,
                 properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole database table, read in one task."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def range_predicates(column: str, lo: int, hi: int, parts: int) -> list[str]:
    """WHERE clauses that split [lo, hi] of an integer column into ``parts``
    disjoint ranges, plus one for NULLs, so every row is read exactly once."""
    if lo is None or hi is None:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    parts = max(1, min(parts, hi - lo + 1))
    step = (hi - lo + 1) / parts
    cuts = [lo + round(i * step) for i in range(parts)] + [hi + 1]
    preds = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:]) if a < b]
    return preds + [f"{column} IS NULL"]


def import_table_split(spark: SparkSession, url: str, table: str, column: str, parts: int,
                       properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database table read in parallel: one task per range of ``column``
    between its minimum and maximum, and one for NULLs.  Bounds come from
    one small aggregate query run first."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
        properties=props).first()
    lo, hi = (int(bounds[0]), int(bounds[1])) if bounds[0] is not None else (None, None)
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, parts),
                           properties=props)


def import_query(spark: SparkSession, url: str, sql: str,
                 properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of a SQL query run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def land_delimited(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Land imported tables as headerless delimited text, one folder per
    table, replacing earlier folders; read them back with
    ``marketlake.sources.files.read_delimited`` and the table's schema."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        write_delimited(df, paths[name])
    return paths
