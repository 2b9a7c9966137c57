"""Data-quality audits: profiles, duplicate keys, missing values, rule
violations, unmatched and orphan references.

Audits report and never change data.  Each profile is one aggregate over the
table (one scan, all columns at once), unpivoted to one row per column.
Key-based audits count per key with a partial (map-side) aggregate before the
shuffle, so a key that holds a large share of the rows is combined early.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import stored

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def _unpivot_one_row(row_df: DataFrame, per_column: dict[str, Sequence[Column]],
                     names: Sequence[str]) -> DataFrame:
    """Turn the single row of an aggregate into one row per column."""
    structs = [F.struct(F.lit(c).alias(names[0]),
                        *[v.alias(n) for v, n in zip(vals, names[1:])])
               for c, vals in per_column.items()]
    return row_df.select(F.inline(F.array(*structs)))


INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _integral_moments(c: str, i: int) -> list[Column]:
    """count, mean, sample standard deviation from exact integer sums: the
    only inexact steps are one division and one square root, so the result
    does not depend on how rows are split across tasks."""
    x = F.col(c).cast("decimal(38,0)")
    n = F.count(c)
    s1, s2 = F.sum(x), F.sum(x * x)
    num = n.cast("decimal(38,0)") * s2 - s1 * s1
    var = num.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    return [n.alias(f"n{i}"), (s1.cast("double") / n.cast("double")).alias(f"m{i}"),
            F.when(n > 1, F.sqrt(var)).alias(f"s{i}")]


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample standard deviation, min and max per numeric column,
    NULLs ignored, as typed columns (one scan)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        if isinstance(types[c], INTEGRAL_TYPES):
            aggs += _integral_moments(c, i)
        else:
            aggs += [F.count(c).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                     F.stddev_samp(x).alias(f"s{i}")]
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    per_column = {c: [F.col(f"n{i}").cast("long"), F.col(f"m{i}"), F.col(f"s{i}"),
                      F.col(f"lo{i}"), F.col(f"hi{i}")] for i, c in enumerate(columns)}
    return _unpivot_one_row(row, per_column,
                            ["column_name", "value_count", "mean", "stddev", "min", "max"])


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values that occur in more than one row, with their row counts.

    NULL is a value of its own (one group), per key component.
    """
    return (df.groupBy(*keys).agg(F.count("*").alias(count_name))
            .where(F.col(count_name) > 1))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The full rows behind repeated keys; rows with a NULL key never match.

    The repeated keys are stored first: adaptive execution can then split the
    rows of a hot key, which it cannot do beside an aggregate.
    """
    repeated = stored(duplicate_keys(df, keys).select(*keys), "repeated-keys")
    return df.join(repeated, list(keys), "left_semi")


def duplicate_key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many key values repeat and how many rows carry them."""
    return (duplicate_keys(df, keys, "n")
            .agg(F.count("*").alias("duplicate_keys"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("duplicate_rows")))


def _missing(field: T.StructField, with_nan: bool) -> Column:
    c = F.col(field.name)
    if with_nan and isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, with_nan: bool = False, count_name: str = "null_count") -> DataFrame:
    """Missing values per column in one scan: NULL, and NaN in float and double
    columns when ``with_nan``.  Empty or blank text is not missing."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(_missing(f, with_nan)).alias(f"c{i}") for i, f in enumerate(fields)])
    per_column = {f.name: [F.col(f"c{i}").cast("long")] for i, f in enumerate(fields)}
    return _unpivot_one_row(row, per_column, ["column_name", count_name])


def null_nan_counts(df: DataFrame) -> DataFrame:
    """NULL or NaN per column; NaN is tested only where the type can hold it."""
    return null_counts(df, with_nan=True, count_name="missing_count")


def count_violations(df: DataFrame, predicate: Column | str, name: str = "violations") -> DataFrame:
    """One row counting the rows where ``predicate`` is true."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.agg(F.count_if(p).cast("long").alias(name))


def count_unmatched(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    name: str = "unmatched") -> DataFrame:
    """One row counting left rows whose key matches no right row."""
    return (left.join(right.select(*keys), list(keys), "left_anti")
            .agg(F.count("*").alias(name)))


def orphan_reference(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                     name: str) -> DataFrame:
    """One row for a reference: rows and distinct values of ``column`` that
    point at no ``parent_key``, and rows where the reference is NULL.

    The child is first reduced to one row per referenced value, so the
    anti-join sees each value once however often it repeats.
    """
    refs = child.groupBy(F.col(column).alias("ref")).agg(F.count("*").alias("n"))
    keys = parent.select(F.col(parent_key).alias("ref")).distinct().withColumn("found", F.lit(True))
    orphan = F.col("ref").isNotNull() & F.col("found").isNull()
    return (refs.join(keys, "ref", "left")
            .agg(F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                 F.count_if(orphan).alias("orphan_keys"),
                 F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0))
                 .cast("long").alias("null_refs"))
            .select(F.lit(name).alias("reference"), "orphan_rows", "orphan_keys", "null_refs"))


def row_and_null_counts(df: DataFrame) -> list[Column]:
    """Aggregates of a table's rows and of the NULLs in each column, named as ``audit_metrics`` names them."""
    return [F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in df.columns]]


def audit_metrics(df: DataFrame, keys: Sequence[str], counted: Mapping[str, int] | None = None) -> DataFrame:
    """Row count, repeated key values and per-column NULL counts of one table,
    as (metric, value) rows: 'rows', 'duplicate_keys', 'null:<column>'.

    ``counted`` holds the values of ``row_and_null_counts`` if they were taken while
    the table was written; then only its keys are read."""
    dups = duplicate_key_summary(df, keys)
    if counted is not None:
        known = {metric: [F.lit(n).cast("long")] for metric, n in counted.items()}
        return _unpivot_one_row(dups, known | {"duplicate_keys": [F.col("duplicate_keys")]}, ["metric", "value"])
    row = df.agg(*row_and_null_counts(df))
    counts = _unpivot_one_row(row, {metric: [F.col(f"`{metric}`")] for metric in row.columns}, ["metric", "value"])
    return counts.unionByName(dups.select(F.lit("duplicate_keys").alias("metric"), F.col("duplicate_keys").alias("value")))


def cleaning_audit(pairs: dict[str, tuple[DataFrame, DataFrame, Sequence[str]]]) -> DataFrame:
    """Audit metrics before and after cleaning, side by side, for each
    table_name -> (before, after, keys)."""
    parts = []
    for table, (before, after, keys) in pairs.items():
        for stage, df in (("before", before), ("after", after)):
            parts.append(audit_metrics(df, keys).select(
                F.lit(table).alias("table_name"), F.lit(stage).alias("stage"), "metric", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
