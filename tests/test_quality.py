"""Audits against DuckDB statements, and the audit operators on small rows
built here (including NULL keys, NaN and empty text)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from marketlake.jobs import quality as jobs
from marketlake.operators import quality
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "summary_stats_products": jobs.SUMMARY_STATS_PRODUCTS_SQL,
    "duplicate_keys_report": jobs.DUPLICATE_KEYS_REPORT_SQL,
    "duplicate_review_keys": jobs.DUPLICATE_REVIEW_KEYS_SQL,
    "duplicate_item_keys": jobs.DUPLICATE_ITEM_KEYS_SQL,
    "duplicate_review_rows": jobs.DUPLICATE_REVIEW_ROWS_SQL,
    "null_counts_report": jobs.NULL_COUNTS_REPORT_SQL,
    "null_nan_counts": jobs.NULL_NAN_COUNTS_SQL,
    "negative_price_count": jobs.NEGATIVE_PRICE_COUNT_SQL,
    "orders_without_items": jobs.ORDERS_WITHOUT_ITEMS_SQL,
    "cleaning_audit": jobs.CLEANING_AUDIT_SQL,
    "orphan_references": jobs.ORPHAN_REFERENCES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_audit_matches_statement(spark, data_root, name, folder):
    src = os.path.join(data_root, folder)
    actual = rows_of_spark(getattr(jobs, name)(spark, src))
    expected = rows_of_duck(duck(src), CASES[name])
    assert_same_rows(actual, expected)


def test_null_and_nan_counts_on_small_rows(spark):
    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("d", T.DoubleType()),
                           T.StructField("i", T.IntegerType())])
    df = spark.createDataFrame([("", float("nan"), None), (None, None, 1), ("  ", 1.0, 2)], schema)
    nulls = dict(quality.null_counts(df).collect())
    missing = dict(quality.null_nan_counts(df).collect())
    assert nulls == {"s": 1, "d": 1, "i": 1}
    assert missing == {"s": 1, "d": 2, "i": 1}


def test_null_counts_of_empty_table_are_zero(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert dict(quality.null_counts(df).collect()) == {"a": 0, "b": 0}


def test_duplicate_keys_null_is_one_group_but_never_matches(spark):
    df = spark.createDataFrame(
        [("r1", 1), ("r1", 2), (None, 3), (None, 4), ("r2", 5)], "k string, v int")
    keys = {r.k: r.row_count for r in quality.duplicate_keys(df, ["k"]).collect()}
    assert keys == {"r1": 2, None: 2}
    rows = sorted(r.v for r in quality.duplicate_rows(df, ["k"]).collect())
    assert rows == [1, 2]


def test_summary_stats_single_value_has_null_stddev(spark):
    df = spark.createDataFrame([(5,), (None,)], "x int")
    (row,) = quality.summary_stats(df, ["x"]).collect()
    assert (row.value_count, row.mean, row.min, row.max) == (1, 5.0, 5.0, 5.0)
    assert row.stddev is None
