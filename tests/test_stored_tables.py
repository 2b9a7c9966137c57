"""Stored tables keep their rows, and wrong input is refused."""

from __future__ import annotations

import os
import pathlib
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.measures import percent_half_up
from marketlake.functions.parsing import strict_int, strict_timestamp
from marketlake.plans import analytics
from marketlake.sources.incremental import import_incremental, read_imported
from marketlake.streaming import aggregates


def test_files_of_any_age_are_read(spark, tmp_dir):
    source = f"{tmp_dir}/in"
    spark.range(3).coalesce(1).write.parquet(source)
    spark.range(4).coalesce(1).write.mode("append").parquet(source)
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    os.utime(f"{source}/{files[0]}", (time.time() - 10 * 86400,) * 2)
    stream = aggregates.parquet_stream(spark, source, T.StructType([T.StructField("id", T.LongType())]), 10)
    aggregates.run_to_table(stream.groupBy().count(), f"{tmp_dir}/out", f"{tmp_dir}/ck")
    assert spark.read.parquet(f"{tmp_dir}/out").first()[0] == 7


def test_text_ending_in_a_line_break_is_no_value(spark):
    row = spark.createDataFrame([("5\n", "2024-01-01 10:00:00\n")], "n string, t string").select(
        strict_int("n"), strict_timestamp("t")).first()
    assert tuple(row) == (None, None)


def test_percentages_and_sums_of_large_counts(spark):
    df = spark.createDataFrame([(33792950972247, 56360003655621)], "p long, w long")
    assert df.select(percent_half_up("p", "w")).first()[0] == 59.96
    reviews = spark.range(40).selectExpr("5 AS review_score", "TIMESTAMP_NTZ'0001-01-01 00:00:00' AS review_creation_date",
                                         "TIMESTAMP_NTZ'9999-01-01 00:00:00' AS review_answer_timestamp")
    assert analytics.review_answer_hours_by_score(reviews).first().avg_answer_hours == pytest.approx(24 * 3651694)


def test_incremental_import_returns_only_new_rows(spark, tmp_dir):
    def imported(*days):
        texts = spark.createDataFrame([(f"2024-01-{d:02} 10:00:00",) for d in days], "at string")
        new = import_incremental(spark, texts.select(F.col("at").cast("timestamp_ntz")), "at",
                                 f"{tmp_dir}/orders", "2024-01-01 00:00:00")
        return sorted(r["at"].day for r in new.collect())

    assert imported(2, 3) == [2, 3]
    assert imported(2, 3) == []
    assert imported(2, 3, 4) == [4]
    assert sorted(r["at"].day for r in read_imported(spark, f"{tmp_dir}/orders").collect()) == [2, 3, 4]


def test_incremental_import_fails_on_an_unreadable_target(spark, tmp_dir):
    (pathlib.Path(tmp_dir) / "part-0.parquet").write_text("not a table")   # made-up damage
    rows = spark.sql("SELECT CAST('2024-01-02' AS timestamp_ntz) AS at")
    with pytest.raises(Exception, match="part-0"):
        import_incremental(spark, rows, "at", tmp_dir, "2024-01-01 00:00:00")
