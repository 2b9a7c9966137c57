"""Hourly counts with a watermark on made-up order times arriving in two
batches: a row older than the watermark is dropped."""

from __future__ import annotations

import datetime as dt

from marketlake.specs import ORDERS
from marketlake.streaming import aggregates


def _orders(times):
    return [(f"o{t.hour}{t.minute}", "c", "created", t, None, None, None, None) for t in times]


def test_late_row_does_not_change_a_finalised_hour(spark, tmp_dir):
    d = dt.datetime(2024, 1, 1)
    first = [d.replace(hour=0, minute=10), d.replace(hour=1, minute=10), d.replace(hour=1, minute=20),
             d.replace(hour=2, minute=10), d.replace(hour=5, minute=5)]
    spark.createDataFrame(_orders(first), ORDERS.schema).coalesce(1).write.parquet(f"{tmp_dir}/in/a")
    stream = aggregates.parquet_stream(spark, f"{tmp_dir}/in/*", ORDERS.schema)
    hourly = aggregates.hourly_counts(stream, "1 hour")
    aggregates.run_to_table(hourly, f"{tmp_dir}/out", f"{tmp_dir}/ck", mode="append")
    late = [d.replace(hour=1, minute=30), d.replace(hour=10, minute=5)]
    spark.createDataFrame(_orders(late), ORDERS.schema).coalesce(1).write.parquet(f"{tmp_dir}/in/b")
    aggregates.run_to_table(hourly, f"{tmp_dir}/out", f"{tmp_dir}/ck", mode="append")
    rows = spark.read.parquet(f"{tmp_dir}/out").collect()
    got = {r.hour_start: r.orders for r in rows}
    assert len(got) == len(rows)  # each hour is emitted once
    assert got[d.replace(hour=0)] == 1
    assert got[d.replace(hour=1)] == 2
    assert got[d.replace(hour=2)] == 1
