"""Invariants of the warehouse: idempotent cleaning, fact grain, revenue
totals, and results that do not depend on partitioning."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.jobs import warehouse as jobs
from marketlake.jobs.warehouse import Layers
from marketlake.plans import analytics, silver


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(spark, os.path.join(data_root, "odd"))


def test_cleaning_products_twice_equals_once(layers):
    once = layers.products
    twice = silver.silver_products(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_review_cleaning_is_stable_on_its_output(layers):
    once = layers.reviews
    text = once.select(*[F.col(c).cast("string").alias(c) for c in once.columns])
    twice = silver.silver_reviews(text)
    assert once.count() == twice.count()
    assert once.select("review_id").distinct().count() == once.count()


def test_fact_rows_are_matched_lines_plus_empty_orders(layers):
    orders, items = layers.orders, layers.order_items
    matched = items.join(orders.select("order_id"), "order_id").count()
    empty = orders.join(items.select("order_id"), "order_id", "left_anti").count()
    assert layers.fact_sales.count() == matched + empty


def test_monthly_revenue_adds_up_to_the_fact_total(layers):
    months = analytics.monthly_revenue_from_lines(layers.orders, layers.order_items)
    total = layers.fact_sales.agg(F.sum(F.col("price") + F.col("freight_value"))).first()[0]
    summed = sum(Decimal(str(r.monthly_revenue)) for r in months.collect() if r.monthly_revenue is not None)
    assert abs(summed - total) < Decimal("0.01") * 10


def test_star_form_equals_single_shuffle_form(layers):
    a = analytics.monthly_revenue(layers.fact_sales, layers.dim_time).collect()
    b = analytics.monthly_revenue_from_lines(layers.orders, layers.order_items).collect()
    assert a == b


@pytest.mark.parametrize("name", ["top_cities", "satisfaction_by_category", "seller_revenue_ranking",
                                  "delivery_days_median_by_state"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    src = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = getattr(jobs, name)(spark, src).collect()
            # Only the top-k and ranked results have a defined row order.
            results.append(rows if name != "delivery_days_median_by_state" else sorted(rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
