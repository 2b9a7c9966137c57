"""Gold tables, marts and business queries on a few made-up orders whose results
can be checked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from marketlake.operators import quality
from marketlake.plans import analytics, gold
from marketlake.plans.silver import silver_reviews, silver_tables
from marketlake.specs import SOURCE_TABLES

# Invented for these tests; columns that are not given are NULL.
ROWS = {
    "customers": ("customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state", [
        ("c1", "u1", 1001, "alpha", "AA"), ("c2", "u1", 1002, "alpha", "BB"),
        ("c3", "u3", 2001, "beta", "BB"), ("c4", "u4", 3001, "gamma", "CC")]),
    "orders": ("order_id customer_id order_status order_purchase_timestamp order_delivered_customer_date", [
        ("o1", "c1", "delivered", "2018-01-31 23:59", "2018-02-01 00:01"),
        ("o2", "c2", "delivered", "2018-02-10 08:00", "2018-02-20 07:00"),
        ("o3", "c3", "delivered", "2018-02-11 09:00", "2018-02-15 12:00"),
        ("o4", "c4", "canceled", "2018-03-01 10:00", None),
        ("o5", "c9", "shipped", "2018-02-28 11:00", None)]),
    "order_items": ("order_id order_item_id product_id price freight_value", [
        ("o1", 1, "p1", "100.00", "10.00"), ("o2", 1, "p1", "50.00", "5.00"), ("o2", 2, "p2", "20.00", "2.50"),
        ("o3", 1, "p9", "-5.00", "1.00"), ("o5", 1, "p2", "30.00", None)]),
    "products": ("product_id product_category_name product_weight_g", [
        ("p1", "toys", 500), ("p2", None, None), ("p3", "books", 200)]),
    "reviews": ("review_id order_id review_score review_comment_title review_creation_date", [
        ("r1", "o1", "5", None, "2018-02-02 00:00:00"), ("r2", "o2", "4", "ok", "2018-02-21 00:00:00"),
        ("r2", "o1", "4", "ok", "2018-02-16 00:00:00"), ("r3", "o2", "3", None, "not a date"),
        ("r4", "o5", "n/a", None, "2018-03-08 00:00:00"), ("r4", "o5", "1", None, "2018-03-04 00:00:00"),
        (None, "o1", "5", None, None), ("r5", None, "2", None, None)]),
}


def table(spark, name: str):
    schema, (columns, rows) = SOURCE_TABLES[name].schema, ROWS[name]

    def typed(column, value):
        kind = schema[column].dataType.typeName()
        if value is not None and kind == "timestamp_ntz":
            return dt.datetime.fromisoformat(value)
        return Decimal(value) if value is not None and kind == "decimal" else value

    given = [{c: typed(c, v) for c, v in zip(columns.split(), row)} for row in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in given], schema)


@pytest.fixture(scope="module")
def bronze(spark):
    return {name: table(spark, name) for name in SOURCE_TABLES}


@pytest.fixture(scope="module")
def silver(bronze):
    return silver_tables(bronze)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_repeated_review_keys(bronze):
    found = rows(quality.duplicate_keys(bronze["reviews"], ["review_id"]).where("review_id IS NOT NULL"))
    assert sorted(found) == [("r2", 2), ("r4", 2)]


def test_silver_reviews(bronze, silver):
    assert sorted(rows(silver["reviews"], "review_id", "order_id")) == [
        ("r1", "o1"), ("r2", "o2"), ("r3", "o2"), ("r4", "o5")]
    assert silver_reviews(bronze["reviews"], dedup=False).count() == 5


def test_fact_keeps_orders_without_lines(silver):
    fact = gold.gold_tables(silver)["fact_sales"]
    found = rows(fact, "order_id", "order_item_id", "product_category_name", "delivery_time_days", "total_price")
    assert sorted(found, key=str) == [
        ("o1", 1, "toys", 1, 110.0), ("o2", 1, "toys", 10, 55.0), ("o2", 2, "unknown", 10, 22.5),
        ("o3", 1, None, 4, -4.0), ("o4", None, None, None, None), ("o5", 1, "unknown", None, None)]
    lines = gold.fact_order_items(silver["order_items"], silver["orders"], silver["customers"], silver["products"])
    assert lines.count() == 5


def test_fact_keeps_repeated_and_missing_order_ids(silver):
    ids = silver["orders"].selectExpr("CASE order_id WHEN 'o1' THEN NULL WHEN 'o5' THEN 'o4' ELSE order_id END AS order_id",
                                      *(c for c in silver["orders"].columns if c != "order_id"))
    fact = gold.fact_sales(ids, silver["order_items"], silver["products"], silver["customers"])
    assert sorted(rows(fact, "order_id", "order_item_id"), key=str) == [
        ("o2", 1), ("o2", 2), ("o3", 1), ("o4", None), ("o4", None), (None, None)]


def test_monthly_revenue(silver):
    expected = [(2018, 1, 110.0), (2018, 2, 73.5), (2018, 3, None)]
    assert rows(analytics.monthly_revenue_from_lines(silver["orders"], silver["order_items"])) == expected
    tables = gold.gold_tables(silver)
    assert rows(analytics.monthly_revenue(tables["fact_sales"], tables["dim_time"])) == expected


def test_delivery_by_state_weighs_orders_by_lines(silver):
    found = analytics.delivery_by_state(silver["orders"], silver["order_items"], silver["customers"])
    assert rows(found) == [("AA", 1.0), ("BB", 8.0)]


@pytest.mark.parametrize("dedup, expected", [
    (True, [("toys", 3, 2, 66.67), ("unknown", 3, 1, 33.33)]), (False, [("toys", 4, 3, 75.0), ("unknown", 3, 1, 33.33)])])
def test_satisfaction_counts_pairs_of_lines_and_reviews(bronze, silver, dedup, expected):
    reviews = gold.dim_reviews(silver_reviews(bronze["reviews"], dedup=dedup))
    found = analytics.satisfaction_by_category(
        silver["orders"], silver["order_items"], gold.dim_products(silver["products"]), reviews)
    assert rows(found) == expected


def test_top_cities_merge_namesakes(silver):
    found = analytics.top_cities(silver["orders"], silver["order_items"], gold.dim_customers(silver["customers"]))
    assert rows(found) == [("alpha", 187.5), ("beta", -4.0), ("gamma", None)]


def test_marts(silver):
    assert sorted(rows(gold.customer_mart(silver["orders"], silver["customers"]), "customer_id", "total_delivery_days")) == [
        ("c1", 1), ("c2", 10), ("c3", 4), ("c4", None)]
    assert sorted(rows(gold.review_mart(gold.dim_reviews(silver["reviews"])))) == [
        ("o1", True, 5), ("o2", False, 3), ("o2", True, 4), ("o5", False, 1)]
    assert sorted(rows(gold.product_mart(silver["order_items"], silver["products"]),
                       "product_id", "total_revenue", "total_freight")) == [("p1", 150.0, 15.0), ("p2", 50.0, 2.5)]


def test_plans_join_customers_once(silver):
    for df in (gold.gold_tables(silver)["fact_sales"],
               analytics.delivery_by_state(silver["orders"], silver["order_items"], silver["customers"])):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Join LeftOuter, (customer_id" in line for line in plan.splitlines()) == 1
