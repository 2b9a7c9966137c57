"""Profiles, the sales cube and the order backlog against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from marketlake.jobs import warehouse
from marketlake.plans import reports
from marketlake.plans.silver import SILVER_REVIEWS_SQL
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

STATEMENTS = {
    "customer_profile": reports.customer_profile_sql(SILVER_REVIEWS_SQL),
    "sales_cube": reports.SALES_CUBE_SQL,
    "daily_order_backlog": reports.DAILY_ORDER_BACKLOG_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_equal_to_statement(spark, data_root, name, folder):
    src = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(getattr(warehouse, name)(spark, src)), rows_of_duck(duck(src), STATEMENTS[name]))


def test_no_orders_give_no_rows(spark, data_root):
    t = warehouse.Layers(spark, os.path.join(data_root, "odd"))
    none = t.orders.where("false")
    assert reports.daily_order_backlog(none).isEmpty()
    assert reports.sales_cube(none, t.order_items, t.products, t.customers).isEmpty()
    assert reports.customer_profile(none, t.order_items, t.products, t.customers, t.dim_reviews).isEmpty()
