"""Approximate answers checked against exact ones within their promised
error bounds."""

from __future__ import annotations

import os

import pytest

from marketlake.jobs import warehouse as jobs
from tests.conftest import duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_people_within_bound(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    exact = dict(duck(src).execute(
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM customers GROUP BY 1").fetchall())
    got = dict(jobs.approx_distinct_customers_by_state(spark, src).collect())
    assert set(got) == set(exact)
    for state, x in exact.items():
        assert abs(got[state] - x) <= max(0.05 * x, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_percentiles_within_rank_bound(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    con = duck(src)
    values = {}
    rows = con.execute(
        "SELECT c.customer_state, date_diff('day', CAST(o.order_purchase_timestamp AS DATE), "
        "CAST(o.order_delivered_customer_date AS DATE)) AS d FROM shop_orders o "
        "JOIN customers c ON c.customer_id = o.customer_id WHERE d IS NOT NULL").fetchall()
    for state, d in rows:
        values.setdefault(state, []).append(d)
    got = {r.customer_state: r for r in jobs.approx_delivery_percentiles(spark, src).collect()}
    assert set(got) == set(values)
    for state, vs in values.items():
        n = len(vs)
        assert got[state].orders == n
        for p, v in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            assert v in vs
            assert sum(x < v for x in vs) <= (p + 0.01) * n
            assert sum(x <= v for x in vs) >= (p - 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_within_bound(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    con = duck(src)
    n = con.execute("SELECT count(*) FROM order_items").fetchall()[0][0]
    counts = dict(con.execute(
        "SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = dict(jobs.approx_top_products(spark, src).collect())
    assert len(got) == min(10, len(counts))
    c10 = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n
        assert counts[p] >= c10 - 0.002 * n
    for p, c in counts.items():
        if c > c10 + 0.002 * n:
            assert p in got
