"""Merchandising analyses against DuckDB statements and plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from marketlake.jobs import warehouse
from marketlake.plans import insights
from marketlake.plans.silver import SILVER_REVIEWS_SQL
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

STATEMENTS = {
    "category_basket_pairs": insights.CATEGORY_BASKET_PAIRS_SQL,
    "freight_share_by_category": insights.FREIGHT_SHARE_BY_CATEGORY_SQL,
    "review_score_by_lateness": insights.review_score_by_lateness_sql(SILVER_REVIEWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_equal_to_statement(spark, data_root, name, folder):
    src = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(getattr(warehouse, name)(spark, src)), rows_of_duck(duck(src), STATEMENTS[name]))


def test_baskets_count_each_category_once(spark):
    orders = spark.createDataFrame([("o1", None), ("o2", None), ("o3", None)], "order_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([("o1", "p"), ("o1", "p"), ("o1", "q"), ("o2", "q"), ("o3", "none"), ("gone", "p")] + [("o1", "q")] * 500,
                                  "order_id string, product_id string")
    products = spark.createDataFrame([("p", "b"), ("q", "a")], "product_id string, product_category_name string")
    assert [tuple(r) for r in insights.category_basket_pairs(orders, items, products).collect()] == [("a", "b", 1, 0.5, 1.0)]


def by_hand(rows):
    """The chosen spelling of each stored (state, city) pair."""
    tidy = lambda s: " ".join(s.split()).lower()
    bare = lambda s: "".join(c for c in unicodedata.normalize("NFD", tidy(s)) if unicodedata.category(c) != "Mn")
    groups = defaultdict(Counter)
    place = lambda state, city: (state if state is None else tidy(state), bare(city))
    for state, city in rows:
        groups[place(state, city)][tidy(city)] += 1
    best = {k: min(c, key=lambda name: (-c[name], name.encode())) for k, c in groups.items()}
    return {(state, city): (best[place(state, city)], n) for (state, city), n in Counter(rows).items()}


def test_city_names(spark, data_root):
    rows = [("SP", c) for c in ("São Paulo", "sao paulo", " SAO  PAULO", "são paulo", "são paulo")] + [
        ("rj", "São Paulo"), ("RJ ", "sao paulo"), (None, "x"), (None, "X"), ("", "x"), ("SP", "")]
    stored = warehouse.Layers(spark, os.path.join(data_root, "odd")).customers.select("customer_state", "customer_city")
    rows += [tuple(r) for r in stored.collect() if r.customer_city is not None]
    found = insights.unify_city_names(spark.createDataFrame(rows + [("SP", None)], "customer_state string, customer_city string")).collect()
    assert {(r.customer_state, r.customer_city): (r.city, r.customers) for r in found} == by_hand(rows) and len(found) == len(set(rows))


LINES_PER_DAY = """
SELECT coalesce(product_category_name, 'unknown'), order_purchase_timestamp::DATE, count(*)
FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""


def test_demand_forecast_beats_repeating_the_last_week(spark, data_root):
    src = os.path.join(data_root, "sf0.1")
    forecast = warehouse.category_demand_forecast(spark, src)
    lines = Counter({(c, day): n for c, day, n in duck(src).execute(LINES_PER_DAY).fetchall()})
    last = max(day for _, day in lines)
    weeks = Counter((category, (last - day).days // 7) for category, day in lines.elements())
    categories, error, repeated = {c for c, _ in lines}, 0, 0
    rows = {(r.product_category_name, r.week_start): r for r in forecast.collect()}
    assert len(rows) == 16 * len(categories)
    for category in categories:
        for back in range(-8, 8):
            row = rows[category, last - timedelta(days=7 * back + 6)]
            assert row.forecast_lines >= 0 and row.lines == (weeks[category, back] if back >= 0 else None)
            if back >= 0:
                error += abs(row.lines - row.forecast_lines)
                repeated += abs(row.lines - weeks[category, 8])
    assert error <= 0.92 * repeated
    assert insights.backtest(forecast).first().absolute_error == pytest.approx(error)


PAIRS = f"""
SELECT seller_id, customer_state, review_score
FROM ({SILVER_REVIEWS_SQL}) r JOIN (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) USING (order_id)
     LEFT JOIN shop_orders USING (order_id) LEFT JOIN customers USING (customer_id)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seller_ratings_solve_the_whole_system(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    pairs = duck(src).execute(PAIRS).fetchall()
    sellers, states = ({v: i for i, v in enumerate(dict.fromkeys(p[k] for p in pairs))} for k in (0, 1))
    scores = np.array([float(p[2]) for p in pairs])
    known = np.zeros((len(pairs), len(sellers) + len(states)))
    for row, (seller, state, _) in zip(known, pairs):
        row[sellers[seller]] = row[len(sellers) + states[state]] = 1
    numbers = np.linalg.solve(known.T @ known + 5 * np.eye(known.shape[1]), known.T @ (scores - scores.mean()))
    found = {r.seller_id: r for r in warehouse.fair_seller_ratings(spark, src).collect()}
    assert set(found) == set(sellers)
    for seller, i in sellers.items():
        own = scores[known[:, i] > 0]
        assert (found[seller].reviews, found[seller].avg_score) == (len(own), pytest.approx(own.mean()))
        assert found[seller].adjusted_score == pytest.approx(scores.mean() + numbers[i], rel=1e-9)


def test_seller_ratings_without_reviews(spark, data_root):
    t = warehouse.Layers(spark, os.path.join(data_root, "odd"))
    assert insights.fair_seller_ratings(t.orders, t.order_items, t.customers, t.dim_reviews.where("false")).isEmpty()
