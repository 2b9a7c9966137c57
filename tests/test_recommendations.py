"""Recommendations against plain Python, on made-up purchases with and without a pattern."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from marketlake.jobs import warehouse
from marketlake.plans import recommendations as rec

SCHEMA = "customer_unique_id string, bought array<string>"


def by_hand(histories, weight, top):
    """The best products for each person by share of purchases plus weighted steps from their last product."""
    sold = Counter(p for _, bought in histories for p in bought)
    steps = Counter(step for _, bought in histories for step in zip(bought, bought[1:]))
    total = sum(sold.values())
    score = lambda last, p: -sold[p] / total - weight * steps[last, p]
    return {(who, place, p) for who, bought in histories
            for place, p in enumerate(sorted(set(sold) - set(bought), key=lambda p: (score(bought[-1] if bought else None, p), p))[:top], 1)}


def made_up(people, follows, seed=5):
    """People with one to four of 40 products; ``follows`` is the chance that the next one is the neighbour."""
    rng, rows = random.Random(seed), []
    for i in range(people):
        bought = [min(rng.randrange(40), rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            bought.append((bought[-1] + 1) % 40 if rng.random() < follows else rng.randrange(40))
        rows.append((f"u{i}", [f"p{p:02}" for p in dict.fromkeys(bought)]))
    return rows


@pytest.mark.parametrize("weight", [0.0, 1e-3, 1e-2])
def test_equal_to_plain_python(spark, weight):
    rows = made_up(300, 0.5) + [("none", []), ("everything", [f"p{p:02}" for p in range(40)]), ("nearly", [f"p{p:02}" for p in range(35)])]
    found = rec.product_recommendations(spark.createDataFrame(rows, SCHEMA), weight, top=7).collect()
    assert {tuple(r) for r in found} == by_hand(rows, weight, 7) and len(found) == 301 * 7 + 5


def test_a_pattern_is_learned_and_beats_the_best_sellers(spark):
    test = {r.weight: r for r in rec.hidden_purchase_test(spark.createDataFrame(made_up(3000, 0.6), SCHEMA), top=5).collect()}
    chosen = max(test.values(), key=lambda r: r.choice_hits)
    assert chosen.weight > 0 and chosen.test_hits > 1.5 * test[0.0].test_hits
    assert {r.choice_people + r.test_people for r in test.values()} == {sum(len(b) > 1 for _, b in made_up(3000, 0.6))}


def test_no_histories(spark):
    nobody = spark.createDataFrame([], SCHEMA)
    assert rec.best_weight(rec.hidden_purchase_test(nobody)) == 0.0
    assert rec.product_recommendations(nobody, 0.0).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_everyone_who_ordered_gets_ten_new_products(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    t = warehouse.Layers(spark, src)
    people = t.orders.join(t.customers, "customer_id").where("customer_unique_id IS NOT NULL").select("customer_unique_id").distinct().count()
    found = warehouse.product_recommendations(spark, src)
    assert found.distinct().count() == 10 * people
    owned = t.orders.join(t.customers, "customer_id").join(t.order_items, "order_id").select("customer_unique_id", "product_id")
    assert found.join(owned, ["customer_unique_id", "product_id"]).isEmpty()
