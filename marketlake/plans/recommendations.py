"""Product recommendations: what people bought right after the product that a person bought last.

Few people buy often, so what followed a product is weak evidence for most products.  It is
therefore added to the product's share of all purchases with a weight that is learned: each
person's last purchase is hidden, and the weight that finds most of them is taken.  Where earlier
purchases tell nothing, that weight is 0 and everybody gets the products that sell best.

Each person is one row with the products in the order of purchase, so a list is at most as long
as the catalogue.  Rankings are made per product, not per person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from marketlake.session import stored

#: How much of all purchases one purchase right after a product may count for.
WEIGHTS = (0.0, 1e-5, 1e-4, 1e-3, 1e-2)


def last_bought() -> Column:
    """The product that a person bought last; NULL if none."""
    return F.try_element_at("bought", F.lit(-1))


def purchase_histories(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Everyone who has ordered, with the catalogue's products they bought, by first purchase.

    A product counts once for a person.  People whose orders hold no known product have an empty list."""
    bought_by = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id")
    known = items.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi").distinct()
    first = (bought_by.join(known, "order_id", "left").groupBy("customer_unique_id", "product_id")
             .agg(F.min("order_purchase_timestamp").alias("at")))
    in_order = F.array_sort(F.collect_list(F.when(F.col("product_id").isNotNull(), F.struct("at", "product_id"))))
    return first.groupBy("customer_unique_id").agg(in_order["product_id"].alias("bought"))


def rankings(histories: DataFrame, weights: Sequence[float], top: int) -> DataFrame:
    """For each product that somebody bought last (NULL: nothing), the products to offer next, best first.

    There is one list for each weight.  It is long enough to leave ``top`` products after those are taken
    out that a person with this last product has."""
    sold = histories.select(F.explode("bought").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("people"))
    share = stored(sold.join(F.broadcast(sold.agg(F.sum("people").alias("total")))                 # the total is one row
                             ).select("product_id", (F.col("people") / F.col("total")).alias("share")), "product-shares")
    best_sellers = (share.agg(F.array_sort(F.collect_list(F.struct((-F.col("share")).alias("key"), "product_id", "share"))).alias("all"))
                    .select(F.posexplode("all").alias("place", "of")).select("place", "of.product_id", "of.share"))
    wanted = histories.groupBy(last_bought().alias("last")).agg((F.max(F.size("bought")) + top).alias("length"))
    # A product that never followed can only be in a list of n if it is among the n best sellers.
    popular = (wanted.select("last", F.explode(F.sequence(F.lit(0), F.col("length") - 1)).alias("place"))
               .join(best_sellers, "place").select("last", "product_id", "share", F.lit(0).cast("long").alias("followed")))
    steps = F.arrays_zip(F.expr("slice(bought, 1, size(bought) - 1)").alias("last"), F.expr("slice(bought, 2, size(bought))").alias("product_id"))
    followed = (histories.where(F.size("bought") > 1).select(F.explode(steps).alias("step")).select("step.*")
                .groupBy("last", "product_id").agg(F.count("*").alias("followed"))
                .join(share, "product_id").select("last", "product_id", "share", "followed"))
    offers = popular.unionByName(followed).groupBy("last", "product_id").agg(F.max("share").alias("share"), F.max("followed").alias("followed"))
    ranked = offers.groupBy("last").agg(*(
        F.array_sort(F.collect_list(F.struct((-F.col("share") - w * F.col("followed")).alias("key"), "product_id")))["product_id"].alias(f"all_{i}")
        for i, w in enumerate(weights)))
    return (ranked.join(wanted.withColumnRenamed("last", "product"), F.col("last").eqNullSafe(F.col("product")))
            .select("last", *(F.slice(f"all_{i}", F.lit(1), F.col("length")).alias(f"next_{i}") for i in range(len(weights)))))


def suggestions(histories: DataFrame, ranked: DataFrame, top: int) -> DataFrame:
    """The histories with the ``top`` products of each ranking that the person has not bought."""
    lists = [c for c in ranked.columns if c != "last"]
    return (histories.join(ranked, last_bought().eqNullSafe(F.col("last")))
            .withColumns({c: F.slice(F.array_except(c, "bought"), 1, top) for c in lists}).drop("last"))


def hidden_purchase_test(histories: DataFrame, weights: Sequence[float] = WEIGHTS, top: int = 10) -> DataFrame:
    """How often each weight finds a person's last purchase from those before it.

    One row per weight.  ``choice_hits`` counts the half of the people by which a weight may be chosen,
    ``test_hits`` the other half, which tells how good the choice is; ``choice_people`` and
    ``test_people`` are their numbers."""
    several = F.size("bought") > 1
    before = stored(histories.select(
        F.when(several, F.expr("slice(bought, 1, size(bought) - 1)")).otherwise(F.col("bought")).alias("bought"),
        F.when(several, last_bought()).alias("hidden"),
        (F.xxhash64("customer_unique_id") % 2 == 0).alias("choice")), "hidden-purchases")
    tested = suggestions(before.where("hidden IS NOT NULL"), rankings(before, weights, top), top)
    found = tested.select("choice", F.posexplode(F.array(*(F.array_contains(f"next_{i}", F.col("hidden")) for i in range(len(weights))))).alias("i", "hit"))
    counts = found.groupBy("i").agg(*(
        F.count_if(condition).alias(name) for name, condition in {
            "choice_people": F.col("choice"), "choice_hits": F.col("choice") & F.col("hit"),
            "test_people": ~F.col("choice"), "test_hits": ~F.col("choice") & F.col("hit")}.items()))
    return counts.select(F.element_at(F.array(*map(F.lit, weights)), F.col("i") + 1).alias("weight"),
                         "choice_people", "choice_hits", "test_people", "test_hits")


def best_weight(test: DataFrame) -> float:
    """The weight with most hits among the people of the choice; the smallest of equals, 0 without any."""
    best = test.orderBy(F.desc("choice_hits"), "weight").first()
    return best.weight if best else 0.0


def product_recommendations(histories: DataFrame, weight: float, top: int = 10) -> DataFrame:
    """``top`` products for everyone who has ordered, none of which they have bought, best first.

    People who have bought nearly the whole range get fewer."""
    offered = suggestions(histories, rankings(histories, [weight], top), top)
    return (offered.select("customer_unique_id", F.posexplode("next_0").alias("place", "product_id"))
            .select("customer_unique_id", (F.col("place") + 1).alias("rank"), "product_id"))
