"""Analyses for merchandising and reporting: baskets, freight, lateness, people, cities and demand."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from marketlake.functions import calendar_days, money_sum, percent_half_up
from marketlake.plans.analytics import known_lines
from marketlake.session import stored

#: Characters that Unicode counts as white space.
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def category_basket_pairs(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product categories bought in one order, with support and lift.

    An order counts once for each set of categories it holds, however many lines it
    has.  Orders with the same set are counted together before pairs are
    formed, so that pairs arise per set and not per order.
    """
    per_order = (known_lines(orders, items.select("order_id", "product_id").distinct(), products)
                 .where("product_category_name IS NOT NULL")
                 .groupBy("order_id").agg(F.array_sort(F.collect_set("product_category_name")).alias("categories")))
    baskets = stored(per_order.groupBy("categories").agg(F.count("*").alias("n")), "baskets")
    single = baskets.select(F.explode("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    pairs = (baskets.select("categories", "n", F.posexplode("categories").alias("i", "category_a"))
             .select("n", "category_a", F.explode(F.slice("categories", F.col("i") + 2, F.size("categories"))).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("orders")))
    total = baskets.agg(F.sum("n").cast("double").alias("total"))
    share = lambda side: single.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"n_{side}"))
    return (pairs.join(share("a"), "category_a").join(share("b"), "category_b").join(F.broadcast(total))     # the total is one row
            .select("category_a", "category_b", "orders", (F.col("orders") / F.col("total")).alias("support"),
                    (F.col("orders") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def freight_share_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight as a share of revenue per purchase month and category, over lines whose total is known."""
    counted = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    at = F.col("order_purchase_timestamp")
    return (known_lines(orders, items, products)
            .groupBy(F.year(at).alias("year"), F.month(at).alias("month"), "product_category_name")
            .agg(money_sum(F.when(counted, F.col("freight_value"))).alias("freight"),
                 money_sum(F.when(counted, F.col("price") + F.col("freight_value"))).alias("revenue"))
            .withColumn("freight_share", F.when(F.col("revenue") != 0, F.col("freight") / F.col("revenue"))))


def review_score_by_lateness(orders: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Review scores by the calendar days between the promised and the actual delivery; early ones are negative."""
    late = orders.select("order_id", calendar_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_late"))
    return (dim_reviews.join(late.where("days_late IS NOT NULL"), "order_id").groupBy("days_late")
            .agg(F.count("*").alias("reviews"), F.avg("review_score").alias("avg_score"), F.count_if("is_positive").alias("_positive"))
            .withColumn("positive_pct", percent_half_up("_positive", "reviews")).drop("_positive"))


def fair_seller_ratings(orders: DataFrame, items: DataFrame, customers: DataFrame, dim_reviews: DataFrame, pull: float = 5.0) -> DataFrame:
    """Sellers by their mean score after allowing for the states of their customers.

    A score is the overall mean plus a number for the seller and one for the state.  All numbers together
    leave the smallest squared error, to which ``pull`` times their squares is added, so that sellers with few
    reviews stay near the mean.  A seller's number follows from those of the states, which leaves one equation
    for each state: only these come to the driver."""
    sold = items.where("seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    homes = orders.select("order_id", "customer_id").join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    cells = stored(dim_reviews.select("order_id", "review_score").join(sold, "order_id").join(homes, "order_id", "left")
                   .groupBy("seller_id", "customer_state").agg(F.count("*").alias("n"), F.sum("review_score").alias("score")), "seller-states")
    mean = cells.agg(F.sum("score") / F.sum("n")).first()[0] or 0.0
    over = F.col("score") - mean * F.col("n")
    sellers = cells.groupBy("seller_id").agg(F.sum("n").alias("reviews"), F.sum(over).alias("over"),
                                             F.collect_list(F.struct("customer_state", "n", over.alias("over"))).alias("states"))
    weight = F.col("a.n") / (F.col("reviews") + pull)
    own = sellers.select("*", F.explode("states").alias("a"))
    sums = own.groupBy("a.customer_state").agg(F.sum("a.n").alias("n"), F.sum(F.col("a.over") - weight * F.col("over")).alias("right")).collect()
    shared = own.select("a", weight.alias("w"), F.explode("states").alias("b")).groupBy(
        F.col("a.customer_state").alias("a"), F.col("b.customer_state").alias("b")).agg(F.sum(F.col("w") * F.col("b.n")).alias("n")).collect()
    place = {r.customer_state: i for i, r in enumerate(sums)}
    left = np.diag([r.n + pull for r in sums]) if sums else np.zeros((0, 0))
    for r in shared:
        left[place[r.a], place[r.b]] -= r.n
    numbers = np.linalg.solve(left, np.array([r.right for r in sums]))
    states = cells.sparkSession.createDataFrame([(s, float(numbers[i])) for s, i in place.items()], "state string, number double")
    adjusted = F.lit(mean) + F.sum(over - F.col("n") * F.col("number")) / (F.sum("n") + pull)
    return (cells.join(F.broadcast(states), F.col("customer_state").eqNullSafe(F.col("state")))           # one row for each state
            .groupBy("seller_id").agg(F.sum("n").alias("reviews"), (F.sum("score") / F.sum("n")).alias("avg_score"), adjusted.alias("adjusted_score")))


def category_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, weeks: int = 8,
                             spans: tuple[int, ...] = (4, 8, 13, 26)) -> DataFrame:
    """Order lines per category and week: the last ``weeks`` known ones and as many to come, each with a forecast.

    A forecast is the mean of the last weeks before it.  Over how many weeks is chosen by trying ``spans``
    on the ``weeks`` before those that are forecast, over all categories together.  The known weeks are
    forecast from what was known before them; ``backtest`` tells the error.
    """
    dated = (known_lines(orders, items, products).where("product_category_name IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
             .groupBy("product_category_name", F.to_date("order_purchase_timestamp").alias("day")).agg(F.count("*").alias("n")))
    dated = stored(dated, "daily-demand")                                # one row for each category and day
    last = dated.agg(F.max("day").alias("last"))
    # Week 0 ends on the last day; older weeks count down.
    weekly = (dated.join(F.broadcast(last)).groupBy("product_category_name", (-F.floor(F.datediff("last", "day") / 7)).cast("int").alias("week"))
              .agg(F.sum("n").alias("lines")))
    ends = {"tried": -2 * weeks, "known": -weeks, "coming": 0}           # the last week that each forecast may use
    mean = lambda end, span: (F.sum(F.when(F.col("week").between(end - span + 1, end), F.col("lines"))) / span)
    means = weekly.groupBy("product_category_name").agg(*(
        F.coalesce(mean(end, span), F.lit(0.0)).alias(f"{name}_{span}") for name, end in ends.items() for span in spans))
    grid = means.join(F.broadcast(last)).select("*", F.explode(F.sequence(F.lit(1 - 2 * weeks), F.lit(weeks))).alias("week"))
    rows = stored(grid.join(weekly, ["product_category_name", "week"], "left").withColumn(
        "lines", F.when(F.col("week") <= 0, F.coalesce("lines", F.lit(0)))), "demand")

    def best(name: str, first: int) -> int:
        """The span with the smallest error over the weeks from ``first`` on."""
        errors = rows.where(F.col("week").between(first, first + weeks - 1)).agg(
            *(F.sum(F.abs(F.col("lines") - F.col(f"{name}_{s}"))).alias(str(s)) for s in spans)).first()
        return min(spans, key=lambda s: errors[str(s)] or 0)

    known, coming = best("tried", 1 - 2 * weeks), best("known", 1 - weeks)
    return rows.where(F.col("week") > -weeks).select(
        "product_category_name", F.date_add("last", F.col("week") * 7 - 6).alias("week_start"), "lines",
        F.when(F.col("week") <= 0, F.col(f"known_{known}")).otherwise(F.col(f"coming_{coming}")).alias("forecast_lines"))


def backtest(forecast: DataFrame) -> DataFrame:
    """The lines and the summed absolute error of a forecast over its known weeks."""
    return forecast.where("lines IS NOT NULL").agg(
        F.sum("lines").alias("lines"), F.sum(F.abs(F.col("lines") - F.col("forecast_lines"))).alias("absolute_error"))


def tidied(name: str) -> str:
    """A name in lower case, with single blanks between its words."""
    return BLANKS.sub(" ", name).strip(" ").lower()


def unaccented(name: str) -> str:
    """A name without the marks that canonical decomposition splits off its letters."""
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")


def unify_city_names(customers: DataFrame) -> DataFrame:
    """Each stored spelling of a city with the commonest spelling of that city in its state.

    Only distinct names reach Python, with their counts."""
    @F.pandas_udf("tidy string, bare string, state string")
    def forms(state: pd.Series, city: pd.Series) -> pd.DataFrame:
        tidy = city.map(tidied)
        return pd.DataFrame({"tidy": tidy, "bare": tidy.map(unaccented), "state": state.map(lambda s: s if s is None else BLANKS.sub(" ", s).strip(" ").lower())})

    names = (customers.where("customer_city IS NOT NULL").groupBy("customer_state", "customer_city").agg(F.count("*").alias("customers")))
    named = stored(names.withColumn("form", forms("customer_state", "customer_city")).select("customer_state", "customer_city", "customers", "form.*"), "cities")
    spellings = named.groupBy("state", "bare", "tidy").agg(F.sum("customers").alias("n"))
    first = Window.partitionBy("state", "bare").orderBy(F.desc("n"), "tidy")
    chosen = spellings.withColumn("rank", F.row_number().over(first)).where("rank = 1").select(F.col("state").alias("of"), "bare", F.col("tidy").alias("city"))
    return named.join(chosen, ["bare"]).where(F.col("state").eqNullSafe(F.col("of"))).select("customer_state", "customer_city", "city", "customers")


CATEGORY_BASKET_PAIRS_SQL = """
WITH held AS (SELECT DISTINCT i.order_id, coalesce(p.product_category_name, 'unknown') AS category
              FROM order_items i JOIN shop_orders USING (order_id) JOIN products p USING (product_id)),
     alone AS (SELECT category, count(*) AS n FROM held GROUP BY ALL),
     pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
               FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category GROUP BY ALL),
     baskets AS (SELECT count(DISTINCT order_id)::DOUBLE AS total FROM held)
SELECT category_a, category_b, orders, orders / total AS support, orders * total / (x.n::DOUBLE * y.n) AS lift
FROM pairs, baskets, alone x, alone y WHERE x.category = category_a AND y.category = category_b"""

FREIGHT_SHARE_BY_CATEGORY_SQL = """
SELECT year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month,
       CASE WHEN p.product_id IS NOT NULL THEN coalesce(product_category_name, 'unknown') END AS product_category_name,
       sum(CASE WHEN price IS NOT NULL THEN freight_value END)::DOUBLE AS freight, sum(price + freight_value)::DOUBLE AS revenue,
       CASE WHEN sum(price + freight_value) <> 0
            THEN sum(CASE WHEN price IS NOT NULL THEN freight_value END)::DOUBLE / sum(price + freight_value)::DOUBLE END AS freight_share
FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN products p USING (product_id) GROUP BY 1, 2, 3"""


def review_score_by_lateness_sql(silver_reviews: str) -> str:
    return f"""
SELECT date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE)::INT AS days_late,
       count(*) AS reviews, avg(review_score) AS avg_score,
       floor((count(*) FILTER (review_score >= 4) * 20000 + count(*)) / (2 * count(*))) / 100 AS positive_pct
FROM ({silver_reviews}) JOIN shop_orders USING (order_id)
WHERE order_estimated_delivery_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL GROUP BY 1"""
