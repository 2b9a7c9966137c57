"""Tables that dashboards read instead of the fact: people, sales with all subtotals, and open orders by day."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window, functions as F

from marketlake.plans.analytics import known_lines


def customer_profile(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """One row per person who has ordered: orders, spend, late deliveries, reviews and favourite category.

    Lines and reviews are summed per order before they meet, so each counts once.  An order then has
    one row for each category in it; its other figures stand on the first of them, which lets one pass
    over people and categories give both the sums and the favourite."""
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    owned = (orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("at"), late.alias("late"))
             .join(customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id"))
    lines = (items.join(products.select("product_id", "product_category_name"), "product_id", "left")
             .groupBy("order_id", "product_category_name").agg(F.count("*").alias("lines"), F.sum(F.col("price") + F.col("freight_value")).alias("spend"))
             .groupBy("order_id").agg(F.collect_list(F.struct("product_category_name", "lines", "spend")).alias("parts")))
    reviews = dim_reviews.groupBy("order_id").agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
    parts = (owned.join(lines, "order_id", "left").join(reviews, "order_id", "left")
             .select("*", F.posexplode_outer("parts").alias("place", "part")).withColumn("first", F.coalesce(F.col("place") == 0, F.lit(True))))
    once = lambda c: F.sum(F.when(F.col("first"), F.col(c)))
    by_category = parts.groupBy("customer_unique_id", F.col("part.product_category_name").alias("category")).agg(
        F.count_if("first").alias("orders"), F.min("at").alias("first_purchase"), F.max("at").alias("last_purchase"),
        F.sum("part.lines").alias("lines"), F.sum("part.spend").alias("spend"), F.count_if(F.col("first") & F.col("late")).alias("late"),
        once("reviews").alias("reviews"), once("score").alias("score"))
    favourite = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("lines")).alias("fewer"), "category")))
    return by_category.groupBy("customer_unique_id").agg(
        F.sum("orders").alias("orders"), F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("order_lines"), F.sum("spend").cast("double").alias("spend"), F.sum("late").alias("late_orders"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"), (F.sum("score") / F.sum("reviews")).alias("avg_score"),
        favourite["category"].alias("favourite_category"))


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by purchase month, customer state and product category, with every subtotal and the total.

    ``by_month``, ``by_state`` and ``by_category`` tell by what a row is split, so a NULL in a column
    that it is split by is a missing value.  Lines are summed per order and category first.  An order
    counts in splits without category only on its first category, and people are counted after
    their rows of a split have become one; so nothing has to be counted as distinct values."""
    per_order = (known_lines(orders, items, products)
                 .groupBy("order_id", "product_category_name").agg(F.count("*").alias("lines"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
                 .groupBy("order_id").agg(F.collect_list(F.struct("product_category_name", "lines", "revenue")).alias("parts")))
    at = F.col("order_purchase_timestamp")
    placed = (orders.select("order_id", "customer_id", F.year(at).alias("year"), F.month(at).alias("month"))
              .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left"))
    rows = (placed.join(per_order, "order_id").select("customer_unique_id", "year", "month", "customer_state", F.posexplode("parts").alias("place", "part"))
            .groupBy("customer_unique_id", "year", "month", "customer_state", "part.product_category_name")
            .agg(F.sum("part.lines").alias("lines"), F.sum("part.revenue").alias("revenue"), F.count("*").alias("baskets"), F.count_if(F.col("place") == 0).alias("orders")))
    splits = F.array(*(F.struct(*(F.lit(on).alias(name) for on, name in zip(flags, ("by_month", "by_state", "by_category"))))
                       for flags in product((False, True), repeat=3)))
    kept = lambda flag, c: F.when(F.col(f"split.{flag}"), F.col(c)).alias(c)
    key = ["by_month", "by_state", "by_category", "year", "month", "customer_state", "product_category_name"]
    split = (rows.withColumn("split", F.explode(splits))
             .select("split.*", kept("by_month", "year"), kept("by_month", "month"), kept("by_state", "customer_state"), kept("by_category", "product_category_name"),
                     "customer_unique_id", "lines", "revenue", F.when(F.col("split.by_category"), F.col("baskets")).otherwise(F.col("orders")).alias("orders")))
    return (split.groupBy(*key, "customer_unique_id").agg(*(F.sum(c).alias(c) for c in ("lines", "orders", "revenue")))
            .groupBy(*key).agg(F.sum("lines").alias("order_lines"), F.sum("orders").alias("orders"), F.count("customer_unique_id").alias("people"),
                               F.sum("revenue").cast("double").alias("revenue")))


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Orders that wait at each step of fulfilment at the end of every day, and how many of them are overdue.

    An order enters and leaves each state on a known day.  These changes are summed per day, and the running
    sum over the calendar gives the counts, however long orders wait.  Orders that ended without a
    delivery date are left out, since nothing tells when they ended."""
    ended = F.lower(F.trim("order_status")).isin("delivered", "canceled", "unavailable") & F.col("order_delivered_customer_date").isNull()
    never = F.lit("9999-12-31").cast("date")
    day = lambda c: F.coalesce(F.to_date(c), never)
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~F.coalesce(ended, F.lit(False))).select(
        F.to_date("order_purchase_timestamp").alias("placed"), day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("shipped"), day("order_delivered_customer_date").alias("arrived"),
        F.least(day("order_estimated_delivery_date"), F.date_sub(never, 1)).alias("promised"))
    periods = {"awaiting_approval": ("placed", F.least("arrived", "approved", "shipped")),
               "awaiting_carrier": (F.greatest("placed", "approved"), F.least("arrived", "shipped")),
               "in_transit": (F.greatest("placed", "shipped"), F.col("arrived")),
               "overdue": (F.greatest(F.col("placed"), F.date_add("promised", 1)), F.col("arrived"))}
    change = lambda at, name, n: F.struct(F.col(at).alias("day") if isinstance(at, str) else at.alias("day"), F.lit(name).alias("state"), F.lit(n).alias("n"))
    changes = [change("placed", "placed", 1)] + [
        F.when((F.col(start) if isinstance(start, str) else start) < end, change(at, name, n))
        for name, (start, end) in periods.items() for at, n in ((start, 1), (end, -1))]
    sums = (dated.select(F.explode(F.array_compact(F.array(*changes))).alias("change")).groupBy("change.day")
            .agg(*(F.sum(F.when(F.col("change.state") == name, F.col("change.n")).otherwise(0)).alias(name) for name in ("placed", *periods))))
    calendar = (dated.agg(F.min("placed").alias("start"), F.max("placed").alias("end")).where("start IS NOT NULL")
                .select(F.explode(F.sequence("start", "end")).alias("day")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)       # one row per calendar day
    return calendar.join(sums, "day", "left").select(
        "day", F.coalesce("placed", F.lit(0)).alias("placed"), *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in periods))


def customer_profile_sql(silver_reviews: str) -> str:
    return f"""
WITH own AS (SELECT customer_unique_id, o.* FROM shop_orders o JOIN customers USING (customer_id) WHERE customer_unique_id IS NOT NULL),
     lines AS (SELECT customer_unique_id, price + freight_value AS total,
                      CASE WHEN p.product_id IS NOT NULL THEN coalesce(product_category_name, 'unknown') END AS category
               FROM own JOIN order_items USING (order_id) LEFT JOIN products p USING (product_id)),
     spent AS (SELECT customer_unique_id, count(*) AS order_lines, sum(total)::DOUBLE AS spend FROM lines GROUP BY 1),
     liked AS (SELECT customer_unique_id, category, row_number() OVER (PARTITION BY customer_unique_id ORDER BY count(*) DESC, category) AS place
               FROM lines WHERE category IS NOT NULL GROUP BY 1, 2),
     said AS (SELECT customer_unique_id, count(*) AS reviews, avg(review_score) AS avg_score FROM own JOIN ({silver_reviews}) USING (order_id) GROUP BY 1)
SELECT customer_unique_id, count(*) AS orders, min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       coalesce(any_value(order_lines), 0) AS order_lines, any_value(spend) AS spend,
       count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE) AS late_orders,
       coalesce(any_value(reviews), 0) AS reviews, any_value(avg_score) AS avg_score, any_value(category) AS favourite_category
FROM own LEFT JOIN spent USING (customer_unique_id) LEFT JOIN said USING (customer_unique_id)
     LEFT JOIN (SELECT * FROM liked WHERE place = 1) USING (customer_unique_id) GROUP BY 1"""


SALES_CUBE_SQL = """
WITH sold AS (SELECT year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month, customer_state,
                     CASE WHEN p.product_id IS NOT NULL THEN coalesce(product_category_name, 'unknown') END AS product_category_name,
                     order_id, customer_unique_id, price + freight_value AS total
              FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN products p USING (product_id) LEFT JOIN customers USING (customer_id))
SELECT grouping(year) = 0 AS by_month, grouping(customer_state) = 0 AS by_state, grouping(product_category_name) = 0 AS by_category,
       year, month, customer_state, product_category_name, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS people, sum(total)::DOUBLE AS revenue
FROM sold GROUP BY CUBE ((year, month), customer_state, product_category_name)"""

DAILY_ORDER_BACKLOG_SQL = """
WITH counted AS (SELECT order_purchase_timestamp::DATE AS placed, order_approved_at::DATE AS approved, order_delivered_carrier_date::DATE AS shipped,
                        order_delivered_customer_date::DATE AS arrived, order_estimated_delivery_date::DATE AS promised
                 FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL AND NOT (order_delivered_customer_date IS NULL
                      AND coalesce(lower(trim(order_status)), '') IN ('delivered', 'canceled', 'unavailable'))),
     days AS (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS day FROM counted),
     states AS (SELECT day, placed = day AS is_new, arrived IS NULL OR arrived > day AS waits, coalesce(shipped <= day, false) AS shipped,
                       coalesce(approved <= day, false) AS approved, coalesce(promised < day, false) AS overdue
                FROM days JOIN counted ON placed <= day)
SELECT day, count(*) FILTER (is_new) AS placed, count(*) FILTER (waits AND NOT shipped AND NOT approved) AS awaiting_approval,
       count(*) FILTER (waits AND NOT shipped AND approved) AS awaiting_carrier, count(*) FILTER (waits AND shipped) AS in_transit,
       count(*) FILTER (waits AND overdue) AS overdue
FROM states GROUP BY day"""
