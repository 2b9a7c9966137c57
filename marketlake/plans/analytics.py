"""Business queries over the gold and silver tables.

The first four are the warehouse's published questions: monthly revenue,
delivery time by state, satisfaction by category and the top cities.  The
rest answer related questions on delivery, ordering and reviewing behaviour.

Each takes DataFrames, not table names, so the same code runs over lazily
built gold tables or over tables published in the catalog.  Where a join
would multiply rows (lines times reviews) or repeat a large side, the large
side is first aggregated to the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import money_sum, percent_half_up
from marketlake.plans.gold import (
    DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, DIM_TIME_SQL, FACT_SALES_SQL, SILVER_PRODUCTS_VIEW_SQL,
    dim_reviews_sql, orders_with_delivery_days,
)
from marketlake.plans.silver import SILVER_REVIEWS_SQL


def monthly_revenue(fact: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """Revenue (price plus freight) per purchase year and month, in date order.

    ``fact`` needs order_id, price and freight_value (fact_sales or its
    order-line core); dim_time has one row per order, so the join keeps the
    fact's grain.  Orders without purchase time form a NULL group.
    """
    return (fact.select("order_id", (F.col("price") + F.col("freight_value")).alias("line_total"))
            .join(dim_time_df.select("order_id", "year", "month"), "order_id")
            .groupBy("year", "month")
            .agg(money_sum("line_total").alias("monthly_revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def monthly_revenue_from_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``monthly_revenue`` computed straight from silver orders and lines.

    Lines are summed per order first (combined map-side, then one shuffle on
    order_id), and the per-order totals join the orders on the same key, so
    orders are scanned and shuffled once.  Orders without lines keep their
    month with a NULL total; the result equals the fact-and-dim_time form
    because dim_time has one row per order.
    """
    ts = F.col("order_purchase_timestamp")
    per_order = (items.select("order_id", (F.col("price") + F.col("freight_value")).alias("t"))
                 .groupBy("order_id").agg(F.sum("t").alias("t")))
    return (orders.select("order_id", F.year(ts).alias("year"), F.month(ts).alias("month"))
            .join(per_order, "order_id", "left")
            .groupBy("year", "month")
            .agg(money_sum("t").alias("monthly_revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def delivery_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean delivery days per customer state, fastest first.

    An order weighs as much as it has lines, and one without lines as much as
    one line.  Lines are counted per order before the join, so orders meet
    their customers once and no line is shuffled.
    """
    per_order = items.groupBy("order_id").agg(F.count("*").alias("lines"))
    lines = F.coalesce("lines", F.lit(1))
    return (orders_with_delivery_days(orders)
            .where(F.col("delivery_time_days").isNotNull())
            .select("order_id", "customer_id", "delivery_time_days")
            .join(per_order, "order_id", "left")
            .select("customer_id", lines.alias("lines"), (F.col("delivery_time_days") * lines).alias("days"))
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .groupBy("customer_state")
            .agg((F.sum("days").cast("double") / F.sum("lines").cast("double")).alias("avg_delivery_days"))
            .orderBy(F.col("avg_delivery_days").asc(), F.col("customer_state").asc_nulls_last()))


def satisfaction_by_category(orders: DataFrame, items: DataFrame, dim_products_df: DataFrame,
                             dim_reviews_df: DataFrame) -> DataFrame:
    """Share of positive (line, review) pairs per product category.

    Every line of a known order pairs with every review of the order.  The pairs
    are not produced: lines are counted per order and product and reviews per
    order, and the counts are multiplied.  An order of any size is then at most
    one row per product.
    """
    lines = items.groupBy("order_id", "product_id").agg(F.count("*").alias("lines"))
    per_order = (dim_reviews_df.groupBy("order_id")
                 .agg(F.count("*").alias("n_reviews"),
                      F.count_if(F.col("is_positive")).alias("n_positive")))
    return (lines.join(orders.select("order_id").join(per_order, "order_id"), "order_id")
            .join(dim_products_df.select("product_id", "product_category_name"), "product_id")
            .groupBy("product_category_name")
            .agg(F.sum(F.col("lines") * F.col("n_reviews")).alias("total_reviews"),
                 F.sum(F.col("lines") * F.col("n_positive")).alias("positive_reviews"))
            .withColumn("satisfaction_pct", percent_half_up("positive_reviews", "total_reviews"))
            .orderBy(F.col("satisfaction_pct").desc(), F.col("product_category_name").asc_nulls_last()))


def top_cities(orders: DataFrame, items: DataFrame, dim_customers_df: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the highest revenue (price plus freight).

    Cities are grouped by name as stored, so namesakes in different states
    merge.  Revenue is summed per order and then per customer before each join.
    Ties are broken by city name.
    """
    per_order = (items.select("order_id", (F.col("price") + F.col("freight_value")).alias("t"))
                 .groupBy("order_id").agg(F.sum("t").alias("t")))
    per_customer = (orders.select("order_id", "customer_id").join(per_order, "order_id", "left")
                    .groupBy("customer_id").agg(F.sum("t").alias("t")))
    return (per_customer.join(dim_customers_df.select("customer_id", "customer_city"), "customer_id")
            .groupBy("customer_city")
            .agg(money_sum("t").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_city").asc_nulls_last())
            .limit(k))


def seller_revenue_ranking(items: DataFrame, k: int = 20) -> DataFrame:
    """The k best-ranked sellers by line revenue (price only).

    Lines are summed per seller with a map-side partial aggregate, so a seller
    holding a large share of the lines costs no more than others.  Only the k
    first sellers leave the distributed top-k; every seller with a greater
    revenue than one of them is among them, so their rank (1 + the number of
    sellers with greater revenue, ties shared, NULL last) is exact.
    """
    per_seller = (items.groupBy("seller_id")
                  .agg(F.count("*").alias("order_lines"), F.sum("price").alias("revenue_exact")))
    order = [F.col("revenue_exact").desc_nulls_last(), F.col("seller_id").asc_nulls_last()]
    top = per_seller.orderBy(*order).limit(k)
    rank_window = Window.orderBy(F.col("revenue_exact").desc_nulls_last())
    return (top.withColumn("seller_rank", F.rank().over(rank_window).cast("int"))
            .select("seller_id", "order_lines", F.col("revenue_exact").cast("double").alias("revenue"),
                    "seller_rank")
            .orderBy("seller_rank", F.col("seller_id").asc_nulls_last()))


def late_delivery_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per customer state and the share delivered after the
    promised calendar day."""
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return (orders.where(F.col("order_delivered_customer_date").isNotNull())
            .select("customer_id", F.coalesce(late, F.lit(False)).alias("late"))
            .join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(F.count("*").alias("delivered_orders"), F.count_if("late").alias("late_orders"))
            .withColumn("late_pct", percent_half_up("late_orders", "delivered_orders")))


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase year, month and status as stored."""
    ts = F.col("order_purchase_timestamp")
    return (orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "order_status")
            .agg(F.count("*").alias("orders")))


def known_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known orders with the order's purchase time and the product's category."""
    return (items.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
            .join(products.select("product_id", "product_category_name"), "product_id", "left"))


def category_revenue_monthly(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and line count per purchase month and product category, over
    the fact rows that carry an order line (lines of known orders)."""
    ts = F.col("order_purchase_timestamp")
    return (items.select("order_id", "product_id", (F.col("price") + F.col("freight_value")).alias("t"))
            .join(orders.select("order_id", F.year(ts).alias("year"), F.month(ts).alias("month")),
                  "order_id")
            .join(products.select("product_id", "product_category_name"), "product_id", "left")
            .groupBy("year", "month", "product_category_name")
            .agg(F.count("*").alias("lines"), money_sum("t").alias("revenue")))


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) with more than one order across their
    customer ids, with first and last purchase."""
    ts = F.col("order_purchase_timestamp")
    return (orders.select("customer_id", ts)
            .join(customers.select("customer_id", "customer_unique_id")
                  .where(F.col("customer_unique_id").isNotNull()), "customer_id")
            .groupBy("customer_unique_id")
            .agg(F.count("*").alias("orders"), F.min(ts).alias("first_purchase"),
                 F.max(ts).alias("last_purchase"))
            .where(F.col("orders") > 1))


def delivered_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with delivery days, inner-joined to their customer's state."""
    return (orders_with_delivery_days(orders)
            .where(F.col("delivery_time_days").isNotNull())
            .select("customer_id", "delivery_time_days")
            .join(customers.select("customer_id", "customer_state"), "customer_id"))


def delivery_days_median_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of delivery days per state, at order
    grain, interpolated linearly between closest ranks.

    Spark's exact percentile keeps a count per distinct value, and delivery
    days take few distinct values, so even a very large state stays small.
    """
    p = F.percentile("delivery_time_days", [0.5, 0.9])
    return (delivered_by_state(orders, customers)
            .groupBy("customer_state")
            .agg(F.count("*").alias("orders"), p.alias("p"))
            .select("customer_state", "orders", F.col("p")[0].alias("median_days"),
                    F.col("p")[1].alias("p90_days")))


def review_answer_hours_by_score(silver_reviews_df: DataFrame) -> DataFrame:
    """Reviews per score, how many have both dates, and the mean hours from
    creation to answer (summed exactly in microseconds)."""
    both = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    micros = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"),
                              F.col("review_answer_timestamp"))
    return (silver_reviews_df.groupBy("review_score")
            .agg(F.count("*").alias("reviews"), F.count_if(both).alias("answered"),
                 F.sum(micros.cast("decimal(20,0)")).alias("_us"))
            .select("review_score", "reviews", "answered",
                    F.when(F.col("answered") > 0,
                           F.col("_us").cast("double") / F.col("answered") / F.lit(3.6e9))
                    .alias("avg_answer_hours")))


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have each number of lines, 0 included; lines of unknown
    orders do not count."""
    per_order = items.groupBy("order_id").agg(F.count("*").alias("n"))
    return (orders.select("order_id").join(per_order, "order_id", "left")
            .select(F.coalesce("n", F.lit(0)).cast("long").alias("lines"))
            .groupBy("lines").agg(F.count("*").alias("orders")))


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller (NULL a group), over its lines of known orders: lines,
    delivered lines, lines delivered after the promised calendar day, that
    share as a half-up percentage, and mean delivery days of delivered lines.

    Line grain: the aggregate combines map-side, so a seller holding a third
    of all lines is reduced before the shuffle.
    """
    delivered = F.col("delivery_time_days").isNotNull()
    late = delivered & (F.to_date("order_delivered_customer_date")
                        > F.to_date("order_estimated_delivery_date"))
    return (items.select("order_id", "seller_id")
            .join(orders_with_delivery_days(orders).select(
                "order_id", "delivery_time_days", "order_delivered_customer_date",
                "order_estimated_delivery_date"), "order_id")
            .groupBy("seller_id")
            .agg(F.count("*").alias("lines"), F.count_if(delivered).alias("delivered_lines"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
                 F.avg("delivery_time_days").alias("avg_delivery_days"))
            .withColumn("late_pct", percent_half_up("late_lines", "delivered_lines"))
            .select("seller_id", "lines", "delivered_lines", "late_lines", "late_pct",
                    "avg_delivery_days"))


def review_delay_by_state(silver_reviews_df: DataFrame, orders: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Per customer state, reviews of its delivered orders and the mean
    calendar days from delivery to the review's creation (negative when the
    review came first), over reviews with a creation date."""
    days = F.datediff(F.to_date("review_creation_date"), F.to_date("order_delivered_customer_date"))
    return (silver_reviews_df.select("order_id", "review_creation_date")
            .join(orders.where(F.col("order_delivered_customer_date").isNotNull())
                  .select("order_id", "customer_id", "order_delivered_customer_date"), "order_id")
            .join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(F.count("*").alias("reviews"), F.count(days).alias("dated_reviews"),
                 F.avg(days).alias("avg_days_to_review")))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People (customer_unique_id) grouped by the month of their first
    purchase; for each later month offset, how many of them ordered in that
    month and their share of the cohort (half-up percentage).

    Orders are first reduced to distinct (person, month) pairs, combined
    map-side, so a person with very many orders adds at most one row per
    month before the join to the person's first month.
    """
    ts = F.col("order_purchase_timestamp")
    months = (orders.where(ts.isNotNull())
              .select("customer_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("m"))
              .join(customers.where(F.col("customer_unique_id").isNotNull())
                    .select("customer_id", "customer_unique_id"), "customer_id")
              .select("customer_unique_id", "m").distinct())
    first = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active = (months.join(first, "customer_unique_id")
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .agg(F.count("*").alias("people")))
    return (active.join(sizes, "cohort")
            .select((F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
                    (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int").alias("months_since"),
                    "cohort_size", "people",
                    percent_half_up("people", "cohort_size").alias("retention_pct")))


# DuckDB statements of the queries over the raw source tables, used by the
# tests as an independent statement of each query's result.
_DAYS = ("date_diff('day', CAST(o.order_purchase_timestamp AS DATE), "
         "CAST(o.order_delivered_customer_date AS DATE))")
_YEAR = "CAST(year(o.order_purchase_timestamp) AS INTEGER)"
_MONTH = "CAST(month(o.order_purchase_timestamp) AS INTEGER)"

MONTHLY_REVENUE_SQL = f"""
SELECT t.year, t.month, CAST(sum(f.price + f.freight_value) AS DOUBLE) AS monthly_revenue
FROM ({FACT_SALES_SQL}) f JOIN ({DIM_TIME_SQL}) t ON t.order_id = f.order_id
GROUP BY t.year, t.month
ORDER BY t.year NULLS LAST, t.month NULLS LAST
"""

DELIVERY_BY_STATE_SQL = f"""
SELECT customer_state, avg(delivery_time_days) AS avg_delivery_days
FROM ({FACT_SALES_SQL}) f
WHERE delivery_time_days IS NOT NULL
GROUP BY customer_state
ORDER BY avg_delivery_days, customer_state NULLS LAST
"""

SATISFACTION_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, count(*) AS total_reviews,
  count(*) FILTER (WHERE r.is_positive) AS positive_reviews,
  CAST(round(count(*) FILTER (WHERE r.is_positive) * 100.0 / count(*), 2) AS DOUBLE) AS satisfaction_pct
FROM ({FACT_SALES_SQL}) f
JOIN ({DIM_PRODUCTS_SQL}) p ON p.product_id = f.product_id
JOIN ({dim_reviews_sql(SILVER_REVIEWS_SQL)}) r ON r.order_id = f.order_id
GROUP BY p.product_category_name
ORDER BY satisfaction_pct DESC, p.product_category_name NULLS LAST
"""

TOP_CITIES_SQL = f"""
SELECT c.customer_city, CAST(sum(f.price + f.freight_value) AS DOUBLE) AS total_revenue
FROM ({FACT_SALES_SQL}) f JOIN ({DIM_CUSTOMERS_SQL}) c ON c.customer_id = f.customer_id
GROUP BY c.customer_city
ORDER BY total_revenue DESC NULLS LAST, c.customer_city NULLS LAST
LIMIT 10
"""

SELLER_REVENUE_RANKING_SQL = """
SELECT seller_id, order_lines, CAST(revenue AS DOUBLE) AS revenue, seller_rank FROM (
  SELECT seller_id, count(*) AS order_lines, sum(price) AS revenue,
    CAST(rank() OVER (ORDER BY sum(price) DESC NULLS LAST) AS INTEGER) AS seller_rank
  FROM order_items GROUP BY seller_id) s
ORDER BY seller_rank, seller_id NULLS LAST
LIMIT 20
"""

LATE_DELIVERY_RATE_BY_STATE_SQL = """
SELECT customer_state, delivered_orders, late_orders,
  CAST(round(late_orders * 100.0 / delivered_orders, 2) AS DOUBLE) AS late_pct
FROM (
  SELECT c.customer_state, count(*) AS delivered_orders,
    count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                           > CAST(o.order_estimated_delivery_date AS DATE)) AS late_orders
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL
  GROUP BY c.customer_state) s
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, o.order_status, count(*) AS orders
FROM shop_orders o GROUP BY 1, 2, 3
"""

CATEGORY_REVENUE_MONTHLY_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, p.product_category_name, count(*) AS lines,
  CAST(sum(i.price + i.freight_value) AS DOUBLE) AS revenue
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN {SILVER_PRODUCTS_VIEW_SQL} p ON p.product_id = i.product_id
GROUP BY 1, 2, 3
"""

REPEAT_CUSTOMERS_SQL = """
SELECT c.customer_unique_id, count(*) AS orders, min(o.order_purchase_timestamp) AS first_purchase,
  max(o.order_purchase_timestamp) AS last_purchase
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY c.customer_unique_id HAVING count(*) > 1
"""

# Linear interpolation between closest ranks at position p * (n - 1).
_INTERPOLATE = """CASE WHEN floor({pos}) = ceil({pos}) OR vs[CAST(floor({pos}) AS BIGINT) + 1] = vs[CAST(ceil({pos}) AS BIGINT) + 1]
  THEN CAST(vs[CAST(floor({pos}) AS BIGINT) + 1] AS DOUBLE)
  ELSE (ceil({pos}) - {pos}) * vs[CAST(floor({pos}) AS BIGINT) + 1]
       + ({pos} - floor({pos})) * vs[CAST(ceil({pos}) AS BIGINT) + 1] END"""

DELIVERY_DAYS_MEDIAN_BY_STATE_SQL = f"""
SELECT customer_state, n AS orders,
  {_INTERPOLATE.format(pos="p50")} AS median_days,
  {_INTERPOLATE.format(pos="p90")} AS p90_days
FROM (
  SELECT c.customer_state, count(*) AS n, list_sort(list(d)) AS vs,
    CAST(count(*) - 1 AS DOUBLE) * CAST(0.5 AS DOUBLE) AS p50,
    CAST(count(*) - 1 AS DOUBLE) * CAST(0.9 AS DOUBLE) AS p90
  FROM (SELECT o.customer_id, {_DAYS} AS d FROM shop_orders o) o
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE d IS NOT NULL
  GROUP BY c.customer_state) s
"""

REVIEW_ANSWER_HOURS_BY_SCORE_SQL = f"""
SELECT review_score, count(*) AS reviews, count(h) AS answered,
  CAST(sum(h) AS DOUBLE) / count(h) / 3.6e9 AS avg_answer_hours
FROM (SELECT review_score, date_diff('microsecond', review_creation_date, review_answer_timestamp) AS h
      FROM ({SILVER_REVIEWS_SQL}) r) r
GROUP BY review_score
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(coalesce(n, 0) AS BIGINT) AS lines, count(*) AS orders
FROM shop_orders o LEFT JOIN (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id) i
  ON i.order_id = o.order_id
GROUP BY 1
"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
SELECT seller_id, lines, delivered_lines, late_lines,
  CASE WHEN delivered_lines > 0 THEN CAST(round(late_lines * 100.0 / delivered_lines, 2) AS DOUBLE) END AS late_pct,
  avg_delivery_days
FROM (
  SELECT i.seller_id, count(*) AS lines, count({_DAYS}) AS delivered_lines,
    count(*) FILTER (WHERE {_DAYS} IS NOT NULL AND CAST(o.order_delivered_customer_date AS DATE)
                           > CAST(o.order_estimated_delivery_date AS DATE)) AS late_lines,
    avg({_DAYS}) AS avg_delivery_days
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  GROUP BY i.seller_id) s
"""

REVIEW_DELAY_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS reviews, count(d) AS dated_reviews, avg(d) AS avg_days_to_review
FROM (SELECT r.order_id, date_diff('day', CAST(o.order_delivered_customer_date AS DATE),
                                   CAST(r.review_creation_date AS DATE)) AS d, o.customer_id
      FROM ({SILVER_REVIEWS_SQL}) r JOIN shop_orders o ON o.order_id = r.order_id
      WHERE o.order_delivered_customer_date IS NOT NULL) x
JOIN customers c ON c.customer_id = x.customer_id
GROUP BY c.customer_state
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT c.customer_unique_id AS p,
    year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS m
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
first AS (SELECT p, min(m) AS cohort FROM months GROUP BY p),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT CAST(a.cohort // 12 AS INTEGER) AS cohort_year, CAST(a.cohort % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(a.months_since AS INTEGER) AS months_since, s.cohort_size, a.people,
  CAST(round(a.people * 100.0 / s.cohort_size, 2) AS DOUBLE) AS retention_pct
FROM (SELECT f.cohort, m.m - f.cohort AS months_since, count(*) AS people
      FROM months m JOIN first f ON f.p = m.p GROUP BY 1, 2) a
JOIN sizes s ON s.cohort = a.cohort
"""
