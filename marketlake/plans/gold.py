"""Gold layer: the sales fact, four dimensions and three summary marts.

Join plan.  Orders and customers are both large and grow together, so their
join is a shuffle join at order grain, done before order lines are attached;
the wide line-grain rows are shuffled only once, on order_id.  Products are a
fixed catalogue; Spark broadcasts them when its size check
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution) allows, and falls back to a shuffle join otherwise.  Marts
aggregate the large side to the join key before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import calendar_days, money_sum
from marketlake.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

FACT_SALES_COLUMNS = [
    "customer_id", "product_id", "order_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "delivery_time_days", "order_item_id", "seller_id",
    "shipping_limit_date", "price", "freight_value", "product_category_name",
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "total_price",
]

FACT_ORDER_ITEMS_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_unique_id", "customer_zip_code_prefix",
    "customer_city", "customer_state", "product_category_name", "product_name_lenght",
    "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm", "delivery_time_days",
]


def delivery_time_days() -> F.Column:
    """Calendar days from purchase to delivery to the customer."""
    return calendar_days("order_delivered_customer_date", "order_purchase_timestamp")


def line_total() -> F.Column:
    """Price plus freight; NULL when either is NULL."""
    return (F.col("price") + F.col("freight_value")).cast("double")


def orders_with_delivery_days(orders: DataFrame) -> DataFrame:
    return orders.select(*ORDERS.columns).withColumn("delivery_time_days", delivery_time_days())


def with_lines(orders: DataFrame, order_ids: DataFrame, items: DataFrame) -> DataFrame:
    """Orders left-joined to their lines on order_id, written so that a hot
    order cannot pin one task: every order without lines first gets one line of
    NULLs, so that an inner join, whose skewed partitions adaptive execution
    splits on either side, keeps all orders.  ``order_ids`` holds the ids of
    ``orders``, read without what is joined to them.  Lines of unknown orders
    are dropped."""
    lines = items.select(*ORDER_ITEMS.columns).where(F.col("order_id").isNotNull())
    empty = order_ids.select("order_id").distinct().join(
        lines.select("order_id").distinct(), "order_id", "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name)
               for f in ORDER_ITEMS.schema.fields if f.name != "order_id"]
    lines = (lines.unionByName(empty.select("order_id", *padding))
             .withColumnRenamed("order_id", "line_order_id"))
    return (orders.join(lines, F.col("order_id").eqNullSafe(F.col("line_order_id")))
            .drop("line_order_id"))


def customer_order_lines(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with their customer (joined at order grain) and then their
    lines: the fact without product attributes."""
    orders_customers = (orders_with_delivery_days(orders)
                        .join(customers.select(*CUSTOMERS.columns), "customer_id", "left"))
    return with_lines(orders_customers, orders, items).withColumn("total_price", line_total())


def fact_sales(orders: DataFrame, items: DataFrame, products: DataFrame,
               customers: DataFrame) -> DataFrame:
    """The gold fact: orders left-joined to their lines, the line's product and
    the order's customer (inputs are silver tables)."""
    product_cols = [c for c in PRODUCTS.columns if c != "product_id"]
    return (customer_order_lines(orders, items, customers)
            .join(products.select("product_id", *product_cols), "product_id", "left")
            .select(*FACT_SALES_COLUMNS))


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Every order line with its order, the order's customer and the product;
    lines of unknown orders are kept, orders without lines are absent."""
    orders_customers = (orders_with_delivery_days(orders)
                        .join(customers.select(*CUSTOMERS.columns), "customer_id", "left"))
    return (items.select(*ORDER_ITEMS.columns)
            .join(orders_customers, "order_id", "left")
            .join(products.select(*PRODUCTS.columns), "product_id", "left")
            .select(*FACT_ORDER_ITEMS_COLUMNS))


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_unique_id", "customer_city",
                            "customer_state", "customer_zip_code_prefix")


def dim_products(products: DataFrame) -> DataFrame:
    """From silver products, so categories and measures are already filled."""
    return products.select("product_id", "product_category_name", "product_weight_g",
                           "product_length_cm", "product_height_cm", "product_width_cm",
                           "product_photos_qty")


def dim_reviews(reviews: DataFrame) -> DataFrame:
    """From silver reviews; a score of at least 4 is positive."""
    return reviews.select("review_id", "order_id", "review_score",
                          (F.col("review_score") >= 4).alias("is_positive"),
                          "review_creation_date")


def dim_time(orders: DataFrame) -> DataFrame:
    """One row per order: the purchase's calendar date and its parts."""
    d = F.to_date("order_purchase_timestamp")
    return orders.select("order_id", d.alias("order_date"), F.year(d).alias("year"),
                         F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def customer_mart(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Summed delivery days per customer at order grain (inner join)."""
    per_customer = (orders_with_delivery_days(orders)
                    .groupBy("customer_id")
                    .agg(F.sum("delivery_time_days").cast("long").alias("total_delivery_days")))
    return (per_customer
            .join(customers.select("customer_id", "customer_city", "customer_state"), "customer_id")
            .select("customer_id", "customer_city", "customer_state", "total_delivery_days"))


def review_mart(dim_reviews_df: DataFrame) -> DataFrame:
    """Summed score per order and positivity; one order can give two rows."""
    return (dim_reviews_df.groupBy("order_id", "is_positive")
            .agg(F.sum("review_score").cast("long").alias("total_score")))


def product_mart(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue (price only) and freight per product; lines are summed per
    product before the join, so the join sees one row per product."""
    per_product = (items.groupBy("product_id")
                   .agg(money_sum("price").alias("total_revenue"),
                        money_sum("freight_value").alias("total_freight")))
    return (per_product
            .join(products.select("product_id", "product_category_name"), "product_id")
            .select("product_id", "product_category_name", "total_revenue", "total_freight"))


def gold_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five stored gold tables from the silver tables."""
    return {
        "fact_sales": fact_sales(silver["orders"], silver["order_items"], silver["products"],
                                 silver["customers"]),
        "dim_customers": dim_customers(silver["customers"]),
        "dim_products": dim_products(silver["products"]),
        "dim_reviews": dim_reviews(silver["reviews"]),
        "dim_time": dim_time(silver["orders"]),
    }


# DuckDB statements of the gold tables over the raw source tables (views
# customers, shop_orders, order_items, reviews, products), used by the tests.
_DAYS_SQL = ("CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), "
             "CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER)")

SILVER_PRODUCTS_VIEW_SQL = """
(SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
  coalesce(product_name_lenght, 0) AS product_name_lenght,
  coalesce(product_description_lenght, 0) AS product_description_lenght,
  coalesce(product_photos_qty, 0) AS product_photos_qty,
  coalesce(product_weight_g, 0) AS product_weight_g,
  coalesce(product_length_cm, 0) AS product_length_cm,
  coalesce(product_height_cm, 0) AS product_height_cm,
  coalesce(product_width_cm, 0) AS product_width_cm
 FROM products)"""

FACT_SALES_SQL = f"""
SELECT o.customer_id, i.product_id, o.order_id, o.order_status, o.order_purchase_timestamp,
  o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
  o.order_estimated_delivery_date, {_DAYS_SQL} AS delivery_time_days,
  i.order_item_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
  p.product_category_name, p.product_name_lenght, p.product_description_lenght,
  p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
  p.product_width_cm, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
  c.customer_state, CAST(i.price + i.freight_value AS DOUBLE) AS total_price
FROM shop_orders o
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN {SILVER_PRODUCTS_VIEW_SQL} p ON p.product_id = i.product_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
  i.freight_value, o.customer_id, o.order_status, o.order_purchase_timestamp,
  o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
  o.order_estimated_delivery_date, c.customer_unique_id, c.customer_zip_code_prefix,
  c.customer_city, c.customer_state, p.product_category_name, p.product_name_lenght,
  p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
  p.product_length_cm, p.product_height_cm, p.product_width_cm, {_DAYS_SQL} AS delivery_time_days
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN {SILVER_PRODUCTS_VIEW_SQL} p ON p.product_id = i.product_id
"""

DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix
FROM customers
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name, product_weight_g, product_length_cm,
  product_height_cm, product_width_cm, product_photos_qty
FROM {SILVER_PRODUCTS_VIEW_SQL} p
"""

DIM_TIME_SQL = """
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS order_date,
  CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
  CAST(day(order_purchase_timestamp) AS INTEGER) AS day
FROM shop_orders
"""

CUSTOMER_MART_SQL = f"""
SELECT o.customer_id, c.customer_city, c.customer_state,
  CAST(sum({_DAYS_SQL}) AS BIGINT) AS total_delivery_days
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY o.customer_id, c.customer_city, c.customer_state
"""

PRODUCT_MART_SQL = f"""
SELECT i.product_id, p.product_category_name,
  CAST(sum(i.price) AS DOUBLE) AS total_revenue, CAST(sum(i.freight_value) AS DOUBLE) AS total_freight
FROM order_items i JOIN {SILVER_PRODUCTS_VIEW_SQL} p ON p.product_id = i.product_id
GROUP BY i.product_id, p.product_category_name
"""


def dim_reviews_sql(silver_reviews_sql: str) -> str:
    """DuckDB statement of dim_reviews over a silver reviews statement."""
    return f"""
SELECT review_id, order_id, review_score, review_score >= 4 AS is_positive, review_creation_date
FROM ({silver_reviews_sql}) r
"""


def review_mart_sql(silver_reviews_sql: str) -> str:
    return f"""
SELECT order_id, review_score >= 4 AS is_positive, CAST(sum(review_score) AS BIGINT) AS total_score
FROM ({silver_reviews_sql}) r
GROUP BY order_id, review_score >= 4
"""
