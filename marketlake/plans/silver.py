"""Silver layer: audited, typed and cleaned copies of the five source tables.

Customers, orders and order lines pass through unchanged (NULL timestamps
are real order states, negative prices and repeated lines are reported by the
audits, not removed).  Reviews are typed, incomplete rows are dropped, one row
survives per review id and missing text is filled.  Products get 'unknown'
and 0 for missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import strict_timestamp, trimmed_int
from marketlake.operators.cleaning import coerce_types, deduplicate, drop_missing, fill_defaults
from marketlake.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS


def silver_customers(customers: DataFrame) -> DataFrame:
    """Customers unchanged under the declared schema."""
    return customers.select(*CUSTOMERS.columns)


def silver_orders(orders: DataFrame) -> DataFrame:
    """Orders unchanged: no status normalisation, NULL timestamps kept."""
    return orders.select(*ORDERS.columns)


def silver_order_items(items: DataFrame) -> DataFrame:
    """Order lines unchanged, repeats and negative prices included."""
    return items.select(*ORDER_ITEMS.columns)


def type_reviews(reviews: DataFrame) -> DataFrame:
    """Score as int (trimmed signed digits), dates as timestamps, else NULL."""
    return coerce_types(reviews.select(*REVIEWS.columns), {
        "review_score": trimmed_int,
        "review_creation_date": lambda c: strict_timestamp(c, allow_date=True),
        "review_answer_timestamp": lambda c: strict_timestamp(c, allow_date=True),
    })


def review_survivor_order() -> list:
    """Survivor order per review id: latest answer, then latest creation, then
    the smallest order id, score, title and message; NULL always loses."""
    return [
        F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("review_score").asc_nulls_last(),
        F.col("review_comment_title").asc_nulls_last(),
        F.col("review_comment_message").asc_nulls_last(),
    ]


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Typed reviews that have an id, an order and an integer score."""
    return drop_missing(type_reviews(reviews), REVIEWS.required)


def fill_review_text(reviews: DataFrame) -> DataFrame:
    return fill_defaults(reviews, REVIEWS.fills)


def silver_reviews(reviews: DataFrame, dedup: bool = True) -> DataFrame:
    """Typed, complete reviews, one per review id, with missing text filled.

    Incomplete rows are dropped before deduplication so that an invalid row
    never displaces a valid one.  ``dedup=False`` keeps repeated ids.
    """
    df = valid_reviews(reviews)
    if dedup:
        df = deduplicate(df, REVIEWS.key, review_survivor_order())
    return fill_review_text(df)


def silver_products(products: DataFrame) -> DataFrame:
    """Missing category becomes 'unknown', missing measures 0; idempotent."""
    return fill_defaults(products.select(*PRODUCTS.columns), PRODUCTS.fills)


def silver_tables(sources: dict[str, DataFrame], dedup_reviews: bool = True) -> dict[str, DataFrame]:
    """All five silver tables from the five source tables, keyed by name."""
    return {
        "customers": silver_customers(sources["customers"]),
        "orders": silver_orders(sources["orders"]),
        "order_items": silver_order_items(sources["order_items"]),
        "reviews": silver_reviews(sources["reviews"], dedup=dedup_reviews),
        "products": silver_products(sources["products"]),
    }


# DuckDB statements of the silver tables over the raw source tables, used by
# the tests as an independent statement of the cleaning rules.
VALID_REVIEWS_SQL = r"""
SELECT * FROM (
  SELECT review_id, order_id,
    CASE WHEN regexp_matches(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS INTEGER) END AS review_score,
    review_comment_title, review_comment_message,
    CASE WHEN regexp_matches(review_creation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
         THEN TRY_CAST(review_creation_date AS TIMESTAMP) END AS review_creation_date,
    CASE WHEN regexp_matches(review_answer_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
         THEN TRY_CAST(review_answer_timestamp AS TIMESTAMP) END AS review_answer_timestamp
  FROM reviews) t
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
"""

SILVER_REVIEWS_NO_DEDUP_SQL = f"""
SELECT review_id, order_id, review_score,
  coalesce(review_comment_title, 'no title') AS review_comment_title,
  coalesce(review_comment_message, 'no comment') AS review_comment_message,
  review_creation_date, review_answer_timestamp
FROM ({VALID_REVIEWS_SQL}) v
"""

SILVER_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score,
  coalesce(review_comment_title, 'no title') AS review_comment_title,
  coalesce(review_comment_message, 'no comment') AS review_comment_message,
  review_creation_date, review_answer_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
    review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
    order_id ASC NULLS LAST, review_score ASC NULLS LAST,
    review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST) AS rn
  FROM ({VALID_REVIEWS_SQL}) v) r
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
  coalesce(product_name_lenght, 0) AS product_name_lenght,
  coalesce(product_description_lenght, 0) AS product_description_lenght,
  coalesce(product_photos_qty, 0) AS product_photos_qty,
  coalesce(product_weight_g, 0) AS product_weight_g,
  coalesce(product_length_cm, 0) AS product_length_cm,
  coalesce(product_height_cm, 0) AS product_height_cm,
  coalesce(product_width_cm, 0) AS product_width_cm
FROM products
"""

SILVER_CUSTOMERS_SQL = "SELECT * FROM customers"
SILVER_ORDERS_SQL = "SELECT * FROM shop_orders"
SILVER_ORDER_ITEMS_SQL = "SELECT * FROM order_items"
