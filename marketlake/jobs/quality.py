"""Audit jobs over the five source tables, as run before (and after) cleaning.

Tables are reported under their warehouse names: customers, orders,
order_items, reviews, products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import quality
from marketlake.plans import silver
from marketlake.specs import PRODUCT_MEASURES, PRODUCTS, REVIEWS, SOURCE_TABLES
from marketlake.sources.tables import SourceTables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def summary_stats_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric
    product columns."""
    return quality.summary_stats(SourceTables(spark, source_dir).products, list(PRODUCT_MEASURES))


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: repeated key values and the rows that carry them."""
    src = SourceTables(spark, source_dir)
    return _union([
        quality.duplicate_key_summary(getattr(src, name), spec.key)
        .select(F.lit(name).alias("table_name"), "duplicate_keys", "duplicate_rows")
        for name, spec in SOURCE_TABLES.items()])


def duplicate_review_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(SourceTables(spark, source_dir).reviews, REVIEWS.key)


def duplicate_item_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(SourceTables(spark, source_dir).order_items,
                                  SOURCE_TABLES["order_items"].key)


def duplicate_review_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_rows(SourceTables(spark, source_dir).reviews, REVIEWS.key)


def null_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return _union([quality.null_counts(getattr(src, name))
                   .select(F.lit(name).alias("table_name"), "column_name", "null_count")
                   for name in SOURCE_TABLES])


def null_nan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return _union([quality.null_nan_counts(getattr(src, name))
                   .select(F.lit(name).alias("table_name"), "column_name", "missing_count")
                   for name in SOURCE_TABLES])


def negative_price_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose price is below zero (reported, not removed)."""
    return quality.count_violations(SourceTables(spark, source_dir).order_items,
                                    F.col("price") < 0, "negative_price_lines")


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return quality.count_unmatched(src.orders, src.order_items, ["order_id"],
                                   "orders_without_items")


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, repeated keys and NULLs per column of reviews and products,
    before and after cleaning."""
    src = SourceTables(spark, source_dir)
    return quality.cleaning_audit({
        "reviews": (src.reviews, silver.silver_reviews(src.reviews), REVIEWS.key),
        "products": (src.products, silver.silver_products(src.products), PRODUCTS.key),
    })


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References that point at no row of the table they name."""
    src = SourceTables(spark, source_dir)
    return _union([
        quality.orphan_reference(src.order_items, "order_id", src.orders, "order_id",
                                 "order_items.order_id"),
        quality.orphan_reference(src.order_items, "product_id", src.products, "product_id",
                                 "order_items.product_id"),
        quality.orphan_reference(src.orders, "customer_id", src.customers, "customer_id",
                                 "orders.customer_id"),
        quality.orphan_reference(src.reviews, "order_id", src.orders, "order_id",
                                 "reviews.order_id"),
    ])


# DuckDB statements of the audits over the raw source tables, used by the tests.
def _raw(name: str) -> str:
    return SOURCE_TABLES[name].source_name


def _dup_summary_sql(name: str) -> str:
    keys = ", ".join(SOURCE_TABLES[name].key)
    return (f"SELECT '{name}' AS table_name, count(*) AS duplicate_keys, "
            f"CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows FROM "
            f"(SELECT {keys}, count(*) AS n FROM {_raw(name)} GROUP BY {keys} HAVING count(*) > 1) d")


SUMMARY_STATS_PRODUCTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS value_count, "
    f"CAST(sum({c}) AS DOUBLE) / count({c}) AS mean, "
    f"CASE WHEN count({c}) > 1 THEN sqrt(CAST(count({c}) * sum(CAST({c} AS HUGEINT) * {c}) "
    f"- sum(CAST({c} AS HUGEINT)) * sum(CAST({c} AS HUGEINT)) AS DOUBLE) "
    f"/ (CAST(count({c}) AS DOUBLE) * CAST(count({c}) - 1 AS DOUBLE))) END AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    f"FROM products" for c in PRODUCT_MEASURES)

DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL\n".join(_dup_summary_sql(n) for n in SOURCE_TABLES)

DUPLICATE_REVIEW_KEYS_SQL = """
SELECT review_id, count(*) AS row_count FROM reviews GROUP BY review_id HAVING count(*) > 1
"""

DUPLICATE_ITEM_KEYS_SQL = """
SELECT order_id, order_item_id, count(*) AS row_count FROM order_items
GROUP BY order_id, order_item_id HAVING count(*) > 1
"""

DUPLICATE_REVIEW_ROWS_SQL = """
SELECT * FROM reviews WHERE review_id IN (
  SELECT review_id FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)
"""

NULL_COUNTS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM {_raw(n)}" for n, spec in SOURCE_TABLES.items() for c in spec.columns)

# No source column is float or double, so NULL and NaN counts coincide here.
NULL_NAN_COUNTS_SQL = NULL_COUNTS_REPORT_SQL.replace("AS null_count", "AS missing_count")

NEGATIVE_PRICE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE price < 0) AS negative_price_lines FROM order_items
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT count(*) AS orders_without_items FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def _audit_sql(table: str, stage: str, relation: str, columns: list[str], key: str) -> str:
    parts = [f"SELECT '{table}', '{stage}', 'rows', count(*) FROM {relation}",
             f"SELECT '{table}', '{stage}', 'duplicate_keys', count(*) FROM "
             f"(SELECT {key} FROM {relation} GROUP BY {key} HAVING count(*) > 1) d"]
    parts += [f"SELECT '{table}', '{stage}', 'null:{c}', count(*) FILTER (WHERE {c} IS NULL) "
              f"FROM {relation}" for c in columns]
    return "\nUNION ALL\n".join(parts)


CLEANING_AUDIT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join([
    _audit_sql("reviews", "before", "reviews", REVIEWS.columns, "review_id"),
    _audit_sql("reviews", "after", f"({silver.SILVER_REVIEWS_SQL}) s", REVIEWS.columns, "review_id"),
    _audit_sql("products", "before", "products", PRODUCTS.columns, "product_id"),
    _audit_sql("products", "after", f"({silver.SILVER_PRODUCTS_SQL}) s", PRODUCTS.columns, "product_id"),
]) + "\n) t(table_name, stage, metric, value)"


def _orphan_sql(name: str, child: str, column: str, parent: str, key: str) -> str:
    return (f"SELECT '{name}' AS reference, "
            f"count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.{key} IS NULL) AS orphan_rows, "
            f"count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.{key} IS NULL) AS orphan_keys, "
            f"count(*) FILTER (WHERE c.{column} IS NULL) AS null_refs "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent}) p ON p.{key} = c.{column}")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join([
    _orphan_sql("order_items.order_id", "order_items", "order_id", "shop_orders", "order_id"),
    _orphan_sql("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    _orphan_sql("orders.customer_id", "shop_orders", "customer_id", "customers", "customer_id"),
    _orphan_sql("reviews.order_id", "reviews", "order_id", "shop_orders", "order_id"),
])
