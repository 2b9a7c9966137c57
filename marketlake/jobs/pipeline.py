"""Jobs for the layered warehouse run and its catalog: each stores its
tables under a fresh work folder and publishes them in the session catalog
(databases ``silver`` and ``gold``)."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import catalog, pipeline
from marketlake.plans.silver import silver_tables
from marketlake.session import new_work_dir
from marketlake.sources.tables import SourceTables
from marketlake.specs import SOURCE_TABLES

SILVER_NAMES = [f"silver_{n}" for n in SOURCE_TABLES]


def bronze_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_work_dir(spark, "bronze-to-silver")
    return pipeline.bronze_to_silver(spark, SourceTables(spark, source_dir).as_dict(),
                                     f"{root}/silver", f"{root}/audit")


def silver_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_work_dir(spark, "silver-to-gold")
    pipeline.bronze_to_silver(spark, SourceTables(spark, source_dir).as_dict(),
                              f"{root}/silver", f"{root}/audit")
    silver = {n: spark.read.parquet(f"{root}/silver/{n}") for n in SOURCE_TABLES}
    return pipeline.silver_to_gold(spark, silver, f"{root}/gold")


def _rebuild(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    root = new_work_dir(spark, "warehouse")
    counts = pipeline.warehouse_rebuild(spark, SourceTables(spark, source_dir).as_dict(), root)
    return pipeline.published_run(spark), counts


def warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rebuild(spark, source_dir)[1]


def publish_external_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild, publish silver and gold (twice, to show it is idempotent) and
    count every table by name."""
    root, _ = _rebuild(spark, source_dir)
    pipeline.publish_run(spark, root)
    pipeline.publish_run(spark, root)
    return (catalog.table_counts(spark, pipeline.SILVER_DB, SILVER_NAMES)
            .unionByName(catalog.table_counts(spark, pipeline.GOLD_DB, list(pipeline.GOLD_TABLES))))


def republish_external_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop and recreate every gold table over its files, then count by name."""
    root, _ = _rebuild(spark, source_dir)
    pipeline.publish_run(spark, root)
    for n in pipeline.GOLD_TABLES:
        catalog.republish_external(spark, pipeline.GOLD_DB, n, f"{root}/gold/{n}")
    return catalog.table_counts(spark, pipeline.GOLD_DB, list(pipeline.GOLD_TABLES)).drop("database")


def save_managed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the silver tables as managed tables, twice, and count by name."""
    root = new_work_dir(spark, "managed")
    catalog.create_database(spark, pipeline.SILVER_DB, f"{root}/_catalog")
    silver = silver_tables(SourceTables(spark, source_dir).as_dict())
    for _ in range(2):
        for n, df in silver.items():
            catalog.save_managed(df, pipeline.SILVER_DB, f"silver_{n}")
    return catalog.table_counts(spark, pipeline.SILVER_DB, SILVER_NAMES).drop("database")


def layer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables, columns, types and row counts of the published layers."""
    root, _ = _rebuild(spark, source_dir)
    pipeline.publish_run(spark, root)
    return catalog.layer_report(spark, [pipeline.SILVER_DB, pipeline.GOLD_DB])




# DuckDB statements of the stored row counts, used by the tests.
def _counts_sql(relations: dict[str, str], extra: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {extra}'{name}' AS table_name, count(*) AS rows FROM {rel}"
        for name, rel in relations.items())


def _silver_relations() -> dict[str, str]:
    from marketlake.plans.silver import SILVER_PRODUCTS_SQL, SILVER_REVIEWS_SQL
    return {"customers": "customers", "orders": "shop_orders", "order_items": "order_items",
            "reviews": f"({SILVER_REVIEWS_SQL}) r", "products": f"({SILVER_PRODUCTS_SQL}) p"}


def _gold_relations() -> dict[str, str]:
    from marketlake.plans.gold import FACT_SALES_SQL
    from marketlake.plans.silver import SILVER_REVIEWS_SQL
    return {"fact_sales": f"({FACT_SALES_SQL}) f", "dim_customers": "customers",
            "dim_products": "products", "dim_reviews": f"({SILVER_REVIEWS_SQL}) r",
            "dim_time": "shop_orders"}


_BRONZE = {"customers": "customers", "orders": "shop_orders", "order_items": "order_items",
           "reviews": "reviews", "products": "products"}

BRONZE_TO_SILVER_SQL = _counts_sql(_silver_relations())
SILVER_TO_GOLD_SQL = _counts_sql(_gold_relations())
WAREHOUSE_REBUILD_SQL = "\nUNION ALL\n".join([
    _counts_sql(_BRONZE, "'bronze' AS layer, "),
    _counts_sql(_silver_relations(), "'silver' AS layer, "),
    _counts_sql(_gold_relations(), "'gold' AS layer, ")])
PUBLISH_EXTERNAL_TABLES_SQL = "\nUNION ALL\n".join([
    _counts_sql({f"silver_{n}": r for n, r in _silver_relations().items()}, "'silver' AS database, "),
    _counts_sql(_gold_relations(), "'gold' AS database, ")]).replace("AS rows", "AS row_count")
REPUBLISH_EXTERNAL_TABLES_SQL = SILVER_TO_GOLD_SQL.replace("AS rows", "AS row_count")
SAVE_MANAGED_TABLES_SQL = _counts_sql(
    {f"silver_{n}": r for n, r in _silver_relations().items()}).replace("AS rows", "AS row_count")
