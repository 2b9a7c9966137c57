"""Jobs that move source tables through files: delimited export and
read-back, JSON conversion, routing per table, table refresh and the
incremental order import.  Each writes under a fresh work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.session import new_work_dir
from marketlake.sources import files, incremental
from marketlake.sources.tables import read_landing_files, read_source
from marketlake.specs import ORDERS, PRODUCTS, REVIEWS

INITIAL_ORDER_MARK = "2023-06-30 23:59:59"

LANDING_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("source_table", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def export_delimited_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews written as headerless delimited text and read back unchanged."""
    path = new_work_dir(spark, "reviews-export")
    files.write_delimited(read_source(spark, source_dir, "reviews"), path)
    return files.read_delimited(spark, path, REVIEWS.text_schema)


def convert_records_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products converted from Parquet to JSON lines and read back under the
    declared schema."""
    dst = new_work_dir(spark, "products-json")
    return files.convert_records(spark, f"{source_dir.rstrip('/')}/products.parquet", "parquet",
                                 dst, "json", PRODUCTS.schema)


def route_records_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files routed to one folder per source table in one write,
    then read back whole with the table restored from the folder names."""
    root = new_work_dir(spark, "routed")
    files.route_records(read_landing_files(spark, source_dir), "source_table", root)
    return files.read_routed(spark, root, LANDING_FILES_SCHEMA)


def refresh_table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders loaded into a stored table twice; the second load replaces the
    first."""
    path = new_work_dir(spark, "orders-refresh")
    for _ in range(2):
        incremental.refresh_table(read_source(spark, source_dir, "orders"), path)
    return spark.read.parquet(path).select(*ORDERS.columns)


def incremental_order_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two incremental runs over the same orders past the initial mark; the
    second adds nothing."""
    target = new_work_dir(spark, "orders-incremental")
    orders = read_source(spark, source_dir, "orders")
    for _ in range(2):
        incremental.import_incremental(spark, orders, "order_purchase_timestamp", target,
                                       INITIAL_ORDER_MARK)
    return incremental.read_imported(spark, target).select(*ORDERS.columns)


# DuckDB statements of what each job must read back, used by the tests.
EXPORT_DELIMITED_ROUNDTRIP_SQL = "SELECT * FROM reviews"
CONVERT_RECORDS_JSON_SQL = "SELECT * FROM products"
ROUTE_RECORDS_BY_TABLE_SQL = "SELECT file_id, source_table, file_name, arrived_at, body FROM landing_files"
REFRESH_TABLE_OVERWRITE_SQL = "SELECT * FROM shop_orders"
INCREMENTAL_ORDER_IMPORT_SQL = f"""
SELECT * FROM shop_orders WHERE order_purchase_timestamp > TIMESTAMP '{INITIAL_ORDER_MARK}'
"""
