"""Reading the raw source tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per raw table (customers, shop_orders,
order_items, reviews, products, landing_files).  Reading selects the declared
columns only, so every later projection prunes at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.specs import SOURCE_TABLES, TableSpec, spec_for_source


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a source folder, as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A source table by warehouse or raw name, with its declared columns."""
    spec: TableSpec = spec_for_source(table)
    return read_parquet_table(spark, folder, spec.source_name).select(*spec.columns)


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing-zone manifest: one row per delivered file with its body."""
    return read_parquet_table(spark, folder, "landing_files").select(
        "file_id", "source_table", "file_name", "arrived_at", "body")


class SourceTables:
    """Lazy access to the five source tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_source(self.spark, self.folder, name)
        raise AttributeError(name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_TABLES}
