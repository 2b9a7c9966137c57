"""The warehouse run: bronze, silver and gold stored under one root and
published for SQL.

Each run has a folder of its own with ``bronze/<table>``, ``silver/<table>``,
``gold/<table>`` and ``audit/``.  Tables are published only after all of them are
written, and no write targets a folder that its own plan reads or that
published tables show.  Folders of earlier runs stay for those who still read
them; remove them when nobody does.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.quality import audit_metrics, row_and_null_counts
from marketlake.plans import catalog
from marketlake.plans.gold import gold_tables
from marketlake.plans.silver import silver_tables
from marketlake.sources.files import write_parquet
from marketlake.specs import SOURCE_TABLES

SILVER_DB = "silver"
GOLD_DB = "gold"
GOLD_TABLES = ("fact_sales", "dim_customers", "dim_products", "dim_reviews", "dim_time")


def _plain(path: str) -> str:
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", path).rstrip("/")


def _same_or_inside(path: str, folder: str) -> bool:
    p, f = _plain(path), _plain(folder)
    return p == f or p.startswith(f + "/")


def guard_not_reading(inputs: Mapping[str, DataFrame], target_root: str) -> None:
    """Refuse to write under a folder that one of the inputs reads from."""
    for name, df in inputs.items():
        for f in df.inputFiles():
            if _same_or_inside(f, target_root):
                raise ValueError(f"input {name} reads {f}, inside the target {target_root}")


def store_tables(tables: Mapping[str, DataFrame], root: str,
                 concurrency: int = 4) -> dict[str, str]:
    """Write each table to ``root/<name>``, replacing it; returns the paths.

    The tables of a layer are independent, so their jobs are submitted from
    a few threads at once and small tables do not leave the cluster idle.
    Any failed write fails the call.
    """
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [pool.submit(write_parquet, df, paths[name]) for name, df in tables.items()]
        for f in futures:
            f.result()
    return paths


def store_counted(tables: Mapping[str, DataFrame], root: str) -> tuple[dict[str, str], dict[str, dict[str, int]]]:
    """Write tables like ``store_tables``, counting each one's rows and NULLs on the way.

    Returns the paths and, per table, the counts for ``audit_layer``."""
    seen = {name: Observation() for name in tables}
    paths = store_tables({name: df.observe(seen[name], *row_and_null_counts(df)) for name, df in tables.items()}, root)
    return paths, {name: observation.get for name, observation in seen.items()}


def read_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p) for name, p in paths.items()}


def stored_counts(spark: SparkSession, paths: Mapping[str, str], layer: str | None = None) -> DataFrame:
    """(layer, table_name, rows) of stored tables."""
    parts = [spark.read.parquet(p).agg(F.count("*").alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(n).alias("table_name"), "rows")
             for n, p in paths.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out if layer else out.drop("layer")


def declared_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Columns of every silver and gold table by its published name, as the
    plans derive them from the declared source tables."""
    silver = silver_tables({n: spark.createDataFrame([], s.schema) for n, s in SOURCE_TABLES.items()})
    return ({f"silver_{n}": df.schema for n, df in silver.items()}
            | {n: df.schema for n, df in gold_tables(silver).items()})


def audit_layer(tables: Mapping[str, DataFrame], stage: str,
                counted: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """Duplicate-key and missing-value audit of the five tables.  ``counted`` has the
    counts of ``store_counted``, if the tables were written with it."""
    return reduce(DataFrame.unionByName, [
        audit_metrics(tables[name], spec.key, counted[name] if counted else None).select(
            F.lit(name).alias("table_name"), F.lit(stage).alias("stage"), "metric", "value")
        for name, spec in SOURCE_TABLES.items()])


def store_silver(spark: SparkSession, bronze: Mapping[str, DataFrame], silver_root: str,
                 audit_root: str, dedup_reviews: bool = True,
                 bronze_counts: Mapping[str, Mapping[str, int]] | None = None) -> dict[str, str]:
    """Audit bronze, clean it into silver, store silver and audit it again.
    ``bronze_counts`` has the counts of ``store_counted``, if it stored bronze."""
    guard_not_reading(bronze, silver_root)
    write_parquet(audit_layer(bronze, "before", bronze_counts), f"{audit_root}/before")
    paths, counted = store_counted(silver_tables(dict(bronze), dedup_reviews), silver_root)
    write_parquet(audit_layer(read_tables(spark, paths), "after", counted), f"{audit_root}/after")
    return paths


def bronze_to_silver(spark: SparkSession, bronze: Mapping[str, DataFrame], silver_root: str,
                     audit_root: str, dedup_reviews: bool = True,
                     db: str = SILVER_DB) -> DataFrame:
    """Store and audit silver and publish it as ``silver_<table>`` in ``db``.
    Returns (table_name, rows)."""
    paths = store_silver(spark, bronze, silver_root, audit_root, dedup_reviews)
    catalog.publish_layer(spark, db, {f"silver_{n}": p for n, p in paths.items()},
                          declared_schemas(spark), f"{silver_root}/_catalog")
    return stored_counts(spark, paths)


def silver_to_gold(spark: SparkSession, silver: Mapping[str, DataFrame], gold_root: str,
                   db: str = GOLD_DB) -> DataFrame:
    """Model silver as the gold star schema, store the five tables and then
    publish them in ``db``.  Returns (table_name, rows)."""
    guard_not_reading(silver, gold_root)
    paths = store_tables(gold_tables(dict(silver)), gold_root)
    catalog.publish_layer(spark, db, paths, declared_schemas(spark), f"{gold_root}/_catalog")
    return stored_counts(spark, paths)


def publish_run(spark: SparkSession, run: str) -> None:
    """Point the published silver and gold tables at the folders of one run, all or none."""
    schemas, release = declared_schemas(spark), catalog.Release(spark)
    for db, tables in ((SILVER_DB, {f"silver_{n}": f"{run}/silver/{n}" for n in SOURCE_TABLES}),
                       (GOLD_DB, {n: f"{run}/gold/{n}" for n in GOLD_TABLES})):
        catalog.create_database(spark, db, f"{run}/{db}/_catalog")
        for name, path in tables.items():
            release.table(db, name, path, schemas[name])
    release.publish()


def warehouse_rebuild(spark: SparkSession, sources: Mapping[str, DataFrame], root: str,
                      model: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = gold_tables) -> DataFrame:
    """Land the source tables unchanged as bronze, clean to silver, model
    gold, store every layer and publish silver and gold.

    Every run writes into a new folder under ``root``, and tables are pointed at it
    only when all of them are stored.  Until then, and if the run fails, readers have
    those of the last complete run.  ``model`` makes the gold tables from the
    silver ones.  Returns (layer, table_name, rows) per stored table."""
    run = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    bronze, counted = store_counted(sources, f"{run}/bronze")
    silver = store_silver(spark, read_tables(spark, bronze), f"{run}/silver", f"{run}/audit", bronze_counts=counted)
    gold = store_tables(model(read_tables(spark, silver)), f"{run}/gold")
    publish_run(spark, run)
    return reduce(DataFrame.unionByName, [
        stored_counts(spark, bronze, "bronze"), stored_counts(spark, silver, "silver"),
        stored_counts(spark, gold, "gold")])


def published_run(spark: SparkSession) -> str:
    """The folder of the run that the published tables come from."""
    return catalog.table_location(spark, GOLD_DB, GOLD_TABLES[0]).rsplit("/", 2)[0]
