"""The layered run and catalog publishing."""

from __future__ import annotations

import os

import pytest

from marketlake.jobs import pipeline as jobs
from marketlake.plans import pipeline
from marketlake.sources.tables import SourceTables
from marketlake.specs import SOURCE_TABLES
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "bronze_to_silver": jobs.BRONZE_TO_SILVER_SQL,
    "silver_to_gold": jobs.SILVER_TO_GOLD_SQL,
    "warehouse_rebuild": jobs.WAREHOUSE_REBUILD_SQL,
    "publish_external_tables": jobs.PUBLISH_EXTERNAL_TABLES_SQL,
    "republish_external_tables": jobs.REPUBLISH_EXTERNAL_TABLES_SQL,
    "save_managed_tables": jobs.SAVE_MANAGED_TABLES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_counts_match_statement(spark, data_root, name):
    src = os.path.join(data_root, "sf0.01")
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, src)),
                     rows_of_duck(duck(src), CASES[name]))


def _snapshot(spark):
    root, out = pipeline.published_run(spark).removeprefix("file:"), {}
    for layer in ("bronze", "silver", "gold"):
        for name in os.listdir(f"{root}/{layer}"):
            if not name.startswith("_"):
                out[(layer, name)] = sorted(map(repr, spark.read.parquet(f"{root}/{layer}/{name}").collect()))
    return out


def test_rebuild_twice_gives_identical_tables(spark, data_root, tmp_dir):
    src = SourceTables(spark, os.path.join(data_root, "odd")).as_dict()
    first = sorted(pipeline.warehouse_rebuild(spark, src, tmp_dir).collect())
    snap = _snapshot(spark)
    second = sorted(pipeline.warehouse_rebuild(spark, src, tmp_dir).collect())
    assert first == second
    assert _snapshot(spark) == snap


def _odd_sources(spark):
    """Made-up source tables with missing values, repeated ids and no products."""
    rows = {"customers": [("c1", None, 1, None, "SP"), ("c1", "p1", None, "x", None)],
            "orders": [("o1", "c1", None) + (None,) * 5, (None, None, "sent") + (None,) * 5],
            "order_items": [("o1", 1) + (None,) * 5] * 3 + [(None,) * 7] * 2,
            "reviews": [("r1", "o1", "5", None, None, None, None), ("r1", "o1", "4", "t", "", None, "2024-01-01"),
                        ("r2", None, "x", None, None, None, None)],
            "products": []}
    return {n: spark.createDataFrame(rows[n], spec.schema) for n, spec in SOURCE_TABLES.items()}


def test_silver_is_audited_as_stored_with_one_scan_a_table(spark, tmp_dir):
    stored = pipeline.read_tables(spark, pipeline.store_silver(spark, _odd_sources(spark), f"{tmp_dir}/silver", f"{tmp_dir}/audit"))
    audited = spark.read.parquet(f"{tmp_dir}/audit/after")
    assert sorted(audited.collect()) == sorted(pipeline.audit_layer(stored, "after").collect())
    _, counted = pipeline.store_counted(stored, f"{tmp_dir}/copy")
    plan = pipeline.audit_layer(stored, "after", counted)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(SOURCE_TABLES)


def test_rebuild_audits_bronze_as_stored_without_counting_it_again(spark, tmp_dir, monkeypatch):
    audits = {}

    def audit(tables, stage, counted=None, original=pipeline.audit_layer):
        audits[stage] = original(tables, stage, counted)
        return audits[stage]
    monkeypatch.setattr(pipeline, "audit_layer", audit)
    pipeline.warehouse_rebuild(spark, _odd_sources(spark), tmp_dir)
    run = pipeline.published_run(spark)
    bronze = pipeline.read_tables(spark, {n: f"{run}/bronze/{n}" for n in SOURCE_TABLES})
    plan = audits["before"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == len(SOURCE_TABLES)
    assert sorted(spark.read.parquet(f"{run}/audit/before").collect()) == sorted(audit(bronze, "before").collect())


def test_guard_refuses_to_overwrite_an_input(spark, data_root, tmp_dir):
    src = SourceTables(spark, os.path.join(data_root, "sf0.001")).as_dict()
    pipeline.warehouse_rebuild(spark, src, tmp_dir)
    run = pipeline.published_run(spark)
    silver = pipeline.read_tables(spark, {"customers": f"{run}/silver/customers"})
    with pytest.raises(ValueError):
        pipeline.guard_not_reading(silver, f"{run}/silver")


EXPECTED_TYPES = {
    ("silver", "silver_reviews"): ["string", "string", "int", "string", "string", "timestamp_ntz",
                                   "timestamp_ntz"],
    ("gold", "dim_time"): ["string", "date", "int", "int", "int"],
    ("gold", "dim_reviews"): ["string", "string", "int", "boolean", "timestamp_ntz"],
    ("gold", "fact_sales"): ["string", "string", "string", "string"] + ["timestamp_ntz"] * 5
    + ["int", "int", "string", "timestamp_ntz", "decimal(10,2)", "decimal(10,2)", "string"]
    + ["int"] * 7 + ["string", "int", "string", "string", "double"],
}


def test_layer_report_lists_columns_types_and_counts(spark, data_root):
    rows = jobs.layer_report(spark, os.path.join(data_root, "sf0.001")).collect()
    by_table = {}
    for r in sorted(rows, key=lambda r: (r.database, r.table_name, r.ordinal)):
        by_table.setdefault((r.database, r.table_name), []).append(r.data_type)
    assert len(by_table) == 10
    for key, types in EXPECTED_TYPES.items():
        assert by_table[key] == types
