"""CSV type inference and format conversion on rows built here."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from marketlake.sources import files

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("zip", T.IntegerType()),
                       T.StructField("city", T.StringType())])
# Made-up customers: a leading zero lost in the number, blanks and accents in
# the city, NULLs in both.
ROWS = [("a", 1234, " são paulo "), ("b", None, "ÉVORA"), ("c", 99, None), ("d", 7, "")]


def test_inferred_csv_keeps_values_and_types(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    files.write_delimited(df.repartition(2), f"{tmp_dir}/csv", header=True)
    back = files.scan_csv_inferred(spark, f"{tmp_dir}/csv")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "string"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_conversions_between_formats_keep_every_value(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.write.parquet(f"{tmp_dir}/p")
    via_json = files.convert_records(spark, f"{tmp_dir}/p", "parquet", f"{tmp_dir}/j", "json", SCHEMA)
    via_csv = files.convert_records(spark, f"{tmp_dir}/j", "json", f"{tmp_dir}/c", "csv", SCHEMA)
    for out in (via_json, via_csv):
        assert sorted(map(tuple, out.collect()), key=repr) == sorted(ROWS, key=repr)


def test_imported_tables_land_as_delimited_folders(spark, tmp_dir):
    from marketlake.sources.jdbc import land_delimited
    tables = {"customers": spark.createDataFrame(ROWS, SCHEMA),
              "other": spark.createDataFrame([("x", 1, 'q"uote')], SCHEMA)}
    paths = land_delimited(tables, f"{tmp_dir}/landed")
    assert sorted(paths) == ["customers", "other"]
    for name, df in tables.items():
        back = files.read_delimited(spark, paths[name], SCHEMA)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_becomes_a_table_by_column_position(spark, tmp_dir):
    df = spark.createDataFrame([r for r in ROWS if r[2] != ""], SCHEMA)
    files.write_delimited(df.toDF("x", "y", "z"), f"{tmp_dir}/csv", header=True)
    files.csv_to_parquet(spark, f"{tmp_dir}/csv", f"{tmp_dir}/table", SCHEMA)
    assert sorted(map(tuple, files.scan_parquet(spark, f"{tmp_dir}/table").collect()), key=repr) == sorted(
        map(tuple, df.collect()), key=repr)


def test_stored_tables_are_compressed_with_zstd(spark, tmp_dir):
    files.write_parquet(spark.range(10), f"{tmp_dir}/t")
    written = [f for f in os.listdir(f"{tmp_dir}/t") if f.startswith("part-")]
    assert written and all(f.endswith(".zstd.parquet") for f in written)
