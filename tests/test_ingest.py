"""File round trips, routing, refresh and incremental import."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from marketlake.jobs import ingest as jobs
from marketlake.sources import files, incremental
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "export_delimited_roundtrip": jobs.EXPORT_DELIMITED_ROUNDTRIP_SQL,
    "convert_records_json": jobs.CONVERT_RECORDS_JSON_SQL,
    "route_records_by_table": jobs.ROUTE_RECORDS_BY_TABLE_SQL,
    "refresh_table_overwrite": jobs.REFRESH_TABLE_OVERWRITE_SQL,
    "incremental_order_import": jobs.INCREMENTAL_ORDER_IMPORT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_reads_back_source(spark, data_root, name, folder):
    src = os.path.join(data_root, folder)
    actual = rows_of_spark(getattr(jobs, name)(spark, src))
    expected = rows_of_duck(duck(src), CASES[name])
    assert_same_rows(actual, expected)


# Values made up for the test to break naive delimited text: NULL versus
# empty, blanks, separators, quotes, CR and LF, non-ASCII text.
ODD_TEXT = [None, "", "  ", "a,b", 'say "hi"', "x\r\ny", "\r", " lead", "trail ",
            "acentuação 😀", "null", '"', "two\nlines\n", "\\N"]


def test_delimited_round_trip_keeps_every_value(spark, tmp_dir):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])
    df = spark.createDataFrame(list(enumerate(ODD_TEXT)), schema)
    files.write_delimited(df, f"{tmp_dir}/out")
    back = dict(files.read_delimited(spark, f"{tmp_dir}/out", schema).collect())
    assert back == dict(enumerate(ODD_TEXT))


def test_lenient_load_keeps_raw_text_of_bad_records(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    # A made-up file: a good record, a quoted multi-line field, a short
    # record, an unparseable number and an extra field.
    body = ('id,n,note\n1,5,plain\n2,6,"multi\nline, ""quoted"""\n3,7\n4,12.5,x\n'
            '5,8,"a,b",extra\n')
    with open(f"{tmp_dir}/in/f.csv", "w", newline="") as fh:
        fh.write(body)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("n", T.IntegerType()),
                           T.StructField("note", T.StringType())])
    rows = {r.id: r for r in files.load_csv_lenient(spark, f"{tmp_dir}/in", schema).collect()}
    assert rows[1].raw_line is None and rows[1].n == 5
    assert rows[2].note == 'multi\nline, "quoted"' and rows[2].raw_line is None
    assert rows[3].raw_line == "3,7" and rows[3].note is None
    assert rows[4].raw_line == "4,12.5,x" and rows[4].n is None
    assert rows[5].raw_line == '5,8,"a,b",extra' and rows[5].note == "a,b"


def test_incremental_import_never_adds_a_row_twice(spark, tmp_dir):
    t = dt.datetime
    schema = "id string, ts timestamp_ntz"
    first = spark.createDataFrame([("a", t(2023, 1, 1)), ("b", t(2023, 7, 1)), ("c", None)], schema)
    target = f"{tmp_dir}/target"
    added = incremental.import_incremental(spark, first, "ts", target, "2023-06-30 23:59:59")
    assert [r.id for r in added.collect()] == ["b"]
    # Retry of the same run and a run with no new rows add nothing.
    incremental.import_incremental(spark, first, "ts", target, "2023-06-30 23:59:59")
    grown = first.union(spark.createDataFrame([("d", t(2023, 8, 1)), ("e", t(2023, 6, 1))], schema))
    incremental.import_incremental(spark, grown, "ts", target, "2023-06-30 23:59:59")
    ids = sorted(r.id for r in incremental.read_imported(spark, target).collect())
    assert ids == ["b", "d"]


def test_quarantined_text_is_unchanged(spark, tmp_dir):
    """Also where fields are quoted without need; the values are made up for the test."""
    bad = ['"1",x,"plain"', '2,"y, ""z""","a\nb"', '"3",4', "5,6,7,8", '5,6,"7",', "5,6,7" + "," * 8, '"9","","odd"""', "x"]
    with open(f"{tmp_dir}/a.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(["id,n,note", '"1","2","good"', *bad, '4,5,"also\ngood"']) + "\n")
    rows = files.load_csv_lenient(spark, tmp_dir, T.StructType.fromDDL("id int, n int, note string")).collect()
    assert [r.raw_line for r in rows] == [None, *bad[:6], None, bad[7], None]
    assert [r.note for r in rows if r.raw_line is None] == ["good", 'odd"', "also\ngood"]
