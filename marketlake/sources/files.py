"""File sources and sinks: CSV, delimited exports, Parquet and JSON lines.

Every reader takes a declared schema; type inference is opt-in
(``scan_csv_inferred``) because it costs an extra pass over the data and its
result can change with the data.

Delimited text round trips are lossless: writer and reader share
``DELIMITED_OPTIONS``.  A NULL is written as an empty unquoted field and an
empty string as ``""``; on reading, the quoted empty value comes back through
a marker that is turned back into the empty string.  Leading and trailing
blanks are kept, and quoted commas, quotes, CR and LF survive because the
reader runs in multi-line mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import strict_decimal, strict_int, strict_timestamp

# Options shared by every delimited writer and reader.
DELIMITED_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

#: Of stored tables: about a third smaller than Spark's default, for little more time.
COMPRESSION = "zstd"

# What the reader returns for a quoted empty field, so that it differs from
# NULL; mapped back to '' right after the read.
_EMPTY_MARK = "\u0000"

CORRUPT = "_corrupt_record"
RAW = "_record_text"

# The CSV reader hands over a record's text only if the record doesn't fit the
# schema.  Columns behind the declared ones see to it that none does.
_BEHIND = tuple(f"_behind_{i}" for i in range(8))


def _restore_empty(df: DataFrame) -> DataFrame:
    fixes = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixes) if fixes else df


def write_delimited(df: DataFrame, path: str, header: bool = False) -> None:
    """Write rows as comma-delimited text files, replacing the folder."""
    df.write.mode("overwrite").options(**DELIMITED_OPTIONS).option("header", header).csv(path)


def read_delimited(spark: SparkSession, path, schema: T.StructType,
                   header: bool = False) -> DataFrame:
    """Read delimited text written by ``write_delimited`` back unchanged."""
    df = (spark.read.schema(schema).options(**DELIMITED_OPTIONS)
          .option("header", header).option("multiLine", True)
          .option("emptyValue", _EMPTY_MARK).csv(path))
    return _restore_empty(df)


def load_csv(spark: SparkSession, path, schema: T.StructType, header: bool = True,
             multi_line: bool = True) -> DataFrame:
    """Headed CSV mapped to ``schema`` by column position (header names are not
    used).  Quoted fields may hold commas, doubled quotes and line breaks; an
    empty field is NULL.  Multi-line files are read one task per file, since
    a record may cross any byte offset; single-line files split."""
    return (spark.read.schema(schema).options(**DELIMITED_OPTIONS)
            .option("header", header).option("multiLine", multi_line).csv(path))


def record_schema(columns: Sequence[str]) -> T.StructType:
    """What to read CSV files with so that ``with_record_text`` can tell each record's text."""
    return T.StructType([*(T.StructField(c, T.StringType()) for c in columns),
                         *(T.StructField(c, T.BooleanType()) for c in _BEHIND), T.StructField(CORRUPT, T.StringType())])


def with_record_text(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Records read with ``record_schema``: the named fields, ``_record_text`` (the record
    as it is in the file) and ``_corrupt_record`` (the same if its field count differs from
    ``columns``, else NULL)."""
    # Only a record with exactly as many fields as all columns, the last ones empty, fits the schema.
    text = F.coalesce(CORRUPT, F.concat(csv_record_text(columns), F.lit("," * len(_BEHIND))))
    plain = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) != len(columns) - 1
    declared = ", ".join(f"`{c}` string" for c in (*columns, CORRUPT))
    parsed = F.from_csv(text, declared, {**DELIMITED_OPTIONS, "multiLine": "true", "columnNameOfCorruptRecord": CORRUPT})
    miscounted = F.when(text.contains('"'), parsed[CORRUPT].isNotNull()).otherwise(plain)
    return (records.withColumn(RAW, text).withColumn(CORRUPT, F.when(miscounted, F.col(RAW))).drop(*_BEHIND))


def read_csv_records(spark: SparkSession, path, columns: Sequence[str],
                     header: bool = True, recursive: bool = False) -> DataFrame:
    """CSV records as text fields plus where they came from.

    Columns: the named text fields, ``_record_text`` (the record as it is in the
    file), ``_corrupt_record`` (the same if its field count differs from
    ``columns``, else NULL) and ``file_path``.  A malformed record never aborts
    the read.  ``recursive`` reads every .csv file below the given folders.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    records = (reader.schema(record_schema(columns)).options(**DELIMITED_OPTIONS)
               .option("header", header).option("multiLine", True)
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
               .csv(path)
               .withColumn("file_path", F.col("_metadata.file_path")))
    return with_record_text(records, columns)


def parse_field(text: Column, data_type: T.DataType) -> Column:
    """Strict conversion of a text field to ``data_type``; NULL when it does
    not parse (text passes through)."""
    if isinstance(data_type, T.IntegerType):
        return strict_int(text)
    if isinstance(data_type, T.DecimalType):
        return strict_decimal(text, data_type.precision, data_type.scale)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return strict_timestamp(text)
    return text


def csv_record_text(columns: Sequence[str]) -> Column:
    """A record's text from its fields under the delivery quoting rule: a field
    is quoted when it holds a comma, quote, CR or LF, quotes doubled, and NULL
    is an empty field."""
    def field(c: str) -> Column:
        v = F.col(c)
        quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(v.isNull(), F.lit("")).when(v.rlike('[,"\r\n]'), quoted).otherwise(v)
    return F.concat_ws(",", *[field(c) for c in columns])


def load_csv_lenient(spark: SparkSession, path, schema: T.StructType,
                     header: bool = True, recursive: bool = False) -> DataFrame:
    """Typed CSV load that never aborts: an empty, missing or unparseable field
    becomes NULL and extra fields are ignored.  ``raw_line`` holds the record's
    text when it has the wrong field count or a non-empty field that does not
    parse, else NULL; ``file_path`` names the file."""
    cols = [f.name for f in schema.fields]
    recs = read_csv_records(spark, path, cols, header, recursive)
    typed = {f.name: parse_field(F.col(f.name), f.dataType) for f in schema.fields}
    bad_value = F.lit(False)
    for f in schema.fields:
        bad_value = bad_value | (F.col(f.name).isNotNull() & typed[f.name].isNull())
    raw = F.when(F.col(CORRUPT).isNotNull() | bad_value, F.col(RAW))
    return recs.select(*[typed[c].alias(c) for c in cols], raw.alias("raw_line"), "file_path")


def scan_csv_inferred(spark: SparkSession, path, header: bool = True) -> DataFrame:
    """Headed CSV with column types inferred from all values (an extra pass)."""
    return (spark.read.options(**DELIMITED_OPTIONS).option("header", header)
            .option("inferSchema", True).option("multiLine", True)
            .option("emptyValue", _EMPTY_MARK).csv(path)).transform(_restore_empty)


def scan_parquet(spark: SparkSession, path) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole Parquet table (optionally partitioned by columns)."""
    w = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def csv_to_parquet(spark: SparkSession, src, dst: str, schema: T.StructType) -> None:
    """Convert headed CSV to Parquet under a declared schema."""
    write_parquet(load_csv(spark, src, schema), dst)


def convert_records(spark: SparkSession, src: str, src_format: str, dst: str, dst_format: str,
                    schema: T.StructType) -> DataFrame:
    """Convert records between formats (csv, json, parquet, orc, text) under a
    declared schema, and return the converted records read back."""
    if src_format == "csv":
        df = read_delimited(spark, src, schema, header=True)
    else:
        df = spark.read.schema(schema).format(src_format).load(src)
    write_records(df, dst, dst_format)
    return read_records(spark, dst, dst_format, schema)


def write_records(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_delimited(df, path, header=True)
    elif fmt == "json":
        # NULL fields are written explicitly so the objects carry every column.
        df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def read_records(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        return read_delimited(spark, path, schema, header=True)
    return spark.read.schema(schema).format(fmt).load(path)


def route_records(df: DataFrame, column: str, root: str, fmt: str = "parquet") -> None:
    """Write each value of ``column`` to its own sub-folder in one pass; the
    value is kept in the folder name, not in the files."""
    df.write.mode("overwrite").partitionBy(column).format(fmt).save(root)


def read_routed(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a routed folder back, restoring the routing column from the
    folder names with its declared type."""
    return spark.read.schema(schema).format(fmt).load(root).select(*[f.name for f in schema.fields])
