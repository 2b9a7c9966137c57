"""Incremental import past a high-water mark, and idempotent table refresh.

The mark is stored with the committed output: each run writes its rows into
the output partition named by the run's upper bound, and the next run reads
its mark back from the partitions present.  A retried run rewrites the same
partition, so no row is added twice; rows arriving later below the mark, and
updates to imported rows, are not picked up (use a merge for those).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MARK_COLUMN = "import_mark"


def stored_mark(spark: SparkSession, target: str) -> str | None:
    """The highest mark committed under ``target``, or None when nothing is stored."""
    try:
        return spark.read.schema(f"{MARK_COLUMN} string").parquet(target).agg(F.max(MARK_COLUMN)).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def import_incremental(spark: SparkSession, source: DataFrame, column: str, target: str,
                       initial_mark: str) -> DataFrame:
    """Append the source rows with ``column`` after the stored mark (or
    ``initial_mark`` on the first run) and not after the source maximum fixed
    at the start of the run; that maximum becomes the next mark.  NULLs in
    ``column`` are never imported.  Returns the rows added by this run."""
    mark = stored_mark(spark, target) or initial_mark
    upper = source.agg(F.max(column)).first()[0]
    if upper is None or upper <= datetime.fromisoformat(mark):
        return source.limit(0)
    upper_text = upper.strftime("%Y-%m-%d %H:%M:%S.%f")
    lo = F.to_timestamp_ntz(F.lit(mark))
    hi = F.to_timestamp_ntz(F.lit(upper_text))
    batch = (source.where((F.col(column) > lo) & (F.col(column) <= hi))
             .withColumn(MARK_COLUMN, F.lit(upper_text)))
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MARK_COLUMN).parquet(target))
    return (spark.read.schema(batch.schema).parquet(target)
            .where(F.col(MARK_COLUMN) == upper_text).drop(MARK_COLUMN))


def read_imported(spark: SparkSession, target: str) -> DataFrame:
    """Everything imported so far, without the mark column."""
    return spark.read.parquet(target).drop(MARK_COLUMN)


def refresh_table(df: DataFrame, path: str) -> None:
    """Empty a stored table and reload it, so reruns leave the same table.
    ``df`` must not read ``path`` itself."""
    df.write.mode("overwrite").parquet(path)


