"""Running aggregates over streams: counts per status, monthly revenue with
a stream-static join, and hourly counts finalised by a watermark.

Running totals use complete output mode; the state store in the checkpoint
keeps one row per group, and each batch replaces the stored result.
Windowed counts use append mode: a window is written once, when the
watermark (latest event time minus the lateness allowance) passes its end,
and rows older than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.measures import wall_clock, wall_clock_instant


#: Files are read however late they arrive; Spark's own limit is a week.
ANY_AGE = "36500d"


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of a folder as a stream, oldest first, with a bound on
    files per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", ANY_AGE)
            .parquet(folder))


def _replace_result(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle


def run_to_table(result: DataFrame, path: str, checkpoint: str, mode: str = "complete") -> StreamingQuery:
    """Run a streaming aggregate over all available input; complete results
    replace the table at ``path``, appended results add a batch partition."""
    if mode == "complete":
        handler = _replace_result(path)
    else:
        def handler(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    q = (result.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def status_counts(orders: DataFrame) -> DataFrame:
    """Running order count per status as stored (NULL a group)."""
    return orders.groupBy("order_status").agg(F.count("*").alias("orders"))


def monthly_line_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Running line count and revenue (price plus freight) per purchase month
    of the line's order; ``orders`` is a static table joined to the stream,
    and lines of unknown orders are dropped."""
    ts = F.col("order_purchase_timestamp")
    months = orders.select("order_id", F.year(ts).alias("year"), F.month(ts).alias("month"))
    return (items.select("order_id", (F.col("price") + F.col("freight_value")).alias("t"))
            .join(months, "order_id")
            .groupBy("year", "month")
            .agg(F.count("*").alias("lines"), F.sum("t").alias("revenue_exact")))


def hourly_counts(orders: DataFrame, lateness: str = "1 day",
                  time_column: str = "order_purchase_timestamp") -> DataFrame:
    """Orders per purchase hour, emitted once the watermark passes the hour;
    rows later than the lateness allowance are dropped.  Times are
    zone-less wall-clock times and stay so in the output."""
    event = wall_clock_instant(time_column)
    return (orders.where(F.col(time_column).isNotNull())
            .withColumn("event_time", event)
            .withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour"))
            .agg(F.count("*").alias("orders"))
            .select(wall_clock(F.col("window.start")).alias("hour_start"),
                    wall_clock(F.col("window.end")).alias("hour_end"), "orders"))
