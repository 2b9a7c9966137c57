"""Every state that an order went through, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marketlake.session import stored
from marketlake.sources import landing
from marketlake.sources.files import write_parquet
from marketlake.specs import ORDERS


def state_versions(states: DataFrame) -> DataFrame:
    """Number the states of each order and give each the period in which it held.

    ``states`` has the order columns, ``valid_from`` (NULL for a state from before all
    deliveries), ``file_id`` and ``position``, which tell the order of states that
    came at the same time.  Of those only the last counts.  A state equal to
    the one before it is no new version.  All steps share one shuffle by order.
    """
    in_time = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first(), "file_id", "position")
    last = states.withColumn("_next", F.lead("valid_from").over(in_time)).where(
        F.col("_next").isNull() | F.col("valid_from").isNull() | (F.col("_next") != F.col("valid_from")))
    state = F.struct(*ORDERS.columns)
    changed = last.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where("NOT _same")
    return changed.select(
        *ORDERS.columns, F.row_number().over(in_time).alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), F.lead("valid_from").over(in_time).isNull().alias("is_current"))


def order_state_history(spark: SparkSession, orders: DataFrame, zone: str, log: DataFrame,
                        target: str, quarantine_path: str) -> DataFrame:
    """Store and return the history of all orders: the given ones and what deliveries made of them.

    Files apply in delivery order without redeliveries; bad records go to quarantine.
    The current versions are the orders table with all deliveries merged in.  A rerun
    without new files gives the same table.
    """
    files = stored(landing.original_files(log.where(F.col("source_table") == ORDERS.name)), "deliveries")
    delivered = landing.applied_records(spark, zone, ORDERS.name, files, quarantine_path)
    first = orders.select(*ORDERS.columns, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          F.lit(0).cast("long").alias("file_id"), F.lit(0).cast("long").alias("position"))
    later = delivered.select(*ORDERS.columns, F.col("arrived_at").cast("timestamp_ntz").alias("valid_from"), "file_id", "position")
    write_parquet(state_versions(first.unionByName(later)), target)
    return spark.read.parquet(target)
