"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that store tables need a folder every executor can reach.  They take it
from the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage.  Only a local session without one gets a
fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "marketlake") -> SparkSession:
    """A local session with settings suited to small test data."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "stored tables and checkpoints survive the loss of an executor")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marketlake/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to shared storage and read from there.

    Later stages then start from files that survive the loss of an executor,
    and Spark knows the table's true size when it chooses a join.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20,
                   broadcast_bytes: int = 64 << 20) -> dict[str, str]:
    """Session settings sized for a run reading ``input_bytes``.

    Shuffles start with enough partitions for the largest stage to hold about
    ``partition_bytes`` each (assuming a shuffle as large as the input), and
    adaptive execution coalesces small ones and splits skewed ones at run
    time; scans split files into pieces of the same size.  Broadcasts stay
    below ``broadcast_bytes`` (the product catalogue fits; tables that grow
    with orders do not).
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
