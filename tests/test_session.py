"""Session sizing and work folders."""

from __future__ import annotations

from marketlake.session import new_work_dir, scale_settings


def test_partitions_grow_with_input():
    small = scale_settings(1 << 30)
    large = scale_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert a != b and a.startswith(root) and b.startswith(root)
