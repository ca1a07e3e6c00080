"""Spark session helpers.

All day keys are UTC dates, so every session this package builds pins the
session time zone to UTC.  Jobs that need a shared folder for checkpoints or
intermediate tables read it from ``spark.checkpoint.dir``; only a local test
session sets that value itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tokenflow",
                  shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    On a cluster the master, partition counts and checkpoint folder come from
    the cluster's own configuration; ``master`` and ``shuffle_partitions``
    exist for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset.

    A cluster names a shared, fault-tolerant folder in ``spark.checkpoint.dir``
    and that value is always used.  A local session without the setting (a
    test or a laptop run) gets a fresh temporary folder; any other session
    without it is an error, since a folder on one machine would not survive
    the loss of that machine nor be visible to the executors.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder the executors can reach")
        current = tempfile.mkdtemp(prefix="tokenflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    For results that several later steps read, or that a loop builds on: a lost
    executor then costs one step, not all steps before it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 128 * 1024 ** 2,
                   max_partitions: int = 100_000) -> dict[str, str]:
    """Starting shuffle and scan settings for a job reading ``input_bytes``.

    Scan splits of ``partition_bytes``; initial shuffle partitions sized so a
    partition holds about that much (at least twice the cores, at most
    ``max_partitions`` to keep scheduling and shuffle-file counts sane), and
    left to adaptive execution to coalesce small ones or split skewed ones.
    """
    shuffle = min(max_partitions, max(2 * cores, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
