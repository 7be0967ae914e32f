"""Session settings the library relies on, and where jobs keep their state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Tweet times are instants and every bucket (hour, day, week...) is a UTC
    bucket; Spark truncates timestamps in the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    a local-mode session without one gets a fresh local folder, which is then
    registered as the session's checkpoint dir; on a cluster the setting is
    required, because a machine-local folder would not survive lost executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; jobs keep their "
                "checkpoints and intermediate tables there")
        base = tempfile.mkdtemp(prefix="birdlens-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    elif not sc.getCheckpointDir():
        # the setting names the folder; DataFrame.checkpoint needs it on the context too
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared dir for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def scale_settings(shuffle_partitions: int = 2000, partition_bytes: str = "256m") -> dict[str, str]:
    """Session settings for large clusters, to pass to ``SparkSession.builder.config``.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones (hot countries, hours or repeated dashboard requests); streaming
    de-duplication state lives in RocksDB rather than on the JVM heap.
    """
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.parquet.compression.codec": "zstd",
    }
