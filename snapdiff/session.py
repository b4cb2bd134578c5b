"""Recommended Spark configuration for change data capture, and snapdiff-specific settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

AUTO_BROADCAST_BYTES = 10 * 1024 * 1024

HOT_KEY_ROWS = "spark.snapdiff.hotKeyRows"
BROADCAST_BYTES = "spark.snapdiff.broadcastBytes"
TASK_ROWS = "spark.snapdiff.taskRows"

# Unlike the other recommended settings, this one is static and cannot be changed on a running session.
_DATAFRAME_DEBUGGING = "spark.python.sql.dataFrameDebugging.enabled"


def session_conf(
    adaptive: bool = True, auto_broadcast_bytes: int = AUTO_BROADCAST_BYTES
) -> dict[str, str]:
    """Return the recommended Spark settings. They affect performance and file formats, never query results."""
    aqe_enabled = "true" if adaptive else "false"
    return {
        "spark.sql.adaptive.enabled": aqe_enabled,
        "spark.sql.adaptive.coalescePartitions.enabled": aqe_enabled,
        "spark.sql.adaptive.skewJoin.enabled": aqe_enabled,
        "spark.sql.autoBroadcastJoinThreshold": str(auto_broadcast_bytes),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # The JVM does not JIT-compile larger methods, which codegen would otherwise produce for wide tables.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Capturing the Python call site of every column expression slows query planning for wide tables.
        _DATAFRAME_DEBUGGING: "false",
    }


def build_session(app_name: str = "snapdiff", adaptive: bool = True) -> SparkSession:
    """Get or create a session with the recommended settings, preserving runtime overrides from ``spark-submit``."""
    defaults = session_conf(adaptive)
    spark = (
        SparkSession.builder.appName(app_name)
        .config(_DATAFRAME_DEBUGGING, defaults.pop(_DATAFRAME_DEBUGGING))
        .getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    for key, value in defaults.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and salted across tasks; 0 disables salting.

    The default scales with the partition count, so replicating a hot key's matching rows to every
    salt bucket stays cheap relative to the key's own row count.
    """
    return int(
        spark.conf.get(HOT_KEY_ROWS, None)
        or max(10_000, 40 * shuffle_partitions(spark))
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a join side hinted as small."""
    return int(spark.conf.get(BROADCAST_BYTES, None) or 64 * 1024 * 1024)


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per sort task, used when partitions are sized by row count."""
    return int(spark.conf.get(TASK_ROWS, None) or 500_000)
