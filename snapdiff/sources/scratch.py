"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors and survives executor loss."""
    return f"{_get_shared_root(spark).rstrip('/')}/snapdiff/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also gives
    downstream steps column pruning and accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize rows and, in the same pass, count those matching ``condition`` (all rows by default)."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def _get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="snapdiff-")).as_uri()
