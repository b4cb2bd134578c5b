"""Jobs that compare two snapshots and write the audit."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.columns import quote_names
from snapdiff.labels import FLAG, load_time_column
from snapdiff.operators.alignment import conform_to_schema
from snapdiff.operators.comparison import Comparison
from snapdiff.operators.pairing import (
    ambiguous_in_either,
    pair_images,
    rejected_rows,
    require_clear_keys,
)
from snapdiff.operators.validation import check_comparison, check_reserved_columns
from snapdiff.sources.audit import write_audit, write_quarantine
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.scratch import materialize


class QuarantinedAudit(NamedTuple):
    """A persisted audit and the quarantined rows excluded from it."""

    audit: DataFrame
    quarantine: DataFrame


def run_audit(
    spark: SparkSession,
    prev_path: str,
    curr_path: str,
    keys: Sequence[str],
    output: str,
    *,
    replace: bool = False,
    full_snapshot: bool = False,
    **options,
) -> DataFrame:
    """Compare two Parquet snapshots, write the audit partitioned by change type, and return it as read from storage.

    ``options`` are passed to :class:`Comparison`. Use :func:`split_audit` to split the result by change type.

    Raises:
        ValueError: If the request is invalid.
        FileExistsError: If ``output`` exists and ``replace`` is not set.
    """
    comparison = Comparison(
        spark.read.parquet(prev_path), spark.read.parquet(curr_path), keys, **options
    )
    if not replace:
        HadoopPath(spark, output).require_free()
    return write_audit(comparison.audit(full_snapshot), output, replace)


def run_quarantined_audit(
    prev: DataFrame,
    curr: DataFrame,
    keys: Sequence[str],
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> QuarantinedAudit:
    """Write an audit with exactly one row per key to ``output/audit``.

    Rows whose key is null, or ambiguous in either table, go to ``output/quarantine`` with their ``side``
    and ``reason``. With ``strict``, such a key raises ``ValueError`` before anything is written. The
    previous snapshot is conformed to the current schema so that both sides can share one quarantine table.
    """
    check_comparison(prev, curr, keys)
    check_reserved_columns(curr, "side", "reason")
    if not replace:
        HadoopPath(curr.sparkSession, output).require_free()
    if strict:
        require_clear_keys(keys, prev=prev, curr=curr)
    prev = conform_to_schema(prev, curr.schema)

    ambiguous_keys = materialize(ambiguous_in_either(prev, curr, keys))
    prev_rejected = rejected_rows(prev, keys, ambiguous_keys).withColumn(
        "side", F.lit("prev")
    )
    curr_rejected = rejected_rows(curr, keys, ambiguous_keys).withColumn(
        "side", F.lit("curr")
    )
    quarantine = write_quarantine(
        prev_rejected.union(curr_rejected), f"{output}/quarantine", replace
    )

    audit = pair_images(prev, curr, keys, "left").select(
        *quote_names(keys), "after.*", FLAG, load_time_column()
    )
    return QuarantinedAudit(write_audit(audit, f"{output}/audit", replace), quarantine)
