"""Jobs that compare two CSV snapshots."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdiff.functions.columns import quote_names
from snapdiff.jobs.audit import QuarantinedAudit
from snapdiff.operators.comparison import ChangeSet, Comparison
from snapdiff.operators.validation import check_comparison
from snapdiff.sources.audit import (
    sort_by_key,
    split_audit,
    write_audit,
    write_ordered_audit,
    write_quarantine,
)
from snapdiff.sources.csv_files import read_checked_lines, read_csv_snapshots
from snapdiff.sources.csv_lines import valid_rows
from snapdiff.sources.csv_types import cast_columns
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_KEYS = ("emp_id",)


class CsvAudit(NamedTuple):
    """The rows split by change type, the combined audit sorted by key, and the input row count of each snapshot."""

    changes: ChangeSet
    audit: DataFrame
    prev_rows: int
    curr_rows: int


def run_csv_audit(
    spark: SparkSession,
    prev_path: str,
    curr_path: str,
    output: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    deliver_as: StructType | None = None,
    ordered: bool = False,
    replace: bool = False,
) -> CsvAudit:
    """Compare two CSV snapshots using a schema inferred from both, and write the audit partitioned by change type.

    ``deliver_as`` casts columns after the comparison, for consumers that need fixed types. With
    ``ordered``, the audit is written as files sorted by key instead.
    """
    if not replace:
        HadoopPath(spark, output).require_free()
    snapshots = read_csv_snapshots(spark, prev_path, curr_path, keys)
    log.info(
        "Read %d rows from %s and %d from %s",
        snapshots.prev_rows,
        prev_path,
        snapshots.curr_rows,
        curr_path,
    )
    audit = Comparison(snapshots.prev, snapshots.curr, keys).audit()
    if deliver_as:
        audit = cast_columns(audit, deliver_as)
    if ordered:
        stored_df = write_ordered_audit(audit, keys, output, replace).select(
            quote_names(audit.columns)
        )
    else:
        stored_df = write_audit(audit, output, replace)
    return CsvAudit(
        split_audit(stored_df),
        sort_by_key(stored_df, keys),
        snapshots.prev_rows,
        snapshots.curr_rows,
    )


def run_declared_csv_audit(
    spark: SparkSession,
    prev_path: str,
    curr_path: str,
    output: str,
    keys: Sequence[str],
    schema: StructType,
    *,
    replace: bool = False,
) -> QuarantinedAudit:
    """Compare the lines of two CSV snapshots that match a declared schema, and write ``output/audit``.

    Invalid lines go to ``output/quarantine`` with their side, file and reason. Each line is parsed once.
    Numbers are compared at full precision before being cast to a floating-point type.
    """
    prev, curr = (
        read_checked_lines(spark, path, schema) for path in (prev_path, curr_path)
    )
    check_comparison(valid_rows(prev), valid_rows(curr), keys)
    if not replace:
        HadoopPath(spark, output).require_free()
    combined_df = prev.selectExpr("'prev' AS side", "*").unionByName(
        curr.selectExpr("'curr' AS side", "*")
    )
    lines = materialize(
        combined_df.selectExpr(
            "* EXCEPT (line)", "IF(reason IS NULL, NULL, line) AS line"
        )
    )
    quarantine = write_quarantine(
        lines.filter("reason IS NOT NULL").drop("row"), f"{output}/quarantine", replace
    )
    comparison = Comparison(
        valid_rows(lines.filter("side = 'prev'")),
        valid_rows(lines.filter("side = 'curr'")),
        keys,
    )
    audit = write_audit(
        cast_columns(comparison.audit(), schema), f"{output}/audit", replace
    )
    return QuarantinedAudit(audit, quarantine)
