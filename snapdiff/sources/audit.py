"""Audit tables stored as plain Parquet, either partitioned by change type or sorted by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snapdiff.functions.columns import quote_names
from snapdiff.labels import FLAG, INSERT, UNCHANGED, UPDATE, has_flag
from snapdiff.operators.comparison import ChangeSet
from snapdiff.operators.skew import balanced_sort
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.ordered import write_in_order


def write_audit(audit: DataFrame, path: object, replace: bool = False) -> DataFrame:
    """Write an audit table partitioned by ``cdc_flag`` and read it back.

    Fails if the directory already exists, unless ``replace`` is set.
    """
    HadoopPath(audit.sparkSession, path).fill(
        audit.write.partitionBy(FLAG).parquet, replace
    )
    return (
        audit.sparkSession.read.schema(audit.schema)
        .parquet(str(path))
        .selectExpr(quote_names(audit.columns))
    )


def split_audit(audit: DataFrame) -> ChangeSet:
    """Split an audit table into inserts, updates and unchanged rows. Stored audits benefit from partition pruning."""
    return ChangeSet(
        *(audit.filter(has_flag(flag)) for flag in (INSERT, UPDATE, UNCHANGED))
    )


def sort_by_key(audit: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort an audit table by key, nulls first, and then by CDC flag."""
    return balanced_sort(audit, [*quote_names(keys), FLAG])


def write_ordered_audit(
    audit: DataFrame, keys: Sequence[str], path: object, replace: bool = False
) -> DataFrame:
    """Write an audit table globally sorted by key across files and return it with a 1-based ``row_no``."""
    return write_in_order(audit, [*quote_names(keys), FLAG], path, replace)


def write_quarantine(df: DataFrame, path: object, replace: bool = False) -> DataFrame:
    """Write the rows quarantined from an audit table and read them back."""
    HadoopPath(df.sparkSession, path).fill(df.write.parquet, replace)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))
