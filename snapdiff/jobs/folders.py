"""Sync a partitioned table, rewriting only the partitions whose content changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import column
from snapdiff.operators.checksums import compare_checksums
from snapdiff.operators.skew import balanced_repartition
from snapdiff.sources.inline import inline_table
from snapdiff.sources.versioned import VersionedTable


def write_partitioned(table: VersionedTable, df: DataFrame) -> None:
    """Overwrite the whole table, repartitioning to limit the number of files per partition."""
    table.overwrite(balanced_repartition(df, table.partition_by))


def sync_partitions(table: VersionedTable, source_df: DataFrame) -> DataFrame:
    """Update the table to match ``source_df``, and return each partition's ``action`` and row counts.

    Partitions are compared by checksum, so detecting changes does not shuffle the data rows. All changes
    are committed atomically, and the files of unchanged partitions are not touched.
    """
    partition_column = column(table.partition_by[0])
    action = (
        F.when(F.col("prev_rows") == 0, "created")
        .when(F.col("curr_rows") == 0, "dropped")
        .when(F.col("differs"), "rewritten")
        .otherwise("kept")
    )
    comparison_df = compare_checksums(
        table.read(if_missing=source_df.schema), source_df, partition_column
    )
    report_df = comparison_df.select(
        partition_column, action.alias("action"), "prev_rows", "curr_rows"
    )
    report_rows = report_df.collect()
    changed_partitions = [row[0] for row in report_rows if row.action != "kept"]
    if changed_partitions:
        dtype = report_df.schema[0].dataType
        is_changed = partition_column.isin(
            [
                F.lit(str(value)).cast(dtype)
                for value in changed_partitions
                if value is not None
            ]
        )
        changed_df = source_df.filter(
            is_changed | partition_column.isNull()
            if None in changed_partitions
            else is_changed
        )
        table.replace_partitions(
            balanced_repartition(changed_df, table.partition_by), changed_partitions
        )
    return inline_table(table.spark, report_rows, report_df.schema)
