"""Erase data subjects, and references to them, from stored archives.

Only partitions that contain an erased id are rewritten. The superseded files still hold the erased data.
Those written by this run are deleted, but the library never deletes files from earlier runs: the receipt
lists their directories, and the erasure is complete only once their owner has removed them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import column, quote_names, sum_of
from snapdiff.operators.skew import size_aware_lookup_join
from snapdiff.operators.validation import require_columns
from snapdiff.sources.inline import inline_table
from snapdiff.sources.scratch import materialize
from snapdiff.sources.versioned import VersionedTable

RECEIPT_SCHEMA = "archive string, removed_rows bigint, cleared_references bigint, folders_to_remove array<string>"


class PersonalDataTable(NamedTuple):
    """A stored table, its data subject id column, and the columns that reference other subjects."""

    table: VersionedTable
    subject: str
    references: Sequence[str] = ()


def erase_subjects(
    archives: Mapping[str, PersonalDataTable],
    subject_ids: DataFrame,
    receipts: VersionedTable,
    run_id: str,
) -> DataFrame:
    """Delete the rows for ``subject_ids``, a single-column DataFrame, and set remaining references to them to null.

    Nothing else changes: duplicate rows and null ids are preserved. Each archive is committed atomically with
    its counts, so retrying a ``run_id`` after a failure produces the same archives and the same counts.

    Returns the receipt, which is written as the next version of ``receipts``. It has one row per ``archive``:
    ``removed_rows``, ``cleared_references``, and the ``folders_to_remove`` left by earlier runs.
    """
    for name, archive in archives.items():
        _validate_erasure_inputs(name, archive, subject_ids)
    ids_to_erase = materialize(subject_ids.toDF("id").dropna().distinct())
    receipt_rows = []
    for name, archive in archives.items():
        counts = _erase_from_table(archive, ids_to_erase, run_id)
        archive.table.discard_own_superseded()
        receipt_rows.append((name, *counts, archive.table.superseded_folders()))
    receipts.overwrite(
        inline_table(subject_ids.sparkSession, receipt_rows, RECEIPT_SCHEMA),
        run_id=run_id,
    )
    return receipts.read()


def _validate_erasure_inputs(
    name: str, archive: PersonalDataTable, subject_ids: DataFrame
) -> None:
    dtypes = dict(archive.table.read().dtypes)
    id_columns = [archive.subject, *archive.references]
    require_columns(
        dtypes, id_columns, "unknown_column", f"the archive {name} lacks columns"
    )
    if any(
        [dtypes[column_name]] != [dtype for _, dtype in subject_ids.dtypes]
        for column_name in id_columns
    ):
        raise ValueError(
            f"the ids must be one column, of the type that {id_columns} have in the archive {name}"
        )


def _erase_from_table(
    archive: PersonalDataTable, ids_to_erase: DataFrame, run_id: str
) -> tuple[int, int]:
    """Erase ids from one table and return the counts of rows removed and references cleared under ``run_id``.

    Finding the affected rows scans only the id columns.
    """
    table, subject, references = archive
    removed_count, cleared_count = table.notes.get("erasures", {}).get(run_id, (0, 0))
    reference_count = sum_of(_is_erased(name).cast("int") for name in references)
    partition_columns = [
        column(name).alias("partition") for name in table.partition_by[:1]
    ]
    by_partition = _with_erasure_markers(table.read(), archive, ids_to_erase).groupBy(
        *partition_columns
    )
    partition_counts = by_partition.agg(
        F.count_if(_is_erased(subject)).alias("removed"),
        F.sum(F.when(_is_erased(subject), 0).otherwise(reference_count)).alias(
            "cleared"
        ),
    )
    if affected := partition_counts.filter("removed + cleared > 0").collect():
        removed_count += sum(row.removed for row in affected)
        cleared_count += sum(row.cleared for row in affected)
        erasures = table.notes.get("erasures", {}) | {
            run_id: (removed_count, cleared_count)
        }
        if table.partition_by:
            partitions = [row.partition for row in affected]
            table.replace_partitions(
                _apply_erasure(
                    table.read(partitions=partitions), archive, ids_to_erase
                ),
                partitions,
                erasures=erasures,
            )
        else:
            table.overwrite(
                _apply_erasure(table.read(), archive, ids_to_erase), erasures=erasures
            )
    return removed_count, cleared_count


def _apply_erasure(
    df: DataFrame, archive: PersonalDataTable, ids_to_erase: DataFrame
) -> DataFrame:
    retained_df = _with_erasure_markers(df, archive, ids_to_erase).filter(
        ~_is_erased(archive.subject)
    )
    cleared_references = {
        name: F.when(~_is_erased(name), column(name)) for name in archive.references
    }
    return retained_df.withColumns(cleared_references).select(quote_names(df.columns))


def _with_erasure_markers(
    df: DataFrame, archive: PersonalDataTable, ids_to_erase: DataFrame
) -> DataFrame:
    for name in [archive.subject, *archive.references]:
        markers_df = ids_to_erase.select(
            F.col("id").alias(name), F.lit(True).alias(f"__erased_{name}")
        )
        df = size_aware_lookup_join(df, markers_df, [name])
    return df


def _is_erased(name: str) -> Column:
    return column(f"__erased_{name}").isNotNull()
