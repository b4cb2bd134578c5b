"""Three-way merge of two copies of a table, with conflicts written separately for review."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import quote_names
from snapdiff.operators.three_way import CONFLICT, STATE_COLUMNS, merge_three_way
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.scratch import materialize


class MergeResult(NamedTuple):
    """The merge outcome for each key, and the stored merged and review tables."""

    outcomes: DataFrame
    merged: DataFrame
    review: DataFrame


def run_merge(
    base: DataFrame,
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    output: str,
    replace: bool = False,
) -> MergeResult:
    """Compute the merge once, and write the merged rows to ``output/merged`` and conflicts to ``output/review``."""
    output_dir = HadoopPath(base.sparkSession, output)
    if not replace:
        output_dir.require_free()
    outcomes_df = materialize(merge_three_way(base, a, b, keys))
    tables = {
        "merged": outcomes_df.filter("present").select(quote_names(base.columns)),
        "review": outcomes_df.filter(F.col("outcome") == CONFLICT).select(
            *quote_names(keys), *STATE_COLUMNS
        ),
    }

    def write_tables(path: str) -> None:
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")

    output_dir.fill(write_tables, replace)
    stored_dfs = (
        base.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return MergeResult(outcomes_df.drop(*STATE_COLUMNS), *stored_dfs)
