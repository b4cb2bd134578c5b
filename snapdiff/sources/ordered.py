"""Write globally sorted Parquet files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import quote_names
from snapdiff.operators.skew import balanced_sort
from snapdiff.session import broadcast_bytes
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.inline import inline_table

# Spark file names encode the partition ID and the file's sequence number within that partition.
_FILE_NAME = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")
# Upper bound on the broadcast size of one offset entry (file name and first row number).
_OFFSET_BYTES = 160


def write_in_order(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    path: object,
    replace: bool = False,
) -> DataFrame:
    """Write globally sorted rows and read them back with a 1-based ``row_no`` column.

    Each row number is the row's index within its file plus that file's offset. This needs only a row
    count per file and avoids sending all rows through a single task.
    """
    spark = df.sparkSession
    HadoopPath(spark, path).fill(balanced_sort(df, sort_cols).write.parquet, replace)
    stored_df = spark.read.schema(df.schema).parquet(str(path))
    indexed_df = stored_df.selectExpr(
        "*", "_metadata.file_name AS __file", "_metadata.row_index AS __index"
    )
    row_counts = dict(indexed_df.groupBy("__file").count().collect())
    files = sorted(
        row_counts,
        key=lambda name: [int(number) for number in _FILE_NAME.match(name).groups()],
    )
    file_offsets = zip(
        files, accumulate((row_counts[name] for name in files), initial=1)
    )
    offsets_df = inline_table(spark, file_offsets, "__file string, __first_row bigint")
    if len(files) * _OFFSET_BYTES <= broadcast_bytes(spark):
        offsets_df = F.broadcast(offsets_df)
    return indexed_df.join(offsets_df, "__file").selectExpr(
        "__first_row + __index AS row_no", *quote_names(df.columns)
    )
