"""Read CSV snapshots with an inferred or declared schema.

Files have a header and use comma delimiters, double-quote quoting and backslash-escaped quotes.
Multiline fields are not supported. Blank lines are skipped, fields are not trimmed and empty fields are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.functions.columns import quote_names
from snapdiff.operators.validation import check_comparison, require_columns
from snapdiff.sources.csv_lines import check_lines
from snapdiff.sources.csv_types import inferred_column, profile_columns
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.inline import empty_table
from snapdiff.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_NUMBER_BITS = 33
# These two code points are Unicode noncharacters, so using them as the delimiter leaves lines unsplit.
_NO_SEPARATOR = "\ufdd0\ufdd1"


class CsvSnapshots(NamedTuple):
    """Two snapshots with a common schema, and their row counts."""

    prev: DataFrame
    curr: DataFrame
    prev_rows: int
    curr_rows: int


def read_csv_snapshots(
    spark: SparkSession, prev_path: str, curr_path: str, keys: Sequence[str]
) -> CsvSnapshots:
    """Read two snapshots with a common schema inferred from both. Each file is parsed once.

    Inferring schemas separately would make ``100`` differ from ``100.0`` if only one file had fractional values.
    Missing fields are null and extra fields are dropped. The comparison is validated up front from the headers.
    """
    prev, curr = read_fields(spark, prev_path), read_fields(spark, curr_path)
    prev = prev if prev.columns else empty_table(spark, curr.schema)
    curr = curr if curr.columns else empty_table(spark, prev.schema)
    check_comparison(prev, curr, keys)
    tagged_dfs = (
        df.select(F.lit(df is curr).alias("__is_curr"), *quote_names(curr.columns))
        for df in (prev, curr)
    )
    parsed_df = materialize(DataFrame.union(*tagged_dfs))
    prev, curr = (
        parsed_df.filter(F.col("__is_curr") == is_curr).drop("__is_curr")
        for is_curr in (False, True)
    )
    profiles = sorted(
        profile_columns(prev, curr).collect(), key=lambda profile: profile.position
    )
    typed_cols = [inferred_column(profile) for profile in profiles]
    return CsvSnapshots(
        prev.select(typed_cols),
        curr.select(typed_cols),
        profiles[0].prev_rows,
        profiles[0].curr_rows,
    )


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns. All files must have the same header. An empty directory yields no columns."""
    location = HadoopPath(spark, path)
    if location.exists() and all(name[0] in "._" for name in location.names()):
        return empty_table(spark, StructType())
    return spark.read.csv(
        path, header=True, enforceSchema=False, recursiveFileLookup=True
    )


def read_checked_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV data lines with their source ``file`` and validate them using :func:`check_lines` with ``exact``.

    The header must match the declared columns, in any order. Repeated header lines are treated as data.
    """
    header = read_fields(spark, path).columns or schema.names
    require_columns(
        header,
        schema.names,
        "column_not_in_header",
        f"the header in {path} lacks declared columns",
    )
    require_columns(
        schema.names,
        header,
        "column_not_declared",
        f"the header in {path} has undeclared columns",
    )
    # Unlike the text reader, the CSV reader can skip exactly one line per file.
    lines = spark.read.csv(
        path,
        "line string",
        sep=_NO_SEPARATOR,
        quote="",
        header=True,
        recursiveFileLookup=True,
    )
    return check_lines(
        lines.selectExpr("_metadata.file_path AS file", "line"),
        schema,
        header,
        exact=True,
    )


def write_lines(lines: DataFrame, header: str, path: str) -> None:
    """Write the ``line`` column as CSV files. Each task prepends the header to its own file, avoiding a shuffle."""
    # Append a blank line so that at least one file with a header is written, even for empty input.
    padded_lines = lines.select("line").union(lines.sparkSession.sql("SELECT ''"))
    is_first_row = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
    text = F.concat_ws("\n", F.when(is_first_row, header), "line")
    padded_lines.select(text).write.option("maxRecordsPerFile", 0).text(path)
