"""Schema validation that rejects invalid requests before any data is read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapdiff.functions.columns import columns_except
from snapdiff.labels import FLAG, LOAD_TIME
from snapdiff.sources.inline import inline_table


class InvalidComparison(ValueError):
    """A request failed validation. ``reason`` is a stable error code and ``columns`` lists the offending columns."""

    def __init__(self, reason: str, message: str, columns: Sequence[str] = ()):
        super().__init__(f"{message}: {list(columns)}" if columns else message)
        self.reason = reason
        self.columns = list(columns)


def require_columns(
    available: Iterable[str], required: Iterable[str], reason: str, message: str
) -> None:
    """Raise :class:`InvalidComparison` if any required column is missing. Names are case-sensitive."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise InvalidComparison(reason, message, missing)


def check_keys(keys: Sequence[str], **tables: DataFrame) -> None:
    """Check that every table is a DataFrame and ``keys`` is a non-empty list of distinct columns present in each."""
    for role, table in tables.items():
        if not isinstance(table, DataFrame):
            raise InvalidComparison(
                f"{role}_not_table", f"{role} must be a Spark DataFrame"
            )
    if not keys or isinstance(keys, str):
        raise InvalidComparison(
            "no_keys", "keys must be a non-empty list of column names"
        )
    for role, table in tables.items():
        require_columns(
            table.columns, keys, f"key_not_in_{role}", f"{role} is missing key columns"
        )
    if len(set(keys)) < len(keys):
        raise InvalidComparison("repeated_key", "a key column is named twice", keys)


def check_comparison(
    prev: DataFrame,
    curr: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    allow_added_columns: bool = False,
) -> None:
    """Run the checks common to all comparisons, raising :class:`InvalidComparison` on the first failure."""
    check_keys(keys, prev=prev, curr=curr)
    require_columns(
        columns_except(curr, keys),
        ignore,
        "unknown_column",
        "curr has no such non-key columns to ignore",
    )
    if not allow_added_columns:
        compared_cols = columns_except(curr, [*keys, *ignore])
        require_columns(
            prev.columns,
            compared_cols,
            "column_not_in_prev",
            "prev lacks columns that curr has",
        )


def check_reserved_columns(df: DataFrame, *extra_reserved: str) -> None:
    """Reject a table that already has a standard audit column or one of ``extra_reserved``."""
    collisions = [
        name
        for name in df.columns
        if name.lower() in (FLAG, LOAD_TIME, *extra_reserved)
    ]
    if collisions:
        raise InvalidComparison(
            "reserved_column",
            "drop or rename the columns that the audit adds itself",
            collisions,
        )


def check_requests(
    spark: SparkSession, requests: Iterable[tuple[DataFrame, DataFrame, Sequence[str]]]
) -> DataFrame:
    """Validate (prev, curr, keys) requests without running them, reporting every outcome instead of failing fast."""
    outcomes = []
    for request_no, request in enumerate(requests, start=1):
        try:
            check_comparison(*request)
        except InvalidComparison as error:
            outcomes.append(
                (request_no, error.reason, ",".join(error.columns) or None, str(error))
            )
        else:
            outcomes.append((request_no, "ok", None, None))
    return inline_table(
        spark,
        outcomes,
        "request_no int, outcome string, missing_columns string, message string",
    )
