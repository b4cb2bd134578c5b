"""Change events in JSON Lines format: ``key``, ``cdc_flag``, ``before``, ``after`` and ``load_timestamp``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdiff.functions.columns import pack_struct
from snapdiff.labels import FLAG, UNCHANGED, has_flag, load_time_column
from snapdiff.operators.pairing import pair_images
from snapdiff.sources.files import HadoopPath

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def change_events(
    prev: DataFrame,
    curr: DataFrame,
    keys: Sequence[str],
    load_time: datetime | None = None,
) -> DataFrame:
    """Build one event per inserted, updated or deleted key. ``before`` is null for inserts, ``after`` for deletes."""
    changes = pair_images(prev, curr, keys).filter(~has_flag(UNCHANGED))
    return changes.select(
        pack_struct(keys).alias("key"),
        FLAG,
        "before",
        "after",
        load_time_column(load_time),
    )


def write_events(events: DataFrame, path: object, replace: bool = False) -> DataFrame:
    """Write events as JSON Lines and read them back."""
    HadoopPath(events.sparkSession, path).fill(
        events.write.options(**_JSON_OPTIONS).json, replace
    )
    return read_events(events.sparkSession, path, events.schema)


def read_events(
    spark: SparkSession, path: object, schema: StructType | str
) -> DataFrame:
    """Read JSON change events, failing on any line that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(str(path))
    )


def flatten_event_images(events: DataFrame) -> DataFrame:
    """Flatten events into one row per non-null before or after image, identified by the ``image`` column."""
    images = events.selectExpr(
        "key", FLAG, "stack(2, 'before', before, 'after', after) AS (image, row)"
    )
    return images.filter("row IS NOT NULL").selectExpr("key.*", "image", FLAG, "row.*")
