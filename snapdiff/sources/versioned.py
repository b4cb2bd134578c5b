"""Parquet tables with atomic commits, so an interrupted job leaves either the old or the new version intact."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdiff.functions.columns import quote_names
from snapdiff.sources.files import HadoopPath, RunDirectory
from snapdiff.sources.inline import empty_table

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 represents the table before its first write."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)


class VersionedTable:
    """A table made of immutable Parquet directories and versioned manifests listing the active ones.

    Each change is written to a new directory and then committed by a manifest file in ``_versions``.
    The manifest also stores commit metadata (``notes``), such as the last completed batch, so data and
    progress stay consistent. A DataFrame from :meth:`read` is pinned to its version. Only a single
    writer per table is supported.

    A *partition* is a value of the first column in ``partition_by``: a string, date, integer or boolean.
    """

    def __init__(
        self, spark: SparkSession, path: object, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self.partition_by = list(partition_by)
        self._last_seen = TableVersion()
        self._own_folders: list[RunDirectory] = []

    @classmethod
    def open(cls, spark: SparkSession, path: object) -> VersionedTable:
        """Open a table, reusing the partition columns of its latest version for subsequent writes."""
        table = cls(spark, path)
        table.partition_by = list(table.latest().partition_by)
        if not table.partition_by and any(
            "/" in directory for directory in table.latest().folders
        ):
            raise ValueError(
                f"the table in {table.location} is partitioned, but does not record by which columns"
            )
        return table

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        number = self._last_seen.number
        if not number:
            names = (self.location / "_versions").names()
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if not name.startswith(".")
                ),
                default=0,
            )
        while self._version_file(number + 1).exists():
            number += 1
        if number != self._last_seen.number:
            self._last_seen = self._version(number)
        return self._last_seen

    def exists(self) -> bool:
        """Return True if at least one version has been committed."""
        return self.latest().number > 0

    @property
    def notes(self) -> dict:
        """The merged metadata of all commits, with later values overriding earlier ones."""
        return deepcopy(self.latest().notes)

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions as strings."""
        return {get_partition_value(directory) for directory in self.latest().folders}

    def read(
        self,
        number: int | None = None,
        partitions: Collection | None = None,
        if_missing: StructType | None = None,
    ) -> DataFrame:
        """Read version ``number`` of the table, or the latest version by default.

        If ``partitions`` is given, other directories are pruned before file listing. If ``if_missing`` is
        given and the table has not been written yet, return an empty DataFrame with that schema.
        """
        version = self.latest() if number is None else self._version(number)
        schema = StructType.fromJson(version.schema) if version.number else if_missing
        if schema is None:
            raise FileNotFoundError(f"no table has been published in {self.location}")
        data_dirs = (
            version.folders
            if partitions is None
            else _get_partition_folders(version, partitions)
        )
        if not data_dirs:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(
            *(f"{self.location}/{name}" for name in data_dirs)
        ).selectExpr(quote_names(schema.names))

    def overwrite(self, rows: DataFrame, **notes) -> None:
        """Replace the table's contents with ``rows``. Use ``table.overwrite(table.read())`` to compact it."""
        self._publish(self.latest(), [], rows, notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` to the table."""
        self.replace_partitions(rows, (), **notes)

    def replace_partitions(
        self, rows: DataFrame, partitions_to_drop: Collection, **notes
    ) -> None:
        """Drop the given partitions and append ``rows`` in a single commit."""
        latest = self.latest()
        retained_dirs = sorted(
            {*latest.folders} - {*_get_partition_folders(latest, partitions_to_drop)}
        )
        if retained_dirs and dict(rows.dtypes) != _get_column_types(latest):
            raise ValueError(
                f"the rows do not have the columns and types of the table in {self.location}"
            )
        self._publish(latest, retained_dirs, rows, notes)

    def unused_folders(self) -> list[str]:
        """List write directories unreferenced by the latest version. They can be expired once no reader uses them."""
        active_dirs = {name.partition("/")[0] for name in self.latest().folders}
        write_dirs = [
            name for name in self.location.names() if name.startswith("__write=")
        ]
        return [
            f"{self.location}/{name}" for name in write_dirs if name not in active_dirs
        ]

    def superseded_folders(self) -> list[str]:
        """List :meth:`unused_folders` plus the replaced partitions in write directories still partly in use."""
        active_dirs = set(self.latest().folders)
        writes = sorted({name.partition("/")[0] for name in active_dirs if "/" in name})
        partitions = [
            f"{write}/{name}"
            for write in writes
            for name in (self.location / write).names()
            if "=" in name
        ]
        return self.unused_folders() + [
            f"{self.location}/{name}" for name in partitions if name not in active_dirs
        ]

    def discard_own_superseded(self) -> None:
        """Delete superseded data written by this instance. Older versions that reference it become unreadable."""
        active_dirs = self.latest().folders
        for run_dir in self._own_folders:
            if run_dir.name not in active_dirs:
                run_dir.discard(
                    keep={
                        name.partition("/")[2]
                        for name in active_dirs
                        if name.startswith(f"{run_dir.name}/")
                    }
                )

    def _publish(
        self,
        latest: TableVersion,
        retained_dirs: list[str],
        rows: DataFrame,
        notes: dict,
    ) -> None:
        number = latest.number + 1
        # Use a partition-style name so Spark reads the directories of multiple writes as one table.
        run_dir = RunDirectory(self.location, f"__write=v{number}")
        self._own_folders.append(run_dir)
        rows.write.partitionBy(*self.partition_by).parquet(run_dir.path)
        new_dirs = [run_dir.name]
        if self.partition_by:
            new_dirs = [
                f"{run_dir.name}/{name}" for name in run_dir.names() if "=" in name
            ]
        version = TableVersion(
            number,
            rows.schema.jsonValue(),
            retained_dirs + new_dirs,
            latest.notes | notes,
            self.partition_by,
        )
        self._version_file(number).create_json(asdict(version))

    def _version(self, number: int) -> TableVersion:
        return (
            TableVersion(**self._version_file(number).read_json())
            if number
            else TableVersion()
        )

    def _version_file(self, number: int) -> HadoopPath:
        return self.location / "_versions" / f"{number:010d}.json"


def get_partition_value(directory: str) -> str:
    """Extract the partition value, as a string, from a data directory's path."""
    return unquote(directory.rpartition("=")[2])


def _get_column_types(version: TableVersion) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(version.schema)
    }


def _get_partition_folders(version: TableVersion, partitions: Collection) -> list[str]:
    partition_values = {_format_partition_value(value) for value in partitions}
    return [
        directory
        for directory in version.folders
        if get_partition_value(directory) in partition_values
    ]


def _format_partition_value(value: object) -> str:
    if value is None or value == "":
        return NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)
