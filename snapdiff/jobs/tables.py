"""Nightly audit job for a configured list of tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from snapdiff.labels import (
    INSERT,
    UNCHANGED,
    UPDATE,
    flag_counts,
    load_time_column,
    resolve_run_time,
)
from snapdiff.operators.comparison import Comparison
from snapdiff.sources.audit import write_audit
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.inline import inline_table

_LOG_SCHEMA = "table_name string, prev_rows bigint, curr_rows bigint, inserted bigint, updated bigint, unchanged bigint"


@dataclass(frozen=True)
class SnapshotSource:
    """A Parquet source. ``where`` and ``drop`` select one snapshot from a table that holds several."""

    path: str
    where: str = "true"
    drop: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot as a DataFrame."""
        return spark.read.parquet(self.path).filter(self.where).drop(*self.drop)


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one table comparison."""

    name: str
    prev: SnapshotSource
    curr: SnapshotSource
    keys: Sequence[str]

    @classmethod
    def from_config(cls, config: Mapping) -> TableSpec:
        """Build from JSON config, where each snapshot is a path or an object with :class:`SnapshotSource` fields."""
        sources = config["prev"], config["curr"]
        prev, curr = (
            (
                SnapshotSource(source)
                if isinstance(source, str)
                else SnapshotSource(**source)
            )
            for source in sources
        )
        return cls(config["name"], prev, curr, config["keys"])


def run_table_audits(
    spark: SparkSession, tables: Sequence[TableSpec], output: str, max_workers: int = 3
) -> DataFrame:
    """Write each table's audit to ``output/audits/<name>``, and return the run log from ``output/log``.

    Every spec is validated before anything is written. A table is complete once it has a log entry;
    rerunning with the same ``output`` processes the remaining tables with the first attempt's load timestamp.
    Up to ``max_workers`` tables run concurrently, so that a small table does not leave the cluster idle.
    """
    names = [table.name for table in tables]
    if len(set(names)) < len(names) or not all(
        re.fullmatch(r"[A-Za-z0-9][\w.-]*", name) for name in names
    ):
        raise ValueError(
            f"table names must be distinct and usable as folder names: {names}"
        )
    output_dir = HadoopPath(spark, output)
    run_file = output_dir / "run.json"
    load_time = (
        datetime.fromisoformat(run_file.read_json()["load_time"])
        if run_file.exists()
        else resolve_run_time()
    )
    comparisons = [
        Comparison(t.prev.read(spark), t.curr.read(spark), t.keys, load_time=load_time)
        for t in tables
    ]
    if not run_file.exists():
        run_file.create_json({"load_time": load_time.isoformat()})

    def audit_if_pending(name: str, comparison: Comparison) -> dict:
        log_file = output_dir / "log" / f"{name}.json"
        if not log_file.exists():
            log_file.create_json(
                _audit_table(name, comparison, output_dir / "audits" / name)
            )
        return log_file.read_json()

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(audit_if_pending), *args)
            for args in zip(names, comparisons)
        ]
    log_rows = [future.result().values() for future in futures]
    return inline_table(spark, log_rows, _LOG_SCHEMA).select(
        "*", load_time_column(load_time)
    )


def _audit_table(name: str, comparison: Comparison, audit_dir: HadoopPath) -> dict:
    """Write one table's audit, overwriting any output from a failed attempt, and return its log entry."""
    audit_df = write_audit(comparison.audit(), audit_dir, replace=True)
    return {
        "table_name": name,
        "prev_rows": comparison.prev.rows.count(),
        "curr_rows": comparison.curr.rows.count(),
        **audit_df.select(flag_counts(INSERT, UPDATE, UNCHANGED)).first().asDict(),
    }
