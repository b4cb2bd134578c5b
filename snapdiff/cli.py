"""Command-line interface with one subcommand per job. Each prints a run summary as JSON lines."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdiff.functions.digest import DIGEST_FUNCTIONS
from snapdiff.jobs.audit import run_audit, run_quarantined_audit
from snapdiff.jobs.backfill import backfill_audit
from snapdiff.jobs.csv_audit import DEFAULT_KEYS, run_csv_audit, run_declared_csv_audit
from snapdiff.jobs.digest_store import DigestStore
from snapdiff.jobs.erasure import PersonalDataTable, erase_subjects
from snapdiff.jobs.guard import publish_validated_changes
from snapdiff.jobs.history import IncrementalHistory
from snapdiff.jobs.increments import DailyIncrementLoader
from snapdiff.jobs.merge import run_merge
from snapdiff.jobs.mirror import sync_mirror
from snapdiff.jobs.surrogates import SurrogateKeyLoader
from snapdiff.jobs.tables import TableSpec, run_table_audits
from snapdiff.jobs.upsert import UpsertTarget
from snapdiff.labels import DELETE, INSERT, UNCHANGED, UPDATE, flag_counts
from snapdiff.operators.archive import Archive, count_changes
from snapdiff.operators.bitemporal import bitemporal_history
from snapdiff.operators.key_discovery import rank_candidate_keys
from snapdiff.operators.tally import change_counts
from snapdiff.session import build_session
from snapdiff.sources.audit import sort_by_key, split_audit, write_audit
from snapdiff.sources.events import change_events, write_events
from snapdiff.sources.files import HadoopPath
from snapdiff.sources.scratch import new_scratch_path
from snapdiff.sources.versioned import VersionedTable
from snapdiff.streaming.activity import EditBurstSessionizer, HourlyVolumeAggregator
from snapdiff.streaming.base import StreamJob, read_parquet_stream
from snapdiff.streaming.labelling import (
    ReplicaUpdater,
    RunningLabeller,
    SnapshotLabeller,
)

EXIT_REJECTED = 2

# The add_argument() kwargs for each option. Commands reference the options they use by name.
_OPTIONS = {
    "prev": {"required": True, "help": "the previous snapshot"},
    "curr": {"required": True, "help": "the current snapshot or increment"},
    "keys": {
        "nargs": "+",
        "default": list(DEFAULT_KEYS),
        "help": "the business key columns (default: emp_id)",
    },
    "output": {"required": True, "help": "the folder that the job writes to"},
    "replace": {
        "action": "store_true",
        "help": "replace existing output, which is kept under a hidden name",
    },
    "show": {
        "type": int,
        "default": 0,
        "metavar": "N",
        "help": "print N rows of each kind and of the whole audit",
    },
    "ordered": {
        "action": "store_true",
        "help": "store the audit as files in key order, not by kind of change",
    },
    "full-snapshot": {
        "action": "store_true",
        "help": "report previous rows that the current table lacks as deletes",
    },
    "ignore": {
        "nargs": "+",
        "default": [],
        "help": "columns whose changes cause no update",
    },
    "allow-added-columns": {
        "action": "store_true",
        "help": "count columns that the previous side lacks as null there",
    },
    "null-safe-keys": {
        "action": "store_true",
        "help": "let null match null in key columns",
    },
    "small-side": {
        "choices": ["prev", "curr"],
        "help": "the side to broadcast, if it measures small enough",
    },
    "digest": {
        "choices": sorted(DIGEST_FUNCTIONS),
        "default": "xxhash",
        "help": "how rows are compared (default: xxhash)",
    },
    "strict": {
        "action": "store_true",
        "help": "stop before any write if a key is null or ambiguous",
    },
    "schema": {
        "required": True,
        "help": "the declared schema, such as 'id bigint, name string'",
    },
    "config": {
        "required": True,
        "help": 'a JSON file: {"tables": [{"name", "prev", "curr", "keys"}, ...]}',
    },
    "base": {
        "required": True,
        "help": "the snapshot to start from; read only by the first run",
    },
    "run-id": {
        "required": True,
        "help": "a name for this run; repeat it to retry the run",
    },
    "date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the date of the snapshot",
    },
    "feed": {"required": True, "help": "the Parquet folder of increments"},
    "archive": {
        "required": True,
        "help": "the Parquet folder of snapshots, with a snapshot_date column",
    },
    "redo": {
        "nargs": "+",
        "default": [],
        "type": date.fromisoformat,
        "help": "dates to write again",
    },
    "max-deleted-percent": {
        "type": float,
        "default": 20,
        "help": "hold back snapshots that delete more (default: 20)",
    },
    "copies": {
        "nargs": 2,
        "required": True,
        "metavar": ("A", "B"),
        "help": "two changed copies of the previous table",
    },
    "table": {"required": True, "help": "the folder of a versioned table"},
    "ids": {
        "required": True,
        "help": "a Parquet table of one column, with the ids to erase",
    },
    "subject": {
        "default": "emp_id",
        "help": "the column that says whom a row is about (default: emp_id)",
    },
    "references": {
        "nargs": "+",
        "default": [],
        "help": "the columns that refer to other people",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute' (default: catch up and stop)"
    },
    "by": {"nargs": "+", "default": [], "help": "the columns to count by"},
    "gap-minutes": {
        "type": float,
        "default": 15,
        "help": "the longest pause within a burst (default: 15)",
    },
    "max-days-late": {
        "type": int,
        "default": 2,
        "help": "set aside records that come later (default: 2)",
    },
}
_COMPARISON_OPTIONS = (
    "full-snapshot ignore allow-added-columns null-safe-keys small-side digest"
)
_STREAM_OPTIONS = "feed schema output interval"


class Command(NamedTuple):
    """A subcommand's handler and its options, keyed by name."""

    run: Callable[[SparkSession, Namespace], None]
    options: dict[str, dict]


_COMMANDS: dict[str, Command] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or ``EXIT_REJECTED`` for an invalid request."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("snapdiff").setLevel(logging.INFO)
    session = spark or build_session(f"snapdiff {args.command}")
    try:
        _COMMANDS[args.command].run(session, args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as exc:
        print(f"snapdiff {args.command}: {exc}", file=sys.stderr)
        return EXIT_REJECTED
    finally:
        if spark is None:
            session.stop()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snapdiff", description="Change capture between table snapshots, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        for option, settings in command.options.items():
            subparser.add_argument(f"--{option}", **settings)
    return parser


def _register_command(name: str, options: str, **overrides: dict) -> Callable:
    """Return a decorator that registers a subcommand with the space-separated ``options``."""

    def decorator(handler: Callable[[SparkSession, Namespace], None]) -> Callable:
        _COMMANDS[name] = Command(
            handler,
            {option: _OPTIONS[option] for option in options.split()} | overrides,
        )
        return handler

    return decorator


@_register_command("audit", f"prev curr keys output replace show {_COMPARISON_OPTIONS}")
def _cmd_audit(spark: SparkSession, args: Namespace) -> None:
    """Compare two Parquet snapshots and write the audit partitioned by change type."""
    audit = run_audit(
        spark,
        args.prev,
        args.curr,
        args.keys,
        args.output,
        replace=args.replace,
        full_snapshot=args.full_snapshot,
        ignore=args.ignore,
        allow_added_columns=args.allow_added_columns,
        null_safe_keys=args.null_safe_keys,
        small_side=args.small_side,
        digest=args.digest,
    )
    _report_audit(audit, args)


@_register_command(
    "csv",
    "prev curr keys ordered replace show",
    output={"help": "the audit's folder (default: scratch space)"},
)
def _cmd_csv(spark: SparkSession, args: Namespace) -> None:
    """Compare two CSV snapshots using a schema inferred from both."""
    output = args.output or new_scratch_path(spark, "csv-audit")
    result = run_csv_audit(
        spark,
        args.prev,
        args.curr,
        output,
        args.keys,
        ordered=args.ordered,
        replace=args.replace,
    )
    _report_audit(
        result.audit,
        args,
        output=output,
        prev_rows=result.prev_rows,
        curr_rows=result.curr_rows,
    )


@_register_command("csv-declared", "prev curr keys schema output replace show")
def _cmd_declared_csv(spark: SparkSession, args: Namespace) -> None:
    """Compare two CSV snapshots using a declared schema, and quarantine the lines that violate it."""
    schema = StructType.fromDDL(args.schema)
    result = run_declared_csv_audit(
        spark,
        args.prev,
        args.curr,
        args.output,
        args.keys,
        schema,
        replace=args.replace,
    )
    _report_audit(result.audit, args, quarantined=result.quarantine.count())


@_register_command("quarantine", "prev curr keys output replace show strict")
def _cmd_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write an audit with one row per key, and quarantine the rows with null or ambiguous keys."""
    prev, curr = _read_snapshots(spark, args)
    result = run_quarantined_audit(
        prev, curr, args.keys, args.output, strict=args.strict, replace=args.replace
    )
    _report_audit(result.audit, args, quarantined=result.quarantine.count())


@_register_command("counts", "prev curr keys")
def _counts(spark: SparkSession, args: Namespace) -> None:
    """Count the changes between two Parquet snapshots without writing any output files."""
    _report_summary(change_counts(*_read_snapshots(spark, args), args.keys))


@_register_command("keys", "prev curr")
def _keys(spark: SparkSession, args: Namespace) -> None:
    """Rank columns and column pairs as candidate business keys for two Parquet snapshots."""
    ranked = rank_candidate_keys(*_read_snapshots(spark, args))
    _report_summary(ranked.select("key_rank", *ranked.drop("key_rank").columns))


@_register_command("merge", "prev copies keys output replace")
def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Run a column-level three-way merge of two modified copies of a table, and save conflicts for review."""
    result = run_merge(
        *map(spark.read.parquet, [args.prev, *args.copies]),
        args.keys,
        args.output,
        args.replace,
    )
    print(
        json.dumps({"rows": result.merged.count(), "conflicts": result.review.count()})
    )


@_register_command("events", "prev curr keys output replace")
def _cmd_events(spark: SparkSession, args: Namespace) -> None:
    """Publish the changes between two Parquet snapshots as JSON events."""
    _report_flag_counts(
        write_events(
            change_events(*_read_snapshots(spark, args), args.keys),
            args.output,
            args.replace,
        )
    )


@_register_command("tables", "config output")
def _cmd_tables(spark: SparkSession, args: Namespace) -> None:
    """Compare a configured list of tables. Reuse the output directory to resume an interrupted run."""
    entries = HadoopPath(spark, args.config).read_json()["tables"]
    _report_summary(
        run_table_audits(
            spark, [TableSpec.from_config(entry) for entry in entries], args.output
        )
    )


@_register_command("upsert", "base curr keys output run-id")
def _cmd_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert an incremental batch into a target table."""
    target = UpsertTarget(spark, args.output, args.keys)
    if not target.table.exists():
        target.seed(spark.read.parquet(args.base))
    _report_summary(
        target.merge(spark.read.parquet(args.curr), args.run_id).selectExpr(
            "count(*) AS rows"
        )
    )


@_register_command("digests", "curr keys output run-id")
def _digests(spark: SparkSession, args: Namespace) -> None:
    """Compare a table against the row digests from earlier runs, and write its audit under the run id."""
    labelled = DigestStore(spark, f"{args.output}/store", args.keys).run(
        spark.read.parquet(args.curr), args.run_id
    )
    _report_flag_counts(
        write_audit(labelled, f"{args.output}/audits/{args.run_id}", replace=True)
    )


@_register_command("history", "curr date keys output")
def _cmd_history(spark: SparkSession, args: Namespace) -> None:
    """Merge a full snapshot into an SCD Type 2 history table."""
    versions = IncrementalHistory(spark, args.output, args.keys).merge(
        spark.read.parquet(args.curr), args.date
    )
    _report_summary(
        versions.selectExpr("count(*) AS versions", "count_if(is_current) AS open")
    )


@_register_command("daily", "base feed keys output")
def _cmd_daily(spark: SparkSession, args: Namespace) -> None:
    """Label and apply pending daily increments."""
    job = DailyIncrementLoader(spark, args.output, args.keys)
    if not job.state.base.exists():
        job.state.seed(spark.read.parquet(args.base))
    _report_summary(job.run(spark.read.parquet(args.feed)))


@_register_command("bitemporal", "feed keys output")
def _cmd_bitemporal(spark: SparkSession, args: Namespace) -> None:
    """Build a bitemporal history table (valid time and transaction time) from a feed."""
    history = VersionedTable(spark, args.output)
    history.overwrite(bitemporal_history(spark.read.parquet(args.feed), args.keys))
    _report_summary(
        history.read().selectExpr("count(*) AS rows", "count(known_to) AS superseded")
    )


@_register_command("backfill", "archive keys output redo")
def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing audits for a snapshot archive."""
    audit = backfill_audit(
        Archive(spark.read.parquet(args.archive), args.keys), args.output, args.redo
    )
    _report_summary(count_changes(audit))


@_register_command("guard", "archive keys output max-deleted-percent")
def _cmd_guard(spark: SparkSession, args: Namespace) -> None:
    """Publish the changes from an archive's new snapshots, withholding snapshots that appear truncated."""
    archive = Archive(spark.read.parquet(args.archive), args.keys)
    _report_summary(
        publish_validated_changes(archive, args.output, args.max_deleted_percent)
    )


@_register_command("mirror", "archive keys output")
def _cmd_mirror(spark: SparkSession, args: Namespace) -> None:
    """Apply an archive's new snapshots to a mirror table, soft-deleting missing keys."""
    mirror = sync_mirror(
        VersionedTable(spark, args.output), spark.read.parquet(args.archive), args.keys
    )
    _report_summary(
        mirror.selectExpr("count(*) AS rows", "count_if(is_deleted) AS deleted")
    )


@_register_command("surrogates", "archive keys output")
def _cmd_surrogates(spark: SparkSession, args: Namespace) -> None:
    """Load an archive's new snapshots, assigning a sequential surrogate key to each new business key."""
    df = SurrogateKeyLoader(spark, args.output, args.keys).load(
        spark.read.parquet(args.archive)
    )
    _report_summary(df.selectExpr("count(*) AS rows", "count_if(is_new) AS keys"))


@_register_command("erase", "table ids subject references output run-id")
def _cmd_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase data subjects from a versioned table. The output receipt lists the old directories you must delete."""
    archives = {
        args.table: PersonalDataTable(
            VersionedTable.open(spark, args.table), args.subject, args.references
        )
    }
    _report_summary(
        erase_subjects(
            archives,
            spark.read.parquet(args.ids),
            VersionedTable(spark, args.output),
            args.run_id,
        )
    )


@_register_command("stream-labels", f"{_STREAM_OPTIONS} prev keys")
def _cmd_stream_labels(spark: SparkSession, args: Namespace) -> None:
    """Label incoming records against a static snapshot."""
    _run_stream(
        spark,
        args,
        SnapshotLabeller(spark, args.output, args.keys, spark.read.parquet(args.prev)),
    )


@_register_command("stream-changes", f"{_STREAM_OPTIONS} keys")
def _cmd_stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Label incoming records against the latest known version of their key."""
    _run_stream(spark, args, RunningLabeller(spark, args.output, args.keys))


@_register_command("stream-replica", f"{_STREAM_OPTIONS} prev keys")
def _cmd_stream_replica(spark: SparkSession, args: Namespace) -> None:
    """Keep a snapshot replica up to date with incoming records."""
    _run_stream(
        spark,
        args,
        ReplicaUpdater(spark, args.output, args.keys, spark.read.parquet(args.prev)),
    )


@_register_command("stream-volume", f"{_STREAM_OPTIONS} by max-days-late")
def _cmd_stream_volume(spark: SparkSession, args: Namespace) -> None:
    """Count incoming records per hour and group."""
    _run_stream(
        spark,
        args,
        HourlyVolumeAggregator(spark, args.output, args.by, args.max_days_late),
    )


@_register_command("stream-bursts", f"{_STREAM_OPTIONS} keys gap-minutes max-days-late")
def _cmd_stream_bursts(spark: SparkSession, args: Namespace) -> None:
    """Sessionize edits by key, collapsing each burst into a single change."""
    gap = timedelta(minutes=args.gap_minutes)
    _run_stream(
        spark,
        args,
        EditBurstSessionizer(spark, args.output, args.keys, gap, args.max_days_late),
    )


def _run_stream(spark: SparkSession, args: Namespace, job: StreamJob) -> None:
    query = job.start(read_parquet_stream(spark, args.feed, args.schema), args.interval)
    query.awaitTermination()
    print(
        json.dumps(
            {
                "micro_batches": sum(
                    batch.numInputRows > 0 for batch in query.recentProgress
                )
            }
        )
    )


def _read_snapshots(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(args.prev), spark.read.parquet(args.curr)


def _report_audit(audit: DataFrame, args: Namespace, **extra_fields: object) -> None:
    if args.show:
        for title, df in {
            **split_audit(audit)._asdict(),
            "audit": sort_by_key(audit, args.keys),
        }.items():
            print(title)
            df.show(args.show, truncate=False)
    _report_flag_counts(audit, **extra_fields)


def _report_flag_counts(rows: DataFrame, **extra_fields: object) -> None:
    print(
        json.dumps(
            extra_fields
            | rows.select(flag_counts(INSERT, UPDATE, DELETE, UNCHANGED))
            .first()
            .asDict()
        )
    )


def _report_summary(summary: DataFrame) -> None:
    """Collect and print a small summary (one row, or one per table or date), sorted by its first column."""
    for row in sorted(summary.collect(), key=lambda row: row[0]):
        print(json.dumps(row.asDict(), default=str))
