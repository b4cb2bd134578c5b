"""Snapshot-based change data capture (CDC) for Spark."""

from snapdiff.functions.digest import with_row_digest
from snapdiff.functions.equality import Tolerance
from snapdiff.jobs.audit import run_audit
from snapdiff.labels import DELETE, FLAG, INSERT, LOAD_TIME, UNCHANGED, UPDATE
from snapdiff.operators.alignment import schema_drift
from snapdiff.operators.comparison import ChangeSet, Comparison
from snapdiff.operators.tally import change_counts
from snapdiff.operators.validation import InvalidComparison, check_comparison
from snapdiff.session import build_session, session_conf
from snapdiff.sources.audit import split_audit, write_audit
from snapdiff.sources.versioned import VersionedTable

__all__ = [
    "DELETE",
    "FLAG",
    "INSERT",
    "LOAD_TIME",
    "UNCHANGED",
    "UPDATE",
    "ChangeSet",
    "Comparison",
    "InvalidComparison",
    "Tolerance",
    "VersionedTable",
    "build_session",
    "change_counts",
    "check_comparison",
    "run_audit",
    "schema_drift",
    "session_conf",
    "split_audit",
    "with_row_digest",
    "write_audit",
]
