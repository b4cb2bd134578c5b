"""Tests for the command-line interface."""

from __future__ import annotations

import json
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest

import snapdiff
from snapdiff.cli import EXIT_REJECTED, main
from snapdiff.sources.versioned import VersionedTable

FEED = "record_id bigint, batch_date date, changed_at timestamp_ntz, is_deleted boolean, emp_id int, v string"
JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
EXPECTED_COUNTS = {"inserted": 1, "updated": 1, "unchanged": 1}


@pytest.fixture
def inputs(table, stored, tmp_path):
    """Map each uppercase command placeholder to a factory that builds its value."""
    prev = [(1, "a"), (2, "a"), (3, "a")]
    curr = [(1, "a"), (2, "b"), (4, "a")]

    def write_parquet(rows):
        return stored(table("emp_id int, v string", *rows))

    def write_text_file(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    def write_csv(name, rows):
        return write_text_file(
            name, "".join(f"{key},{value}\n" for key, value in [("emp_id", "v"), *rows])
        )

    def write_config():
        entry = {
            "name": "staff",
            "prev": write_parquet(prev),
            "curr": {"path": write_parquet(curr)},
            "keys": ["emp_id"],
        }
        return write_text_file("config.json", json.dumps({"tables": [entry]}))

    def write_versioned_table(df):
        VersionedTable(
            df.sparkSession, tmp_path / "versioned", ["snapshot_date"]
        ).overwrite(df)
        return str(tmp_path / "versioned")

    snapshot_rows = [*((*row, JAN) for row in prev), *((*row, FEB) for row in curr)]
    return {
        "PREV": lambda: write_parquet(prev),
        "CURR": lambda: write_parquet(curr),
        "PREV_CSV": lambda: write_csv("prev.csv", prev),
        "CURR_CSV": lambda: write_csv("curr.csv", curr),
        "ARCHIVE": lambda: stored(
            table("emp_id int, v string, snapshot_date date", *snapshot_rows)
        ),
        "FEED": lambda: stored(
            table(
                FEED,
                *((row[0], FEB, datetime(2025, 2, 1), False, *row) for row in curr),
            )
        ),
        "VERSIONED": lambda: write_versioned_table(
            table("emp_id int, v string, snapshot_date date", *snapshot_rows)
        ),
        "IDS": lambda: stored(table("id int", (2,))),
        "CONFIG": write_config,
        "ROW_SCHEMA": lambda: "emp_id int, v string",
        "FEED_SCHEMA": lambda: FEED,
        "OUT": lambda: str(tmp_path / "output"),
    }


@pytest.fixture
def run(spark, inputs):
    return lambda command: main(
        [inputs[arg]() if arg in inputs else arg for arg in command.split()], spark
    )


@pytest.mark.parametrize(
    ("command", "figures"),
    [
        (
            "audit --prev PREV --curr CURR --output OUT",
            EXPECTED_COUNTS | {"deleted": 0},
        ),
        (
            "audit --prev PREV --curr CURR --output OUT --full-snapshot --ignore v",
            {"deleted": 1, "unchanged": 2},
        ),
        (
            "csv --prev PREV_CSV --curr CURR_CSV --keys emp_id v",
            {"prev_rows": 3, "inserted": 2},
        ),
        (
            "csv-declared --prev PREV_CSV --curr CURR_CSV --schema ROW_SCHEMA --output OUT",
            EXPECTED_COUNTS,
        ),
        (
            "quarantine --prev PREV --curr CURR --output OUT --strict",
            EXPECTED_COUNTS | {"quarantined": 0},
        ),
        ("counts --prev PREV --curr CURR", EXPECTED_COUNTS | {"prev_only": 1}),
        (
            "keys --prev PREV --curr CURR",
            {"key_rank": 3, "key_columns": "v", "ambiguous_rows": 5},
        ),
        (
            "merge --prev PREV --copies CURR PREV --output OUT",
            {"rows": 3, "conflicts": 0},
        ),
        ("bitemporal --feed FEED --output OUT", {"rows": 3, "superseded": 0}),
        ("surrogates --archive ARCHIVE --output OUT", {"rows": 6, "keys": 4}),
        (
            "erase --table VERSIONED --ids IDS --output OUT --run-id first",
            {"removed_rows": 2},
        ),
        ("events --prev PREV --curr CURR --output OUT", {"deleted": 1, "unchanged": 0}),
        (
            "tables --config CONFIG --output OUT",
            EXPECTED_COUNTS | {"table_name": "staff"},
        ),
        ("upsert --base PREV --curr CURR --output OUT --run-id first", {"rows": 4}),
        ("digests --curr CURR --output OUT --run-id first", {"inserted": 3}),
        ("history --curr CURR --date 2025-02-01 --output OUT", {"open": 3}),
        (
            "daily --base PREV --feed FEED --output OUT",
            EXPECTED_COUNTS | {"rows_after": 4},
        ),
        (
            "backfill --archive ARCHIVE --output OUT",
            EXPECTED_COUNTS | {"snapshot_date": "2025-02-01"},
        ),
        ("guard --archive ARCHIVE --output OUT", {"accepted": False}),
        ("mirror --archive ARCHIVE --output OUT", {"rows": 4, "deleted": 1}),
        (
            "stream-labels --prev PREV --feed FEED --schema FEED_SCHEMA --output OUT",
            {"micro_batches": 1},
        ),
        (
            "stream-changes --feed FEED --schema FEED_SCHEMA --output OUT",
            {"micro_batches": 1},
        ),
        (
            "stream-replica --prev PREV --feed FEED --schema FEED_SCHEMA --output OUT",
            {"micro_batches": 1},
        ),
        (
            "stream-volume --feed FEED --schema FEED_SCHEMA --output OUT --by v",
            {"micro_batches": 1},
        ),
        (
            "stream-bursts --feed FEED --schema FEED_SCHEMA --output OUT",
            {"micro_batches": 1},
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_output_ends_with_json_summary(run, capsys, command, figures):
    assert run(command) == 0
    assert (
        figures.items() <= json.loads(capsys.readouterr().out.splitlines()[-1]).items()
    )


def test_rejects_invalid_requests_with_error_message(run, capsys):
    assert run("audit --prev PREV --curr CURR --output OUT --keys id") == EXIT_REJECTED
    assert "missing key columns" in capsys.readouterr().err
    assert run("counts --prev PREV --curr OUT") == EXIT_REJECTED
    assert "does not exist" in capsys.readouterr().err
    exit_codes = [
        run(f"audit --prev PREV --curr CURR --output OUT {flag}")
        for flag in ("", "", "--replace")
    ]
    assert exit_codes == [0, EXIT_REJECTED, 0]


def test_csv_job_runs_as_subprocess_and_prints_results(inputs):
    path_args = ["--prev", inputs["PREV_CSV"](), "--curr", inputs["CURR_CSV"]()]
    command = [sys.executable, "-m", "snapdiff", "csv", *path_args, "--show", "5"]
    root = Path(snapdiff.__file__).parents[1]
    lines = subprocess.check_output(
        command, cwd=root, text=True, timeout=300
    ).splitlines()
    assert [line for line in lines if line.isalpha()] == [
        "inserts",
        "updates",
        "unchanged",
        "audit",
    ]
    assert EXPECTED_COUNTS.items() <= json.loads(lines[-1]).items()
