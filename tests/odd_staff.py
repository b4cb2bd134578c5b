"""Synthetic staff extracts with as many data quality issues as the source data contracts allow.

Low-cardinality ids and values make duplicates, ambiguous keys, cycles and ties common. The feed is skewed,
with a third of its records on one id. Some CSV lines are deliberately corrupted.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TABLE_NAMES = """
    employees_prev employees_curr employee_feed csv_exports assignments_prev assignments_curr
    profiles_prev profiles_curr access_grants roster_snapshots pilot_staff
""".split()

IDS = [*range(-17, 60), 2**63 - 1, -(2**63)]
TEXTS = [
    None,
    "",
    " ",
    "__NULL__",
    "x",
    "X",
    " x\t",
    "x|y",
    "y|",
    "|y",
    "y",
    "é",
    "é",
    'a "b", c',
    "~",
]
DOUBLES = [None, 0.0, -0.0, math.nan, math.inf, 4.0, 4.0005, 4.25, 1e7, 1e-4, 2e23]
NUMBERS = [None, 0, -5, 7, 800, 10**15]
EMPLOYEE_VALUES = {
    "first_name": TEXTS,
    "last_name": TEXTS,
    "dept": [None, "", "ops", "Ops", "lab"],
    "role": TEXTS,
    "location": [None, "north", "south"],
    "salary": NUMBERS,
    "bonus": NUMBERS,
    "age": NUMBERS,
    "years_exp": NUMBERS,
    "manager_id": [None, 999, *IDS],
    "team_size": NUMBERS,
    "rating": DOUBLES,
    "status": [None, "employed", "on_leave"],
    "email": [
        None,
        " ",
        *["desk@example.org"] * 25,
        *(f"{c}{n}@example.org " for n in range(90) for c in "pP"),
    ],
}
ASSIGNMENT_VALUES = {
    "name": TEXTS,
    "weekly_hours": [None, 8, 40],
    "pay_band": [None, 4, 5],
    "start_date": [
        None,
        date.min,
        date(1970, 1, 1),
        date(2024, 1, 31),
        date(2024, 3, 1),
        date(2024, 4, 30),
        date.max,
    ],
}
PROFILE_VALUES = {
    "hired_on": [None, date(1970, 1, 1), date(2020, 2, 29)],
    # The first two timestamps have the same local time in New York because DST ends between them.
    "last_login": [
        None,
        *(
            datetime(2024, 11, 3, h, 30, 0, us, timezone.utc)
            for h, us in [(5, 0), (6, 0), (6, 1)]
        ),
    ],
    "is_remote": [None, True, False],
    "hourly_rate": [None, Decimal("1.00"), Decimal("1.01")],
    "leave_days": DOUBLES,
    "skills": [
        None,
        [],
        [None],
        ["null"],
        ["a, b"],
        ["a", "b"],
        ["b", "a"],
        ["a", None],
        [None, "a"],
        ["a", "a"],
    ],
    "address": [
        None,
        (None, None, None),
        ("x", None, None),
        (None, "x", None),
        ("x", "y", ""),
    ],
    "prefs": [
        None,
        [],
        [("a", None)],
        [("a", "")],
        [("a", "1"), ("b", "2")],
        [("b", "2"), ("a", "1")],
    ],
    "badge": [None, b"", b"\xff", b"\xfe"],
    "notes": [None, "", "n" * 70_000, "n" * 70_000 + "."],
}
ROSTER_VALUES = {
    "dept_id": [None, 1],
    "pay_band": [None, 4],
    "salary": [None, 7],
    "terms": [None, ""],
    "status": ["a", "A"],
}
CORRUPTED_FIELDS = [
    "",
    '""',
    "n/a",
    " 7",
    "+7",
    "007",
    "7.0",
    "7.",
    ".5",
    "1e3",
    "-0",
    "9" * 19,
    "٧",
]


def write_tables(
    output_dir: Path, schema_dir: Path, rows_by_table: dict[str, list[dict]]
) -> Path:
    """Write each table as Parquet using its schema from ``schema_dir``. Omitted tables are written empty."""
    for name in TABLE_NAMES:
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables, keyed by table name."""
    rng = Random(seed)
    employee_keys = [{"emp_id": emp_id} for emp_id in [None, None, *IDS]]
    assignment_keys = [
        {**key, "dept_id": dept}
        for key in employee_keys[:30]
        for dept in (None, 1, 2)
        if rng.random() < 0.6
    ]
    prev, curr = _generate_snapshots(rng, employee_keys, EMPLOYEE_VALUES)
    base_row = {**_sample_values(rng, EMPLOYEE_VALUES), "emp_id": 70}
    prev += [base_row | {"first_name": "x|y", "last_name": "z"}] * 2 + [
        base_row | {"emp_id": 71, "role": None}
    ]
    curr += [base_row | {"first_name": "x", "last_name": "y|z"}] * 3 + [
        base_row | {"emp_id": 71, "role": "__NULL__"}
    ]
    prev.append(base_row | {"emp_id": 72, "email": "reissued@example.org"})
    curr.append(base_row | {"emp_id": 73, "email": " Reissued@example.org"})
    prev_assignments, curr_assignments = _generate_snapshots(
        rng, assignment_keys, ASSIGNMENT_VALUES
    )
    prev_profiles, curr_profiles = _generate_snapshots(
        rng, employee_keys, PROFILE_VALUES
    )
    grants = _generate_snapshots(
        rng,
        employee_keys * 2,
        {"entitlement": [None, "hr:read", "HR:READ", "lab:write"]},
    )
    return {
        "employees_prev": prev,
        "employees_curr": curr,
        "employee_feed": _generate_feed(rng, prev, curr),
        "csv_exports": _generate_csv_lines(rng, {"prev": prev, "curr": curr}),
        "assignments_prev": prev_assignments,
        "assignments_curr": [
            row | {"pay_band": _format_number_randomly(rng, row["pay_band"])}
            for row in curr_assignments
        ],
        "profiles_prev": prev_profiles,
        "profiles_curr": [
            row | {"desk_code": rng.choice([None, None, "", "D1"])}
            for row in curr_profiles
        ],
        "access_grants": [
            row | {"side": side}
            for side, rows in zip(("prev", "curr"), grants)
            for row in rows
        ],
        "roster_snapshots": _generate_roster(rng),
        "pilot_staff": [
            row | {"emp_id": _format_number_randomly(rng, row["emp_id"])}
            for row in prev
        ],
    }


def _sample_values(rng: Random, choices: dict[str, list]) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _mutate_row(rng: Random, row: dict, choices: dict[str, list]) -> dict:
    columns = rng.choices(list(choices), k=rng.choice([0, 1, 1, 3]))
    return row | {column: rng.choice(choices[column]) for column in columns}


def _generate_snapshots(
    rng: Random, keys: list[dict], choices: dict[str, list]
) -> tuple[list[dict], list[dict]]:
    prev, curr = [], []
    for key in keys:
        prev_row = key | _sample_values(rng, choices)
        for rows, row in (
            (prev, prev_row),
            (curr, _mutate_row(rng, prev_row, choices)),
        ):
            rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 2, 4])
            if rng.random() < 0.1:
                rows.append(_mutate_row(rng, row, choices))
    return prev, curr


def _format_number_randomly(rng: Random, number: int | None) -> str | None:
    formats = ["{}"] * 6 + [
        "0{}",
        " {} ",
        "+{}",
        "{}b",
        "{}.0",
        "\t{}",
        "",
        "{}" + "0" * 19,
    ]
    return None if number is None else rng.choice(formats).format(number)


def _generate_feed(rng: Random, prev: list[dict], curr: list[dict]) -> list[dict]:
    records = []
    for record_id in rng.sample(range(10_000), 240):
        row = rng.choice(
            curr[5:7] if rng.random() < 1 / 3 else [*prev[:60], *curr[:60], *curr[-9:]]
        )
        changed_at = datetime(2025, 6, rng.randint(3, 7)) + timedelta(
            minutes=rng.choice([-15, -5, 0, 15, 31])
        )
        envelope = {
            "record_id": record_id,
            "batch_date": changed_at.date()
            + timedelta(days=rng.choice([-1, 0, 0, 0, 0, 1, 2, 3])),
            "changed_at": changed_at,
            "is_deleted": rng.random() < 0.2,
        }
        envelope["batch_date"] = min(envelope["batch_date"], date(2025, 6, 7))
        payload = _mutate_row(rng, row, EMPLOYEE_VALUES) if rng.random() < 0.4 else row
        records += [envelope | payload] * rng.choice([1, 1, 1, 2, 5])
    return rng.sample(records, len(records))


def _generate_roster(rng: Random) -> list[dict]:
    month_ends = [date(2024, month + 1, 1) - timedelta(days=1) for month in range(1, 9)]
    rows = []
    for emp_id in IDS[:40]:
        row = {"emp_id": emp_id} | _sample_values(rng, ROSTER_VALUES)
        for index, snapshot_date in enumerate(month_ends):
            row = _mutate_row(rng, row, ROSTER_VALUES)
            if rng.random() < (0.5 if index in (2, 3) else 0.88):
                rows += [row | {"snapshot_date": snapshot_date}] * rng.choice(
                    [1, 1, 1, 4]
                )
    return rows


def _generate_csv_lines(rng: Random, rows_by_side: dict[str, list[dict]]) -> list[dict]:
    def format_field(value: object) -> str:
        if value is None or isinstance(value, float) and not 1 <= value <= 5:
            return ""
        text = str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    def format_line(row: dict) -> str:
        fields = {
            column: format_field(row[column]) for column in ["emp_id", *EMPLOYEE_VALUES]
        }
        if rng.random() < 0.3:
            fields[rng.choice(["bonus", "team_size"])] = rng.choice(CORRUPTED_FIELDS)
        if fields["salary"] and rng.random() < 0.1:
            fields["salary"] += rng.choice([".00", ".50"])
        return ",".join(
            [*fields.values(), ""][: rng.choice([15] * 20 + [0, 1, 14, 16])]
        )

    records = []
    files = [
        (side, rows[offset::2])
        for side, rows in rows_by_side.items()
        for offset in (0, 1)
    ]
    for file_id, (side, rows) in enumerate(files):
        lines = [",".join(["emp_id", *EMPLOYEE_VALUES]), *map(format_line, rows)]
        records += [
            {"file_id": file_id, "line_no": n, "side": side, "line": line}
            for n, line in enumerate(lines, 1)
        ]
    return records
