"""Tests for the three-way merge of two tables against their common ancestor."""

from __future__ import annotations

import pytest

from snapdiff.jobs.merge import run_merge
from tests.helpers import to_multiset

NAN = float("nan")
# Each case is (base values, A values, B values, outcome, merged values). None in place of a tuple means the row is absent.
CASES = [
    (("a", NAN), ("a", NAN), ("a", NAN), "unchanged", ("a", NAN)),
    (("a", 1.0), None, None, "same", None),
    (None, ("a", 1.0), ("a", 1.0), "same", ("a", 1.0)),
    (("a", 0.0), ("a", -0.0), ("a", 0.0), "only_a", ("a", -0.0)),
    (("a", 1.0), ("a", 1.0), None, "only_b", None),
    (None, None, (None, None), "only_b", (None, None)),
    (("a", 1.0), (None, 1.0), ("a", 2.0), "merged", (None, 2.0)),
    (("a", 1.0), ("b", 1.0), ("b", 2.0), "merged", ("b", 2.0)),
    (("a", 1.0), ("A", 1.0), ("a ", 2.0), "conflict", ("a", 1.0)),
    (("a", 1.0), None, ("a", 2.0), "conflict", ("a", 1.0)),
    (None, ("a", None), (None, 2.0), "conflict", None),
]


def test_merge_assigns_first_matching_outcome_per_key(table, tmp_path):
    sides = [
        [(key, *case[side]) for key, case in enumerate(CASES) if case[side]] * 2
        for side in range(3)
    ]
    sides[0] += [(None, "a", 1.0), (99, "a", 1.0), (99, "b", 1.0)]
    sides[2] += [(99, "c", 1.0)]
    tables = [table("k int, s string, x double", *rows) for rows in sides]
    output = str(tmp_path / "output")
    result = run_merge(*tables, ["k"], output)

    expected = [
        (key, *(merged or (None, None)), outcome, bool(merged))
        for key, (*_, outcome, merged) in enumerate(CASES)
    ]
    assert to_multiset(result.outcomes) == to_multiset(expected)
    assert to_multiset(result.merged) == to_multiset(
        row[:3] for row in expected if row[4]
    )
    assert sorted(result.review.collect()) == [
        (key, *case[:3]) for key, case in enumerate(CASES) if "conflict" in case
    ]
    with pytest.raises(FileExistsError):
        run_merge(*tables, ["k"], output)
