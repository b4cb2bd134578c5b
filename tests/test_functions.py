"""Tests for equality, digests, and number parsing and formatting."""

from __future__ import annotations

import hashlib
import math
import struct
from datetime import date
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from snapdiff import Tolerance, with_row_digest
from snapdiff.functions.columns import (
    array_literal,
    search_sorted_right,
    get_typed_columns,
)
from snapdiff.functions.digest import DIGEST_FUNCTIONS, get_digest_function
from snapdiff.functions.equality import null_safe_equals
from snapdiff.functions.numbers import (
    normalize_decimal_text,
    safe_cast,
    parse_number,
    format_double,
)
from tests.helpers import override_conf

# SQL expressions for pairwise distinct values of each data type.
DISTINCT_VALUES = {
    "string": [
        "NULL",
        "''",
        "' '",
        "'__NULL__'",
        "'~'",
        "'\"'",
        "'a'",
        "'A'",
        "'é'",
        "'é'",
    ],
    "string collate UTF8_LCASE": ["'a'", "'A'"],
    "double": ["NULL", "'0.0'", "'-0.0'", "'NaN'", "'Infinity'", "0.3D", "0.1D + 0.2D"],
    "binary": ["NULL", "X''", "X'FF'", "X'FE'"],
    "timestamp": [
        "'2024-11-03T05:30:00Z'",
        "'2024-11-03T06:30:00Z'",
        "'2024-11-03T06:30:00.000001Z'",
    ],
    "array<string>": [
        *(
            "NULL",
            "array()",
            "array(NULL)",
            "array('')",
            "array('null')",
            "array('a, b')",
            "array('a\",\"b')",
        ),
        *("array('a', 'b')", "array('b', 'a')", "array('a', NULL)", "array(NULL, 'a')"),
    ],
    "array<array<int>>": [
        "array(array())",
        "array(array(1), array(2))",
        "array(array(1, 2))",
        "array(NULL)",
    ],
    "array<double>": ["array('0.0')", "array('-0.0')", "array('NaN')"],
    "map<string, string>": [
        "NULL",
        "map()",
        "map('a', NULL)",
        "map('a', NULL, 'b', 'x')",
        "map('a', 'b', 'x', NULL)",
    ],
    "struct<a: string, b: string>": [
        "NULL",
        "struct(NULL, NULL)",
        "struct('x', NULL)",
        "struct(NULL, 'x')",
    ],
    "variant": ["NULL", "parse_json('1')", "parse_json('\"1\"')"],
}


def evaluate(df, expression) -> list:
    return [value for (value,) in df.select(expression).collect()]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with override_conf(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize("kind", DISTINCT_VALUES)
def test_equality_and_digests_match_only_identical_values(spark, kind):
    values = [f"CAST({value} AS {kind})" for value in DISTINCT_VALUES[kind]]
    pairs = [*combinations(values, 2), *zip(values, values)]
    with override_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.sql(
            f"SELECT * FROM VALUES {', '.join(f'({a}, {b})' for a, b in pairs)} AS pairs(a, b)"
        )
        a, b = get_typed_columns(df, ["a", "b"])
        digest_matches = [
            DIGEST_FUNCTIONS[name]([a]) == DIGEST_FUNCTIONS[name]([b])
            for name in ("xxhash", "sha256", "exact")
        ]
        results = df.select(null_safe_equals(a, b), *digest_matches).collect()
    assert [set(row) for row in results] == [{left == right} for left, right in pairs]


@pytest.mark.parametrize("digest", ["xxhash", "sha256", "exact"])
def test_equality_and_digests_ignore_nested_map_entry_order(spark, digest):
    df = spark.sql(
        "SELECT array(struct(map('a', 1, 'b', 2))) AS a, array(struct(map('b', 2, 'a', 1))) AS b"
    )
    a, b = get_typed_columns(df, ["a", "b"])
    assert df.select(
        null_safe_equals(a, b),
        DIGEST_FUNCTIONS[digest]([a]) == DIGEST_FUNCTIONS[digest]([b]),
    ).first() == (True, True)


@pytest.mark.parametrize(
    ("digest", "distinct"),
    [("xxhash", 6), ("sha256", 6), ("exact", 6), ("delimited", 4)],
)
def test_only_delimited_digest_collides_on_delimiters_and_null_sentinels(
    table, digest, distinct
):
    values = [
        ("x|y", "z"),
        ("x", "y|z"),
        (None, "x"),
        ("x", None),
        ("__NULL__", "x"),
        ('x","y', "z"),
    ]
    df = with_row_digest(
        table("a string, b string", *values), ["a", "b"], digest=digest
    )
    assert df.select("row_hash").distinct().count() == distinct


def test_delimited_digest_is_sha256_of_documented_format(table):
    df = table(
        "id int, name string, n bigint, x double",
        (1, "Zoë | ", None, 4.0),
        (2, "", -3, 1e7),
    )
    expected = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("Zoë | |__NULL__|4.0", "|-3|1.0E7")
    ]
    assert evaluate(with_row_digest(df, ["name", "n", "x"]), "row_hash") == expected
    assert set(evaluate(with_row_digest(df, []), "row_hash")) == {
        hashlib.sha256().hexdigest()
    }


def test_xxhash_digest_matches_chained_xxhash64_for_backward_compatibility(table):
    def compute_chained_hash(seed: int) -> int:
        state = 42
        for part in (
            struct.pack("<i", seed),
            struct.pack("<i", 0),
            b"x",
            struct.pack("<i", 1),
        ):
            state = xxhash.xxh64_intdigest(part, state)
        return struct.unpack("<q", struct.pack("<Q", state))[0]

    df = with_row_digest(
        table("a string, b bigint", ("x", None)), ["a", "b"], digest="xxhash"
    )
    assert evaluate(df, "row_hash") == [
        (compute_chained_hash(1), compute_chained_hash(2))
    ]


def test_rejects_unknown_digest():
    with pytest.raises(ValueError, match="unknown digest"):
        get_digest_function("md5")


def test_format_double_uses_shortest_representation(table):
    cases = {
        4.0: "4.0",
        -0.0: "-0.0",
        math.inf: "Infinity",
        1e-3: "0.001",
        1e-4: "1.0E-4",
        9999999.0: "9999999.0",
    }
    cases |= {
        1e7: "1.0E7",
        2e23: "2.0E23",
        -1.25e-10: "-1.25E-10",
        1.7976931348623157e308: "1.7976931348623157E308",
    }
    assert evaluate(table("x double", *zip(cases)), format_double(F.col("x"))) == list(
        cases.values()
    )


def test_parse_number_accepts_only_in_range_ascii_integers(table, either_ansi_mode):
    cases = {
        "0042": 42,
        "-7": -7,
        "+7": 7,
        "9" * 19: None,
        "7.0": None,
        " 7": None,
        "7\n": None,
        "٧": None,
        "": None,
    }
    assert evaluate(
        table("t string", *zip(cases)), parse_number(F.col("t"), LongType())
    ) == list(cases.values())


def test_safe_cast_never_truncates_fractions(table, either_ansi_mode):
    df = table(
        "text string, number double",
        ("7.00", 7.0),
        ("7.5", 7.5),
        ("٧", math.nan),
        ("1e30", 1e30),
    )
    for column in get_typed_columns(df, df.columns):
        assert evaluate(df, safe_cast(column, LongType())) == [7, None, None, None]


def test_normalize_decimal_text_returns_canonical_form(table):
    cases = {
        "+007.50": "7.5",
        "-0.00": "0",
        "100": "100",
        "100.0": "100",
        "-00.010": "-0.01",
    }
    assert evaluate(
        table("t string", *zip(cases)), normalize_decimal_text(F.col("t"))
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("kind", "close", "apart"),
    [
        (
            "string",
            [(" A\t b\r", "a b"), ("É", "é"), (" ", None)],
            [("a b", "a b"), ("a", None)],
        ),
        (
            "double",
            [(4.0, 4.0009), (math.nan, math.nan), (0.0, -0.0)],
            [(4.0, 4.002), (math.nan, 1.0), (0.0, None)],
        ),
        ("bigint", [(None, None)], [(1, 2)]),
    ],
)
def test_tolerance_ignores_only_cosmetic_differences(table, kind, close, apart):
    df = table(f"a {kind}, b {kind}", *close, *apart)
    results = evaluate(df, Tolerance().close_enough(*get_typed_columns(df, ["a", "b"])))
    assert results == [True] * len(close) + [False] * len(apart)


@pytest.mark.parametrize("length", [0, 1, 4, 7])
def test_search_sorted_right_counts_entries_at_or_below_value(table, length):
    entries = [date(2025, 1, 2 * i + 2) for i in range(length)]
    days = [date(2025, 1, day) for day in range(1, 17)]
    count_expr = search_sorted_right(
        array_literal(entries, "date"), length, F.col("day")
    )
    expected = [sum(entry <= day for entry in entries) for day in days]
    assert evaluate(table("day date", *zip(days), (None,)), count_expr) == [
        *expected,
        0,
    ]
