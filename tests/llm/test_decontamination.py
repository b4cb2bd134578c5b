"""Tests for benchmark decontamination. The questions are synthetic."""

from __future__ import annotations

import re

import pytest

from snapdiff.llm import queries
from snapdiff.llm.decontamination import drop_contaminated, find_contamination
from snapdiff.session import BROADCAST_BYTES
from tests.helpers import to_multiset, get_physical_plan, override_conf
from tests.llm.helpers import line, with_clashing_columns

QUESTION_TEMPLATE = "{a} carries {n} {unit} of flour to {b}. If {a} spills {m} {unit} on the way, how much flour does {b} get?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Alice", b="Bob", n=12, m=3, unit="kilograms"
)


@pytest.fixture
def items(table):
    return lambda *rows: table("item_id bigint, text string", *rows)


@pytest.mark.parametrize("broadcast_bytes", ["1", "10000000"])
def test_flags_only_copies_and_consistent_reparameterisations(
    spark, docs, items, broadcast_bytes
):
    # Maps each text to its expected (contaminated, reparameterised) flags.
    cases = {
        f"{line(1, 250)} {BENCHMARK_ITEM} {line(2, 9)}": (True, False),
        BENCHMARK_ITEM.upper(): (True, False),
        BENCHMARK_ITEM.lower().replace(" ", " ** "): (True, False),
        QUESTION_TEMPLATE.format(
            a="Zoë", b="Ravi", n="1,200.5", m="seven", unit="pounds"
        ): (True, True),
        QUESTION_TEMPLATE.format(a="Bob", b="Alice", n=2, m=1, unit="cups").replace(
            "1 cups", "1 cup"
        ): (True, True),
        QUESTION_TEMPLATE.format(a="Zoë", b="Ravi", n=5, m=2, unit="cups").replace(
            "If Zoë", "If Ines"
        ): (False, False),
        QUESTION_TEMPLATE.format(a="Zoë", b="Zoë", n=5, m=2, unit="cups"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format(a="Zoë", b="Ravi", n=5, m=2, unit="cups").replace(
            "2 cups", "2 miles"
        ): (False, False),
        "Nobody asks on the way, how much flour does Bob need.": (False, False),
        line(3, 300): (False, False),
    }
    with override_conf(spark, {BROADCAST_BYTES: broadcast_bytes}):
        results = sorted(
            find_contamination(
                docs(*enumerate(cases)), items((5, BENCHMARK_ITEM), (6, line(4, 30)))
            ).collect()
        )
    assert [(row.contaminated, row.reparameterised) for row in results] == list(
        cases.values()
    )
    assert {(*row.item_ids, row.matched_share) for row in results} == {(5, 1.0), (0.0,)}


def test_detects_item_at_any_offset_in_long_text(docs, items):
    item = line("item", 8)
    rows = [
        (offset, f"{line(offset, offset)} {item}")
        for offset in [*range(240, 262), 512, 60_000]
    ]
    assert all(
        row.contaminated
        for row in find_contamination(docs(*rows), items((1, item))).collect()
    )


def test_template_of_mostly_placeholders_matches_only_original_values(docs, items):
    docs_df = docs(
        (1, "so 2 4 8 16 32 64 128 256 next"), (2, "so 1 2 3 4 5 6 7 8 next")
    )
    result_df = find_contamination(
        docs_df, items((1, "2, 4, 8, 16, 32, 64, 128, 256: next?"))
    )
    assert to_multiset(result_df.select("doc_id", "contaminated")) == to_multiset(
        [(1, True), (2, False)]
    )


def test_handles_edge_case_rows(docs, items):
    too_short_items = [(2, None), (3, ""), (4, "why")]
    benchmark_df = with_clashing_columns(
        items(
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, "name the longest river"),
            *too_short_items,
        )
    )
    clean_rows = [(1, "why not"), (None, "fine"), (2, None), (3, ""), (3, "")]
    docs_df = with_clashing_columns(
        docs(
            *clean_rows,
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, "now name the longest river"),
        )
    )
    expected = [(doc_id, False, []) for doc_id, _ in clean_rows] + [
        (1, True, [1]),
        (1, True, [1]),
        (None, True, []),
    ]
    assert to_multiset(
        find_contamination(docs_df, benchmark_df).select(
            "doc_id", "contaminated", "item_ids"
        )
    ) == to_multiset(expected)
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        with_clashing_columns(docs(*clean_rows))
    )
    assert to_multiset(drop_contaminated(docs_df, items())) == to_multiset(docs_df)


def test_query_flags_contaminated_documents_without_python_udfs(spark, corpus_dir):
    def normalize(text):
        return " " + " ".join(re.findall(r"\w+", text.casefold())) + " "

    benchmark = [
        (row.item_id, normalize(row.text))
        for row in queries.table(spark, corpus_dir, "benchmark").collect()
    ]
    texts = [
        (row.doc_id, normalize(row.text))
        for row in queries.table(spark, corpus_dir, "documents").collect()
    ]
    expected = [
        (doc_id, sorted(item_id for item_id, item in benchmark if item in text))
        for doc_id, text in texts
    ]
    leaks_df = queries.benchmark_leaks(spark, corpus_dir)
    assert any(item_ids for _, item_ids in expected) and to_multiset(
        leaks_df.select("doc_id", "item_ids")
    ) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )
