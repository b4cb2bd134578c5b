"""Tests that evaluate the trained models on held-out data."""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from snapdiff.models.rekey import match_reissued_keys
from snapdiff.models.unusual import UpdateProfile
from snapdiff.operators.pairing import pair_images
from snapdiff.plans import estimates, staff
from tests.helpers import run_duckdb_query
from tests.odd_staff import write_tables

# Label each row of the second-latest snapshot by whether it was changed or deleted in the latest one. The baseline
# is the change rate of rows with the same terms and status in earlier snapshots.
BASELINE_SQL = """
    WITH roster AS (SELECT DISTINCT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM roster_snapshots)
    SELECT a.emp_id, (a.emp_id, a.dept_id, a.pay_band, a.salary, a.terms, a.status)
        IS DISTINCT FROM (b.emp_id, b.dept_id, b.pay_band, b.salary, b.terms, b.status) AS label,
        avg(if(a.age > 2, label::INT, NULL)) OVER (PARTITION BY a.terms, a.status) AS baseline
    FROM roster a LEFT JOIN roster b ON b.emp_id = a.emp_id AND b.age = a.age - 1
    QUALIFY a.age = 2
"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_auc_meets_baseline(spark, data_dir):
    scores = estimates.change_propensity(spark, str(data_dir)).toArrow().to_pandas()
    baseline = run_duckdb_query(data_dir, BASELINE_SQL).to_pandas().fillna(0.2)
    merged = scores.merge(baseline, on="emp_id", how="outer", validate="one_to_one")
    assert (
        merged.probability.between(0, 1).all()
        and (merged.changed == merged.label).all()
    )
    assert (
        compute_roc_auc(merged.label, merged.probability)
        > compute_roc_auc(merged.label, merged.baseline) - 0.02
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_auc_meets_group_rate_baseline(spark, data_root, scale):
    assert_auc_meets_baseline(spark, data_root / scale)


def test_propensity_handles_high_cardinality_status(spark, data_root, tmp_path):
    rng, rows = Random(0), []
    for emp_id in range(20_000):
        status, salary = emp_id % 1000, 1000
        for month in range(1, 6):
            salary += rng.random() < status / 1000
            rows.append(
                dict(
                    emp_id=emp_id,
                    snapshot_date=date(2025, month, 1),
                    salary=salary,
                    status=str(status),
                )
            )
    assert_auc_meets_baseline(
        spark, write_tables(tmp_path, data_root / "sf0.001", {"roster_snapshots": rows})
    )


def test_injected_anomalies_rank_among_most_unusual_updates(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    prev_df, curr_df = staff.snapshots(spark, data_dir)
    unchanged_df = pair_images(prev_df, curr_df, ["emp_id"]).where(
        "cdc_flag = 'NC' AND after.salary > 0 AND after.age > 20"
    )
    target_ids = [
        row.emp_id for row in unchanged_df.orderBy(F.xxhash64("emp_id")).take(5)
    ]
    # Inject synthetic updates: four anomalies and one cosmetic change to a name's case.
    updates = {
        "salary": F.when(curr_df.emp_id == target_ids[0], curr_df.salary * 100).when(
            curr_df.emp_id == target_ids[1], -curr_df.salary
        ),
        "age": F.when(curr_df.emp_id == target_ids[2], curr_df.age * 3).when(
            curr_df.emp_id == target_ids[3], 1
        ),
        "first_name": F.when(curr_df.emp_id == target_ids[4], F.upper("first_name")),
    }
    corrupted_df = curr_df.withColumns(
        {name: update.otherwise(curr_df[name]) for name, update in updates.items()}
    )

    profile = UpdateProfile.learn(
        prev_df, staff.feed(spark, data_dir), ["emp_id"], estimates.AMOUNTS
    )
    ranking = sorted(profile.rank(prev_df, corrupted_df).collect())
    assert [row.rank for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    top_reasons = {row.emp_id: row.reason for row in ranking[:10]}
    assert [top_reasons[key].split()[0] for key in target_ids[:4]] == [
        "salary",
        "salary",
        "age",
        "age",
    ]
    assert [row[2:] for row in ranking if row.emp_id == target_ids[4]] == [
        (0.0, "first_name", "only spelling")
    ]


def test_matches_rekeyed_records_with_changed_name_and_email(spark, data_root):
    prev_df, curr_df = staff.snapshots(spark, str(data_root / "sf0.1"))
    retained_df = pair_images(prev_df, curr_df, ["emp_id"], "inner").select(
        "emp_id", "after.*"
    )
    # Give about 2% of retained employees a synthetic identity: a negated id and a new surname and email.
    is_rekeyed = F.xxhash64("emp_id") % 50 == 0
    replacements = {
        "emp_id": -retained_df.emp_id,
        "last_name": F.md5("email"),
        "email": F.sha1("email"),
    }
    rekeyed_df = retained_df.withColumns(
        {
            name: F.when(is_rekeyed, expr).otherwise(retained_df[name])
            for name, expr in replacements.items()
        }
    )
    curr_df = rekeyed_df.unionByName(curr_df.join(prev_df, "emp_id", "left_anti"))

    pairs = match_reissued_keys(
        prev_df, curr_df, "emp_id", estimates.IDENTIFIERS
    ).collect()
    assert (
        len({row.old_emp_id for row in pairs})
        == len({row.new_emp_id for row in pairs})
        == len(pairs)
    )
    is_correct = [
        row.old_emp_id == -row.new_emp_id for row in pairs if row.new_emp_id < 0
    ]
    assert (
        sum(is_correct) >= 0.99 * len(is_correct)
        and sum(is_correct) >= 0.9 * retained_df.where(is_rekeyed).count()
    )


def test_matching_handles_rare_change_patterns_and_large_blocks(table):
    # Synthetic records have a name and eight fields; `changed` lists the fields that get a different value.
    def make_record(key, person, changed=(), name=None):
        fields = [
            f"{Random(f'{person} {field} {field in changed}').random()}"
            for field in range(8)
        ]
        return key, name or f"{Random(key).random()}", *fields

    common_patterns = [*combinations(range(8), 1), *combinations(range(8), 2)] * 10
    patterns = [*common_patterns, (0, 1, 2), *[()] * 100]
    prev_rows = [make_record(key, key) for key in range(len(patterns))]
    curr_rows = [make_record(key, key, changed) for key, changed in enumerate(patterns)]
    # 1001 has a change pattern seen for only one other key. Every block that 1002 shares with its true match has
    # one competing candidate. For 1003, each has twenty, and the blocks are based on its name alone.
    prev_rows += [
        make_record(1001, "rare"),
        make_record(1002, "rivalled"),
        make_record(1003, "crowded", name="anonymous"),
    ]
    curr_rows += [
        make_record(2001, "rare", (0, 1, 2)),
        make_record(2002, "rivalled", (0,), f"{Random(1002).random()}x"),
    ]
    curr_rows += [
        make_record(3000, "rivalled", (0,)),
        make_record(2003, "crowded", (0, 1, 2, 3), "anonymous"),
    ]
    curr_rows += [make_record(key, key, name="anonymous") for key in range(3001, 3021)]
    prev_rows += [make_record(key, key) for key in range(4000, 4040)]
    curr_rows += [make_record(key, key, (3,)) for key in range(4000, 4040)]

    schema = ", ".join(
        ["id bigint, name string", *(f"field{field} string" for field in range(8))]
    )
    pairs_df = match_reissued_keys(
        table(schema, *prev_rows), table(schema, *curr_rows), "id", [["name"]]
    )
    assert {row[:2] for row in pairs_df.collect()} == {
        (1001, 2001),
        (1002, 2002),
        (1003, 2003),
    }


@pytest.mark.parametrize(
    ("query", "figure"),
    [
        (estimates.change_propensity, "probability"),
        (estimates.unusual_updates, "score"),
        (estimates.rekey_match_model, "evidence"),
    ],
)
def test_edge_case_rows_produce_finite_scores(
    spark, odd_dir, as_if_large, query, figure
):
    scores = [row[figure] for row in query(spark, odd_dir).collect()]
    assert scores and all(math.isfinite(score) for score in scores)
