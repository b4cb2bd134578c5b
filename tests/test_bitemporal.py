"""Tests for bitemporal history (valid time and transaction time)."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snapdiff.operators.bitemporal import bitemporal_as_of, bitemporal_history
from snapdiff.session import HOT_KEY_ROWS, TASK_ROWS
from snapdiff.sources.scratch import materialize
from tests.helpers import to_multiset, override_conf

FEED = "record_id bigint, batch_date date, changed_at timestamp_ntz, is_deleted boolean, k int"


def make_date(day_offset: int) -> date:
    return date(2025, 1, 1) + timedelta(days=day_offset)


def make_timestamp(hour: int) -> datetime:
    return datetime(2025, 1, 1, hour)


def replay_daily_batches(records: list[tuple]) -> list[tuple]:
    versions_by_id = {}
    sorted_records = sorted(set(records), key=lambda record: (record[2], record[0]))
    for batch_date in sorted({record[1] for record in records}):
        known_records = [
            record
            for record in sorted_records
            if record[1] <= batch_date and record[4] is not None
        ]
        for index, (record_id, _, valid_from, is_deleted, key) in enumerate(
            known_records
        ):
            valid_to = next(
                (
                    record[2]
                    for record in known_records[index + 1 :]
                    if record[4] == key
                ),
                None,
            )
            versions = versions_by_id.setdefault(record_id, [])
            if not is_deleted and (not versions or versions[-1][3] != valid_to):
                if versions:
                    versions[-1][5] = batch_date
                versions.append(
                    [record_id, key, valid_from, valid_to, batch_date, None]
                )
    return [tuple(row) for versions in versions_by_id.values() for row in versions]


def test_late_record_corrects_valid_time_and_preserves_prior_versions(table):
    initial = (1, make_date(1), make_timestamp(9), False, 7)
    deletion = (2, make_date(2), make_timestamp(15), True, 7)
    late = (3, make_date(4), make_timestamp(12), False, 7)
    history_df = materialize(
        bitemporal_history(table(FEED, initial, deletion, late, late), ["k"])
    )
    assert to_multiset(history_df) == to_multiset(
        [
            (1, 7, make_timestamp(9), None, make_date(1), make_date(2)),
            (1, 7, make_timestamp(9), make_timestamp(15), make_date(2), make_date(4)),
            (1, 7, make_timestamp(9), make_timestamp(12), make_date(4), None),
            (3, 7, make_timestamp(12), make_timestamp(15), make_date(4), None),
        ]
    )
    for hour, known_day, expected in [
        (12, 0, []),
        (12, 3, [1]),
        (12, 4, [3]),
        (15, 1, [1]),
        (15, 2, []),
        (8, 9, []),
    ]:
        assert [
            row.record_id
            for row in bitemporal_as_of(
                history_df, make_timestamp(hour), make_date(known_day)
            ).collect()
        ] == expected


def test_history_matches_daily_batch_replay(table, at_either_size):
    choice = random.Random(3).choice
    keys = [1, 1, 1, 2, 3, None]
    records = [
        (
            n,
            make_date(choice(range(37))),
            make_timestamp(choice(range(20))),
            n % 7 == 0,
            choice(keys),
        )
        for n in range(150)
    ]
    assert to_multiset(
        bitemporal_history(table(FEED, *records, *records[:20]), ["k"])
    ) == to_multiset(replay_daily_batches(records))


@pytest.mark.parametrize("copies", [1, 500])
def test_history_partition_size_is_bounded_under_skew(spark, table, copies):
    choice = random.Random(5).choice
    keys = [0] * 20 + list(range(1, 40))
    records = [
        (
            n,
            make_date(choice(range(6))),
            make_timestamp(choice(range(20))),
            n % 7 == 0,
            choice(keys),
        )
        for n in range(600)
    ]
    with override_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            HOT_KEY_ROWS: "50",
            TASK_ROWS: "50",
        },
    ):
        history_df = bitemporal_history(
            table(FEED, *records, *[records[1]] * copies), ["k"]
        )
        history_df = materialize(history_df.withColumn("task", F.spark_partition_id()))
    assert to_multiset(history_df.drop("task")) == to_multiset(
        replay_daily_batches(records)
    )
    assert (
        max(
            size
            for _, size in history_df.groupBy("task")
            .agg(F.count_distinct("record_id"))
            .collect()
        )
        < 100
    )
