"""Check that running aggregates match a plain Python reference, regardless of how groups are partitioned."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from filedocket.operators.running import (
    max_aggregate,
    aggregate_later_events,
    collect_preceding_values,
    min_aggregate,
    with_running_aggregates,
    total,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    create_df,
    to_row_multiset,
    create_session,
)

SCHEMA = "sender string, id int, time int, value int"


def generate_random_rows(num_rows: int, seed: int) -> list[tuple]:
    rng = Random(seed)
    senders = ["hot"] * 10 + [None] * 6 + list("abcdefgh")
    times = [None, 50, 50, 50, *range(0, 100, 7)]
    return [
        (
            rng.choice(senders),
            row_id,
            rng.choice(times),
            rng.choice([None, *range(-5, 6)]),
        )
        for row_id in range(num_rows)
    ]


@pytest.fixture(params=["whole", "few slices", "many slices"])
def session(request, spark) -> SparkSession:
    partition_settings = {
        "spark.sql.shuffle.partitions": "1" if request.param == "few slices" else "64"
    }
    return (
        spark
        if request.param == "whole"
        else create_session(spark, LARGE_SCALE_SETTINGS | partition_settings)
    )


def test_running_aggregates_over_preceding_and_following_rows(session):
    rows = generate_random_rows(900, seed=1)
    value_col = col("value")
    result_df = with_running_aggregates(
        create_df(session, rows, SCHEMA),
        ["sender"],
        [col("id")],
        before={
            "sum_before": total(value_col),
            "max_before": max_aggregate(value_col * col("id")),
        },
        after={"next_id": min_aggregate(col("id"))},
    )
    expected = []
    for row in rows:
        preceding_rows = [
            other
            for other in rows[: row[1]]
            if other[0] == row[0] and other[3] is not None
        ]
        next_id = next(
            (other[1] for other in rows[row[1] + 1 :] if other[0] == row[0]), None
        )
        max_before = max(
            (other[1] * other[3] for other in preceding_rows), default=None
        )
        expected.append(
            (*row, sum(other[3] for other in preceding_rows), max_before, next_id)
        )
    assert to_row_multiset(result_df) == Counter(expected)


def test_aggregate_later_events_includes_only_strictly_later_events(session):
    rows = generate_random_rows(700, seed=2)
    events = generate_random_rows(200, seed=3)
    result_df = aggregate_later_events(
        create_df(session, rows, SCHEMA),
        create_df(session, events, SCHEMA),
        ["sender"],
        "time",
        later=total(lit(1)),
        nearest=min_aggregate(col("time")),
    )
    expected = []
    for row in rows:
        event_times = [
            event[2]
            for event in events
            if event[0] == row[0] and None not in (event[2], row[2])
        ]
        later_times = [time for time in event_times if time > row[2]]
        expected.append((*row, len(later_times), min(later_times, default=None)))
    assert to_row_multiset(result_df) == Counter(expected)


def test_collect_preceding_values_crosses_partition_boundaries(session):
    rows = generate_random_rows(900, seed=4)
    result_df = collect_preceding_values(
        create_df(session, rows, SCHEMA), ["sender"], [col("id")], "id", 32, "recent"
    )
    expected = [
        (*row, tuple(other[1] for other in rows[: row[1]] if other[0] == row[0])[-32:])
        for row in rows
    ]
    assert to_row_multiset(result_df) == Counter(expected)
