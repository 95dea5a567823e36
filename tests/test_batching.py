"""Tests for batch assignment, serialization and dispatch."""

import json
from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from filedocket import Rules
from filedocket.operators.batching import cut_batches, selected_datasets
from filedocket.operators.text_table import render_text_tables
from filedocket.plans.batches.dispatch import dispatch_backlog, resume_batch_dispatch
from filedocket.plans.batches.messaging import work_batches
from filedocket.plans.batches.planning import size_balanced_batches
from filedocket.rules import COURSE_GRADE, DATASET_BY_TYPE, MARKER, STUDENT
from filedocket.sinks.folder import Folder
from filedocket.sinks.messages import parse_listing_messages
from filedocket.statements import render_statement
from tests.support import (
    Stopped,
    parse_timestamp,
    create_df,
    load,
    read_outbox_messages,
    to_row_multiset,
    run_duckdb_sql,
    stopping_at_commit,
    make_listing_row,
    write_tables,
)

LISTING_ROWS = [
    make_listing_row(
        f"{file_type}{number:02d}", f"d{number:02d}", file_type, f"2023-01-0{day}"
    )
    for file_type, count, day in [
        (STUDENT, 25, 1),
        (COURSE_GRADE, 10, 1),
        (MARKER, 25, 2),
    ]
    for number in range(count)
]
MESSAGE_ROW = {
    "district": "north",
    "file_type": STUDENT,
    "file_name": "",
    "last_modified": "2023-01-01T00:00:00.000001",
    "file_key": None,
    "file_size": 5,
}


@pytest.mark.parametrize(
    ("selector", "datasets"),
    [
        ("all", ["students", "course_grades"]),
        ("students", ["students"]),
        ("course_grades,students", ["students", "course_grades"]),
        ("fall term", ["students", "course_grades"]),
        ("student", []),
        ("ALL", []),
        ("import", []),
    ],
)
def test_selector_matches_datasets_by_substring(selector, datasets):
    assert selected_datasets(selector) == datasets


@pytest.mark.parametrize(
    ("selector", "batches"),
    [
        (
            "all",
            [
                ("students_0", 10),
                ("students_1", 10),
                ("students_2", 5),
                ("course_grades_0", 10),
            ],
        ),
        ("course_grades", [("course_grades_0", 10)]),
        ("import", []),
    ],
)
def test_messages_are_numbered_with_students_first(spark, tmp_path, selector, batches):
    result = work_batches(
        spark, write_tables(tmp_path, archive_listing=LISTING_ROWS), selector=selector
    ).collect()
    assert sorted(
        (row.message_no, (row.batch_name, row.file_count)) for row in result
    ) == list(enumerate(batches))
    assert all(
        json.loads(row.message) == {row.batch_name: row.payload} for row in result
    )


@pytest.mark.parametrize(
    ("second_time", "lines"),
    [
        (
            "2023-01-02",
            [
                "   N                   T",
                "None 2023-01-01 00:00:00",
                "📄\\nb 2023-01-02 00:00:00",
            ],
        ),
        (
            "2023-01-02 00:00:00.5",
            [
                "   N                       T",
                "None 2023-01-01 00:00:00.000",
                "📄\\nb 2023-01-02 00:00:00.500",
            ],
        ),
    ],
)
def test_text_table_layout(spark, second_time, lines):
    rows = [
        ("students", None, parse_timestamp("2023-01-01")),
        ("students", "📄\nb", parse_timestamp(second_time)),
    ]
    batched_df = cut_batches(
        create_df(spark, rows, "dataset string, name string, time timestamp_ntz"),
        [col("time")],
        10,
    )
    assert (
        render_text_tables(batched_df, {"name": "N", "time": "T"})
        .first()
        .payload.split("\n")
        == lines
    )


def test_balanced_batches_cover_all_pending_files_with_similar_total_sizes(
    spark, sample_dir, awkward_dir, empty_dir
):
    for data_dir, batch_size in [
        (sample_dir("sf0.01"), 10),
        (awkward_dir, 3),
        (empty_dir, 10),
    ]:
        result = size_balanced_batches(
            spark, data_dir, rules=Rules(batch_size=batch_size)
        ).toArrow()
        pending = run_duckdb_sql(
            data_dir, render_statement("pending_rows", "archive")
        ).select(result.column_names[:-1])
        assert to_row_multiset(result.drop_columns("batch_name")) == to_row_multiset(
            pending
        )

        for file_type, dataset in DATASET_BY_TYPE.items():
            sizes_by_batch = defaultdict(list)
            for row in result.to_pylist():
                if row["file_type"] == file_type:
                    sizes_by_batch[row["batch_name"]].append(
                        max(row["file_size"] or 0, 0)
                    )
            file_sizes = [
                file_size for batch in sizes_by_batch.values() for file_size in batch
            ]
            assert set(sizes_by_batch) == {
                f"{dataset}_{index}"
                for index in range(-(-len(file_sizes) // batch_size))
            }
            for batch in sizes_by_batch.values():
                assert len(batch) <= batch_size
                assert sum(batch) <= min(map(sum, sizes_by_batch.values())) + max(
                    file_sizes
                )


def test_message_parsing_ignores_json_key_order_and_whitespace(spark):
    message = json.dumps(
        {"students_0": [dict(reversed(MESSAGE_ROW.items()))]}, separators=(" , ", " : ")
    )
    rows = to_row_multiset(
        parse_listing_messages(create_df(spark, [(message,)], "value string"))
    )
    assert list(rows) == [
        (
            "students_0",
            0,
            "north",
            STUDENT,
            "",
            parse_timestamp(MESSAGE_ROW["last_modified"]),
            None,
            5,
        )
    ]


# These messages are intentionally malformed.
@pytest.mark.parametrize(
    "message",
    [
        "",
        "{}",
        '{"students_0": [',
        json.dumps({"students_0": None}),
        json.dumps({"students_0": []}),
        json.dumps({"students_0": [None]}),
        json.dumps({"students_0": [MESSAGE_ROW], "students_1": [MESSAGE_ROW]}),
        json.dumps({"students_0": [MESSAGE_ROW, {"district": "north"}]}),
        json.dumps({"students_0": [{**MESSAGE_ROW, "extra": 1}]}),
        json.dumps({"students_0": [{**MESSAGE_ROW, "file_size": "large"}]}),
        json.dumps({"students_0": [{**MESSAGE_ROW, "last_modified": "soon"}]}),
    ],
)
def test_malformed_message_is_rejected(spark, message):
    with pytest.raises(Exception, match="not a batch message|MALFORMED_RECORD"):
        parse_listing_messages(create_df(spark, [(message,)], "value string")).collect()


def test_dispatch_resumes_from_saved_state_despite_ledger_changes(
    spark, tmp_path, output
):
    data_dir = write_tables(tmp_path, import_listing=LISTING_ROWS)
    assert dispatch_backlog(spark, data_dir, up_to=1, output=output).count() == 1

    write_tables(tmp_path, import_student_ledger=[load("student00")])
    with stopping_at_commit(0), pytest.raises(Stopped):
        dispatch_backlog(spark, data_dir, output=output)
    dispatched = dispatch_backlog(spark, data_dir, output=output).collect()
    assert {row.batch_name: row.attempt for row in dispatched} == {
        "students_0": 1,
        "students_1": 2,
        "students_2": 2,
        "course_grades_0": 2,
    }
    assert sorted(key for row in dispatched for key in row.file_keys) == sorted(
        row[4] for row in LISTING_ROWS[:35]
    )

    files_before = set(Path(output).rglob("*"))
    dispatch_backlog(spark, data_dir, output=output)
    assert set(Path(output).rglob("*")) == files_before


def test_attempt_is_counted_when_stopped_before_first_batch(spark, tmp_path):
    dispatched = resume_batch_dispatch(
        spark, write_tables(tmp_path, import_listing=LISTING_ROWS[:1])
    )
    assert list(to_row_multiset(dispatched)) == [("students_0", ("student00",), 2)]


@pytest.mark.parametrize("just_after", [False, True])
@pytest.mark.parametrize("commits", range(3))
def test_batches_are_delivered_exactly_once_after_crash_at_any_commit(
    spark, tmp_path, output, commits, just_after
):
    data_dir = write_tables(tmp_path, import_listing=LISTING_ROWS)
    # Disable cleanup, since a killed job cannot delete its staging files.
    with stopping_at_commit(commits, just_after=just_after), patch.object(
        Folder, "discard"
    ), pytest.raises(Stopped):
        resume_batch_dispatch(spark, data_dir, output=output)
    dispatch_backlog(spark, data_dir, output=output)
    batch_names = sorted(
        message["batch_name"]
        for message in read_outbox_messages(Path(output) / "outbox")
    )
    assert batch_names == ["course_grades_0", "students_0", "students_1", "students_2"]
