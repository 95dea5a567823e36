"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
from collections import Counter
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from filedocket import Rules, read_table
from filedocket.operators.keyed import first_per_group
from filedocket.rules import COURSE_GRADE, DATASET_BY_TYPE, MARKER, STUDENT
from filedocket.schemas import LISTING_SCHEMA
from filedocket.session import RECOMMENDED_SETTINGS, get_shared_dir
from filedocket.sinks.folder import Folder
from filedocket.sinks.table import Table
from filedocket.streaming.increments import Pace
from filedocket.streaming.loading import (
    finish_work_batches,
    stream_load_latency,
    stream_work_batches,
)
from filedocket.streaming.selection import (
    stream_changed_files,
    stream_confirmed_files,
    stream_pending_files,
    stream_snapshot_changes,
)
from filedocket.streaming.senders import stream_marker_timeouts, stream_upload_sessions
from filedocket.streaming.store import stream_listing_upsert, stream_upload_counts
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Stopped,
    create_arrow_table,
    assert_matches_statement,
    parse_timestamp,
    column,
    load,
    read_outbox_messages,
    to_row_multiset,
    run_duckdb_sql,
    create_session,
    stopping_at_commit,
    make_listing_row,
    measure_task_metrics,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=11)
STATIC_TABLES = ("archive_baseline", "review_student_ledger", "review_grade_ledger")
LOW_PARALLELISM_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


@pytest.fixture
def spark(spark) -> SparkSession:
    """Return a session with fewer shuffle partitions, since each needs a state store in every micro-batch."""
    return create_session(spark, RECOMMENDED_SETTINGS | LOW_PARALLELISM_SETTINGS)


def run_three_micro_batches_with_restarts(spark, job, input_dir: Path, output: str):
    """Process a third of the rows, inject failures before and after the next commit, then run to completion."""

    def write_chunk(chunk_index: int) -> None:
        new_rows = {
            name: rows[chunk_index::3]
            for name, rows in TABLES.items()
            if name not in STATIC_TABLES
        }
        write_tables(
            input_dir,
            **new_rows,
            **{name: TABLES[name] for name in STATIC_TABLES if chunk_index == 0},
        )

    def run():
        return job(spark, str(input_dir), pace=Pace(max_files=1), output=output)

    write_chunk(0)
    run()
    write_chunk(1)
    write_chunk(2)
    for just_after in (False, True):
        with stopping_at_commit(0, just_after=just_after), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run()
    return run()


def make_put_event(event_id: int, time: str, file_type: str) -> tuple:
    return (
        event_id,
        parse_timestamp(time),
        parse_timestamp(time),
        "put",
        "north",
        file_type,
        "name",
        f"key{event_id}",
        1,
        None,
    )


@pytest.mark.parametrize(
    "job",
    [
        stream_pending_files,
        stream_confirmed_files,
        stream_snapshot_changes,
        stream_changed_files,
        stream_load_latency,
        stream_marker_timeouts,
        stream_upload_sessions,
        stream_listing_upsert,
    ],
)
def test_stream_matches_batch_result_after_restarts(spark, tmp_path, output, job):
    result = run_three_micro_batches_with_restarts(spark, job, tmp_path, output)
    assert_matches_statement(result, job.__name__, str(tmp_path))


def test_upload_counts_and_late_events_are_recorded_exactly_once(
    spark, tmp_path, output
):
    result = run_three_micro_batches_with_restarts(
        spark, stream_upload_counts, tmp_path, output
    )
    assert_matches_statement(result, "stream_upload_counts", str(tmp_path))
    late_sql = "SELECT DISTINCT * FROM archive_events WHERE event_kind = 'put' AND queued_at > event_time + INTERVAL 1 DAY"
    assert to_row_multiset(Table(spark, f"{output}/late").read()) == to_row_multiset(
        run_duckdb_sql(str(tmp_path), late_sql)
    )


def test_unloaded_keys_are_sent_once_and_only_last_batch_is_partial(
    spark, tmp_path, output
):
    run_three_micro_batches_with_restarts(spark, stream_work_batches, tmp_path, output)
    sent_rows = finish_work_batches(spark, str(tmp_path), output=output).collect()
    loaded_keys = {
        entry[0]
        for entry in TABLES["review_student_ledger"] + TABLES["review_grade_ledger"]
    }
    for file_type, dataset in DATASET_BY_TYPE.items():
        keys = (
            {row[4] for row in TABLES["review_listing"] if row[1] == file_type}
            - loaded_keys
            - {None}
        )
        assert sorted(
            row.file_key for row in sent_rows if row.dataset == dataset
        ) == sorted(keys)
        batch_sizes = Counter(
            row.batch_name for row in sent_rows if row.dataset == dataset
        )
        assert batch_sizes == Counter(
            f"{dataset}_{index // 10}" for index in range(len(keys))
        )


def test_partial_batch_is_buffered_and_each_batch_is_published_once(
    spark, tmp_path, output
):
    def run_and_read_outbox(
        job, keys: str, commits_before_batch: int
    ) -> list[tuple[str, str]]:
        input_dir = write_tables(
            tmp_path,
            review_listing=[
                make_listing_row(key, "north", STUDENT, None) for key in keys
            ],
        )
        for commits, just_after in ((commits_before_batch, False), (0, True)):
            # A killed job cannot clean up its staged files.
            with stopping_at_commit(commits, just_after=just_after), patch.object(
                Folder, "discard"
            ):
                with pytest.raises((StreamingQueryException, Stopped)):
                    job(spark, input_dir, rules=Rules(batch_size=2), output=output)
        job(spark, input_dir, rules=Rules(batch_size=2), output=output)
        return [
            (message["batch_name"], "".join(message["file_keys"]))
            for message in read_outbox_messages(Path(output) / "outbox")
        ]

    expected = [("students_0", "xy"), ("students_1", "za"), ("students_2", "b")]
    assert run_and_read_outbox(stream_work_batches, "xyz", 1) == expected[:1]
    assert run_and_read_outbox(stream_work_batches, "abx", 0) == expected[:2]
    assert run_and_read_outbox(finish_work_batches, "", 1) == expected


@pytest.mark.parametrize("job", [stream_listing_upsert, stream_work_batches])
def test_lost_checkpoint_raises_after_single_micro_batch(
    spark, awkward_dir, output, job
):
    job(spark, awkward_dir, output=output)
    with patch("filedocket.streaming.increments._PROGRESS", "elsewhere"):
        with pytest.raises(RuntimeError, match="progress is lost"):
            job(spark, awkward_dir, output=output)


def test_ledger_changes_take_effect_on_next_run(spark, tmp_path, output):
    def run_and_get_sent_keys(**new_rows: list[tuple]) -> list[str]:
        input_dir = write_tables(tmp_path / "my tables", **new_rows)
        session = create_session(spark, LARGE_SCALE_SETTINGS | LOW_PARALLELISM_SETTINGS)
        return column(
            stream_work_batches(
                session, input_dir, rules=Rules(batch_size=1), output=output
            ),
            "file_key",
        )

    listing = [make_listing_row(key, "north", STUDENT, None) for key in "abcd"]
    assert run_and_get_sent_keys(
        review_listing=listing[:2], review_grade_ledger=[load("a")]
    ) == ["b"]
    assert run_and_get_sent_keys(
        review_listing=listing[2:], review_grade_ledger=[load("c")]
    ) == ["b", "d"]


def test_changed_files_are_selected_replaced_and_retracted_incrementally(
    spark, tmp_path, output
):
    def run_and_get_selected_keys(*rows: tuple) -> list[str]:
        stream_changed_files(
            spark, write_tables(tmp_path, archive_listing=list(rows)), output=output
        )
        return column(read_table(spark, f"{output}/selection"), "file_key")

    grades = [
        make_listing_row("g1", "north", COURSE_GRADE, "2023-01-01"),
        make_listing_row("g2", "north", COURSE_GRADE, "2023-01-02"),
    ]
    initial_rows = [
        *grades,
        make_listing_row("s", "north", STUDENT, "2023-05-01"),
        make_listing_row("m1", "north", MARKER, "2023-01-02"),
    ]
    assert run_and_get_selected_keys(*initial_rows) == ["g1", "s"]
    assert run_and_get_selected_keys(
        make_listing_row("m2", "north", MARKER, "2024-01-01"),
        make_listing_row("t", "north", STUDENT, None),
    ) == ["g2"]


def test_stored_sessions_track_closed_by_marker(spark, tmp_path, output):
    def run_and_get_sessions(*events: tuple) -> set[tuple]:
        stream_upload_sessions(
            spark, write_tables(tmp_path, archive_events=list(events)), output=output
        )
        return set(
            to_row_multiset(
                read_table(spark, f"{output}/sessions").select(
                    "uploads", "closed_by_marker"
                )
            )
        )

    events_with_gap = make_put_event(1, "2024-03-05 10:00", STUDENT), make_put_event(
        2, "2024-03-05 11:00", MARKER
    )
    assert run_and_get_sessions(*events_with_gap) == {(1, False), (1, True)}
    assert run_and_get_sessions(make_put_event(3, "2024-03-05 10:30", STUDENT)) == {
        (3, True)
    }


@pytest.mark.parametrize(
    "job", [stream_pending_files, stream_snapshot_changes, stream_upload_sessions]
)
def test_single_district_micro_batch_reads_small_fraction_of_stored_rows(
    spark, tmp_path, output, job
):
    def measure_rows_read(districts: range, day: str) -> int:
        listing = [make_listing_row(f"k{i}", f"d{i}", STUDENT, day) for i in districts]
        events = [
            (i, row[3], row[3], "put", *row[:3], *row[4:], None)
            for i, row in enumerate(listing)
        ]
        input_dir = write_tables(
            tmp_path,
            import_listing=listing,
            archive_listing=listing,
            archive_events=events,
        )
        return measure_task_metrics(
            spark, lambda: job(spark, input_dir, output=output)
        )["read"]

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    measure_rows_read(range(50_000), "2024-03-05")
    assert measure_rows_read(range(1), "2024-03-06") < 2500


def test_large_micro_batch_joins_baseline_in_one_pass_and_small_ones_skip_pages(
    spark, tmp_path, output
):
    def run_and_get_metrics(**new_rows: list[tuple]) -> Counter:
        input_dir = write_tables(tmp_path, **new_rows)
        return measure_task_metrics(
            spark, lambda: stream_snapshot_changes(spark, input_dir, output=output)
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    listing = [
        make_listing_row(f"k{i}", f"d{i}", STUDENT, "2024-03-05")
        for i in range(100_000)
    ]
    original_conf = spark.conf.getAll
    first_metrics = run_and_get_metrics(
        archive_listing=listing, archive_baseline=listing[10_000:]
    )
    assert max(first_metrics["read"], first_metrics["shuffled"]) <= 190_000
    second_metrics = run_and_get_metrics(archive_listing=listing)
    assert max(second_metrics["read"], second_metrics["shuffled"]) <= 200_000
    assert spark.conf.getAll == original_conf

    run_and_get_metrics(archive_listing=listing[-1:])
    late_rows = [
        listing[0],
        listing[-1],
        make_listing_row("late", "north", STUDENT, None),
    ]
    pq.write_table(
        create_arrow_table(late_rows, LISTING_SCHEMA),
        tmp_path / "archive_listing.parquet" / "late.parquet",
    )
    assert (
        measure_task_metrics(
            spark, lambda: stream_snapshot_changes(spark, str(tmp_path), output=output)
        )["read"]
        < 10_000
    )
    assert to_row_multiset(read_table(spark, f"{output}/changes")) == Counter(
        [*listing[:10_000], late_rows[-1]]
    )


@pytest.mark.parametrize("job", [stream_snapshot_changes, stream_changed_files])
def test_large_and_small_micro_batches_handle_nulls_duplicates_and_restarts(
    spark, tmp_path, output, job
):
    spark = create_session(spark, LARGE_SCALE_SETTINGS | LOW_PARALLELISM_SETTINGS)
    with patch("filedocket.operators.sizing._LOOKUP_BYTES", 0):
        result = run_three_micro_batches_with_restarts(spark, job, tmp_path, output)
    assert_matches_statement(result, job.__name__, str(tmp_path))
    input_dir = write_tables(
        tmp_path,
        archive_listing=TABLES["archive_listing"]
        + generate_edge_case_tables(12)["archive_listing"],
    )
    assert_matches_statement(
        job(spark, input_dir, output=output), job.__name__, input_dir
    )


def test_changed_files_are_joined_to_markers_once_per_micro_batch(spark, tmp_path):
    grades = [
        make_listing_row(f"k{i}", f"d{i % 10}", COURSE_GRADE, "2023-01-01")
        for i in range(5000)
    ]
    markers = [
        make_listing_row(f"m{i}", f"d{i}", MARKER, "2023-01-02") for i in range(10)
    ]
    input_dir, spark = write_tables(
        tmp_path, archive_listing=grades + markers
    ), create_session(spark, LARGE_SCALE_SETTINGS | LOW_PARALLELISM_SETTINGS)
    # Each file row is shuffled once for the baseline join and once for the join to its district's latest marker.
    with patch("filedocket.operators.sizing._LOOKUP_BYTES", 0):
        assert (
            measure_task_metrics(spark, lambda: stream_changed_files(spark, input_dir))[
                "shuffled"
            ]
            < 11_000
        )


def test_selection_and_shortlist_share_one_ranking(spark, tmp_path, output):
    selected = [
        make_listing_row("a", "north", STUDENT, "2023-01-02"),
        make_listing_row(None, None, STUDENT, "2023-01-02"),
    ]
    shortlist_only = [
        make_listing_row("b", "south", STUDENT, "2023-01-02"),
        make_listing_row("c", "west", STUDENT, None),
    ]
    superseded = [
        make_listing_row("old", district, STUDENT, "2023-01-01")
        for district in ("north", "south", "west", None)
    ]
    markers = [
        make_listing_row("m", "north", MARKER, None),
        make_listing_row("n", "west", MARKER, "2024-01-01"),
    ]
    input_dir = write_tables(
        tmp_path,
        archive_listing=[*selected, *shortlist_only, *superseded, *markers] * 2,
    )
    with patch(
        "filedocket.operators.selection.first_per_group", wraps=first_per_group
    ) as ranking_spy:
        assert column(
            stream_changed_files(spark, input_dir, output=output), "file_key"
        ) == ["a", None]
    students_df = read_table(spark, f"{output}/shortlist").filter(
        f"file_type = '{STUDENT}'"
    )
    assert to_row_multiset(students_df) == Counter(selected + shortlist_only)
    assert ranking_spy.call_count == 1


def test_shortlist_deduplicates_grade_files_and_drops_null_district_or_timestamp(
    spark, tmp_path, output
):
    awaiting_marker = make_listing_row("g", "north", COURSE_GRADE, "2023-01-01")
    unmatchable = [
        make_listing_row("h", None, COURSE_GRADE, "2023-01-01"),
        make_listing_row("i", "north", COURSE_GRADE, None),
    ]
    input_dir = write_tables(
        tmp_path, archive_listing=[awaiting_marker, *unmatchable] * 2
    )
    assert stream_changed_files(spark, input_dir, output=output).collect() == []
    assert to_row_multiset(read_table(spark, f"{output}/shortlist")) == {
        awaiting_marker: 1
    }


def test_manifest_adds_file_when_marker_arrives_and_removes_it_when_loaded(
    spark, tmp_path, output
):
    def run_and_get_manifest_keys(**new_rows: list[tuple]) -> list[str]:
        return column(
            stream_pending_files(
                spark, write_tables(tmp_path, **new_rows), output=output
            ),
            "file_key",
        )

    assert (
        run_and_get_manifest_keys(
            import_listing=[make_listing_row("k", "north", STUDENT, "2023-01-01")]
        )
        == []
    )
    assert run_and_get_manifest_keys(
        import_listing=[make_listing_row("m", "north", MARKER, "2023-01-02")]
    ) == ["k"]
    assert run_and_get_manifest_keys(import_grade_ledger=[load("k")]) == []


def test_alert_is_raised_on_marker_timeout_and_retracted_by_late_event(
    spark, tmp_path, output
):
    def run_and_get_alert_ids(*events: tuple) -> list[int]:
        input_dir = write_tables(tmp_path, archive_events=list(events))
        return column(
            stream_marker_timeouts(spark, input_dir, output=output), "event_id"
        )

    assert (
        run_and_get_alert_ids(
            make_put_event(1, "2024-03-05", STUDENT),
            make_put_event(2, "2024-03-12", "other"),
        )
        == []
    )
    assert run_and_get_alert_ids(
        make_put_event(3, "2024-03-12 00:00:00.000001", "other")
    ) == [1]
    assert run_and_get_alert_ids(make_put_event(4, "2024-03-12", MARKER)) == []


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path, archive_events=[make_put_event(1, "2024-03-05", STUDENT)]
    )
    stream_listing_upsert(spark, input_dir, output=output)
    write_tables(tmp_path, archive_events=[make_put_event(2, "2024-03-05", STUDENT)])
    os.utime(tmp_path / "archive_events.parquet" / "part-1.parquet", (0, 0))
    assert column(
        stream_listing_upsert(spark, input_dir, output=output), "event_id"
    ) == [1, 2]


def test_micro_batch_cleans_up_intermediate_tables(spark, awkward_dir, output):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.glob("s*"))
    stream_confirmed_files(
        create_session(spark, LARGE_SCALE_SETTINGS), awkward_dir, output=output
    )
    assert set(shared_dir.glob("s*")) == paths_before


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "archive_events.parquet").mkdir()
    assert stream_listing_upsert(spark, str(tmp_path)).collect() == []
