"""Tests for manifest publishing, the end-of-process status, and the CLI invoked by schedulers."""

import csv
import os
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from filedocket.cli import build_parser, main
from filedocket.jobs import JOBS
from filedocket.plans.selection.publishing import (
    load_cycle_to_end,
    publish_all_feeds,
    publish_changes,
    publish_feed,
)
from filedocket.rules import COURSE_GRADE, FEEDS, MARKER, STUDENT
from filedocket.schemas import MANIFEST_SCHEMA
from filedocket.sinks.folder import Folder
from filedocket.sinks.manifest import MANIFEST_FILE, read_manifest, write_manifest
from filedocket.sinks.table import Table
from filedocket.sources import ParquetSource
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Stopped,
    parse_timestamp,
    column,
    create_df,
    load,
    to_row_multiset,
    create_session,
    stopping_at_commit,
    make_listing_row,
    measure_task_metrics,
    write_tables,
)

CSV_HEADER = "DISTRICT,FILE_NAME,FILE_TYPE,LAST_MODIFIED,KEY,bucket_type\n"
LISTING_ROWS = [
    make_listing_row("k", "north", STUDENT, "2023-03-01"),
    make_listing_row("m", "north", MARKER, "2023-04-02"),
]
CSV_RECORD = "north,k.csv,student,2023-03-01 00:00:00,k,review\n"
SMALL_SPLIT_SETTINGS = LARGE_SCALE_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "5000"
}


def read_manifest_text(manifest_dir: str) -> str:
    return (Path(manifest_dir) / MANIFEST_FILE).read_bytes().decode()


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(tmp_path, review_listing=LISTING_ROWS)


def test_manifest_is_sorted_and_minimally_quoted(spark, output):
    rows = [
        (
            "b",
            ' say "hi", \\ ',
            STUDENT,
            parse_timestamp("2023-03-12 02:30:00.250"),
            None,
            "review",
        ),
        (
            "b",
            "two\nlines",
            COURSE_GRADE,
            parse_timestamp("2023-01-01"),
            " k ",
            "review",
        ),
        (
            "#a",
            "",
            STUDENT,
            parse_timestamp("2023-01-01 00:00:00.000001"),
            "📄",
            "review",
        ),
    ]
    assert write_manifest(create_df(spark, rows, MANIFEST_SCHEMA), output) == {
        STUDENT: 2,
        COURSE_GRADE: 1,
    }
    assert os.listdir(output) == [MANIFEST_FILE]
    assert read_manifest_text(output) == (
        f"{CSV_HEADER}"
        "#a,,student,2023-01-01 00:00:00.000001,📄,review\n"
        'b,"two\nlines",course_grade,2023-01-01 00:00:00, k ,review\n'
        'b," say ""hi"", \\ ",student,2023-03-12 02:30:00.25,,review\n'
    )


@pytest.mark.parametrize(
    ("joins_files", "settings"), [(False, {}), (True, SMALL_SPLIT_SETTINGS)]
)
def test_multipart_manifest_round_trips_special_characters_in_order(
    spark, output, joins_files, settings
):
    spark = create_session(
        spark, settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rng = Random(3)

    def random_text() -> str:
        return "".join(rng.choices('a ,"\\\n\r\t#\0﻿é📄', k=rng.randint(1, 6)))

    timestamp = parse_timestamp("2023-11-05 01:30:00.123456")
    rows = [
        (district, random_text(), STUDENT, timestamp, random_text(), "import")
        for district in {random_text() for _ in range(2000)}
    ]
    with patch.object(Folder, "can_concatenate", return_value=joins_files):
        write_manifest(create_df(spark, rows, MANIFEST_SCHEMA), output)

    actual_rows = sorted(to_row_multiset(read_manifest(spark, output)).elements())
    assert actual_rows == [
        (row_number, *row) for row_number, row in enumerate(sorted(rows), start=1)
    ]
    with open(Path(output) / MANIFEST_FILE, newline="", encoding="utf-8") as csv_file:
        assert [record["KEY"] for record in csv.DictReader(csv_file)] == [
            row[4] for row in sorted(rows)
        ]


# These test files are intentionally malformed.
@pytest.mark.parametrize(
    ("first", "last"), [(CSV_HEADER.lower(), CSV_RECORD), (CSV_HEADER, "cut,off\n")]
)
def test_rejects_large_manifest_with_invalid_header_or_truncated_record(
    spark, tmp_path, first, last
):
    (tmp_path / MANIFEST_FILE).write_text(first + CSV_RECORD * 200 + last)
    with pytest.raises(Exception, match="not part of this manifest"):
        read_manifest(
            create_session(spark, SMALL_SPLIT_SETTINGS), str(tmp_path)
        ).collect()


def test_changes_are_republished_after_interruption_until_baseline_advances(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path,
        archive_listing=[
            *LISTING_ROWS,
            make_listing_row("n", None, STUDENT, "2023-01-01"),
        ],
    )
    notifications = []
    header = "DISTRICT,FILE_NAME,FILE_TYPE,LAST_MODIFIED,KEY\n"
    records = "north,k.csv,student,2023-03-01 00:00:00,k\n,n.csv,student,2023-01-01 00:00:00,n\n"
    with stopping_at_commit(2), pytest.raises(Stopped):
        publish_changes(spark, input_dir, output, notify=notifications.append)
    assert read_manifest_text(f"{output}/manifest") == header + records
    for expected in [([], header + records), (['"end process"'], header)]:
        publish_changes(spark, input_dir, output, notify=notifications.append)
        assert (notifications, read_manifest_text(f"{output}/manifest")) == expected


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS])
def test_advanced_baseline_deduplicates_and_retains_all_types_null_keys_and_deleted_files(
    spark, tmp_path, output, settings
):
    unchanged_row = make_listing_row("twice", "south", STUDENT, "2022-01-01")
    null_row = (None,) * 6
    replaced_rows = [
        make_listing_row("k", "north", STUDENT, "2022-01-01"),
        make_listing_row("twice", "south", STUDENT, None),
    ]
    deleted_rows = [
        make_listing_row("gone", "north", STUDENT, "2024-01-01"),
        make_listing_row(None, "north", STUDENT, "2024-01-01"),
    ]
    listing_rows = [
        *LISTING_ROWS,
        unchanged_row,
        null_row,
        make_listing_row("o", "north", "other", "2023-01-01"),
        make_listing_row(None, "west", STUDENT, None),
    ]
    input_dir = write_tables(
        tmp_path,
        archive_listing=listing_rows * 2,
        archive_baseline=[unchanged_row, *replaced_rows, *deleted_rows] * 2,
    )
    for file_count in (1, 0):
        assert (
            publish_changes(
                create_session(spark, settings), input_dir, output
            ).file_count
            == file_count
        )
        assert to_row_multiset(
            Table(spark, f"{output}/baseline").read()
        ) == dict.fromkeys([*listing_rows, *deleted_rows], 1)


def test_run_without_changes_reads_baseline_once_and_skips_write(
    spark, tmp_path, output
):
    deleted_rows = [
        make_listing_row(f"gone{i}", "north", STUDENT, "2022-01-01")
        for i in range(1000)
    ]
    input_dir = write_tables(
        tmp_path,
        archive_listing=[*LISTING_ROWS, (None,) * 6] * 2,
        archive_baseline=deleted_rows,
    )
    publish_changes(spark, input_dir, output)
    assert (
        measure_task_metrics(spark, lambda: publish_changes(spark, input_dir, output))[
            "read"
        ]
        < 1100
    )
    assert Table(spark, f"{output}/baseline").next_version() == 1


@pytest.mark.parametrize(
    ("stored", "listed"),
    [
        ([LISTING_ROWS[0]], []),
        ([make_listing_row("k", None, STUDENT, None)], []),
        ([], [(None,) * 6]),
        (
            [make_listing_row("o", "north", "other", None)],
            [make_listing_row("o", "north", "other", "2023-01-01")],
        ),
    ],
    ids=[
        "repeated row",
        "key that lost a row",
        "new row of nulls",
        "replaced row of another type",
    ],
)
def test_stored_baseline_applies_changes_not_included_in_manifest(
    spark, tmp_path, output, stored, listed
):
    input_dir = write_tables(
        tmp_path,
        archive_listing=[*LISTING_ROWS, *listed],
        archive_baseline=[*LISTING_ROWS, *stored],
    )
    baseline_table = Table(spark, f"{output}/baseline").replace(
        ParquetSource(spark, input_dir).baseline("archive")
    )
    assert publish_changes(spark, input_dir, output).file_count == 0
    assert to_row_multiset(baseline_table.read()) == dict.fromkeys(
        [*LISTING_ROWS, *listed], 1
    )


@pytest.mark.parametrize("rows", [[], LISTING_ROWS])
def test_first_run_writes_baseline_even_without_changes(spark, tmp_path, output, rows):
    input_dir = write_tables(tmp_path, archive_listing=rows, archive_baseline=rows)
    for _ in range(2):
        assert publish_changes(spark, input_dir, output).file_count == 0
        assert to_row_multiset(
            Table(spark, f"{output}/baseline").read()
        ) == dict.fromkeys(rows, 1)


def test_end_status_is_sent_only_after_empty_manifest_overwrites_previous(
    spark, tables, output
):
    notifications = []

    def notify(message: str) -> None:
        notifications.append((message, read_manifest_text(output)))

    assert (
        publish_feed(spark, tables, output, feed="review", notify=notify).file_count
        == 1
    )
    assert (notifications, read_manifest_text(output)) == ([], CSV_HEADER + CSV_RECORD)

    write_tables(Path(tables), review_grade_ledger=[load("k")])
    assert (
        publish_feed(spark, tables, output, feed="review", notify=notify).status
        == "end process"
    )
    assert notifications == [('"end process"', CSV_HEADER)]
    assert os.listdir(output) == [MANIFEST_FILE]


@pytest.mark.parametrize("feed", [None, "", "nope"])
def test_rejects_missing_or_unknown_feed_before_writing(
    spark, tables, output, monkeypatch, feed
):
    monkeypatch.delenv("FILE_TYPE", raising=False)
    with pytest.raises(ValueError, match="archive, import, review"):
        publish_feed(spark, tables, output, feed=feed)
    assert not os.path.exists(output)


def test_rerun_after_interruption_leaves_one_complete_manifest_per_feed(
    spark, tables, output
):
    with stopping_at_commit(1), pytest.raises(Stopped):
        publish_all_feeds(spark, tables, output=output)
    publish_all_feeds(spark, tables, output=output)
    assert [os.listdir(f"{output}/{feed}") for feed in FEEDS] == [[MANIFEST_FILE]] * 3
    assert [read_manifest_text(f"{output}/{feed}") for feed in FEEDS] == [
        CSV_HEADER,
        CSV_HEADER,
        CSV_HEADER + CSV_RECORD,
    ]


def test_load_cycle_ends_with_header_only_manifest_and_one_notification(
    spark, tables, output
):
    manifests_at_notification = []
    load_cycle_to_end(
        spark,
        tables,
        feed="review",
        output=output,
        notify=lambda _: manifests_at_notification.append(
            read_manifest_text(f"{output}/manifest")
        ),
    )
    assert manifests_at_notification == [CSV_HEADER]


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_publish_reads_feed_from_environment(
        self, tables, output, monkeypatch, capsys
    ):
        monkeypatch.setenv("FILE_TYPE", "Review")
        main(["publish", tables, output])
        assert (read_manifest_text(output), capsys.readouterr().out) == (
            CSV_HEADER + CSV_RECORD,
            "",
        )

    def test_publish_prefers_options_over_environment_and_prints_end_status(
        self, tables, output, monkeypatch, capsys
    ):
        monkeypatch.setenv("FILE_TYPE", "nope")
        main(["publish", tables, output, "--feed", "review", "--horizon-months", "0"])
        assert (read_manifest_text(output), capsys.readouterr().out) == (
            CSV_HEADER,
            '"end process"\n',
        )

    def test_publish_can_merge_numbered_districts(self, tmp_path, output):
        numbered_district_rows = [
            make_listing_row("k", "north2", STUDENT, "2023-03-01"),
            make_listing_row("old", "north07", STUDENT, "2023-02-01"),
        ]
        input_dir = write_tables(
            tmp_path, review_listing=[*numbered_district_rows, LISTING_ROWS[1]]
        )
        main(["publish", input_dir, output, "--feed", "review", "--merge-districts"])
        assert read_manifest_text(output) == CSV_HEADER + CSV_RECORD

    def test_publish_accepts_table_and_column_mappings(self, tmp_path, output):
        input_dir = write_tables(tmp_path, archive_baseline=LISTING_ROWS)
        mapping_args = [
            "--table",
            "review_listing=archive_baseline",
            "--column",
            "listing.file_name=file_key",
        ]
        main(["publish", input_dir, output, "--feed", "review", *mapping_args])
        assert read_manifest_text(output) == CSV_HEADER + CSV_RECORD.replace(
            "k.csv", "k"
        )

    def test_unused_folders_prints_unreferenced_directories(
        self, spark, output, capsys
    ):
        for row_count in (1, 2):
            Table(spark, output).replace(spark.range(row_count))
        main(["unused_folders", output])
        assert [
            Path(line).name[:3] for line in capsys.readouterr().out.splitlines()
        ] == ["v0-"]

    def test_load_cycle_from_upload_to_end_status(
        self, empty_dir, tmp_path, output, capsys
    ):
        store_dir = tmp_path / "store"
        state_dir = str(tmp_path / "state")
        for mtime, key in enumerate(
            ["north/student/a.csv", "north/legacy_transcript/done"]
        ):
            (store_dir / key).parent.mkdir(parents=True)
            (store_dir / key).touch()
            os.utime(store_dir / key, (mtime, mtime))
        feed_args = ["--feed", "import", "--overlay", state_dir]

        main(["list_store", str(store_dir), "--output", f"{state_dir}/import_listing"])
        main(["publish", empty_dir, output, *feed_args])
        assert (
            read_manifest_text(output)
            == CSV_HEADER
            + "north,a.csv,student,1970-01-01 00:00:00,north/student/a.csv,import\n"
        )

        with pytest.raises(SystemExit, match="2"):
            main(
                [
                    "record_loaded_keys",
                    empty_dir,
                    "--feed",
                    "review",
                    "--manifest",
                    output,
                    "--output",
                    state_dir,
                ]
            )
        main(
            [
                "record_loaded_keys",
                empty_dir,
                *feed_args,
                "--manifest",
                output,
                "--output",
                state_dir,
            ]
        )
        capsys.readouterr()
        main(["publish", empty_dir, output, *feed_args])
        assert (read_manifest_text(output), capsys.readouterr().out) == (
            CSV_HEADER,
            '"end process"\n',
        )

    def test_result_can_be_saved_as_table(self, spark, tables, output):
        main(
            [
                "pending_files",
                tables,
                "--feed",
                "review",
                "--excluded-districts",
                "east",
                "west",
                "--save",
                output,
            ]
        )
        assert column(Table(spark, output).read(), "file_key") == ["k"]

    def test_validation_error_prints_message_and_exits_nonzero(self, tables, capsys):
        with pytest.raises(SystemExit, match="2"):
            main(["pending_files", tables, "--feed", "nope"])
        assert "unknown feed 'nope'" in capsys.readouterr().err

    def test_every_job_has_a_help_page(self, capsys):
        parser = build_parser()
        for args in (["--help"], *[[job.__name__, "--help"] for job in JOBS]):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args(args)
            assert "usage: filedocket" in capsys.readouterr().out
