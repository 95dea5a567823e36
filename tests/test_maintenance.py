"""Tests for listing and ledger maintenance jobs: stored output, crash recovery and idempotency."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from filedocket.plans.ledgers.recording import record_loaded_keys, union_ledgers
from filedocket.plans.listings.notifications import (
    apply_store_events,
    file_version_history,
)
from filedocket.plans.listings.snapshots import advance_baseline, snapshot_listing
from filedocket.plans.selection.changed import changed_files
from filedocket.plans.selection.publishing import publish_feed
from filedocket.rules import COURSE_GRADE, MARKER, STUDENT
from filedocket.sinks.table import Table
from filedocket.sources import OverlaySource, ParquetSource
from tests.support import (
    Stopped,
    assert_matches_statement,
    parse_timestamp,
    to_row_multiset,
    run_duckdb_sql,
    stopping_at_commit,
    make_listing_row,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "commits"),
    [
        (snapshot_listing, 1),
        (apply_store_events, 0),
        (file_version_history, 0),
        (union_ledgers, 0),
        (record_loaded_keys, 2),
    ],
)
@pytest.mark.parametrize("just_after", [False, True])
def test_rerun_after_crash_matches_single_run(
    spark, awkward_dir, output, job, commits, just_after
):
    with stopping_at_commit(commits, just_after=just_after), pytest.raises(Stopped):
        job(spark, awkward_dir, output=output)
    assert_matches_statement(
        job(spark, awkward_dir, output=output), job.__name__, awkward_dir
    )


@pytest.mark.parametrize("job", [snapshot_listing, changed_files])
def test_repeated_runs_do_not_duplicate_stored_listing(spark, awkward_dir, output, job):
    for _ in range(3):
        job(spark, awkward_dir, output=output)
    assert to_row_multiset(pq.read_table(output)) == to_row_multiset(
        run_duckdb_sql(awkward_dir, "FROM archive_listing")
    )


@pytest.mark.parametrize("merge_districts", [False, True])
def test_empty_and_null_manifest_keys_are_recorded_unchanged(
    spark, tmp_path, output, merge_districts
):
    files = [
        make_listing_row("", "north2", STUDENT, "2023-01-01"),
        make_listing_row(None, "north2", COURSE_GRADE, "2023-01-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        archive_listing=[*files, make_listing_row("m", "north2", MARKER, "2023-01-02")],
    )
    source = OverlaySource(ParquetSource(spark, data_dir), f"{output}/ledgers")
    manifest = f"{output}/manifest"
    publish = partial(
        publish_feed,
        spark,
        source,
        manifest,
        feed="archive",
        merge_districts=merge_districts,
    )
    assert publish().file_count == 2
    recorded = record_loaded_keys(
        spark, data_dir, manifest=manifest, output=f"{output}/ledgers"
    )
    assert set(to_row_multiset(recorded)) == {
        ("student", "", 1, True),
        ("grade", None, 1, True),
    }
    assert publish().status == "end process"


def test_merging_same_listing_twice_keeps_all_baseline_rows(spark, awkward_dir, output):
    first_run = to_row_multiset(advance_baseline(spark, awkward_dir, output=output))
    second_run = to_row_multiset(advance_baseline(spark, awkward_dir, output=output))
    assert second_run == {(*row[:-1], "kept"): 1 for row in first_run}
