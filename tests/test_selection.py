"""Tests for the file selection rules. Each rule uses its own district and a hand-computed expected result."""

import logging
from datetime import date

import pytest

from filedocket import Rules, read_table
from filedocket.operators.selection import exclude_loaded
from filedocket.plans.listings.snapshots import advance_baseline
from filedocket.plans.selection.changed import (
    changed_files,
    changed_files_strict,
    snapshot_diff,
)
from filedocket.plans.selection.history import backfill_manifests, merge_winner_table
from filedocket.plans.selection.pending import pending_files, pending_merged_districts
from filedocket.rules import COURSE_GRADE, MARKER, STUDENT
from filedocket.schemas import KEYS_SCHEMA
from filedocket.sinks.table import Table
from filedocket.sources import OverlaySource, ParquetSource
from filedocket.statements import render_statement
from tests.support import (
    Stopped,
    column,
    create_df,
    load,
    to_row_multiset,
    run_duckdb_sql,
    stopping_at_commit,
    make_listing_row,
    write_tables,
)

LISTING_ROWS = [
    make_listing_row("a1", "a", STUDENT, "2023-03-01", 100),
    make_listing_row("a2", "a", STUDENT, "2023-03-05", 90),
    make_listing_row("a3", "a", COURSE_GRADE, "2023-03-05"),
    make_listing_row("a4", "a", MARKER, "2023-03-06"),
    make_listing_row("a5", "a", STUDENT, "2023-03-09"),
    make_listing_row("a6", "a", COURSE_GRADE, "2023-03-09"),
    make_listing_row("a7", "a", "other", "2023-03-10"),
    make_listing_row("b1", "b", STUDENT, "2023-04-01"),
    make_listing_row("b2", "b", STUDENT, "2023-04-01", 500),
    make_listing_row("b3", "b", MARKER, "2023-04-02"),
    make_listing_row("c1", "c", STUDENT, "2023-05-01"),
    make_listing_row("c2", "c", COURSE_GRADE, "2023-05-01"),
    make_listing_row("c3", "c", MARKER, "2023-05-01"),
    make_listing_row("d1", "d", STUDENT, "2023-01-01"),
    make_listing_row("d2", "d", MARKER, "2023-07-31"),
    make_listing_row("e1", "e", STUDENT, "2023-01-31"),
    make_listing_row("e2", "e", MARKER, "2023-08-01"),
    make_listing_row("f1", "f", STUDENT, "2023-03-01"),
    make_listing_row("f2", "f", COURSE_GRADE, "2023-03-02"),
    make_listing_row("g1", "g", STUDENT, "2023-03-01"),
    make_listing_row("g2", "g", STUDENT, "2023-03-02"),
    make_listing_row("g3", "g", MARKER, "2023-03-03"),
    make_listing_row("h1", "admin_a", STUDENT, "2023-03-01"),
    make_listing_row("h2", "admin_a", MARKER, "2023-03-02"),
    make_listing_row("i1", None, STUDENT, "2023-03-01"),
    make_listing_row("i2", None, COURSE_GRADE, "2023-03-01"),
    make_listing_row("i3", None, MARKER, "2023-03-02"),
    make_listing_row("j1", "j", STUDENT, "2023-03-01", 999),
    make_listing_row("j2", "j", STUDENT, "2023-03-01", None),
    make_listing_row("j3", "j", MARKER, "2023-03-02"),
    make_listing_row("k1", "k", STUDENT, None),
    make_listing_row("k2", "k", STUDENT, "2023-03-01"),
    make_listing_row("k3", "k", MARKER, "2023-03-02"),
    make_listing_row("l1", "l", STUDENT, "2023-03-01"),
    make_listing_row("l2", "l", MARKER, "2023-03-02", None),
    make_listing_row("m1", "m", COURSE_GRADE, "2023-03-01"),
    make_listing_row("m1", "m", COURSE_GRADE, "2023-03-01"),
    make_listing_row("m2", "m", MARKER, "2023-03-02"),
    make_listing_row("m3", "m", MARKER, "2024-03-03"),
    make_listing_row("n1", "n", STUDENT, "2023-03-01", 20),
    make_listing_row("n2", "n", MARKER, "2023-03-02"),
    make_listing_row("o1", "o", STUDENT, "2023-03-01"),
    make_listing_row("o2", "o", STUDENT, "2023-03-01"),
    make_listing_row("o3", "o", MARKER, "2023-03-02"),
]
BASELINE_ROWS = [
    make_listing_row("l2", "l", MARKER, "2023-03-02", None),
    make_listing_row("n1", "n", STUDENT, "2023-03-01", 10),
]

# Maps each rule to its key prefix and the keys expected from pending_files, changed_files and changed_files_strict.
CASES = {
    "files after the last marker wait": ("a", "a2 a3", "a3 a5", "a2 a3"),
    "the larger file wins a tie in time": ("b", "b2", "b2", "b2"),
    "a marker at the same instant is not later": ("c", "", "c1", ""),
    "211 days can be six month boundaries": ("d", "d1", "d1", "d1"),
    "182 days can be seven month boundaries": ("e", "", "e1", "e1"),
    "nothing is chosen without a marker": ("f", "", "", ""),
    "no older file replaces a loaded winner": ("g", "", "g2", "g2"),
    "only the ledger method excludes districts": ("h", "", "h1", "h1"),
    "a changed student file needs no district": ("i", "", "i1", ""),
    "an unknown size counts as the largest": ("j", "j2", "j2", "j2"),
    "an undated changed student file blocks its group": ("k", "k2", "", "k2"),
    "a marker in the baseline is no change": ("l", "l1", "", ""),
    "any marker counts, and repeats do not": ("m", "m1", "m1", "m1"),
    "a new size is a change": ("n", "n1", "n1", "n1"),
    "the lower key wins a full tie": ("o", "o1", "o1", "o1"),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("rules"),
        archive_listing=LISTING_ROWS,
        archive_baseline=BASELINE_ROWS,
        archive_grade_ledger=[load("g2", "2023-05-20"), load("g2", "2023-06-01")],
    )


@pytest.fixture(scope="module")
def chosen_keys(spark, tables) -> list[list[str]]:
    jobs = (pending_files, changed_files, changed_files_strict)
    return [column(job(spark, tables, feed="archive"), "file_key") for job in jobs]


@pytest.mark.parametrize("rule", CASES)
def test_rule_selects_expected_keys(chosen_keys, rule):
    key_prefix, *expected = CASES[rule]
    assert [
        " ".join(key for key in keys if key.startswith(key_prefix))
        for keys in chosen_keys
    ] == expected


def test_horizon_and_excluded_districts_are_configurable(spark, tables, chosen_keys):
    pending_df = pending_files(
        spark,
        tables,
        feed="ARCHIVE",
        rules=Rules(horizon_months=7, excluded_districts=()),
    )
    assert column(pending_df, "file_key") == sorted([*chosen_keys[0], "e1", "h1"])
    assert set(column(pending_df, "bucket_type")) == {"archive"}


@pytest.mark.parametrize("settings", [{"horizon_months": -1}, {"batch_size": 0}])
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Rules(**settings)


def test_logs_pending_file_count_even_when_zero(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "filedocket"):
        pending_files(spark, tables, feed="review")
    assert "0 files pending in feed review" in caplog.messages


def test_exclude_loaded_uses_null_safe_key_matching(spark):
    files_df = create_df(spark, [("a",), ("b",), (None,)], KEYS_SCHEMA)
    loaded_df = create_df(spark, [("b",), (None,)], KEYS_SCHEMA)
    assert column(exclude_loaded(files_df, loaded_df), "file_key") == ["a"]


def test_marker_in_numbered_district_confirms_file_in_base_district(spark, tmp_path):
    listing_rows = [
        make_listing_row("file", "north", STUDENT, "2023-03-01"),
        make_listing_row("marker", "north2", MARKER, "2023-03-02"),
        make_listing_row("digits", "12", STUDENT, "2023-03-01"),
        make_listing_row("other digits", "123", MARKER, "2023-03-02"),
        make_listing_row("admin", "admin_a1", STUDENT, "2023-03-01"),
        make_listing_row("admin marker", "admin_a1", MARKER, "2023-03-02"),
    ]
    merged_df = pending_merged_districts(
        spark, write_tables(tmp_path, archive_listing=listing_rows)
    )
    assert column(merged_df, "file_key") == ["file"]


def test_changed_files_reads_snapshot_isolated_from_later_source_writes(
    spark, tmp_path, output
):
    input_dir = write_tables(tmp_path, archive_listing=LISTING_ROWS[:4])
    changed_df = changed_files(spark, input_dir, output=output)
    (tmp_path / "archive_listing.parquet" / "part-0.parquet").write_bytes(b"")
    assert column(changed_df, "file_key") == ["a2", "a3"]
    assert Table(spark, output).read().count() == 4


def test_snapshot_diff_is_empty_after_advancing_baseline(spark, tables, output):
    advance_baseline(spark, tables, output=f"{output}/archive_baseline")
    assert snapshot_diff(
        spark, OverlaySource(ParquetSource(spark, tables), output)
    ).isEmpty()


def test_backfilling_one_month_overwrites_only_its_partition(spark, tmp_path, output):
    input_dir = write_tables(tmp_path, import_listing=LISTING_ROWS)
    rows_before = to_row_multiset(backfill_manifests(spark, input_dir, output=output))
    partitions_before = set(Table(spark, output).contents().folders)

    write_tables(
        tmp_path,
        import_student_ledger=[load(row[4], time=None) for row in LISTING_ROWS],
    )
    rows_after = to_row_multiset(
        backfill_manifests(spark, input_dir, month=date(2023, 4, 15), output=output)
    )

    assert (
        set(rows_before) - set(rows_after)
        == {row for row in rows_before if row[0] == date(2023, 4, 1)}
        != set()
    )
    (replaced_partition,) = partitions_before ^ set(
        Table(spark, output).contents().folders
    )
    assert replaced_partition.endswith("=2023-04-01")


def test_merge_winner_table_recovers_after_interruption_and_is_idempotent(
    spark, awkward_dir, output
):
    with stopping_at_commit(1), pytest.raises(Stopped):
        merge_winner_table(spark, awkward_dir, output=output)
    baseline_winners = run_duckdb_sql(
        awkward_dir, render_statement("winning_rows", "archive_baseline")
    )
    assert to_row_multiset(read_table(spark, output)) == to_row_multiset(
        baseline_winners
    )

    merge_winner_table(spark, awkward_dir, output=output)
    listing_winners = run_duckdb_sql(
        awkward_dir, render_statement("winning_rows", "archive_listing")
    )
    assert to_row_multiset(read_table(spark, output)) == to_row_multiset(
        listing_winners
    )
    assert set(
        column(merge_winner_table(spark, awkward_dir, output=output), "outcome")
    ) == {"unchanged"}
