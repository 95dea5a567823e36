"""Check each job against hand-computed results on small inputs that cover boundary values and nulls."""

from collections import Counter
from collections.abc import Callable
from datetime import date

import pytest

from filedocket import Rules
from filedocket.plans.batches.messaging import read_batch_messages
from filedocket.plans.batches.planning import assign_batches, batch_counts
from filedocket.plans.evidence import outcomes, pairs, ranks
from filedocket.plans.identity.aliases import district_alias_groups
from filedocket.plans.identity.lineage import copy_lineage
from filedocket.plans.identity.near_misses import near_miss_keys
from filedocket.plans.ledgers import audits
from filedocket.plans.listings.notifications import missed_notifications
from filedocket.plans.listings.snapshots import snapshot_change_kinds
from filedocket.plans.reports import submissions, throughput, unfinished
from filedocket.plans.selection import changed, pending, repairs
from filedocket.rules import COURSE_GRADE, MARKER, STUDENT
from tests.support import (
    parse_timestamp,
    load,
    to_row_multiset,
    make_listing_row,
    write_tables,
)

JAN, FEB, MAR, APR, AUG = (f"2023-{month:02d}-01" for month in (1, 2, 3, 4, 8))
END_OF_JAN = "2023-01-31 23:59:59.999999"
END_OF_JUL = "2023-07-31 23:59:59.999999"


def make_student_row(
    key: str | None,
    time: str | None,
    size: int | None = 10,
    district: str | None = "north",
) -> tuple:
    return make_listing_row(key, district, STUDENT, time, size)


def make_grade_row(
    key: str | None,
    time: str | None,
    size: int | None = 10,
    district: str | None = "north",
) -> tuple:
    return make_listing_row(key, district, COURSE_GRADE, time, size)


def make_marker_row(
    key: str | None, time: str | None, district: str | None = "north"
) -> tuple:
    return make_listing_row(key, district, MARKER, time)


def make_confirmed_rows(*keys: str | None) -> list[tuple]:
    """Return a February student file and a March marker for each key, using a separate district per key."""
    return [
        row
        for key in keys
        for row in (
            make_student_row(key, FEB, district=f"of_{key}"),
            make_marker_row("m", MAR, f"of_{key}"),
        )
    ]


def make_event(
    event_id: int, kind: str, row: tuple, copied_from: str | None = None
) -> tuple:
    district, file_type, name, time, key, size = row
    return event_id, time, time, kind, district, file_type, name, key, size, copied_from


@pytest.fixture
def check(spark, tmp_path_factory) -> Callable[..., None]:
    """Return a helper that runs a job on the given tables and compares selected columns with the expected rows."""

    def assert_job_output(
        job: Callable,
        tables: dict,
        columns: str,
        expected: list[tuple],
        **options: object,
    ) -> None:
        result = job(
            spark, write_tables(tmp_path_factory.mktemp("example"), **tables), **options
        )
        assert to_row_multiset(result.select(*columns.split())) == Counter(expected)

    return assert_job_output


def test_manifest_status_is_end_process_only_when_no_files_are_pending(check):
    tables = {
        "import_listing": make_confirmed_rows("a", None),
        "import_grade_ledger": [load("a")],
    }
    check(pending.manifest_status, tables, "file_count status", [(1, None)])
    tables["import_student_ledger"] = [load(None)]
    check(pending.manifest_status, tables, "file_count status", [(0, "end process")])


def test_latest_files_include_loaded_and_excluded_but_not_unconfirmed(check):
    north_rows = [
        make_student_row("large", JAN, 99),
        make_student_row("unsized", JAN, None),
        make_student_row("too_new", FEB),
        make_marker_row("m", FEB),
    ]
    other_rows = [
        row
        for name in ("admin_a", None)
        for row in (
            make_grade_row(name, JAN, district=name),
            make_marker_row("m", FEB, name),
        )
    ]
    tables = {
        "archive_listing": north_rows + other_rows,
        "archive_student_ledger": [load("unsized")],
    }
    check(
        pending.latest_file_per_group, tables, "file_key", [("unsized",), ("admin_a",)]
    )


def test_latest_file_is_reloaded_if_rewritten_after_last_load_or_never_passed_qa(check):
    ledger = [
        *[
            load("rewritten", END_OF_JAN, passed=False),
            load("same_instant", FEB),
            load(None, JAN),
        ],
        *[
            load("failed", MAR, passed=False),
            load("failed", None, passed=None),
            load("unjudged", None, passed=None),
        ],
        *[load("retried", JAN, passed=False), load("retried", APR)],
    ]
    listing = make_confirmed_rows(
        "rewritten", "same_instant", None, "failed", "unjudged", "retried", "unloaded"
    )
    tables = {"archive_listing": listing, "archive_student_ledger": ledger}
    check(
        repairs.reload_manifest,
        tables,
        "file_key reason",
        [("rewritten", "rewritten"), ("failed", "failed_qa")],
    )


def test_detects_pending_files_missed_due_to_file_or_marker_spelling(check):
    listing = [
        *[
            make_listing_row("own", "east", " Student", FEB),
            make_student_row("older", JAN, district="east"),
            make_marker_row("m", MAR, "east"),
        ],
        *[
            make_student_row("markers", JAN),
            make_grade_row("loaded", JAN),
            make_marker_row("m", MAR, "North "),
        ],
        *[
            make_student_row("admin", JAN, district="ADMIN_A"),
            make_marker_row("m", MAR, "admin_a"),
            *make_confirmed_rows("fine"),
        ],
    ]
    tables = {"archive_listing": listing, "archive_grade_ledger": [load("loaded")]}
    check(
        repairs.pending_lost_to_spelling,
        tables,
        "file_key file_type",
        [("own", " Student"), ("markers", STUDENT)],
    )


def test_near_miss_requires_unloaded_key_and_unlisted_ledger_entry_in_same_feed(check):
    tables = {
        "import_listing": [
            make_student_row(key, JAN) for key in ("a", "b", "c", "C", "d", "e", None)
        ],
        "import_grade_ledger": [
            load(key) for key in ("a ", "A", "b", "B", "C", "e\t", None)
        ],
        "review_grade_ledger": [load("D")],
    }
    check(near_miss_keys, tables, "feed file_key ledger_key", [("import", "a", "A")])


def test_missed_notifications_compares_all_columns(check):
    unchanged = [
        make_student_row("same", JAN),
        make_student_row("undated", None, None),
        make_student_row("newer", JAN),
    ]
    baseline_only = [
        make_student_row(key, JAN)
        for key in ("retyped", "resized", "moved", "vanished", "deleted")
    ]
    modified = [
        make_grade_row("retyped", JAN),
        make_student_row("resized", JAN, 11),
        make_student_row("moved", JAN, district=None),
    ]
    tables = {
        "archive_baseline": [
            *unchanged,
            *baseline_only,
            make_student_row("sized", JAN, None),
        ],
        "archive_events": [
            make_event(1, "put", make_student_row("put", FEB, None)),
            make_event(2, "delete", make_student_row("deleted", FEB)),
        ],
        "archive_listing": [
            *[
                *unchanged,
                *modified,
                make_student_row("sized", JAN),
                make_student_row("put", JAN),
            ],
            *[
                make_student_row(key, FEB)
                for key in ("newer", "put", "unheard_of", None)
            ],
        ],
    }
    other_versions = [
        (key, "other_version")
        for key in ("retyped", "resized", "moved", "sized", "newer")
    ]
    expected = [
        *other_versions,
        ("vanished", "missed_delete"),
        ("unheard_of", "missed_put"),
    ]
    check(missed_notifications, tables, "file_key finding", expected)


def test_monthly_run_uses_only_markers_from_same_month(check):
    listing = [
        make_grade_row("g1", END_OF_JAN),
        make_marker_row("m", FEB),
        make_grade_row("g2", FEB),
        make_student_row("s", "2023-02-20"),
    ]
    listing += [
        make_student_row("anonymous", MAR, district=None),
        make_student_row("undated", None, district=None),
    ]
    expected = [(date(2023, 2, 1), "s"), (date(2023, 3, 1), "anonymous")]
    check(
        changed.monthly_changed_runs,
        {"archive_listing": listing},
        "run_month file_key",
        expected,
    )


def test_diff_misses_unchanged_file_whose_first_marker_is_new(check):
    baseline = [
        make_student_row("followed", JAN),
        make_marker_row("m1", FEB),
        make_student_row("missed", FEB, None),
        make_student_row("undated", None),
    ]
    new_rows = [
        make_student_row("new", FEB),
        make_marker_row("m2", "2030-01-01"),
        make_marker_row("m3", "2031-01-01"),
    ]
    tables = {"archive_baseline": baseline, "archive_listing": baseline + new_rows}
    check(
        changed.files_missed_by_diff,
        tables,
        "file_key marker_at",
        [("missed", parse_timestamp("2030-01-01"))],
    )


def test_pending_and_changed_selections_are_compared_per_district(check):
    baseline = [*make_confirmed_rows("old"), make_student_row("newer", FEB)]
    listing = [
        *baseline,
        *make_confirmed_rows(None, "loaded"),
        make_student_row("older", JAN),
        make_marker_row("m", MAR),
    ]
    tables = {
        "archive_baseline": baseline,
        "archive_listing": listing,
        "archive_grade_ledger": [load("loaded")],
    }
    expected = [
        ("of_old", "pending_only"),
        ("of_None", "same"),
        ("of_loaded", "changed_only"),
        ("north", "different"),
    ]
    check(changed.pending_vs_changed, tables, "district verdict", expected)


def test_batches_are_assigned_in_district_and_key_order_with_nulls_last(check):
    listing = [
        make_student_row("a", JAN, district=None),
        make_student_row(None, JAN),
        *[make_student_row("", None)] * 2,
        make_grade_row("g", JAN),
    ]
    tables = {"archive_listing": listing, "import_listing": listing}
    rules = Rules(batch_size=2)
    expected = [
        ("students_0", 0, ""),
        ("students_0", 1, None),
        ("students_1", 2, "a"),
        ("course_grades_0", 0, "g"),
    ]
    check(assign_batches, tables, "batch_name list_pos file_key", expected, rules=rules)
    with_duplicates = [
        ("students_0", 0, ""),
        ("students_0", 1, ""),
        ("students_1", 0, None),
        ("students_1", 1, "a"),
    ]
    check(
        read_batch_messages,
        tables,
        "batch_name slot file_key",
        [*with_duplicates, expected[3]],
        rules=rules,
    )


def test_batch_counts_round_up_and_include_empty_lists(check):
    tables = {
        "archive_listing": make_confirmed_rows(*"abcdefghij"),
        "import_listing": make_confirmed_rows(*"abcdefghij", None),
    }
    combined_selectors = ("all", "students,course_grades")
    student_counts = [
        (selector, "students", count)
        for selector in (*combined_selectors, "students")
        for count in (1, 2, 0)
    ]
    grade_counts = [
        (selector, "course_grades", 0)
        for selector in (*combined_selectors, "course_grades")
    ] * 3
    check(
        batch_counts,
        tables,
        "selector dataset batch_count",
        student_counts + grade_counts,
    )


def test_each_file_gets_first_matching_disposition(check):
    listing = [
        *[
            make_marker_row("marker", AUG),
            make_listing_row("other_type", None, None, None),
            make_student_row("no_district", None, district=None),
        ],
        *[
            make_student_row("excluded", None, district="admin_b"),
            make_student_row("no_time", None),
            make_student_row("no_later_marker", AUG),
        ],
        *[
            make_student_row("marker_too_late", END_OF_JAN),
            make_student_row("superseded", FEB),
            *[make_student_row("pending", FEB, None)] * 2,
        ],
        make_grade_row("already_loaded", FEB),
    ]
    tables = {
        "archive_listing": listing,
        "archive_student_ledger": [load("already_loaded"), load("superseded")],
    }
    check(
        outcomes.file_dispositions,
        tables,
        "file_key disposition",
        [(row[4], row[4]) for row in set(listing)],
    )


def test_longer_horizon_can_replace_pending_latest_file_with_loaded_one(check):
    listing = [
        make_student_row("a", JAN),
        make_marker_row("m", END_OF_JAN),
        make_student_row("b", FEB),
        make_marker_row("m", APR),
        make_student_row("c", None),
    ]
    tables = {"archive_listing": listing, "archive_student_ledger": [load("b")]}
    expected = [
        (0, 1, 1, 1),
        (1, 1, 1, 1),
        *[(months, 2, 1, 0) for months in range(2, 13)],
    ]
    check(
        outcomes.horizon_sweep,
        tables,
        "horizon_months confirmed_files winners pending_files",
        expected,
    )


def test_joins_match_only_strictly_later_uploads_within_six_month_boundaries(check):
    files = [
        make_student_row("s", END_OF_JAN),
        make_student_row("s", END_OF_JAN),
        make_grade_row("g", END_OF_JUL),
        make_student_row("undated", None),
    ]
    markers = [
        make_marker_row("same", END_OF_JAN),
        make_marker_row(None, END_OF_JUL),
        make_marker_row("july", END_OF_JUL),
        make_marker_row("august", AUG),
    ]
    tables = {
        "archive_listing": [
            *files,
            *markers,
            make_listing_row("untyped", "north", None, MAR),
            make_marker_row("m", FEB, None),
        ]
    }
    check(
        pairs.marker_confirmed_files,
        tables,
        "file_key marker_key month_gap",
        [("s", "july", 6), ("g", "august", 1)],
    )
    check(
        pairs.winner_marker_pairs,
        tables,
        "file_key legacy_date",
        [("s", parse_timestamp(END_OF_JUL)), ("g", parse_timestamp(AUG))],
    )
    expected = [
        ("s", 2, 2, parse_timestamp(END_OF_JUL)),
        ("g", 1, 0, parse_timestamp(AUG)),
    ]
    check(
        pairs.marker_interval_join,
        tables,
        "file_key valid_pairs invalid_pairs last_marker_at",
        expected,
    )


def test_student_change_joins_whole_district_and_grade_change_joins_later_rows(check):
    north_rows = [
        make_grade_row("g1", JAN),
        make_marker_row("m", FEB),
        make_grade_row("g2", FEB, None),
        make_grade_row("g3", MAR),
        make_student_row("s", None),
    ]
    baseline_marker = make_marker_row("old", APR)
    null_district_row = make_student_row("anonymous", JAN, district=None)
    tables = {
        "archive_listing": [*north_rows, null_district_row, baseline_marker],
        "archive_baseline": [baseline_marker],
    }
    expected = [("g1", 1), ("g2", 2), ("m", 3), ("g3", 4), ("s", 5), ("anonymous", 1)]
    check(ranks.rank_oldest_first, tables, "file_key rank_row", expected)
    expected = [("g1", 3, 3, "valid"), ("g2", 1, None, "invalid"), ("s", 5, 3, "valid")]
    expected.append(("anonymous", 0, None, "valid"))
    check(
        pairs.change_marker_partners,
        tables,
        "file_key partners max_marker_rank is_transcript",
        expected,
    )


def test_null_timestamps_and_sizes_rank_first_and_ties_are_all_latest(check):
    listing = [
        make_student_row("old", JAN, 99),
        make_student_row(None, FEB),
        make_student_row("b", FEB),
    ]
    listing += [make_student_row("c", FEB, None), make_student_row("d", None)]
    latest_ts = parse_timestamp(FEB)
    expected = [
        ("d", 1, None, False),
        ("c", 2, latest_ts, True),
        ("b", 3, latest_ts, True),
        (None, 4, latest_ts, True),
    ]
    expected.append(("old", 5, latest_ts, False))
    check(
        ranks.rank_newest_first,
        {"archive_listing": listing},
        "file_key pos final_max is_latest",
        expected,
    )


def test_snapshot_changes_are_classified_as_added_modified_or_deleted(check):
    common_rows = [make_student_row("same", None, None), make_student_row("grown", JAN)]
    new_rows = [
        make_student_row("resized", JAN, None),
        make_student_row("grown", FEB),
        make_grade_row("", JAN),
        make_grade_row(None, JAN),
    ]
    tables = {
        "archive_baseline": [
            *common_rows,
            make_student_row("resized", JAN),
            make_marker_row("gone", JAN),
            make_marker_row("gone", JAN),
        ],
        "archive_listing": common_rows + new_rows,
    }
    expected = [("resized", "modified", 1, 1), ("grown", "modified", 1, 0)]
    expected += [("gone", "deleted", 0, 1), ("", "added", 1, 0)]
    check(
        snapshot_change_kinds,
        tables,
        "file_key change_kind rows_gained rows_lost",
        expected,
    )


def test_ledger_audit_reports_zero_or_more_findings_per_key(check):
    valid_entries = [
        load("sound", JAN, passed=False),
        load("sound", JAN),
        load("sound", None),
        load(None, passed=False),
    ]
    ledger = [
        *valid_entries,
        load("grades", passed=None),
        load("Sound", JAN, passed=False),
        load("Sound", FEB, passed=None),
    ]
    listing = [
        make_student_row("sound", JAN),
        make_grade_row("sound", JAN),
        make_grade_row("grades", JAN),
    ]
    expected = [("grades", "wrong_ledger", 1)]
    expected += [
        ("Sound", finding, 2) for finding in ("unlisted", "reloaded", "never_passed")
    ]
    tables = {"review_listing": listing, "review_student_ledger": ledger}
    check(audits.ledger_audit, tables, "file_key finding entries", expected)


def test_only_versions_strictly_after_last_load_count_as_missed(check):
    listing = [
        make_student_row("a", FEB),
        make_student_row("a", MAR),
        make_grade_row("a", MAR),
        make_student_row("a", APR),
        make_marker_row("a", AUG),
    ]
    ledger = [load("a", JAN), load("a", FEB), load("b", None), load(None, JAN)]
    tables = {
        "import_listing": [
            *listing,
            make_student_row("b", APR),
            make_student_row(None, APR),
        ],
        "import_grade_ledger": ledger,
    }
    check(
        audits.overwritten_after_load,
        tables,
        "file_key newest_at missed_versions",
        [("a", parse_timestamp(APR), 2)],
    )


def test_load_at_marker_timestamp_is_not_premature(check):
    listing = [
        *make_confirmed_rows("early", "punctual", "undated", None),
        make_student_row("expired", END_OF_JAN),
        make_marker_row("m", AUG),
    ]
    ledger = [
        load("early", FEB),
        load("early", APR),
        load("punctual", MAR),
        load("undated", None),
        load(None, JAN),
    ]
    tables = {
        "archive_listing": listing,
        "archive_student_ledger": [*ledger, load("expired", "2024-01-01")],
    }
    check(
        audits.premature_loads,
        tables,
        "file_key confirmed_at",
        [("early", parse_timestamp(MAR)), ("expired", None)],
    )


def test_file_is_superseded_only_by_later_file_that_passed_qa(check):
    listing = [
        make_student_row("a", JAN),
        make_student_row("failed", FEB),
        make_student_row(None, FEB),
        make_student_row("y", MAR),
        make_student_row("x", MAR),
    ]
    ledger = [load("failed", passed=False), load(None), load("x"), load("y")]
    tables = {
        "archive_listing": [
            *listing,
            make_grade_row("g", JAN),
            make_student_row("undated", None),
        ],
        "archive_grade_ledger": ledger,
    }
    check(
        audits.superseded_files,
        tables,
        "file_key superseded_by",
        [("a", "x"), ("failed", "x"), (None, "x")],
    )


def test_file_at_marker_timestamp_is_unconfirmed_and_expires_after_six_month_boundaries(
    check,
):
    north_rows = [
        make_student_row("done", JAN),
        make_marker_row("m", END_OF_JAN),
        make_student_row("a", END_OF_JAN),
        make_grade_row("b", FEB),
    ]
    other_rows = [
        make_grade_row("c", None),
        make_student_row("d", AUG, district="south"),
        make_student_row("e", JAN, district="admin_a"),
    ]
    expected = [("north", 2, parse_timestamp(END_OF_JAN), 1), ("south", 1, None, 0)]
    columns = "district waiting_files last_marker_at expired_files"
    check(
        submissions.awaiting_marker,
        {"review_listing": north_rows + other_rows},
        columns,
        expected,
    )


def test_file_is_assigned_to_next_marker_unless_gap_exceeds_horizon(check):
    markers = [
        make_marker_row("m", time) for time in (JAN, JAN, AUG, "2024-02-29", None)
    ]
    files = [
        make_student_row("expired", JAN),
        make_student_row("sized", FEB),
        make_student_row("unsized", FEB, None),
        make_grade_row(None, END_OF_JUL),
    ]
    listing = [*markers, *files, make_grade_row("next", AUG)]
    tables = {"archive_listing": listing}
    expected = [
        (parse_timestamp(JAN), 0, None, "empty"),
        (parse_timestamp(AUG), 2, "unsized", "complete"),
    ]
    expected.append((parse_timestamp("2024-02-29"), 0, None, "grade_only"))
    check(
        submissions.submission_sets,
        tables,
        "marker_at student_files student_key completeness",
        expected,
    )
    check(
        submissions.submission_gaps,
        tables,
        "gap_start gap_months gap_files expired_files",
        [(parse_timestamp(JAN), 7, 4, 1)],
    )


def test_draft_upload_shares_timestamp_with_larger_or_null_size_file(check):
    listing = [
        make_student_row("a", JAN, 2),
        make_student_row("b", JAN, 8),
        make_student_row("c", FEB, 99),
        make_student_row("d", FEB, None),
    ]
    listing += [
        make_grade_row(None, JAN, 0),
        make_grade_row("e", JAN, 0),
        *[make_grade_row("twice", FEB)] * 2,
    ]
    listing += [make_grade_row("f", None), make_grade_row("g", None)]
    expected = [("a", "b", 0.25), ("c", "d", None), (None, "e", None)]
    check(
        unfinished.draft_uploads,
        {"archive_listing": listing},
        "file_key final_key size_ratio",
        expected,
    )


def test_undersized_upload_is_strictly_below_half_the_median_of_previous_three_to_five(
    check,
):
    sizes = [100, 200, 1, 50, None, 37, 24]
    listing = [
        make_student_row(f"k{size}", f"2023-01-{day:02d}", size)
        for day, size in enumerate(sizes, start=1)
    ]
    tables = {"archive_listing": [*listing, make_student_row("draft", "2023-01-04", 2)]}
    check(
        unfinished.undersized_uploads,
        tables,
        "file_key usual_size",
        [("k37", 75.0), ("k24", 50.0)],
    )


def test_freshness_counts_calendar_days_and_is_never_negative(check):
    north_rows = [
        make_student_row("a", END_OF_JAN),
        make_student_row(None, FEB),
        make_grade_row("b", FEB),
        make_marker_row("m", MAR),
        make_grade_row("c", APR),
    ]
    tables = {
        "import_listing": north_rows + make_confirmed_rows("d"),
        "import_grade_ledger": [load("a"), load(None), load("c")],
    }
    expected = [
        ("north", STUDENT, 1),
        ("north", COURSE_GRADE, 0),
        ("of_d", STUDENT, None),
    ]
    check(
        throughput.district_freshness,
        tables,
        "district file_type days_behind",
        expected,
    )


def test_backlog_close_date_never_precedes_open_date(check):
    listing = [
        make_student_row("a", JAN),
        make_student_row("a", FEB),
        make_student_row("b", JAN),
        make_student_row("c", FEB),
        make_student_row(None, JAN),
    ]
    ledger = [
        load("a", MAR),
        load("a", APR),
        load("b", None),
        load("c", JAN),
        load("unlisted", JAN),
    ]
    expected = [
        (date(2023, 1, 1), 2, 0, 2),
        (date(2023, 2, 1), 1, 1, 2),
        (date(2023, 3, 1), 0, 1, 1),
    ]
    tables = {"review_listing": listing, "review_student_ledger": ledger}
    check(
        throughput.daily_backlog,
        tables,
        "backlog_date opened closed open_files",
        expected,
    )


def test_rollup_distinguishes_null_month_from_subtotal(check):
    row = make_student_row("a", JAN)
    january = date(2023, 1, 1)
    tables = {
        "import_listing": [row, row, make_listing_row("b", None, None, None, None)],
        "review_listing": [row],
    }
    months = [
        ("import", january, 1, 10, 1),
        ("import", None, 1, 0, 0),
        ("review", january, 1, 10, 1),
    ]
    totals = [
        (1, "import", None, 2, 10, 1),
        (1, "review", None, 1, 10, 1),
        (0, None, None, 3, 20, 1),
    ]
    expected = [(depth, *month) for depth in (2, 3) for month in months] + totals
    check(
        throughput.upload_volume_rollup,
        tables,
        "depth feed upload_month files total_bytes districts",
        expected,
    )


def test_size_mismatch_requires_non_null_sizes_in_two_feeds(check):
    tables = {
        "review_listing": [
            make_student_row("a", JAN, 1),
            make_student_row("a", JAN, 2),
            make_student_row("b", None, None),
            make_student_row("c", JAN, 1),
        ],
        "import_listing": [
            make_student_row("c", JAN, 2),
            make_marker_row("a", JAN),
            make_student_row(None, JAN),
        ],
        "archive_listing": [make_student_row("a", FEB, 2), make_grade_row("b", FEB, 2)],
    }
    expected = [
        ("a", "review,archive", False),
        ("b", "review,archive", False),
        ("c", "review,import", True),
    ]
    check(
        throughput.feed_reconciliation, tables, "file_key feeds sizes_differ", expected
    )


def test_lineage_uses_first_put_per_key_and_returns_null_for_cycles(check):
    copies = [
        ("b", "a"),
        ("c", "b"),
        ("c", "x"),
        ("d", None),
        ("d", "a"),
        ("e", "d"),
        ("loop", "loop"),
        ("f", "loop"),
    ]
    events = [
        make_event(event_id, "put", make_student_row(key, JAN), source)
        for event_id, (key, source) in enumerate(copies)
    ]
    resolved = [("b", "a", 1, True), ("c", "a", 2, True), ("e", "d", 1, False)]
    expected = [*resolved, ("loop", None, None, None), ("f", None, None, None)]
    tables = {"archive_events": events, "archive_grade_ledger": [load("a"), load(None)]}
    check(copy_lineage, tables, "file_key root_key hops root_loaded", expected)


def test_aliases_link_transitively_by_numeric_suffix_and_identical_non_empty_uploads(
    check,
):
    shared_uploads = [
        make_student_row("x", JAN, district=name) for name in ("north2", "east", None)
    ]
    empty_uploads = [
        make_student_row("y", JAN, 0, district=name) for name in ("north", "42", "421")
    ]
    expected = [
        ("north", "east", 3),
        ("north2", "east", 3),
        ("east", "east", 3),
        ("42", "42", 1),
        ("421", "421", 1),
    ]
    check(
        district_alias_groups,
        {"archive_listing": shared_uploads + empty_uploads},
        "district group_name group_size",
        expected,
    )
