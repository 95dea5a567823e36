"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest

from filedocket.plans.estimates.sketches import (
    approx_distinct_counts,
    approx_heavy_districts,
    approx_ledger_filter,
    approx_marker_lag,
)
from filedocket.rules import STUDENT
from filedocket.sinks.table import Table
from filedocket.statements import render_statement
from tests.support import (
    to_row_multiset,
    run_duckdb_sql,
    make_listing_row,
    write_tables,
)

ALL_LISTINGS_SUBQUERY = f"({render_statement('all_listings')})"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, sample_dir, awkward_dir, empty_dir) -> str:
    return {"sample": sample_dir("sf0.1"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def test_distinct_counts_are_within_three_percent(spark, folder):
    exact = run_duckdb_sql(
        folder,
        f"""SELECT feed, CAST(date_trunc('month', last_modified) AS DATE) AS upload_month,
                   count(DISTINCT file_key), count(DISTINCT district)
            FROM {ALL_LISTINGS_SUBQUERY} WHERE last_modified IS NOT NULL GROUP BY ROLLUP (feed, upload_month)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in to_row_multiset(approx_distinct_counts(spark, folder))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.03) for row in to_row_multiset(exact)
    }


def test_lag_percentiles_are_within_rank_error_bound(spark, folder):
    exact = run_duckdb_sql(
        folder,
        f"""WITH dated AS (SELECT DISTINCT *, epoch_us(last_modified) AS micros FROM {ALL_LISTINGS_SUBQUERY})
            SELECT upload.feed, upload.file_type, list_sort(list((marker.micros - upload.micros) / 1e6))
            FROM (FROM dated WHERE file_type IN ('student', 'course_grade')) AS upload
            ASOF JOIN (FROM dated WHERE file_type = 'legacy_transcript') AS marker
              ON marker.feed = upload.feed AND marker.district = upload.district AND upload.micros < marker.micros
            GROUP BY ALL""",
    )
    lags_by_group = {row[:2]: row[2] for row in to_row_multiset(exact)}
    result = approx_marker_lag(spark, folder).collect()
    assert {row[:2]: row.files for row in result} == {
        group: len(lags) for group, lags in lags_by_group.items()
    }
    for row in result:
        lags = lags_by_group[row[:2]]
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            min_rank = math.floor((quantile - 0.001) * row.files)
            max_rank = math.ceil((quantile + 0.001) * row.files)
            assert (
                lags[max(min_rank, 1) - 1]
                <= estimate
                <= lags[min(max_rank, row.files) - 1]
            )


def assert_finds_heavy_hitter_districts(spark, data_dir: str) -> None:
    exact = run_duckdb_sql(
        data_dir,
        f"""SELECT feed, district, count(*), CAST(sum(count(*)) OVER (PARTITION BY feed) AS BIGINT)
            FROM {ALL_LISTINGS_SUBQUERY} WHERE district IS NOT NULL GROUP BY feed, district""",
    )
    estimates = {
        row[:2]: row[2]
        for row in to_row_multiset(approx_heavy_districts(spark, data_dir))
    }
    for feed, district, row_count, feed_row_count in to_row_multiset(exact):
        if (estimate := estimates.pop((feed, district), None)) is None:
            assert row_count < 0.005 * feed_row_count
        else:
            assert row_count >= 0.004 * feed_row_count
            assert abs(estimate - row_count) <= 0.001 * feed_row_count
    assert estimates == {}


def test_finds_heavy_hitter_districts(spark, folder):
    assert_finds_heavy_hitter_districts(spark, folder)


def test_finds_heavy_hitter_districts_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    def get_district(index: int) -> str:
        return (
            "just over"
            if index % 200 == 0
            else "just under" if index % 251 == 0 else f"d{index}"
        )

    for part in range(2):
        write_tables(
            tmp_path,
            import_listing=[
                make_listing_row(None, get_district(n), STUDENT, None)
                for n in range(part, 10**5, 2)
            ],
        )
    assert_finds_heavy_hitter_districts(spark, str(tmp_path))


def test_ledger_filter_has_no_false_negatives_and_few_false_positives(
    spark, folder, output
):
    exact = run_duckdb_sql(
        folder,
        f"""SELECT DISTINCT file_key, ledger IS NOT NULL
            FROM archive_listing LEFT JOIN ({render_statement("feed_loads", "archive")}) USING (file_key)
            WHERE file_type IN ('student', 'course_grade') AND file_key IS NOT NULL""",
    )
    is_loaded = dict(to_row_multiset(exact).keys())
    results = list(
        to_row_multiset(approx_ledger_filter(spark, folder, output=output)).elements()
    )
    assert sorted(key for key, _ in results) == sorted(is_loaded)
    assert all(maybe_loaded for key, maybe_loaded in results if is_loaded[key])
    false_positive_flags = [
        maybe_loaded for key, maybe_loaded in results if not is_loaded[key]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)
    assert Table(spark, output).read().dtypes == [
        ("word_no", "bigint"),
        ("bits", "bigint"),
    ]
