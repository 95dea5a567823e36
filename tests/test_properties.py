"""Property-based tests that compare results on generated listings against pure-Python reference implementations."""

from datetime import datetime, timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from filedocket import Rules
from filedocket.operators.changes import find_changed_rows
from filedocket.operators.selection import select_pending
from filedocket.rules import DATA_TYPES, MARKER
from filedocket.schemas import KEYS_SCHEMA, LISTING_SCHEMA
from tests.support import create_df, to_row_multiset

keys = st.sampled_from([None, *"abcdefghijkl"])
timestamp_strategy = st.builds(
    lambda month, offset_micros: datetime(2022 + month // 12, month % 12 + 1, 1)
    + timedelta(microseconds=offset_micros),
    st.integers(6, 20),
    st.integers(-1, 1),
)
listing_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "admin_a", *"uvwxyz"]),
        st.sampled_from([*DATA_TYPES, MARKER, None]),
        keys,
        st.one_of(
            timestamp_strategy, timestamp_strategy, timestamp_strategy, st.none()
        ),
        keys,
        st.sampled_from([None, 0, 1, -(2**63), 2**63 - 1]),
    ),
    min_size=60,
    max_size=150,
    unique=True,
)
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def reference_pending_files(
    listing: list[tuple], loaded_keys: list[str | None], rules: Rules
) -> set[tuple]:
    def is_confirmed(district: str, time: datetime) -> bool:
        marker_times = [
            row[3]
            for row in listing
            if row[:2] == (district, MARKER) and row[3] and row[3] > time
        ]
        return any(
            12 * (marker_time.year - time.year) + marker_time.month - time.month
            <= rules.horizon_months
            for marker_time in marker_times
        )

    def sort_key(row: tuple) -> tuple:
        _, _, name, time, key, size = row
        return (
            datetime.max - time,
            size is not None,
            -(size or 0),
            key is None,
            key or "",
            name is None,
            name or "",
        )

    eligible_rows = [
        row for row in listing if row[0] not in (None, *rules.excluded_districts)
    ]
    confirmed_rows = [
        row
        for row in eligible_rows
        if row[1] in DATA_TYPES and row[3] and is_confirmed(row[0], row[3])
    ]
    latest_by_group = {
        row[:2]: row for row in sorted(confirmed_rows, key=sort_key, reverse=True)
    }
    return {row for row in latest_by_group.values() if row[4] not in loaded_keys}


@hypothesis_settings
@given(
    listing_strategy, st.lists(keys, max_size=4), st.integers(0, 8), st.integers(1, 5)
)
def test_select_pending_matches_reference_for_any_horizon_and_partitioning(
    spark, listing, loaded_keys, horizon, num_partitions
):
    rules = Rules(horizon_months=horizon)
    duplicated_df = create_df(
        spark, listing + listing[::3], LISTING_SCHEMA
    ).repartition(num_partitions)
    pending = select_pending(
        duplicated_df,
        create_df(spark, [(key,) for key in loaded_keys], KEYS_SCHEMA),
        rules,
    )
    assert to_row_multiset(pending) == dict.fromkeys(
        reference_pending_files(listing, loaded_keys, rules), 1
    )


@hypothesis_settings
@given(listing_strategy, st.integers(0, 150))
def test_find_changed_rows_returns_relevant_rows_missing_from_baseline(
    spark, listing, baseline_size
):
    changes = find_changed_rows(
        create_df(spark, listing * 2, LISTING_SCHEMA),
        create_df(spark, listing[:baseline_size], LISTING_SCHEMA),
    )
    assert to_row_multiset(changes) == {
        row: 1 for row in listing[baseline_size:] if row[1]
    }
