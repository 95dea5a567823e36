"""Incrementally select files for loading from a streaming listing.

Each micro-batch is compared only with the stored state of the districts it touches, and the state
retains only rows that can still affect a selection.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from filedocket.functions.files import (
    has_type,
    is_data_file,
    is_marker,
    has_district_and_time,
    is_relevant,
    is_eligible_district,
)
from filedocket.operators.changes import (
    find_changed_rows,
    get_latest_candidates,
    select_changed,
)
from filedocket.operators.keyed import lookup, union_by_name
from filedocket.operators.markers import (
    last_markers_by_month,
    build_marker_calendar,
    find_files_without_later_marker,
    with_last_marker,
    with_month_gap,
)
from filedocket.operators.selection import (
    to_manifest,
    exclude_loaded,
    select_latest_confirmed,
)
from filedocket.rules import COURSE_GRADE, DEFAULT_RULES, Rules, resolve_feed
from filedocket.schemas import (
    SELECTED_FILE_SCHEMA,
    KEYS_SCHEMA,
    LISTING_SCHEMA,
    LISTING_COLUMNS,
    MANIFEST_SCHEMA,
)
from filedocket.session import checkpoint, resolve_output_dir, run_concurrently
from filedocket.sinks.table import KeyedTable, Table
from filedocket.sources import ParquetSource
from filedocket.streaming.increments import (
    AVAILABLE_NOW,
    StreamingTableSource,
    Pace,
    deduplicate_stream,
    build_static_lookup,
    run_foreach_batch,
)

_GROUP_KEYS = ["district", "file_type"]


def stream_pending_files(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "import",
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain a feed's manifest in ``output/manifest`` as listing and ledger rows arrive.

    A file is added when a marker confirms it, and removed when a newer file supersedes it or a ledger
    records it as loaded.
    """
    feed = resolve_feed(feed)
    output_dir = resolve_output_dir(spark, output, "pending")
    candidates_table = KeyedTable(
        spark, f"{output_dir}/shortlist", LISTING_SCHEMA, LISTING_COLUMNS
    )
    loaded_table = KeyedTable(spark, f"{output_dir}/loaded", KEYS_SCHEMA, ["file_key"])
    manifest_table = KeyedTable(
        spark, f"{output_dir}/manifest", MANIFEST_SCHEMA, _GROUP_KEYS
    )
    manifest_by_key_table = KeyedTable(
        spark,
        f"{output_dir}/manifest-by-key",
        MANIFEST_SCHEMA,
        ["file_key", *_GROUP_KEYS],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_listing_df = batch_df.filter(isnull("ledger")).drop("ledger")
        new_loaded_keys_df = batch_df.filter(isnotnull("ledger")).select("file_key")
        districts_df = new_listing_df.select("district")
        state_df = candidates_table.read(before=batch_id, among=districts_df)
        listing_df = state_df.unionByName(new_listing_df)
        latest_df = checkpoint(
            select_latest_confirmed(listing_df, rules.horizon_months)
        )

        loaded_keys_df = loaded_table.read(
            before=batch_id, among=latest_df.select("file_key")
        ).union(new_loaded_keys_df)
        pending_df = checkpoint(
            to_manifest(exclude_loaded(latest_df, loaded_keys_df), feed)
        )
        stale_df = manifest_table.read(batch_id, among=districts_df).union(
            manifest_by_key_table.read(batch_id, among=new_loaded_keys_df)
        )
        run_concurrently(
            spark,
            lambda: candidates_table.rewrite(
                state_df, _select_candidate_rows(listing_df, latest_df), batch_id
            ),
            lambda: loaded_table.upsert(new_loaded_keys_df.distinct(), batch_id),
            lambda: manifest_table.rewrite(stale_df, pending_df, batch_id),
            lambda: manifest_by_key_table.rewrite(stale_df, pending_df, batch_id),
        )

    source = StreamingTableSource(spark, location, pace)
    run_foreach_batch(
        union_by_name(
            [_filter_eligible(source.listing(feed), rules), source.loads(feed)]
        ),
        process_batch,
        output_dir,
        pace,
    )
    return manifest_table.read()


def stream_confirmed_files(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "import",
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Append each data file to ``output/released`` exactly once, as soon as both it and its marker have arrived."""
    output_dir = resolve_output_dir(spark, output, "confirmed")
    state_table = KeyedTable(
        spark, f"{output_dir}/waiting", LISTING_SCHEMA, LISTING_COLUMNS
    )
    released_table = Table(spark, f"{output_dir}/released", LISTING_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.read(before=batch_id, among=batch_df.select("district"))
        listing_df = state_df.unionByName(batch_df)
        files_df = checkpoint(
            with_month_gap(
                listing_df.filter(is_data_file()), build_marker_calendar(listing_df)
            )
        )
        is_confirmed = isnotnull("month_gap") & (
            col("month_gap") <= rules.horizon_months
        )
        next_state_df = union_by_name(
            [files_df.filter(~is_confirmed), last_markers_by_month(listing_df)]
        )
        run_concurrently(
            spark,
            lambda: released_table.append(
                files_df.filter(is_confirmed).drop("month_gap"), batch_id
            ),
            lambda: state_table.rewrite(state_df, next_state_df, batch_id),
        )

    stream_df = StreamingTableSource(spark, location, pace).listing(feed)
    run_foreach_batch(
        deduplicate_stream(_filter_eligible(stream_df, rules)),
        process_batch,
        output_dir,
        pace,
    )
    return released_table.read()


def stream_snapshot_changes(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "archive",
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Append each data file or marker that is not in the baseline to ``output/changes`` exactly once."""
    output_dir = resolve_output_dir(spark, output, "changes")
    filter_new_rows = _build_new_rows_filter(spark, location, feed, output_dir)
    emitted_table = KeyedTable(
        spark,
        f"{output_dir}/emitted",
        LISTING_SCHEMA,
        LISTING_COLUMNS,
        found_by=LISTING_COLUMNS,
    )
    changelog_table = Table(spark, f"{output_dir}/changes", LISTING_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(
            filter_new_rows(
                batch_df,
                emitted_table.read(before=batch_id, among=batch_df, exact=False),
            )
        )
        run_concurrently(
            spark,
            lambda: changelog_table.append(new_df, batch_id),
            lambda: emitted_table.upsert(new_df, batch_id),
        )

    run_foreach_batch(
        StreamingTableSource(spark, location, pace).listing(feed).filter(is_relevant()),
        process_batch,
        output_dir,
        pace,
        stateless=True,
    )
    return changelog_table.read()


def stream_changed_files(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "archive",
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain the result of ``changed_files`` over the rows received so far in ``output/selection``.

    A file is added when a marker qualifies it, and removed when a newer file qualifies. If a student file
    has a null timestamp, no student file is selected for its district.
    """
    output_dir = resolve_output_dir(spark, output, "changed")
    filter_new_rows = _build_new_rows_filter(spark, location, feed, output_dir)
    candidates_table = KeyedTable(
        spark, f"{output_dir}/shortlist", LISTING_SCHEMA, LISTING_COLUMNS
    )
    selection_table = KeyedTable(
        spark, f"{output_dir}/selection", SELECTED_FILE_SCHEMA, _GROUP_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(filter_new_rows(batch_df))
        districts_df = new_df.select("district")
        state_df = candidates_table.read(before=batch_id, among=districts_df)
        changes_df = state_df.unionByName(new_df)
        files_df = checkpoint(
            with_last_marker(changes_df.filter(is_data_file()), changes_df)
        )
        latest_df = checkpoint(get_latest_candidates(files_df))
        selected_df = select_changed(changes_df, leaders=latest_df)
        run_concurrently(
            spark,
            lambda: candidates_table.rewrite(
                state_df,
                _select_candidate_changes(changes_df, files_df, latest_df),
                batch_id,
            ),
            lambda: selection_table.rewrite(
                selection_table.read(before=batch_id, among=districts_df),
                selected_df,
                batch_id,
            ),
        )

    run_foreach_batch(
        StreamingTableSource(spark, location, pace).listing(feed).filter(is_relevant()),
        process_batch,
        output_dir,
        pace,
        stateless=True,
    )
    return selection_table.read()


def _build_new_rows_filter(
    spark: SparkSession, location: str, feed: str, output_dir: str
) -> Callable[..., DataFrame]:
    """Return a function that deduplicates a micro-batch and drops rows found in the baseline or in ``seen_dfs``."""
    baseline_df = ParquetSource(spark, location).baseline(feed).filter(is_relevant())
    lookup_baseline = build_static_lookup(
        baseline_df, f"{output_dir}/baseline", exact=False
    )
    return lambda batch_df, *seen_dfs: find_changed_rows(
        batch_df, union_by_name([lookup_baseline(batch_df), *seen_dfs])
    )


def _select_candidate_changes(
    changes_df: DataFrame, files_df: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Return the changes that can affect a future selection.

    These are each district's last marker, its rows in ``latest_df`` (the top-ranked student file and the
    selected grade file), and the grade files still awaiting a marker. ``files_df`` holds the data files
    in ``changes_df`` with their last marker.
    """
    markers_df = (
        changes_df.filter(is_marker())
        .groupBy(*_GROUP_KEYS)
        .agg(F.max("last_modified").alias("last_modified"))
    )
    return union_by_name(
        [
            markers_df,
            latest_df,
            find_files_without_later_marker(changes_df, files=files_df).filter(
                has_type(COURSE_GRADE)
            ),
        ]
    )


def _filter_eligible(listing_df: DataFrame, rules: Rules) -> DataFrame:
    return listing_df.filter(
        is_relevant() & has_district_and_time() & is_eligible_district(rules)
    )


def _select_candidate_rows(listing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the rows that can affect a future selection: the latest confirmed files, newer files, and markers."""
    cutoffs_df = latest_df.select(*_GROUP_KEYS, col("last_modified").alias("to_beat"))
    newer_files_df = lookup(
        listing_df.filter(is_data_file()), cutoffs_df, _GROUP_KEYS
    ).filter(isnull("to_beat") | (col("last_modified") > col("to_beat")))
    return union_by_name(
        [latest_df, newer_files_df.drop("to_beat"), last_markers_by_month(listing_df)]
    )
