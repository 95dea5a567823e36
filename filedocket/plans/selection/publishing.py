"""Publish pending files as CSV manifests, and notify the scheduler when a feed has nothing left to load."""

import json
import logging
import os
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filedocket.operators.changes import compare_rows
from filedocket.operators.keyed import union_by_name
from filedocket.operators.selection import to_manifest, select_pending
from filedocket.plans.ledgers.recording import WorkingLedgers
from filedocket.plans.listings.snapshots import merge_baseline
from filedocket.plans.selection.changed import select_latest_changes
from filedocket.plans.selection.pending import build_feed_manifest
from filedocket.rules import (
    COURSE_GRADE,
    DEFAULT_RULES,
    END_PROCESS_STATUS,
    FEEDS,
    STUDENT,
    Rules,
    resolve_feed,
)
from filedocket.schemas import SELECTED_FILE_COLUMNS, create_literal_df
from filedocket.session import (
    checkpoint,
    checkpoint_with_counts,
    resolve_output_dir,
    run_concurrently,
)
from filedocket.sinks.manifest import read_manifest, write_manifest
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source

logger = logging.getLogger(__name__)

# Schedulers that cannot pass arguments specify the feed through this environment variable.
FEED_ENV_VAR = "FILE_TYPE"

NotifyFn = Callable[[str], None]


class PublishResult(NamedTuple):
    """File counts for a published manifest. ``status`` is ``END_PROCESS_STATUS`` if it is empty, else None."""

    student_files: int
    grade_files: int
    file_count: int
    status: str | None

    @property
    def message(self) -> str | None:
        """The JSON-encoded status to send to the scheduler, or None if there is no status."""
        return json.dumps(self.status) if self.status else None


def log_message(message: str) -> None:
    """Log the status message. Used as the default scheduler callback."""
    logger.info("status: %s", message)


def publish(
    manifest: DataFrame, output_dir: str, notify: NotifyFn = log_message
) -> PublishResult:
    """Write a manifest, then call ``notify`` with the end-of-process status only if it is empty."""
    counts_by_type = write_manifest(manifest, output_dir)
    file_count = sum(counts_by_type.values())
    result = PublishResult(
        counts_by_type[STUDENT],
        counts_by_type[COURSE_GRADE],
        file_count,
        None if file_count else END_PROCESS_STATUS,
    )
    logger.info("published %d files in %s", file_count, output_dir)
    if result.message:
        notify(result.message)
    return result


def publish_feed(
    spark: SparkSession,
    location: Location,
    output: str,
    *,
    feed: str | None = None,
    merge_districts: bool = False,
    rules: Rules = DEFAULT_RULES,
    notify: NotifyFn = log_message,
) -> PublishResult:
    """Publish a feed's pending files to the directory ``output``. Entry point for scheduled runs.

    ``feed`` defaults to the ``FILE_TYPE`` environment variable. A missing or unknown feed raises an
    error before anything is written. If ``merge_districts`` is set, numbered folders such as north and
    north2 are treated as one district and published without the numeric suffix.
    """
    feed = resolve_feed(feed or os.environ.get(FEED_ENV_VAR))
    manifest = build_feed_manifest(
        open_source(spark, location), feed, rules, merge_districts=merge_districts
    )
    return publish(manifest, output, notify)


def publish_changes(
    spark: SparkSession,
    location: Location,
    output: str,
    *,
    feed: str = "archive",
    expect_repeat: bool = False,
    notify: NotifyFn = log_message,
) -> PublishResult:
    """Publish changed files and update the baseline. Entry point for scheduled snapshot-based runs.

    The listing is snapshotted to ``output/snapshot``, and its changed files are published to
    ``output/manifest``. Only then is the same snapshot merged into ``output/baseline``, which is seeded
    from the feed's baseline. If a run is interrupted before the merge, a retry publishes the same manifest.
    The baseline write is skipped if the merge is a no-op.

    ``expect_repeat`` saves a scan when the listing is likely unchanged since the last run. It never affects the result.
    """
    source = open_source(spark, location)
    baseline_table = Table(spark, f"{output}/baseline")
    baseline = (
        baseline_table.read() if baseline_table.exists() else source.baseline(feed)
    )
    snapshot = (
        Table(spark, f"{output}/snapshot")
        .replace(source.listing(feed), expect_repeat=expect_repeat)
        .read()
    )
    comparison_df, counts = checkpoint_with_counts(
        compare_rows(snapshot, baseline), {"new": ~col("in_old")}
    )
    result = publish(
        select_latest_changes(snapshot, baseline, compared=comparison_df),
        f"{output}/manifest",
        notify,
    )
    merged_baseline = merge_baseline(snapshot, baseline, compared=comparison_df).drop(
        "outcome"
    )
    # With no new rows the merge can only delete, so an unchanged row count means it was a no-op.
    if (
        counts["new"]
        or not baseline_table.exists()
        or merged_baseline.count() != baseline_table.contents().row_count
    ):
        baseline_table.replace(merged_baseline)
    return result


def publish_manifest(
    spark: SparkSession,
    location: Location,
    *,
    feed: str | None = "Review",
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    notify: NotifyFn = log_message,
) -> DataFrame:
    """Publish a feed's manifest, and return its records as a loader would read them."""
    output_dir = resolve_output_dir(spark, output, "manifest")
    publish_feed(spark, location, output_dir, feed=feed, rules=rules, notify=notify)
    return read_manifest(spark, output_dir)


def publish_merged_districts(
    spark: SparkSession,
    location: Location,
    *,
    feed: str | None = "archive",
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    notify: NotifyFn = log_message,
) -> DataFrame:
    """Publish a feed's manifest with numeric suffixes stripped from district names, and return its records."""
    output_dir = resolve_output_dir(spark, output, "manifest")
    publish_feed(
        spark,
        location,
        output_dir,
        feed=feed,
        merge_districts=True,
        rules=rules,
        notify=notify,
    )
    return read_manifest(spark, output_dir)


def publish_changes_and_advance(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None,
    notify: NotifyFn = log_message,
) -> DataFrame:
    """Run snapshot-based selection twice: the first run publishes the changes and the second finds none.

    Returns the records of both runs as a loader would read them. An empty manifest is represented by
    one row with ``record_no`` 0 and ``status`` set to ``END_PROCESS_STATUS``.
    """
    output_dir = resolve_output_dir(spark, output, "changes")
    runs = []
    for run_no in (1, 2):
        status = publish_changes(
            spark,
            location,
            output_dir,
            feed=feed,
            expect_repeat=run_no > 1,
            notify=notify,
        ).status
        records = checkpoint(
            read_manifest(spark, f"{output_dir}/manifest", SELECTED_FILE_COLUMNS)
        )
        status_df = create_literal_df(
            spark, [(0, status)] if status else [], "record_no bigint, status string"
        )
        runs.append(
            union_by_name([records, status_df]).select(lit(run_no).alias("run_no"), "*")
        )
    return union_by_name(runs)


def publish_all_feeds(
    spark: SparkSession,
    location: Location,
    *,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Publish each feed's manifest to ``output/<feed>``, and return the file counts and status per feed."""
    source = open_source(spark, location)
    output_dir = resolve_output_dir(spark, output, "manifests")
    tasks = [
        partial(
            publish_feed, spark, source, f"{output_dir}/{feed}", feed=feed, rules=rules
        )
        for feed in FEEDS
    ]
    return create_literal_df(
        spark,
        [
            (feed, *result)
            for feed, result in zip(FEEDS, run_concurrently(spark, *tasks), strict=True)
        ],
        "feed string, student_files bigint, grade_files bigint, file_count bigint, status string",
    )


def load_cycle_to_end(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "import",
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    notify: NotifyFn = log_message,
) -> DataFrame:
    """Run a full load cycle for a feed: publish, record the files as loaded, and publish again.

    The second run writes a header-only manifest and sends the end-of-process status. Loaded keys are
    recorded in working copies of the ledgers under ``output``. Returns one row per run.
    """
    feed = resolve_feed(feed)
    source = open_source(spark, location)
    listing = source.listing(feed)
    output_dir = resolve_output_dir(spark, output, "cycle")
    ledgers = WorkingLedgers(source, feed, f"{output_dir}/ledgers")
    manifest_dir = f"{output_dir}/manifest"

    runs = []
    for run_no in (1, 2):
        loaded_keys = ledgers.loaded_keys()
        manifest = checkpoint(
            to_manifest(select_pending(listing, loaded_keys, rules), feed)
        )
        result = publish(manifest, manifest_dir, notify)
        record_count = read_manifest(spark, manifest_dir).count()
        runs.append(
            (run_no, loaded_keys.distinct().count(), record_count, result.message)
        )
        if result.file_count:
            ledgers.record(manifest)
    return create_literal_df(
        spark, runs, "run_no int, ledger_keys bigint, file_count bigint, message string"
    )
