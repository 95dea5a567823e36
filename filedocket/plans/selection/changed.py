"""Snapshot-based selection: each district's latest confirmed files among those changed since the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from filedocket.functions.files import is_data_file
from filedocket.functions.times import month_start
from filedocket.operators.changes import find_changed_rows, compare_rows, select_changed
from filedocket.operators.keyed import union_by_name
from filedocket.operators.markers import (
    find_files_without_later_marker,
    with_next_marker,
)
from filedocket.plans.selection.pending import build_feed_manifest
from filedocket.rules import DEFAULT_RULES, Rules
from filedocket.schemas import SELECTED_FILE_COLUMNS, LISTING_COLUMNS
from filedocket.session import checkpoint, materialize, resolve_output_dir
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source


def select_latest_changes(
    listing: DataFrame,
    baseline: DataFrame,
    *,
    strict: bool = False,
    compared: DataFrame | None = None
) -> DataFrame:
    """Materialize the diff against the baseline, reusing ``compared`` if given, and select the files to load."""
    changes = materialize(find_changed_rows(listing, baseline, compared=compared))
    return select_changed(changes, strict=strict).select(*SELECTED_FILE_COLUMNS)


def snapshot_diff(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """List the data files and markers added or modified since the baseline.

    Deleted files and duplicates of rows already in the baseline are not reported.
    """
    source = open_source(spark, location)
    return find_changed_rows(source.listing(feed), source.baseline(feed))


def changed_files(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None
) -> DataFrame:
    """Find each district's latest confirmed student and grade file among the changed rows.

    Only markers in the diff count, and no horizon, exclusion or ledger filter is applied. A grade
    file requires a later marker; a student file accepts any marker from its district.

    The listing is first snapshotted to the table ``output``, so files and markers are read from the
    same point in time even if the source is a live view. The baseline is not updated.
    """
    source = open_source(spark, location)
    listing = source.listing(feed)
    baseline = source.baseline(feed)
    return select_latest_changes(
        Table(spark, resolve_output_dir(spark, output, "snapshot"))
        .replace(listing)
        .read(),
        baseline,
    )


def changed_files_strict(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Find the latest changed files, requiring a later marker for student files as well."""
    source = open_source(spark, location)
    return select_latest_changes(
        source.listing(feed), source.baseline(feed), strict=True
    )


def monthly_changed_runs(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Simulate monthly runs of ``changed_files``, with the baseline updated after each run.

    Each month's changes are the rows modified in that month, so all runs are computed together.
    """
    listing = open_source(spark, location).listing(feed)
    changes = listing.filter(isnotnull("last_modified")).withColumn(
        "run_month", month_start("last_modified")
    )
    return select_changed(changes, by=["run_month", "district"]).select(
        "run_month", *SELECTED_FILE_COLUMNS
    )


def files_missed_by_diff(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Find data files that were already in the baseline when their first marker arrived.

    ``changed_files`` never selects these files: they had no marker while they were in the diff, and
    were no longer in the diff once it arrived. ``marker_at`` is that marker's timestamp.
    """
    source = open_source(spark, location)
    listing = source.listing(feed)
    unconfirmed_in_baseline = find_files_without_later_marker(
        source.baseline(feed)
    ).select(*LISTING_COLUMNS)
    still_listed = compare_rows(
        listing.filter(is_data_file()), unconfirmed_in_baseline
    ).filter("in_new AND in_old")
    files_with_next_marker = with_next_marker(
        checkpoint(still_listed.select(*LISTING_COLUMNS)), listing
    )
    return files_with_next_marker.filter(isnotnull("marker_at"))


def pending_vs_changed(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare ledger-based and snapshot-based selection for each district and file type.

    ``verdict`` is same, different, pending_only or changed_only. Run this before migrating a feed
    from one method to the other.
    """
    source = open_source(spark, location)
    file_struct = struct("file_key", "last_modified")
    selections = {
        "pending": build_feed_manifest(source, feed, rules),
        "changed": select_latest_changes(source.listing(feed), source.baseline(feed)),
    }
    comparison_df = (
        union_by_name(
            files.select("district", "file_type", file_struct.alias(name))
            for name, files in selections.items()
        )
        .groupBy("district", "file_type")
        .agg(*[F.max(name).alias(name) for name in selections])
    )
    match_status = (
        when(isnull("changed"), "pending_only")
        .when(isnull("pending"), "changed_only")
        .when(col("pending").eqNullSafe(col("changed")), "same")
        .otherwise("different")
    )
    return comparison_df.select(
        "district",
        "file_type",
        col("pending.file_key").alias("pending_key"),
        col("pending.last_modified").alias("pending_at"),
        col("changed.file_key").alias("changed_key"),
        col("changed.last_modified").alias("changed_at"),
        match_status.alias("verdict"),
    )
