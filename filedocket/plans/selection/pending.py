"""Ledger-based selection: each district's latest confirmed files, excluding those already loaded."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from filedocket.functions.files import is_data_file
from filedocket.functions.spelling import base_district
from filedocket.operators.markers import FEED_DISTRICT_KEY
from filedocket.operators.selection import (
    to_manifest,
    exclude_loaded,
    select_pending,
    select_latest_confirmed,
)
from filedocket.rules import (
    DEFAULT_RULES,
    END_PROCESS_STATUS,
    FEEDS,
    Rules,
    resolve_feed,
)
from filedocket.schemas import SELECTED_FILE_COLUMNS
from filedocket.session import checkpoint_with_counts
from filedocket.sources import Location, Source, open_source

logger = logging.getLogger(__name__)


def build_feed_manifest(
    source: Source,
    feed: str,
    rules: Rules = DEFAULT_RULES,
    *,
    merge_districts: bool = False
) -> DataFrame:
    """Build the manifest of a feed's pending files.

    If ``merge_districts`` is set, numeric suffixes are stripped from district names before selection.
    """
    feed = resolve_feed(feed)
    listing = source.listing(feed)
    if merge_districts:
        listing = listing.withColumn("district", base_district(col("district")))
    return to_manifest(select_pending(listing, source.loaded_keys(feed), rules), feed)


def pending_files(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "import",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the files that a feed should load next, and log the count.

    Selects the latest file per district and file type that is followed by a marker within the horizon.
    If its key is in either of the feed's ledgers, nothing is returned for that district and file type.
    """
    pending = build_feed_manifest(open_source(spark, location), feed, rules)
    manifest, counts = checkpoint_with_counts(pending, {"files": lit(True)})
    logger.info("%d files pending in feed %s", counts["files"], resolve_feed(feed))
    return manifest


def all_pending_files(
    spark: SparkSession,
    location: Location,
    *,
    feeds: Sequence[str] = FEEDS,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pending files for multiple feeds in one query plan, using each feed's own listing and ledgers.

    A key that was loaded in one feed stays pending in another.
    """
    source, feeds = open_source(spark, location), sorted(
        {resolve_feed(feed) for feed in feeds}
    )
    pending = select_pending(
        source.all_listings(feeds),
        source.all_loaded_keys(feeds),
        rules,
        FEED_DISTRICT_KEY,
    )
    return pending.select(*SELECTED_FILE_COLUMNS, col("feed").alias("bucket_type"))


def pending_merged_districts(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find pending files, treating numbered folders such as north and north2 as one district.

    A marker in one folder also confirms files in the others, and only the latest file across the
    folders is selected. ``source_district`` holds the file's original folder name.
    """
    feed = resolve_feed(feed)
    source = open_source(spark, location)
    raw_district = col("district")
    listing = source.listing(feed).withColumns(
        {"district": base_district(raw_district), "source_district": raw_district}
    )
    pending = select_pending(
        listing, source.loaded_keys(feed), rules, tie_break=[col("source_district")]
    )
    return pending.select(
        *SELECTED_FILE_COLUMNS, "source_district", lit(feed).alias("bucket_type")
    )


def manifest_status(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "import",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether a feed has pending files, so a scheduler can check without publishing a manifest.

    Returns one row, whose ``status`` is ``END_PROCESS_STATUS`` if no files are pending and null otherwise.
    """
    file_count = count("*")
    return build_feed_manifest(open_source(spark, location), feed, rules).agg(
        lit(resolve_feed(feed)).alias("feed"),
        file_count.alias("file_count"),
        when(file_count == 0, END_PROCESS_STATUS).alias("status"),
    )


def latest_file_per_group(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest confirmed file per district and file type, ignoring ledgers and exclusions.

    These are the files needed for a full reload.
    """
    return select_latest_confirmed(
        open_source(spark, location).listing(feed), rules.horizon_months
    )


def exclude_loaded_keys(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Return a feed's full backlog: every distinct data file whose key is in neither ledger."""
    source = open_source(spark, location)
    return exclude_loaded(
        source.listing(feed).filter(is_data_file()), source.loaded_keys(feed)
    ).distinct()
