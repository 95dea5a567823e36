"""Assign files to batches and count the batches required."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, lit, zeroifnull

from filedocket.functions.ordering import work_list_order
from filedocket.operators.batching import (
    assign_balanced_batches,
    batches_needed,
    cut_batches,
    selected_datasets,
    build_work_lists,
)
from filedocket.operators.markers import FEED_DISTRICT_KEY
from filedocket.operators.selection import select_pending
from filedocket.plans.selection.pending import exclude_loaded_keys
from filedocket.rules import DEFAULT_RULES, FEEDS, Rules
from filedocket.schemas import LISTING_COLUMNS, create_literal_df
from filedocket.session import checkpoint
from filedocket.sources import Location, open_source

# The selectors that schedulers are known to pass. The last two match no dataset.
KNOWN_SELECTORS = (
    "all",
    "students",
    "course_grades",
    "students,course_grades",
    "ALL",
    "import",
)


def assign_batches(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign every unloaded data file a list position and a named batch, for a full backfill.

    Markers and district exclusions are ignored.
    """
    unloaded_files = checkpoint(
        build_work_lists(exclude_loaded_keys(spark, location, feed=feed))
    )
    batched_files = cut_batches(unloaded_files, work_list_order(), rules.batch_size)
    return batched_files.select("dataset", "list_pos", "batch_name", *LISTING_COLUMNS)


def size_balanced_batches(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a feed's pending files to batches so that each loader gets roughly the same number of bytes."""
    source = open_source(spark, location)
    work_lists = checkpoint(
        build_work_lists(
            select_pending(source.listing(feed), source.loaded_keys(feed), rules)
        )
    )
    weight = greatest("file_size", lit(0))
    batched_files = assign_balanced_batches(
        work_lists, weight, [col("district")], rules.batch_size
    )
    return batched_files.select(
        "district", "file_type", "file_key", "file_size", "batch_name"
    )


def batch_counts(
    spark: SparkSession,
    location: Location,
    *,
    selectors: Sequence[str] = KNOWN_SELECTORS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the pending files and required batches per feed, selector and selected dataset."""
    source = open_source(spark, location)
    pending = select_pending(
        source.all_listings(), source.all_loaded_keys(), rules, FEED_DISTRICT_KEY
    )
    list_lengths = build_work_lists(pending).groupBy("feed", "dataset").count()
    selections = create_literal_df(
        spark,
        [
            (feed, selector, dataset)
            for feed in FEEDS
            for selector in selectors
            for dataset in selected_datasets(selector)
        ],
        "feed string, selector string, dataset string",
    )
    file_count = zeroifnull("count")
    # Safe to broadcast: there is one row per feed and dataset, so six at most.
    return selections.join(broadcast(list_lengths), ["feed", "dataset"], "left").select(
        *selections.columns,
        file_count.alias("file_count"),
        batches_needed(file_count, rules.batch_size).alias("batch_count"),
    )
