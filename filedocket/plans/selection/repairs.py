"""Manifests of files that should be loaded but are skipped by the regular selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, struct, when

from filedocket.functions.files import is_eligible_district
from filedocket.functions.spelling import normalize_text
from filedocket.operators.keyed import lookup, null_safe_join
from filedocket.operators.selection import (
    to_manifest,
    select_pending,
    select_latest_confirmed,
)
from filedocket.rules import DEFAULT_RULES, Rules, resolve_feed
from filedocket.schemas import SELECTED_FILE_COLUMNS, LISTING_COLUMNS
from filedocket.sources import Location, open_source


def reload_manifest(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest confirmed files that are marked as loaded but need reloading, each with a ``reason``.

    Any ledger entry permanently marks a key as loaded. The regular selection therefore skips files
    that were rewritten after their key's last load, and files that failed QA and never passed it.
    """
    feed = resolve_feed(feed)
    source = open_source(spark, location)
    latest_df = select_latest_confirmed(
        source.listing(feed).filter(is_eligible_district(rules)), rules.horizon_months
    )
    load_status_df = (
        source.loads(feed, ["loaded_at", "qa_passed"])
        .filter(isnotnull("file_key"))
        .groupBy("file_key")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            bool_or("qa_passed").alias("passed"),
        )
    )
    reason = when(col("last_modified") > col("last_loaded_at"), "rewritten").when(
        ~col("passed"), "failed_qa"
    )
    return (
        lookup(latest_df, load_status_df, ["file_key"], "inner", costly=True)
        .select(
            *SELECTED_FILE_COLUMNS,
            lit(feed).alias("bucket_type"),
            reason.alias("reason")
        )
        .filter(isnotnull("reason"))
    )


def pending_lost_to_spelling(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return files that would be pending if case and whitespace in district and file type were normalized.

    The mismatch may be in the file's own row or in its marker's. The output keeps the original listing values.
    """
    feed = resolve_feed(feed)
    source = open_source(spark, location)
    listing = source.listing(feed)
    cols = ("district", "file_type")
    clean_df = listing.withColumns(
        {"listed": struct(*cols), **{name: normalize_text(col(name)) for name in cols}}
    )
    pending_df = select_pending(
        clean_df, source.loaded_keys(feed), rules, tie_break=[col("listed")]
    )
    restored_df = pending_df.withColumns({name: col("listed")[name] for name in cols})
    already_selected_df = select_latest_confirmed(listing, rules.horizon_months)
    return to_manifest(
        null_safe_join(restored_df, already_selected_df, LISTING_COLUMNS, "left_anti"),
        feed,
    )
