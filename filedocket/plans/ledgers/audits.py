"""Reconcile the ledgers with the listings to find incorrect or stale loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from filedocket.functions.files import has_type, is_data_file, has_district_and_time
from filedocket.functions.mappings import matching_condition_names
from filedocket.functions.ordering import time_and_key
from filedocket.functions.times import count_month_boundaries
from filedocket.operators.keyed import lookup, semi_join, union_by_name
from filedocket.operators.markers import with_next_marker
from filedocket.operators.running import aggregate_later_events, min_aggregate
from filedocket.rules import DEFAULT_RULES, LEDGER_BY_TYPE, Rules
from filedocket.schemas import LISTING_COLUMNS
from filedocket.session import checkpoint
from filedocket.sources import Location, open_source


def ledger_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Audit each ledger's keys, returning one row per key and ``finding``.

    The finding is ``unlisted`` if the key is missing from the feed's listing, ``wrong_ledger`` if it is
    never listed with that ledger's file type, ``reloaded`` if it has multiple load times, and
    ``never_passed`` if it failed QA and never passed.
    """
    source = open_source(spark, location)
    load_stats = (
        source.all_loads(["loaded_at", "qa_passed"])
        .filter(isnotnull("file_key"))
        .groupBy("feed", "ledger", "file_key")
        .agg(
            count("*").alias("entries"),
            (F.min("loaded_at") < F.max("loaded_at")).alias("reloaded"),
            bool_or("qa_passed").alias("passed"),
        )
    )
    expected_ledgers = matching_condition_names(
        {
            ledger: bool_or(has_type(file_type))
            for file_type, ledger in LEDGER_BY_TYPE.items()
        }
    )
    listed_keys = (
        source.all_listings()
        .groupBy("feed", "file_key")
        .agg(expected_ledgers.alias("belongs_in"))
    )
    findings = matching_condition_names(
        {
            "unlisted": isnull("belongs_in"),
            "wrong_ledger": ~array_contains("belongs_in", col("ledger")),
            "reloaded": col("reloaded"),
            "never_passed": ~col("passed"),
        }
    )
    return load_stats.join(listed_keys, ["feed", "file_key"], "left").select(
        "feed", "ledger", "file_key", explode(findings).alias("finding"), "entries"
    )


def overwritten_after_load(spark: SparkSession, location: Location) -> DataFrame:
    """Find data files overwritten since their key was last loaded.

    File selection matches on the key alone, so it will never select these ``missed_versions``.
    """
    source = open_source(spark, location)
    last_loads = (
        source.all_loads(["loaded_at"])
        .dropna()
        .groupBy("feed", "file_key")
        .agg(F.max("loaded_at").alias("last_loaded_at"))
    )
    return (
        lookup(
            source.all_listings().filter(is_data_file()),
            last_loads,
            ["feed", "file_key"],
            "inner",
        )
        .filter(col("last_modified") > col("last_loaded_at"))
        .groupBy("feed", "file_key", "last_loaded_at")
        .agg(
            F.max("last_modified").alias("newest_at"),
            count_distinct("last_modified").alias("missed_versions"),
        )
    )


def premature_loads(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the data files that were first loaded before any marker had confirmed them.

    ``confirmed_at`` is the time of the first confirmation, or null if the file is still unconfirmed.
    """
    source = open_source(spark, location)
    listing = source.listing(feed)
    versions = listing.filter(is_data_file() & isnotnull("file_key")).select(
        "district", "last_modified", "file_key"
    )
    is_confirmed = (
        count_month_boundaries("last_modified", "marker_at") <= rules.horizon_months
    )
    confirmations = with_next_marker(versions.distinct(), listing).select(
        "file_key",
        lit(True).alias("listed"),
        when(is_confirmed, col("marker_at")).alias("confirmed_at"),
    )
    return (
        union_by_name([confirmations, source.loads(feed, ["loaded_at"]).dropna()])
        .groupBy("file_key")
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.min("confirmed_at").alias("confirmed_at"),
            bool_or("listed").alias("listed"),
        )
        .filter(col("listed") & isnotnull("first_loaded_at"))
        .filter(isnull("confirmed_at") | (col("confirmed_at") > col("first_loaded_at")))
        .drop("listed")
    )


def superseded_files(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """List the data files that can move to cold storage because a newer one was loaded and passed QA.

    ``superseded_at`` and ``superseded_by`` are the timestamp and key of the first such file with the
    same district and type.
    """
    source = open_source(spark, location)
    files = source.listing(feed).filter(is_data_file() & has_district_and_time())
    passed_keys = (
        source.loads(feed, ["qa_passed"])
        .filter("qa_passed")
        .select("file_key")
        .dropna()
    )
    passed_files = checkpoint(
        semi_join(files.drop("file_name", "file_size"), passed_keys)
    )
    with_successor = aggregate_later_events(
        files.distinct(),
        passed_files,
        ["district", "file_type"],
        "last_modified",
        successor=min_aggregate(time_and_key()),
    )
    return with_successor.filter(isnotnull("successor")).select(
        *LISTING_COLUMNS,
        col("successor.last_modified").alias("superseded_at"),
        col("successor.file_key").alias("superseded_by"),
    )
