"""Report each file's selection outcome and run what-if analyses on the selection rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lead,
    sequence,
    struct,
    when,
    zeroifnull,
)

from filedocket.functions.files import (
    is_data_file,
    is_marker,
    has_district_and_time,
    is_eligible_district,
)
from filedocket.functions.ordering import newest_first, sort_key
from filedocket.operators.keyed import union_by_name
from filedocket.operators.markers import build_marker_calendar, with_month_gap
from filedocket.operators.selection import flag_loaded, newest_per_type
from filedocket.rules import DEFAULT_RULES, Rules
from filedocket.schemas import LISTING_COLUMNS
from filedocket.session import checkpoint
from filedocket.sources import Location, open_source


def file_dispositions(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label every distinct listing row with the reason it is or is not in the manifest.

    ``disposition`` is the first of these that applies: marker, other_type, no_district, excluded,
    no_time, no_later_marker, marker_too_late, superseded, already_loaded, pending.
    """
    source = open_source(spark, location)
    listing = source.listing(feed)
    listing_with_gap = checkpoint(
        with_month_gap(listing, build_marker_calendar(listing))
    )
    confirmed_files = listing_with_gap.filter(
        is_data_file() & (col("month_gap") <= rules.horizon_months)
    )
    latest_files = flag_loaded(
        newest_per_type(confirmed_files), source.loaded_keys(feed), costly=True
    )
    # One groupBy both deduplicates rows and identifies the latest confirmed files: only they have a non-null loaded flag.
    file_status = (
        union_by_name([listing_with_gap, latest_files])
        .groupBy(*LISTING_COLUMNS)
        .agg(F.max("month_gap").alias("month_gap"), F.max("loaded").alias("loaded"))
    )
    disposition = (
        when(is_marker(), "marker")
        .when(isnull("file_type") | ~is_data_file(), "other_type")
        .when(isnull("district"), "no_district")
        .when(~is_eligible_district(rules), "excluded")
        .when(isnull("last_modified"), "no_time")
        .when(isnull("month_gap"), "no_later_marker")
        .when(col("month_gap") > rules.horizon_months, "marker_too_late")
        .when(isnull("loaded"), "superseded")
        .when(col("loaded"), "already_loaded")
        .otherwise("pending")
    )
    return file_status.select(*LISTING_COLUMNS, disposition.alias("disposition"))


def horizon_sweep(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    longest_horizon: int = 12,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the confirmed, latest confirmed and pending files for each horizon from 0 to ``longest_horizon`` months.

    A file's month gap to its next marker does not depend on the horizon, so the listing is aggregated
    once, to the latest file per district, type and gap, and every horizon is evaluated on that result.
    """
    source = open_source(spark, location)
    eligible_listing = source.listing(feed).filter(is_eligible_district(rules))
    per_gap = (
        with_month_gap(
            eligible_listing.filter(is_data_file() & has_district_and_time()),
            build_marker_calendar(eligible_listing),
        )
        .filter(col("month_gap") <= longest_horizon)
        .distinct()
        .groupBy("district", "file_type", "month_gap")
        .agg(
            count("*").alias("files"),
            F.min(struct(sort_key(newest_first()), "file_key")).alias("best"),
        )
    )
    gap_window = Window.partitionBy("district", "file_type").orderBy("month_gap")
    next_gap = lead("month_gap", default=longest_horizon + 1).over(gap_window)
    latest_files = per_gap.select(
        sequence("month_gap", next_gap - 1).alias("horizons"),
        F.sum("files").over(gap_window).alias("files"),
        F.min("best").over(gap_window)["file_key"].alias("file_key"),
    )
    per_horizon = flag_loaded(
        latest_files, source.loaded_keys(feed), costly=True
    ).select(explode("horizons").alias("horizon_months"), "files", "loaded")
    all_horizons = spark.range(0, longest_horizon + 1, 1, 1).select(
        col("id").cast("int").alias("horizon_months")
    )
    return (
        union_by_name([per_horizon, all_horizons])
        .groupBy("horizon_months")
        .agg(
            zeroifnull(F.sum("files")).alias("confirmed_files"),
            count("files").alias("winners"),
            count_if(~col("loaded")).alias("pending_files"),
        )
    )
