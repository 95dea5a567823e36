"""Reports on upload volume and load lag for each feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    grouping_id,
    isnotnull,
    least,
    to_date,
    when,
    zeroifnull,
)

from filedocket.functions.files import (
    is_data_file,
    has_district_and_time,
    is_eligible_district,
)
from filedocket.functions.times import month_start
from filedocket.operators.keyed import union_by_name
from filedocket.operators.markers import (
    FEED_DISTRICT_KEY,
    build_marker_calendar,
    with_month_gap,
)
from filedocket.operators.selection import flag_loaded
from filedocket.rules import DEFAULT_RULES, Rules
from filedocket.schemas import create_literal_df
from filedocket.sources import Location, open_source

# Feeds in the order a file passes through them.
_FEED_ORDER = ("review", "import", "archive")


def district_freshness(
    spark: SparkSession, location: Location, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the load lag in days for each feed, district and file type.

    ``days_behind`` is the number of days from the latest file in a ledger to the latest confirmed
    file. It is clamped at zero, and null if either is missing.
    """
    source = open_source(spark, location)
    eligible_listings = source.all_listings().filter(is_eligible_district(rules))
    files = flag_loaded(
        eligible_listings.filter(is_data_file() & has_district_and_time()),
        source.all_loaded_keys().dropna(),
    )
    modified_at = col("last_modified")
    lag_days = datediff("newest_confirmed_at", "newest_in_ledger_at")
    return (
        with_month_gap(
            files,
            build_marker_calendar(eligible_listings, FEED_DISTRICT_KEY),
            FEED_DISTRICT_KEY,
        )
        .groupBy("feed", "district", "file_type")
        .agg(
            F.max(modified_at).alias("newest_at"),
            F.max(when(col("month_gap") <= rules.horizon_months, modified_at)).alias(
                "newest_confirmed_at"
            ),
            F.max(when(col("loaded"), modified_at)).alias("newest_in_ledger_at"),
        )
        .withColumn("days_behind", when(lag_days < 0, 0).otherwise(lag_days))
    )


def daily_backlog(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each feed's daily running count of data files that are uploaded but not yet loaded.

    A key enters the backlog (``opened``) on its first upload date and leaves (``closed``) on its first
    load date, but never before it enters. Dates with neither event are omitted.
    """
    source = open_source(spark, location)
    uploads = (
        source.all_listings()
        .filter(is_data_file())
        .select("feed", "file_key", "last_modified")
    )
    files = (
        union_by_name([uploads.dropna(), source.all_loads(["loaded_at"]).dropna()])
        .groupBy("feed", "file_key")
        .agg(
            to_date(F.min("last_modified")).alias("uploaded_on"),
            to_date(F.min("loaded_at")).alias("loaded_on"),
        )
        .filter(isnotnull("uploaded_on"))
    )
    closed_on = when(isnotnull("loaded_on"), greatest("uploaded_on", "loaded_on"))
    daily_counts = (
        files.select(
            "feed", col("uploaded_on").alias("opened"), closed_on.alias("closed")
        )
        .unpivot("feed", ["opened", "closed"], "move", "backlog_date")
        .dropna()
        .groupBy("feed", "backlog_date")
        .agg(
            *[
                count_if(col("move") == event).alias(event)
                for event in ("opened", "closed")
            ]
        )
    )
    # Window partitions stay small: each feed now has at most one row per day, regardless of file count.
    cumulative_window = Window.partitionBy("feed").orderBy("backlog_date")
    return daily_counts.withColumn(
        "open_files", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def upload_volume_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up file counts, bytes and distinct districts by feed, month and file type, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by, which distinguishes a subtotal from a
    group with a null month or file type. Rows are deduplicated within each feed.
    """
    dimensions = ["feed", "upload_month", "file_type"]
    district_totals = (
        open_source(spark, location)
        .all_listings()
        .distinct()
        .groupBy(
            "feed",
            month_start("last_modified").alias("upload_month"),
            "file_type",
            "district",
        )
        .agg(count("*").alias("files"), F.sum("file_size").alias("total_bytes"))
    )
    totals = district_totals.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("files").alias("files"),
        F.sum("total_bytes").alias("total_bytes"),
        count_distinct("district").alias("districts"),
    )
    # A rollup over empty input has no grand total row, so always union in a placeholder.
    return (
        union_by_name([totals, create_literal_df(spark, [(0,)], "depth int")])
        .groupBy("depth", *dimensions)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("files", "total_bytes", "districts")
            ]
        )
    )


def feed_reconciliation(spark: SparkSession, location: Location) -> DataFrame:
    """Reconcile data file keys across feeds and flag size mismatches.

    Uses each key's earliest timestamp and largest size within each feed.
    """
    files = (
        open_source(spark, location)
        .all_listings()
        .filter(is_data_file() & isnotnull("file_key"))
    )

    def when_in_feed(feed: str, value: Column) -> Column:
        return when(col("feed") == feed, value)

    present_feeds = [when(bool_or(col("feed") == feed), feed) for feed in _FEED_ORDER]
    sizes = [F.max(when_in_feed(feed, col("file_size"))) for feed in _FEED_ORDER]
    return files.groupBy("file_key").agg(
        concat_ws(",", *present_feeds).alias("feeds"),
        *[
            F.min(when_in_feed(feed, col("last_modified"))).alias(f"{feed}_at")
            for feed in _FEED_ORDER
        ],
        (~least(*sizes).eqNullSafe(greatest(*sizes))).alias("sizes_differ"),
    )
