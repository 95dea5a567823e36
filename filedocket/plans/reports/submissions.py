"""Reports on how reliably districts confirm their uploads with markers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lead,
    min_by,
    sequence,
    when,
)

from filedocket.functions.files import (
    has_type,
    is_data_file,
    has_district_and_time,
    is_eligible_district,
)
from filedocket.functions.ordering import newest_first, sort_key
from filedocket.functions.times import count_month_boundaries, month_index
from filedocket.operators.keyed import lookup, union_by_name
from filedocket.operators.markers import (
    FEED_DISTRICT_KEY,
    get_valid_markers,
    find_files_without_later_marker,
    with_next_marker,
)
from filedocket.rules import COURSE_GRADE, DEFAULT_RULES, STUDENT, Rules
from filedocket.sources import Location, open_source


def awaiting_marker(
    spark: SparkSession, location: Location, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the districts in each feed that have data files with no subsequent marker.

    ``expired_files`` counts the waiting files that would be outside the confirmation horizon if a
    marker arrived at the time of the feed's latest upload.
    """
    listings = open_source(spark, location).all_listings()
    # Safe to broadcast: one row per feed.
    latest_upload_times = broadcast(
        listings.groupBy("feed").agg(F.max("last_modified").alias("feed_time"))
    )
    is_expired = (
        count_month_boundaries("last_modified", "feed_time") > rules.horizon_months
    )
    return (
        find_files_without_later_marker(
            listings.filter(is_eligible_district(rules)), FEED_DISTRICT_KEY
        )
        .distinct()
        .join(latest_upload_times, "feed")
        .groupBy("feed", "district")
        .agg(
            count("*").alias("waiting_files"),
            F.min("last_modified").alias("oldest_waiting_at"),
            F.max("last_modified").alias("newest_waiting_at"),
            F.max("last_marker_at").alias("last_marker_at"),
            count_if(is_expired).alias("expired_files"),
        )
    )


def submission_sets(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each district's data files by the first marker that confirms them.

    Returns one row per district and marker timestamp, with the file count and latest key for each
    file type, and a ``completeness`` of complete, student_only, grade_only or empty.
    """
    listing = open_source(spark, location).listing(feed)
    files = with_next_marker(
        listing.filter(is_data_file() & has_district_and_time()).distinct(), listing
    )
    confirmed_files = files.filter(
        count_month_boundaries("last_modified", "marker_at") <= rules.horizon_months
    )
    markers = get_valid_markers(listing).select(
        "district", col("last_modified").alias("marker_at")
    )

    def get_latest_key(file_type: str) -> Column:
        return min_by("file_key", when(has_type(file_type), sort_key(newest_first())))

    has_students = col("student_files") > 0
    has_grades = col("grade_files") > 0
    completeness = (
        when(has_students & has_grades, "complete")
        .when(has_students, "student_only")
        .when(has_grades, "grade_only")
        .otherwise("empty")
    )
    return (
        union_by_name([confirmed_files, markers])
        .groupBy("district", "marker_at")
        .agg(
            count_if(has_type(STUDENT)).alias("student_files"),
            count_if(has_type(COURSE_GRADE)).alias("grade_files"),
            get_latest_key(STUDENT).alias("student_key"),
            get_latest_key(COURSE_GRADE).alias("grade_key"),
        )
        .withColumn("completeness", completeness)
    )


def submission_gaps(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps between a district's consecutive markers that exceed the confirmation horizon.

    ``gap_files`` counts the data files uploaded during the gap, and ``expired_files`` counts the
    subset for which the second marker arrived too late.
    """
    listing = open_source(spark, location).listing(feed)
    modified_at = col("last_modified")
    marker_months = (
        get_valid_markers(listing)
        .groupBy("district", month_index(modified_at))
        .agg(
            F.min(modified_at).alias("first_at"), F.max(modified_at).alias("gap_start")
        )
    )
    gap_end = lead("first_at").over(Window.partitionBy("district").orderBy("first_at"))
    gaps = (
        marker_months.select("district", "gap_start", gap_end.alias("gap_end"))
        .withColumn("gap_months", count_month_boundaries("gap_start", "gap_end"))
        .filter(col("gap_months") > rules.horizon_months)
    )
    # A month overlaps at most two gaps, so the join on month fans out to at most two rows per file.
    gaps_by_month = gaps.withColumn(
        "month", explode(sequence(month_index("gap_start"), month_index("gap_end")))
    )
    files_in_gaps = (
        listing.filter(is_data_file() & has_district_and_time())
        .withColumn("month", month_index(modified_at))
        .transform(lookup, gaps_by_month, ["district", "month"], "inner")
        .filter((modified_at >= col("gap_start")) & (modified_at < col("gap_end")))
        .distinct()
    )
    return (
        union_by_name([files_in_gaps, gaps])
        .groupBy(*gaps.columns)
        .agg(
            count(modified_at).alias("gap_files"),
            count_if(
                count_month_boundaries(modified_at, "gap_end") > rules.horizon_months
            ).alias("expired_files"),
        )
    )
