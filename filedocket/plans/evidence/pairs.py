"""Report which markers confirm which files.

The number of file-marker pairs in a district is quadratic in its uploads, so these jobs count the
pairs, or select the relevant one, without materializing the full join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from filedocket.functions.files import (
    has_type,
    is_data_file,
    is_marker,
    has_district_and_time,
)
from filedocket.functions.ordering import oldest_first, time_and_key
from filedocket.functions.times import (
    month_index_to_date,
    count_month_boundaries,
    month_index,
)
from filedocket.operators.changes import find_changed_rows
from filedocket.operators.keyed import lookup
from filedocket.operators.markers import DISTRICT_KEY, get_valid_markers
from filedocket.operators.running import (
    max_aggregate,
    aggregate_later_events,
    min_aggregate,
    number_rows,
    total,
)
from filedocket.operators.selection import select_latest_confirmed
from filedocket.operators.sizing import materialize_for_join
from filedocket.rules import COURSE_GRADE, DEFAULT_RULES, STUDENT, Rules
from filedocket.schemas import LISTING_COLUMNS
from filedocket.session import checkpoint
from filedocket.sources import Location, open_source


def marker_confirmed_files(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List every confirmed data file with its first marker and the month boundaries between them.

    If several markers share that timestamp, ``marker_key`` is the lowest key.
    """
    listing = open_source(spark, location).listing(feed)
    files = listing.filter(is_data_file() & has_district_and_time()).distinct()
    return (
        aggregate_later_events(
            files,
            get_valid_markers(listing),
            DISTRICT_KEY,
            "last_modified",
            marker=min_aggregate(time_and_key()),
        )
        .select(
            *LISTING_COLUMNS,
            col("marker.last_modified").alias("marker_at"),
            col("marker.file_key").alias("marker_key"),
            count_month_boundaries("last_modified", "marker.last_modified").alias(
                "month_gap"
            ),
        )
        .filter(col("month_gap") <= rules.horizon_months)
    )


def marker_interval_join(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each data file's later uploads within the horizon, with markers as valid and others as invalid.

    Files without a later upload are excluded. ``last_marker_at`` is the time of the latest valid upload.
    """
    listing = open_source(spark, location).listing(feed)
    with_month = listing.filter(has_district_and_time()).withColumn(
        "month", month_index("last_modified")
    )
    upload_counts = materialize_for_join(
        with_month.groupBy("district", "month", "last_modified").agg(
            count_if(is_marker()).alias("markers"),
            (count("*") - count_if(is_marker())).alias("others"),
            F.max(when(is_marker(), col("last_modified"))).alias("marker_at"),
        )
    )
    pair_counts = aggregate_later_events(
        with_month.filter(is_data_file()).distinct(),
        upload_counts.unionByName(
            _aggregate_following_months(upload_counts, rules.horizon_months)
        ),
        ["district", "month"],
        "last_modified",
        valid_pairs=total(col("markers")),
        invalid_pairs=total(col("others")),
        last_marker_at=max_aggregate(col("marker_at")),
    )
    return pair_counts.filter(col("valid_pairs") + col("invalid_pairs") > 0).drop(
        "month"
    )


def _aggregate_following_months(
    upload_counts: DataFrame, horizon_months: int
) -> DataFrame:
    """For each district and month, aggregate the uploads of the following months within the horizon.

    These totals are the same for every file in the month, so one synthetic upload at month end represents them.
    """
    monthly_counts = upload_counts.groupBy("district", "month").agg(
        F.sum("markers").alias("markers"),
        F.sum("others").alias("others"),
        F.max("marker_at").alias("marker_at"),
    )
    horizon_window = (
        Window.partitionBy("district").orderBy("month").rangeBetween(0, horizon_months)
    )
    month_end = month_index_to_date(col("month") + 1).cast("timestamp_ntz")
    last_marker_at = F.max("marker_at").over(horizon_window)
    return monthly_counts.select(
        "district",
        "month",
        month_end.alias("last_modified"),
        (F.sum("markers").over(horizon_window) - col("markers")).alias("markers"),
        (F.sum("others").over(horizon_window) - col("others")).alias("others"),
        when(last_marker_at >= month_end, last_marker_at).alias("marker_at"),
    )


def winner_marker_pairs(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pair each selected file with every distinct timestamp of a marker that confirms it.

    A district has at most two selected files, so each marker joins to at most two rows.
    """
    listing = open_source(spark, location).listing(feed)
    markers = get_valid_markers(listing).select(
        "district", col("last_modified").alias("legacy_date")
    )
    return (
        lookup(
            markers,
            select_latest_confirmed(listing, rules.horizon_months),
            DISTRICT_KEY,
            "inner",
        )
        .filter(col("last_modified") < col("legacy_date"))
        .filter(
            count_month_boundaries("last_modified", "legacy_date")
            <= rules.horizon_months
        )
        .select(*LISTING_COLUMNS, "legacy_date")
        .distinct()
    )


def change_marker_partners(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Report why ``changed_files`` classifies each changed data file as valid or invalid.

    A student file's join partners are all changes in its district, including itself. A grade file's
    are only the strictly later changes, and it is excluded if it has none. A file is valid if its
    partners include a marker, or if its district is null. ``max_marker_rank`` is the rank of the last
    such marker in the district's upload order.
    """
    source = open_source(spark, location)
    changes = checkpoint(find_changed_rows(source.listing(feed), source.baseline(feed)))
    ranked = number_rows(
        changes.filter(isnotnull("district")), DISTRICT_KEY, oldest_first(), "rank"
    )
    partners = checkpoint(
        ranked.select(
            "district",
            "last_modified",
            when(is_marker(), col("rank")).alias("marker_rank"),
        )
    )
    measures = {
        "partners": total(lit(1)),
        "marker_partners": total(isnotnull("marker_rank").cast("int")),
        "max_marker_rank": max_aggregate(col("marker_rank")),
    }
    district_stats = partners.groupBy("district").agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    student_files = lookup(
        changes.filter(has_type(STUDENT)), district_stats, DISTRICT_KEY
    )
    grade_files = aggregate_later_events(
        changes.filter(has_type(COURSE_GRADE)),
        partners,
        DISTRICT_KEY,
        "last_modified",
        **measures,
    )
    is_valid = (col("marker_partners") > 0) | isnull("district")
    return (
        student_files.fillna(0, ["partners", "marker_partners"])
        .unionByName(grade_files.filter(col("partners") > 0))
        .withColumn("is_transcript", when(is_valid, "valid").otherwise("invalid"))
    )
