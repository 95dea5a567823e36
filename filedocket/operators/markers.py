"""Match data files to the markers that confirm them, without a range join.

A marker confirms the data files of its district that are strictly earlier and at most a given
number of calendar-month boundaries away. Whether a file is confirmed therefore depends only on the
last marker of its own month and on the next month that has one. A calendar with one row per
district and month holds both, regardless of how many files a district sends.

``by`` lists the key columns that identify a sender; pass ``FEED_DISTRICT_KEY`` to process several
feeds independently in one query plan.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    ifnull,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from filedocket.functions.files import (
    has_type,
    is_data_file,
    is_marker,
    has_district_and_time,
    is_relevant,
)
from filedocket.functions.times import month_index, period_index
from filedocket.operators.keyed import lookup
from filedocket.operators.running import aggregate_later_events, min_aggregate
from filedocket.operators.sizing import materialize_for_join
from filedocket.rules import DATA_TYPES

DISTRICT_KEY = ("district",)
FEED_DISTRICT_KEY = ("feed", "district")


def get_valid_markers(listing: DataFrame) -> DataFrame:
    """Return the markers that have a district and a timestamp, as only these can confirm files."""
    return listing.filter(is_marker() & has_district_and_time())


def build_marker_calendar(
    listing: DataFrame, by: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Aggregate a listing to one row per sender and ``month`` with a data file or a marker.

    ``first_uploads`` maps each data type to its earliest timestamp in the month. ``last_marker_at``
    is the month's last marker, and ``later_marker_at`` is the last marker of the next month that has one.
    """
    modified_at = col("last_modified")
    first_uploads = map_from_arrays(
        lit(list(DATA_TYPES)),
        array(
            *[F.min(when(has_type(file_type), modified_at)) for file_type in DATA_TYPES]
        ),
    )
    monthly_summary = (
        listing.filter(is_relevant() & has_district_and_time())
        .groupBy(*by, month_index(modified_at).alias("month"))
        .agg(
            first_uploads.alias("first_uploads"),
            F.max(when(is_marker(), modified_at)).alias("last_marker_at"),
        )
    )
    later_months_window = (
        Window.partitionBy(*by)
        .orderBy(desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly_summary.withColumn(
        "later_marker_at", F.min("last_marker_at").over(later_months_window)
    )


def with_month_gap(
    files: DataFrame, calendar: DataFrame, by: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Add ``month_gap``: the number of month boundaries until the file's next marker, or null if none.

    ``calendar`` is the output of :func:`build_marker_calendar` for a listing that includes ``files``.
    """
    files_with_month = files.withColumn("month", month_index("last_modified"))
    month_gap = when(col("last_modified") < col("last_marker_at"), 0).otherwise(
        month_index("later_marker_at") - col("month")
    )
    markers = materialize_for_join(calendar.drop("first_uploads"))
    return lookup(files_with_month, markers, [*by, "month"]).select(
        *files.columns, month_gap.alias("month_gap")
    )


def newest_confirmed_months(
    calendar: DataFrame, horizon_months: int, by: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Return the latest ``month`` with a confirmed file for each sender and data type.

    A file in that month is confirmed if and only if it is earlier than ``confirmed_before``.
    """
    is_within_horizon = month_index("later_marker_at") - col("month") <= horizon_months
    confirmed_before = when(is_within_horizon, col("later_marker_at")).otherwise(
        col("last_marker_at")
    )
    # confirmed_before is non-decreasing across months, so both maxima come from the same month.
    return (
        calendar.withColumn("confirmed_before", confirmed_before)
        .select(
            *by,
            "month",
            "confirmed_before",
            explode("first_uploads").alias("file_type", "first_at")
        )
        .filter(col("first_at") < col("confirmed_before"))
        .groupBy(*by, "file_type")
        .agg(
            F.max("month").alias("month"),
            F.max("confirmed_before").alias("confirmed_before"),
        )
    )


def last_markers_by_month(listing: DataFrame) -> DataFrame:
    """Return the last marker per district and month. These confirm the same files as the full set."""
    return (
        get_valid_markers(listing)
        .groupBy("district", "file_type", month_index("last_modified"))
        .agg(F.max("last_modified").alias("last_modified"))
        .select("district", "file_type", "last_modified")
    )


def with_last_marker(
    files: DataFrame, listing: DataFrame, by: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Add ``has_marker`` and ``last_marker_at`` for each file's sender, based on ``listing``.

    If all of a sender's markers lack a timestamp, ``has_marker`` is true but ``last_marker_at`` is null.
    """
    last_markers = (
        listing.filter(is_marker() & isnotnull("district"))
        .groupBy(*by)
        .agg(
            lit(True).alias("has_marker"),
            F.max("last_modified").alias("last_marker_at"),
        )
    )
    return lookup(files, materialize_for_join(last_markers), by).fillna(
        {"has_marker": False}
    )


def find_files_without_later_marker(
    listing: DataFrame,
    by: Sequence[str] = DISTRICT_KEY,
    *,
    files: DataFrame | None = None
) -> DataFrame:
    """Return the data files with no strictly later marker, along with their sender's ``last_marker_at``.

    Pass ``files`` to reuse a materialized :func:`with_last_marker` result for the listing's data files.
    """
    if files is None:
        files = with_last_marker(
            listing.filter(is_data_file() & has_district_and_time()), listing, by
        )
    has_no_later_marker = isnull("last_marker_at") | (
        col("last_modified") >= col("last_marker_at")
    )
    return files.filter(has_district_and_time() & has_no_later_marker).drop(
        "has_marker"
    )


def with_next_marker(
    files: DataFrame, listing: DataFrame, by: Sequence[str] = DISTRICT_KEY
) -> DataFrame:
    """Add ``marker_at``: the timestamp of the first strictly later marker, with no horizon limit, or null."""
    earliest_time = min_aggregate(col("last_modified"))
    return aggregate_later_events(
        files, get_valid_markers(listing), by, "last_modified", marker_at=earliest_time
    )


def get_boundary_markers(listing: DataFrame, max_wait: timedelta) -> DataFrame:
    """Return the first and last marker per district and fixed period of length ``max_wait``.

    Any interval of that length that contains a marker also contains the first or last marker of some
    period, so dropping the others does not change which uploads get a marker within ``max_wait``.
    """
    modified_at = col("last_modified")
    return (
        get_valid_markers(listing)
        .groupBy("district", "file_type", period_index(modified_at, max_wait))
        .agg(
            array_distinct(array(F.min(modified_at), F.max(modified_at))).alias("times")
        )
        .select("district", "file_type", explode("times").alias("last_modified"))
    )


def with_timely_marker_flag(
    uploads: DataFrame, listing: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Add ``answered``: whether a marker arrives strictly after the upload and within ``max_wait``.

    Timestamps are bucketed into periods of length ``max_wait``, so only the last marker of the
    upload's own period and the first marker of the next period need to be checked.
    """
    modified_at = col("last_modified")
    period_markers = (
        get_valid_markers(listing)
        .select("district", modified_at, explode(lit([0, 1])).alias("ahead"))
        .groupBy(
            "district",
            (period_index(modified_at, max_wait) - col("ahead")).alias("period"),
        )
        .agg(
            F.max(when(col("ahead") == 0, modified_at)).alias("last_of_own"),
            F.min(when(col("ahead") == 1, modified_at)).alias("first_of_next"),
        )
    )
    has_timely_marker = (col("last_of_own") > modified_at) | (
        col("first_of_next") <= modified_at + lit(max_wait)
    )
    return lookup(
        uploads.withColumn("period", period_index(modified_at, max_wait)),
        period_markers,
        ["district", "period"],
    ).select(*uploads.columns, ifnull(has_timely_marker, lit(False)).alias("answered"))
