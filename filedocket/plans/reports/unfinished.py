"""Detect draft and potentially incomplete uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from filedocket.functions.files import is_data_file, has_district_and_time
from filedocket.functions.ordering import (
    ascending,
    final_upload_first,
    largest_first,
    sort_key,
)
from filedocket.operators.keyed import first_per_group, lookup
from filedocket.operators.running import collect_preceding_values
from filedocket.operators.sizing import materialize_for_join
from filedocket.schemas import LISTING_COLUMNS
from filedocket.sources import Location, open_source

_UPLOAD_TIME_KEY = ["district", "file_type", "last_modified"]


def draft_uploads(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Find data files that share a district, file type and timestamp with a larger, final file.

    ``size_ratio`` is the draft's size divided by the final file's size, when both are known.
    """
    files = (
        open_source(spark, location)
        .listing(feed)
        .filter(is_data_file() & has_district_and_time())
    )
    file_struct = struct("file_name", "file_key", "file_size")
    final_files = (
        files.groupBy(*_UPLOAD_TIME_KEY)
        .agg(
            min_by(file_struct, sort_key(final_upload_first())).alias("final"),
            F.count("*").alias("uploads"),
        )
        .filter(col("uploads") > 1)
    )
    final_size = col("final.file_size")
    return (
        lookup(files, materialize_for_join(final_files), _UPLOAD_TIME_KEY, "inner")
        .filter(~file_struct.eqNullSafe(col("final")))
        .select(
            *LISTING_COLUMNS,
            col("final.file_key").alias("final_key"),
            final_size.alias("final_size"),
            when(final_size > 0, col("file_size") / final_size).alias("size_ratio"),
        )
        .distinct()
    )


def undersized_uploads(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    history: int = 5,
    min_history: int = 3
) -> DataFrame:
    """Find uploads smaller than half the rolling median size for their district and file type.

    These files have no larger file at the same timestamp, so selection would treat them as final. The
    median, ``usual_size``, covers the previous ``history`` uploads and requires at least ``min_history``.
    """
    listing = open_source(spark, location).listing(feed)
    files_with_size = listing.filter(
        is_data_file() & has_district_and_time() & isnotnull("file_size")
    ).drop("file_name")
    uploads = first_per_group(
        files_with_size,
        _UPLOAD_TIME_KEY,
        [largest_first("file_size"), *ascending("file_key")],
    )
    return (
        collect_preceding_values(
            uploads,
            ["district", "file_type"],
            [col("last_modified")],
            "file_size",
            history,
            "earlier",
        )
        .filter(size("earlier") >= min_history)
        .withColumn("usual_size", _exact_median(col("earlier")))
        .filter(col("file_size") < col("usual_size") / 2)
        .select(*uploads.columns, col("usual_size").cast("double"))
    )


def _exact_median(sizes: Column) -> Column:
    sorted_sizes = sort_array(sizes)
    count = size(sizes)
    lower = get(sorted_sizes, shiftright(count - 1, 1))
    upper = get(sorted_sizes, shiftright(count, 1))
    return (lower.cast("decimal(20, 0)") + upper) / 2
