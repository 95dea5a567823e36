"""Compute the full file rankings, of which file selection uses only the top row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, ifnull, lit

from filedocket.functions.files import is_data_file
from filedocket.functions.ordering import newest_first, oldest_first
from filedocket.operators.changes import find_changed_rows
from filedocket.operators.running import (
    max_aggregate,
    number_rows,
    with_running_aggregates,
    total,
)
from filedocket.schemas import LISTING_COLUMNS
from filedocket.session import checkpoint
from filedocket.sources import Location, open_source


def rank_newest_first(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Rank data files from newest to oldest within each district and file type, as ``pos``.

    ``final_max`` is the group's latest timestamp, and ``is_latest`` flags the files that have it. Files
    with a null timestamp rank first, with a null ``final_max`` and a false ``is_latest``.
    """
    files = open_source(spark, location).listing(feed).filter(is_data_file()).distinct()
    last_modified = col("last_modified")
    ranked = with_running_aggregates(
        files,
        ["district", "file_type"],
        newest_first(),
        before={"ahead": total(lit(1)), "newest": max_aggregate(last_modified)},
    )
    final_max = greatest("newest", last_modified)
    return ranked.select(
        *LISTING_COLUMNS,
        (col("ahead") + 1).alias("pos"),
        final_max.alias("final_max"),
        ifnull(last_modified == final_max, lit(False)).alias("is_latest"),
    )


def rank_oldest_first(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Rank each district's changes since the baseline in upload order, as ``rank_row``."""
    source = open_source(spark, location)
    changes = checkpoint(find_changed_rows(source.listing(feed), source.baseline(feed)))
    return number_rows(changes, ["district"], oldest_first(), "rank_row")
