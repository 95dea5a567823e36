"""Trace the lineage of copied and renamed files back to their original keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, min_by, struct, when

from filedocket.functions.files import is_put
from filedocket.operators.graphs import find_roots
from filedocket.operators.selection import flag_loaded
from filedocket.sources import Location, open_source


def copy_lineage(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Find the root key of each file created as a copy, and whether that key has been loaded.

    The ledgers track files by key only, so a copy of a loaded file would be loaded again. A key's
    parent is the copy source of its first put event. Keys whose lineage contains a cycle get nulls.
    """
    source = open_source(spark, location)
    parents = (
        source.events(feed)
        .filter(is_put())
        .groupBy(col("file_key").alias("node"))
        .agg(min_by("copied_from", struct("event_time", "event_id")).alias("parent"))
        .filter(isnotnull("parent"))
    )
    roots = flag_loaded(find_roots(parents), source.loaded_keys(feed).toDF("root"))
    return roots.select(
        col("node").alias("file_key"),
        col("root").alias("root_key"),
        "hops",
        when(isnotnull("root"), col("loaded")).alias("root_loaded"),
    )
