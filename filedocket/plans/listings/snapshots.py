"""Snapshot a listing, compare it with its baseline, and advance the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, isnull, when

from filedocket.operators.changes import compare_rows
from filedocket.operators.keyed import lookup, union_by_name
from filedocket.operators.sizing import materialize_for_join
from filedocket.schemas import LISTING_COLUMNS
from filedocket.session import checkpoint, resolve_output_dir
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source


def snapshot_listing(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None
) -> DataFrame:
    """Write a snapshot of a feed's listing to the table ``output``, replacing the previous snapshot.

    A new table is initialized with the baseline, so readers find a snapshot even if the job is interrupted.
    That snapshot is removed once the listing replaces it. Later changes to the source do not affect a snapshot.
    """
    source = open_source(spark, location)
    listing = source.listing(feed)
    snapshot_table = Table(spark, resolve_output_dir(spark, output, "snapshot"))
    if not snapshot_table.exists():
        snapshot_table.replace(source.baseline(feed))
    return snapshot_table.replace(listing).read()


def advance_baseline(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None
) -> DataFrame:
    """Upsert the listing into the baseline table ``output``, so that only later changes count as new.

    A listed key's current rows replace its old ones, and rows for deleted files are retained. If the
    table does not exist yet, it starts from the feed's own baseline. Each row's ``outcome`` is
    ``kept``, ``updated`` (for an existing key) or ``inserted``.
    """
    source = open_source(spark, location)
    table = Table(spark, resolve_output_dir(spark, output, "baseline"))
    listing = source.listing(feed)
    baseline = (
        table.read().select(*LISTING_COLUMNS)
        if table.exists()
        else source.baseline(feed)
    )
    return table.replace(merge_baseline(listing, baseline)).read()


def merge_baseline(
    listing: DataFrame, baseline: DataFrame, *, compared: DataFrame | None = None
) -> DataFrame:
    """Return the merged baseline rows that :func:`advance_baseline` writes.

    Pass a materialized :func:`compare_rows` result for the two inputs as ``compared`` to avoid rereading them.
    """
    comparison = (
        checkpoint(compare_rows(listing, baseline)) if compared is None else compared
    )
    in_new, in_old = col("in_new"), col("in_old")
    # 1 = listing only, 0 = both, -1 = baseline only. A key with mixed signs is in both tables but has changed.
    diff_sign = in_new.cast("int") - in_old.cast("int")
    changed_keys = materialize_for_join(
        comparison.filter(isnotnull("file_key"))
        .groupBy("file_key")
        .agg((F.min(diff_sign) != F.max(diff_sign)).alias("key_in_both"))
        .filter("key_in_both")
    )
    outcome = (
        when(in_old, "kept").when(col("key_in_both"), "updated").otherwise("inserted")
    )
    # Most rows are in both tables and are always kept, so they skip the key lookup.
    return (
        union_by_name(
            [
                comparison.filter(in_new & in_old),
                lookup(comparison.filter(in_new != in_old), changed_keys, ["file_key"]),
            ]
        )
        .filter(in_new | isnull("key_in_both"))
        .select(*LISTING_COLUMNS, outcome.alias("outcome"))
    )


def snapshot_change_kinds(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Classify each key that differs from the baseline as added, modified or deleted."""
    source = open_source(spark, location)
    has_key = isnotnull("file_key")
    in_new = col("in_new")
    in_old = col("in_old")
    change_kind = (
        when(~bool_or(in_old), "added")
        .when(~bool_or(in_new), "deleted")
        .otherwise("modified")
    )
    return (
        compare_rows(
            source.listing(feed).filter(has_key), source.baseline(feed).filter(has_key)
        )
        .groupBy("file_key")
        .agg(
            change_kind.alias("change_kind"),
            count_if(~in_old).alias("rows_gained"),
            count_if(~in_new).alias("rows_lost"),
        )
        .filter(col("rows_gained") + col("rows_lost") > 0)
    )
