"""Track an object store's contents from its put and delete notifications.

A key's events are ordered by ``event_time`` and then ``event_id``, never by arrival order.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from filedocket.functions.files import is_put_or_delete, is_put
from filedocket.functions.ordering import ascending, largest_first, latest_first
from filedocket.operators.keyed import first_per_group, lookup, union_by_name
from filedocket.operators.running import min_aggregate, with_running_aggregates, total
from filedocket.schemas import LISTING_COLUMNS
from filedocket.session import checkpoint, resolve_output_dir
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source


def apply_events(baseline: DataFrame, events: DataFrame) -> DataFrame:
    """Apply ``events`` to ``baseline`` and return the resulting listing, with one row per key.

    A key's latest put or delete takes precedence, regardless of the baseline timestamp. A key with neither
    keeps its latest baseline row. ``origin`` indicates whether the row came from an event or the baseline.
    """
    changes = events.filter(is_put_or_delete()).withColumnRenamed(
        "event_time", "last_modified"
    )
    candidates = union_by_name(
        [
            baseline.filter(isnotnull("file_key")),
            changes.select(*LISTING_COLUMNS, "event_id", is_put().alias("is_put")),
        ]
    )
    from_baseline = isnull("is_put")
    precedence = [
        from_baseline,
        isnull("last_modified"),
        latest_first("last_modified"),
        largest_first("event_id"),
        isnull("file_size"),
        largest_first("file_size"),
        *ascending("district", "file_type", "file_name"),
    ]
    return (
        first_per_group(candidates, ["file_key"], precedence)
        .filter(from_baseline | col("is_put"))
        .select(
            *LISTING_COLUMNS,
            when(from_baseline, "baseline").otherwise("event").alias("origin")
        )
    )


def apply_store_events(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None
) -> DataFrame:
    """Apply the notifications to the baseline and write one row per key to the table ``output``."""
    source = open_source(spark, location)
    merged = apply_events(source.baseline(feed), source.events(feed))
    return (
        Table(spark, resolve_output_dir(spark, output, "listing"))
        .replace(merged)
        .read()
    )


def missed_notifications(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Find keys where the notifications and the listing disagree, to assess if notifications alone suffice.

    The ``finding`` is ``missed_put`` for a key only in the listing, and ``missed_delete`` for a key only
    in the replayed state. Otherwise it is ``other_version``, unless one of the key's latest listed rows
    matches the replayed row on all columns. A notification with a null size matches any size.
    """
    source = open_source(spark, location)
    listed = source.listing(feed).filter(isnotnull("file_key"))
    replayed = checkpoint(apply_events(source.baseline(feed), source.events(feed)))
    expected = replayed.select("file_key", struct("*").alias("expected"))
    column_matches = {
        name: col(name).eqNullSafe(col("expected")[name]) for name in LISTING_COLUMNS
    }
    column_matches["file_size"] |= isnull("expected.file_size") & col(
        "expected.origin"
    ).eqNullSafe("event")
    listed_version = struct(
        "last_modified", reduce(operator.and_, column_matches.values()).alias("agrees")
    )
    latest_versions = (
        union_by_name(
            [
                lookup(listed, expected, ["file_key"]).select(
                    "file_key", listed_version.alias("listed")
                ),
                replayed.select("file_key", struct("last_modified").alias("replayed")),
            ]
        )
        .groupBy("file_key")
        .agg(F.max("listed").alias("listed"), F.max("replayed").alias("replayed"))
    )
    finding = (
        when(isnull("replayed"), "missed_put")
        .when(isnull("listed"), "missed_delete")
        .when(~col("listed.agrees"), "other_version")
    )
    return latest_versions.filter(isnotnull(finding)).select(
        "file_key",
        finding.alias("finding"),
        col("listed.last_modified").alias("listed_at"),
        col("replayed.last_modified").alias("replayed_at"),
    )


def file_version_history(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None
) -> DataFrame:
    """Write the validity interval of each file version (SCD Type 2) to the table ``output``.

    Every put opens a version, and the key's next put or delete closes it, as recorded in ``ended_by``.
    The current version has a null ``valid_to``.
    """
    events = open_source(spark, location).events(feed).filter(is_put_or_delete())
    sequenced_events = with_running_aggregates(
        events.select(
            "file_key", "event_time", "event_id", "event_kind", "file_size"
        ).distinct(),
        ["file_key"],
        [col("event_time"), col("event_id")],
        before={"earlier_puts": total(is_put().cast("int"))},
        after={
            "next_event": min_aggregate(struct("event_time", "event_id", "event_kind"))
        },
    )
    versions = sequenced_events.filter(is_put()).select(
        "file_key",
        (col("earlier_puts") + 1).alias("version_no"),
        "event_id",
        "file_size",
        col("event_time").alias("valid_from"),
        col("next_event.event_time").alias("valid_to"),
        col("next_event.event_kind").alias("ended_by"),
    )
    return (
        Table(spark, resolve_output_dir(spark, output, "versions"))
        .replace(versions)
        .read()
    )
