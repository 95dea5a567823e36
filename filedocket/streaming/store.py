"""Streaming jobs that maintain an object store's file listing and upload metrics from its event notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when, zeroifnull

from filedocket.functions.files import is_put_or_delete, is_put
from filedocket.functions.times import hour_start
from filedocket.schemas import EVENTS_SCHEMA
from filedocket.session import resolve_output_dir, run_concurrently
from filedocket.sinks.table import KeyedTable, Table
from filedocket.streaming.increments import (
    AVAILABLE_NOW,
    StreamingTableSource,
    Pace,
    deduplicate_stream,
    run_foreach_batch,
)

_HOURLY_GROUP_KEYS = ["window_start", "file_type"]
_HOURLY_METRIC_COLUMNS = ["uploads", "total_bytes", "late_uploads"]


def stream_listing_upsert(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "archive",
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Upsert each key's latest put or delete, by ``event_time`` and then ``event_id``, into ``output/files``.

    A deleted key is kept as a tombstone (``is_deleted``), so an older put that arrives late cannot restore it.
    """
    events = (
        StreamingTableSource(spark, location, pace)
        .events(feed)
        .filter(is_put_or_delete())
    )
    event_struct = struct(
        "event_id",
        "event_time",
        "district",
        "file_type",
        "file_name",
        "file_size",
        (~is_put()).alias("is_deleted"),
    )
    latest_events = (
        events.groupBy("file_key")
        .agg(max_by(event_struct, struct("event_time", "event_id")).alias("last"))
        .select("file_key", "last.*")
    )
    output_dir = resolve_output_dir(spark, output, "store")
    files_table = KeyedTable(
        spark, f"{output_dir}/files", latest_events.schema, ["file_key"]
    )
    run_foreach_batch(latest_events, files_table.upsert, output_dir, pace)
    return files_table.read()


def stream_upload_counts(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "archive",
    late_after_hours: int = 24,
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain upload counts and total bytes per hour and file type in ``output/hours``.

    A put queued more than ``late_after_hours`` after its event time counts only toward
    ``late_uploads`` and is written to ``output/late``. Redelivered puts are deduplicated.
    """
    puts = deduplicate_stream(
        StreamingTableSource(spark, location, pace).events(feed).filter(is_put())
    )
    is_late = col("queued_at") > col("event_time") + lit(
        timedelta(hours=late_after_hours)
    )

    def aggregate_hourly(events: DataFrame) -> DataFrame:
        return events.groupBy(
            hour_start("event_time").alias("window_start"), "file_type"
        ).agg(
            count_if(~is_late).alias("uploads"),
            zeroifnull(F.sum(when(~is_late, col("file_size")))).alias("total_bytes"),
            count_if(is_late).alias("late_uploads"),
        )

    output_dir = resolve_output_dir(spark, output, "upload-counts")
    hourly_table = KeyedTable(
        spark, f"{output_dir}/hours", aggregate_hourly(puts).schema, _HOURLY_GROUP_KEYS
    )
    late_events_table = Table(spark, f"{output_dir}/late", EVENTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = aggregate_hourly(batch_df)
        existing_totals = hourly_table.read(
            before=batch_id, among=batch_totals.select(*_HOURLY_GROUP_KEYS)
        )
        totals = (
            existing_totals.unionByName(batch_totals)
            .groupBy(*_HOURLY_GROUP_KEYS)
            .agg(*[F.sum(name).alias(name) for name in _HOURLY_METRIC_COLUMNS])
        )
        run_concurrently(
            spark,
            lambda: hourly_table.upsert(totals, batch_id),
            lambda: late_events_table.append(batch_df.filter(is_late), batch_id),
        )

    run_foreach_batch(puts, process_batch, output_dir, pace)
    return hourly_table.read()
