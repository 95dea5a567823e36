"""Streaming jobs that track upload sessions and overdue markers per district."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from filedocket.functions.files import is_data_file, is_marker, is_put
from filedocket.functions.times import period_index
from filedocket.operators.keyed import union_by_name
from filedocket.operators.markers import get_boundary_markers, with_timely_marker_flag
from filedocket.schemas import nullable_schema
from filedocket.session import checkpoint, resolve_output_dir, run_concurrently
from filedocket.sinks.table import KeyedTable, Table
from filedocket.streaming.increments import (
    AVAILABLE_NOW,
    StreamingTableSource,
    Pace,
    deduplicate_stream,
    run_foreach_batch,
)

_MARKER_SCHEMA = nullable_schema(
    district=StringType(), file_type=StringType(), last_modified=TimestampNTZType()
)
_ALERT_SCHEMA = nullable_schema(
    event_id=LongType(),
    district=StringType(),
    file_type=StringType(),
    file_key=StringType(),
    event_time=TimestampNTZType(),
    due_at=TimestampNTZType(),
)


def stream_marker_timeouts(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "archive",
    wait_hours: int = 168,
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Maintain an alert in ``output/alerts`` for each uploaded data file whose marker is overdue.

    The marker is due ``wait_hours`` after the upload, measured against the maximum event time seen.
    A late-arriving marker whose event time meets the deadline retracts the alert.
    """
    timeout = timedelta(hours=wait_hours)
    output_dir = resolve_output_dir(spark, output, "timeouts")
    markers_table = KeyedTable(
        spark, f"{output_dir}/markers", _MARKER_SCHEMA, _MARKER_SCHEMA.names
    )
    pending_table = Table(spark, f"{output_dir}/not-yet-due", _ALERT_SCHEMA)
    alerts_table = KeyedTable(
        spark, f"{output_dir}/alerts", _ALERT_SCHEMA, ["district", "event_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_event_time = lit(
            pending_table.contents(before=batch_id).notes.get("clock")
        ).cast("timestamp_ntz")
        max_event_time = batch_df.select(
            greatest(F.max("event_time"), previous_max_event_time).cast("string")
        ).first()[0]
        puts = batch_df.filter(is_put() & isnotnull("district")).withColumns(
            {
                "last_modified": col("event_time"),
                "due_at": col("event_time") + lit(timeout),
            }
        )
        existing_markers = markers_table.read(
            before=batch_id, among=puts.select("district")
        )
        existing_alerts = alerts_table.read(
            before=batch_id, among=puts.select("district")
        )
        candidate_markers = existing_markers.unionByName(
            puts.select(*_MARKER_SCHEMA.names)
        )

        uploads = union_by_name(
            [
                existing_alerts,
                pending_table.read(before=batch_id),
                puts.filter(is_data_file()).select(*_ALERT_SCHEMA.names),
            ]
        )
        unmatched_uploads = checkpoint(
            with_timely_marker_flag(
                uploads.withColumn("last_modified", col("event_time")),
                candidate_markers,
                timeout,
            )
            .filter(~col("answered"))
            .select(*_ALERT_SCHEMA.names)
            .distinct()
        )
        is_overdue = col("due_at") < lit(max_event_time).cast("timestamp_ntz")
        run_concurrently(
            spark,
            lambda: markers_table.rewrite(
                existing_markers,
                get_boundary_markers(candidate_markers, timeout),
                batch_id,
            ),
            lambda: pending_table.replace(
                unmatched_uploads.filter(~is_overdue),
                batch_id,
                {"clock": max_event_time},
            ),
            lambda: alerts_table.rewrite(
                existing_alerts, unmatched_uploads.filter(is_overdue), batch_id
            ),
        )

    events = StreamingTableSource(spark, location, pace).events(feed)
    run_foreach_batch(
        events.drop("queued_at", "file_name", "file_size", "copied_from"),
        process_batch,
        output_dir,
        pace,
    )
    return alerts_table.read()


def stream_upload_sessions(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "archive",
    pause_minutes: int = 30,
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each district's uploads into ``output/sessions``, flagging sessions closed by a marker.

    An inactivity gap of more than ``pause_minutes`` ends a session. A late-arriving put may extend
    a session or merge two, regardless of their age.
    """
    session_gap = timedelta(minutes=pause_minutes)
    events = StreamingTableSource(spark, location, pace).events(feed)
    puts = events.filter(is_put() & isnotnull("district")).select(
        "event_id", "event_time", "district", "file_type"
    )
    output_dir = resolve_output_dir(spark, output, "sessions")
    schema = _with_closed_by_marker(_preaggregate_puts(puts, session_gap)).schema
    sessions_table = KeyedTable(
        spark, f"{output_dir}/sessions", schema, ["district", "session_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_sessions = sessions_table.read(
            before=batch_id, among=batch_df.select("district")
        )
        sessions_table.rewrite(
            existing_sessions,
            _with_closed_by_marker(
                _merge_sessions(
                    union_by_name(
                        [existing_sessions, _preaggregate_puts(batch_df, session_gap)]
                    ),
                    session_gap,
                )
            ),
            batch_id,
        )

    run_foreach_batch(deduplicate_stream(puts), process_batch, output_dir, pace)
    return sessions_table.read().drop("last_data_at", "last_marker_at")


def _with_closed_by_marker(sessions: DataFrame) -> DataFrame:
    """Add ``closed_by_marker``: whether a session has a marker that is strictly later than all its data files."""
    marker_is_last = isnull("last_data_at") | (
        col("last_marker_at") > col("last_data_at")
    )
    return sessions.withColumn(
        "closed_by_marker", isnotnull("last_marker_at") & marker_is_last
    )


def _preaggregate_puts(puts: DataFrame, session_gap: timedelta) -> DataFrame:
    """Aggregate each district's puts into tumbling windows of length ``session_gap``.

    Puts in the same window always belong to the same session. This limits each district to one row
    per window, regardless of its upload volume.
    """
    event_time = col("event_time")
    return (
        puts.groupBy("district", period_index(event_time, session_gap).alias("period"))
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            count("*").alias("uploads"),
            count_if(is_data_file()).alias("data_files"),
            F.max(when(is_data_file(), event_time)).alias("last_data_at"),
            F.max(when(is_marker(), event_time)).alias("last_marker_at"),
        )
        .drop("period")
    )


def _merge_sessions(partial_sessions: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge each district's partial sessions that are at most ``session_gap`` apart."""
    district_window = Window.partitionBy("district").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        district_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_max_end.isNull() | (
        col("session_start") > previous_max_end + lit(session_gap)
    )
    return (
        partial_sessions.withColumn(
            "opens_at", when(is_new_session, col("session_start"))
        )
        .withColumn("session_start", F.max("opens_at").over(district_window))
        .groupBy("district", "session_start")
        .agg(
            *[F.sum(name).alias(name) for name in ("uploads", "data_files")],
            *[
                F.max(name).alias(name)
                for name in ("session_end", "last_data_at", "last_marker_at")
            ],
        )
    )
