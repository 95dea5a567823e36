"""Read the input tables as streams and pass each micro-batch to a job."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from filedocket.operators.keyed import semi_join
from filedocket.operators.sizing import (
    is_too_large_for_lookup,
    is_broadcastable,
    shuffle_partitions,
)
from filedocket.schemas import nullable_schema
from filedocket.session import materialize, scratch_scope
from filedocket.sinks.folder import Folder
from filedocket.sinks.table import KeyedTable
from filedocket.sources import ParquetSource

logger = logging.getLogger(__name__)

_PROGRESS = "progress"
_STREAM_ID_KEY = "_stream_id"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        every_seconds: Trigger interval for a long-running job. By default the job processes the files
            available at startup and then stops.
        max_bytes: Maximum input bytes per table in one micro-batch.
        max_files: Maximum input files per table in one micro-batch. Replaces ``max_bytes`` if set.
    """

    every_seconds: int | None = None
    max_bytes: int = 256 * 2**30
    max_files: int | None = None


AVAILABLE_NOW = Pace()


class StreamingTableSource(ParquetSource):
    """Read the tables in a Parquet directory as append-only file streams."""

    def __init__(self, spark: SparkSession, folder: str, pace: Pace) -> None:
        super().__init__(spark, folder)
        rate_limit = (
            {"maxFilesPerTrigger": pace.max_files}
            if pace.max_files
            else {"maxBytesPerTrigger": pace.max_bytes}
        )
        # By default Spark would skip a file that is moved in over a week after it was written.
        self._options = {**rate_limit, "maxFileAge": "100000d"}

    def _read(self, name: str, schema: StructType, *, exact: bool = False) -> DataFrame:
        # A streaming read fills missing columns with nulls, so validate the existing files first.
        try:
            super()._read(name, schema, exact=exact)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # A glob pattern lets the path be either a single file or a directory.
        path_glob = f"{self.folder}/{{{self.naming.table(name)}.parquet}}"
        physical_schema = nullable_schema(
            **{self.naming.column(name, field.name): field.dataType for field in schema}
        )
        return (
            self.spark.readStream.schema(physical_schema)
            .options(**self._options)
            .parquet(path_glob)
            .toDF(*schema.names)
        )


def run_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    pace: Pace,
    *,
    stateless: bool = False,
) -> None:
    """Call ``handler`` with each micro-batch of ``stream_df`` and its ID, checkpointing under ``output_dir``.

    After a restart, the last micro-batch may be replayed with the same ID. Handlers stay idempotent by
    reading their tables as of before that ID and writing with the ID as the version.

    If the checkpoint is lost, batch IDs would restart and new rows would be mistaken for replays. The
    directory therefore records the ID of the stream that wrote to it and rejects any other stream.

    Set ``stateless`` if the stream only reads and filters files. Large micro-batches are then not
    materialized, since a copy would be no cheaper to read than the source files.
    """
    spark = stream_df.sparkSession
    directory = Folder(spark, output_dir)
    if directory.has(_STREAM_ID_KEY) and directory.read_text(
        _STREAM_ID_KEY
    ) != _read_stream_id(directory):
        raise RuntimeError(
            f"the tables in {output_dir} were written by a stream whose progress is lost; use a new folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        logger.info("taking in increment %d for %s", batch_id, output_dir)
        if not directory.has(_STREAM_ID_KEY):
            directory.create_text(_STREAM_ID_KEY, _read_stream_id(directory))
        with scratch_scope(spark):
            if stateless and is_too_large_for_lookup(batch_df):
                # The batch may be shuffled with a full table, so double the partitions to keep task size stable.
                # This setting only affects the stream's own session.
                batch_df.sparkSession.conf.set(
                    _INITIAL_PARTITIONS_SETTING, 2 * shuffle_partitions(stream_df)
                )
                handler(batch_df, batch_id)
            else:
                # Materialize the batch so that stateful operators run only once, however often it is read.
                # This also moves it to the job's session, as a stateful stream's session has AQE disabled.
                handler(materialize(batch_df, spark), batch_id)

    trigger = (
        {"processingTime": f"{pace.every_seconds} seconds"}
        if pace.every_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{output_dir}/{_PROGRESS}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them map-side. A row is new if it has been seen at only one micro-batch timestamp.
    """
    return (
        stream_df.withColumn("_increment_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_increment_at") == F.max("_increment_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def build_static_lookup(
    static_df: DataFrame, path: str, *, exact: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that looks up the rows of a micro-batch in a static table.

    A large table is copied to a keyed table at ``path`` to avoid a full scan per micro-batch. The copy is
    rebuilt only when a run detects that the source files have changed.

    With ``exact=False``, the result may include non-matching rows. A large micro-batch then gets the full
    table, which it would have to scan anyway, and the copy is deferred until the first smaller batch.
    """
    if not exact:
        get_exact_lookup = cache(lambda: build_static_lookup(static_df, path))
        return lambda batch_df: (
            static_df
            if is_too_large_for_lookup(batch_df)
            else get_exact_lookup()(batch_df)
        )
    if is_broadcastable(static_df):
        return lambda batch_df: semi_join(static_df, batch_df)
    lookup_table = KeyedTable(
        static_df.sparkSession,
        path,
        static_df.schema,
        static_df.columns,
        found_by=static_df.columns,
    )
    files = sorted(static_df.inputFiles())
    source = Folder(static_df.sparkSession, next(iter(files), path))
    fingerprint = hashlib.sha256(
        repr([(file, source.modified_at(unquote(file))) for file in files]).encode()
    ).hexdigest()
    if lookup_table.notes().get("files") != fingerprint:
        lookup_table.replace(static_df.distinct(), {"files": fingerprint})
    return lambda batch_df: lookup_table.read(among=batch_df)


def _read_stream_id(directory: Folder) -> str | None:
    """Return the ID of the stream checkpointed in ``directory``, or None if no micro-batch has started."""
    has_started = any(
        name.isdigit() for name in directory.names(f"{_PROGRESS}/offsets")
    ) and directory.has(f"{_PROGRESS}/metadata")
    return (
        json.loads(directory.read_text(f"{_PROGRESS}/metadata"))["id"]
        if has_started
        else None
    )
