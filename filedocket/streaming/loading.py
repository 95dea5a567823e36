"""Dispatch incoming files to loaders and measure load latency."""

from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size
from pyspark.sql.types import ArrayType, StringType

from filedocket.functions.files import is_data_file
from filedocket.functions.mappings import translate
from filedocket.functions.times import interval_to_seconds
from filedocket.operators.batching import (
    cut_batches,
    aggregate_batches,
    count_by_dataset,
    get_dataset_keys,
)
from filedocket.operators.keyed import union_by_name
from filedocket.operators.selection import exclude_loaded
from filedocket.rules import DATASETS, DEFAULT_RULES, Rules
from filedocket.schemas import create_literal_df, nullable_schema
from filedocket.session import checkpoint, resolve_output_dir
from filedocket.sinks.outbox import Outbox
from filedocket.sinks.table import KeyedTable
from filedocket.sources import ParquetSource
from filedocket.streaming.increments import (
    AVAILABLE_NOW,
    StreamingTableSource,
    Pace,
    deduplicate_stream,
    build_static_lookup,
    run_foreach_batch,
)

BATCH_MESSAGE_SCHEMA = nullable_schema(
    dataset=StringType(), batch_name=StringType(), file_keys=ArrayType(StringType())
)


@dataclass(frozen=True)
class _OutboxState:
    """The last processed micro-batch ID, plus the sent batch count and buffered keys for each dataset."""

    increment: int = -1
    batches: dict[str, int] = field(default_factory=lambda: dict.fromkeys(DATASETS, 0))
    left_over: dict[str, list[str]] = field(default_factory=dict)


class BatchOutbox:
    """An outbox that groups incoming keys into one JSON message per full batch.

    The remaining keys, less than one batch per dataset, are buffered and committed atomically with the
    messages, so the two stay consistent if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, output_dir: str, batch_size: int) -> None:
        self.messages = Outbox(spark, output_dir, BATCH_MESSAGE_SCHEMA)
        self._spark = spark
        self._batch_size = batch_size

    def add(self, keys_df: DataFrame, micro_batch_id: int) -> None:
        """Add a micro-batch's new ``dataset`` and ``file_key`` rows. Replaying the last micro-batch is a no-op."""
        state = self._progress()
        if micro_batch_id == state.increment:
            return
        if micro_batch_id != state.increment + 1:
            raise RuntimeError(
                f"the outbox ends with increment {state.increment} and cannot take {micro_batch_id}"
            )
        buffered_rows = [
            (dataset, key, False)
            for dataset, keys in state.left_over.items()
            for key in keys
        ]
        unsent_df = checkpoint(
            create_literal_df(
                self._spark,
                buffered_rows,
                "dataset string, file_key string, is_new boolean",
            ).unionByName(keys_df.withColumn("is_new", lit(True)))
        )
        first_index = translate(col("dataset"), state.batches)
        assigned_df = cut_batches(
            unsent_df, [col("is_new"), col("file_key")], self._batch_size, first_index
        )
        batches_df = checkpoint(
            aggregate_batches(assigned_df, col("file_key"), "file_keys").select(
                *BATCH_MESSAGE_SCHEMA.names
            )
        )

        is_full = size("file_keys") == self._batch_size
        full_batch_counts = count_by_dataset(batches_df.filter(is_full))
        sent_counts = {
            dataset: state.batches[dataset] + full_batch_counts[dataset]
            for dataset in DATASETS
        }
        remaining_keys = {
            batch.dataset: batch.file_keys
            for batch in batches_df.filter(~is_full).collect()
        }
        self.messages.deliver(
            batches_df.filter(is_full),
            asdict(_OutboxState(micro_batch_id, sent_counts, remaining_keys)),
        )

    def flush(self) -> None:
        """Send the buffered keys as one partial batch per dataset."""
        state = self._progress()
        if not state.left_over:
            return
        partial_batches = [
            (dataset, f"{dataset}_{state.batches[dataset]}", keys)
            for dataset, keys in state.left_over.items()
        ]
        sent_counts = {
            dataset: count + (dataset in state.left_over)
            for dataset, count in state.batches.items()
        }
        metadata = asdict(replace(state, batches=sent_counts, left_over={}))
        self.messages.deliver(
            create_literal_df(self._spark, partial_batches, BATCH_MESSAGE_SCHEMA),
            metadata,
        )

    def sent_keys(self) -> DataFrame:
        """Return one row per sent key."""
        return self.messages.read().select(
            "dataset", explode("file_keys").alias("file_key"), "batch_name"
        )

    def _progress(self) -> _OutboxState:
        return _OutboxState(**self.messages.notes())


def stream_work_batches(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "review",
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Group unloaded data files into named batches as they arrive and write them to ``output/outbox``.

    A batch is written once it is full and is then immutable. The remaining keys are buffered until the
    next run or ``finish_work_batches``. Returns all sent keys.
    """
    output_dir = resolve_output_dir(spark, output, "batches")
    lookup_loaded_keys = build_static_lookup(
        ParquetSource(spark, location).loaded_keys(feed), f"{output_dir}/loaded"
    )
    outbox = BatchOutbox(spark, output_dir, rules.batch_size)

    def process_batch(keys_df: DataFrame, micro_batch_id: int) -> None:
        outbox.add(
            exclude_loaded(keys_df, lookup_loaded_keys(keys_df.select("file_key"))),
            micro_batch_id,
        )

    run_foreach_batch(
        deduplicate_stream(
            get_dataset_keys(StreamingTableSource(spark, location, pace).listing(feed))
        ),
        process_batch,
        output_dir,
        pace,
    )
    return outbox.sent_keys()


def finish_work_batches(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "review",
    rules: Rules = DEFAULT_RULES,
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Finalize ``stream_work_batches``: process the backlog, then flush a final partial batch per dataset."""
    output_dir = resolve_output_dir(spark, output, "batches")
    stream_work_batches(
        spark,
        location,
        feed=feed,
        rules=rules,
        pace=replace(pace, every_seconds=None),
        output=output_dir,
    )
    outbox = BatchOutbox(spark, output_dir, rules.batch_size)
    outbox.flush()
    return outbox.sent_keys()


def stream_load_latency(
    spark: SparkSession,
    location: str,
    *,
    feed: str = "import",
    pace: Pace = AVAILABLE_NOW,
    output: str | None = None,
) -> DataFrame:
    """Upsert the seconds between each key's first upload and first load into ``output/latencies``.

    Uploads and loads may arrive in any order. A late record with an earlier timestamp updates the row.
    """
    source = StreamingTableSource(spark, location, pace)
    uploads_df = (
        source.listing(feed).filter(is_data_file()).select("file_key", "last_modified")
    )
    latencies_df = (
        union_by_name([uploads_df.dropna(), source.loads(feed, ["loaded_at"]).dropna()])
        .groupBy("file_key")
        .agg(
            F.min("last_modified").alias("uploaded_at"),
            F.min("loaded_at").alias("loaded_at"),
        )
        .dropna()
        .withColumn(
            "latency_seconds",
            interval_to_seconds(col("loaded_at") - col("uploaded_at")),
        )
    )
    output_dir = resolve_output_dir(spark, output, "latency")
    table = KeyedTable(
        spark, f"{output_dir}/latencies", latencies_df.schema, ["file_key"]
    )
    run_foreach_batch(latencies_df, table.upsert, output_dir, pace)
    return table.read()
