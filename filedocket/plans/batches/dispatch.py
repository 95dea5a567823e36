"""Write a backlog's batches to an outbox, with support for resuming after a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, IntegerType, StringType

from filedocket.operators.batching import (
    cut_batches,
    aggregate_batches,
    get_dataset_keys,
    message_number,
    checkpoint_work_lists,
)
from filedocket.operators.selection import exclude_loaded
from filedocket.rules import DEFAULT_RULES, Rules
from filedocket.schemas import nullable_schema
from filedocket.session import resolve_output_dir
from filedocket.sinks.outbox import Outbox
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source

MESSAGE_SCHEMA = nullable_schema(
    batch_name=StringType(), file_keys=ArrayType(StringType()), attempt=IntegerType()
)


class Dispatch:
    """A resumable dispatch of one backlog, with all state stored in one directory.

    ``plan`` holds the batches to send and is persisted before the first is sent. If it were recomputed
    on restart, files loaded in the meantime would shift the remaining files into batches already sent.
    ``outbox`` holds one JSON message per batch sent, and is always a prefix of the plan.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.plan = Table(spark, f"{path}/plan")
        self.outbox = Outbox(spark, path, MESSAGE_SCHEMA)

    def prepare(
        self, listing: DataFrame, loaded_keys: DataFrame, batch_size: int
    ) -> "Dispatch":
        """Batch the unloaded keys in key order and persist the plan, unless it already exists."""
        if not self.plan.exists():
            work_lists, list_lengths = checkpoint_work_lists(
                exclude_loaded(get_dataset_keys(listing), loaded_keys).distinct()
            )
            batched_files = cut_batches(work_lists, [col("file_key")], batch_size)
            batches = aggregate_batches(batched_files, col("file_key"), "file_keys")
            message_no = message_number(list_lengths, batch_size)
            self.plan.replace(
                batches.select(
                    message_no.alias("message_no"), "batch_name", "file_keys"
                )
            )
        return self

    def send(self, up_to: int | None = None) -> None:
        """Write unsent batches to the outbox as one attempt, limited to the plan's first ``up_to`` if given."""
        plan = self.plan.read()
        planned_count = plan.count()
        sent_count = self.outbox.notes().get("batches", 0)
        if sent_count == planned_count:
            return
        target_count = (
            planned_count
            if up_to is None
            else max(sent_count, min(up_to, planned_count))
        )
        attempt = lit(self.outbox.deliveries() + 1).alias("attempt")
        batches_to_send = plan.filter(
            col("message_no").between(sent_count, target_count - 1)
        )
        self.outbox.deliver(
            batches_to_send.select("batch_name", "file_keys", attempt),
            {"batches": target_count},
        )


def dispatch_backlog(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "import",
    up_to: int | None = None,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Start or resume sending all of a feed's unloaded keys in batches, and return the outbox.

    If ``up_to`` is given, the attempt stops once the outbox holds that many batches.
    """
    source = open_source(spark, location)
    dispatch = Dispatch(spark, resolve_output_dir(spark, output, "dispatch"))
    dispatch.prepare(
        source.listing(feed), source.loaded_keys(feed), rules.batch_size
    ).send(up_to)
    return dispatch.outbox.read()


def resume_batch_dispatch(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "import",
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Send half of a feed's backlog batches, then simulate a restart and send the rest.

    The second attempt recovers all of its state from the output directory. Returns the outbox, in
    which each batch records the ``attempt`` that wrote it.
    """
    source = open_source(spark, location)
    output_dir = resolve_output_dir(spark, output, "dispatch")
    initial_dispatch = Dispatch(spark, output_dir).prepare(
        source.listing(feed), source.loaded_keys(feed), rules.batch_size
    )
    initial_dispatch.send(up_to=initial_dispatch.plan.read().count() // 2)

    resumed_dispatch = Dispatch(spark, output_dir)
    resumed_dispatch.send()
    return resumed_dispatch.outbox.read()
