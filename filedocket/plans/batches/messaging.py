"""Serialize batches as messages for the loaders, and deserialize them on the loader side."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from filedocket.functions.ordering import work_list_order
from filedocket.operators.batching import (
    ALL_DATASETS,
    cut_batches,
    aggregate_batches,
    message_number,
    checkpoint_work_lists,
    build_work_lists,
)
from filedocket.operators.text_table import render_text_tables
from filedocket.plans.selection.pending import build_feed_manifest
from filedocket.rules import DEFAULT_RULES, Rules
from filedocket.schemas import LISTING_COLUMNS, MANIFEST_COLUMNS, MANIFEST_HEADERS
from filedocket.session import checkpoint, resolve_output_dir
from filedocket.sinks.messages import (
    to_json_message,
    open_message_table,
    parse_listing_messages,
)
from filedocket.sources import Location, open_source


def work_batches(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    selector: str = ALL_DATASETS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split a feed's pending files, in district order, into one message per loader.

    ``payload`` is the batch as an aligned text table, and ``message`` is a JSON object that maps the
    batch name to the payload. ``selector`` matches the datasets it names, or both if it contains ``all``.
    """
    manifest = build_feed_manifest(open_source(spark, location), feed, rules)
    work_lists, list_lengths = checkpoint_work_lists(
        build_work_lists(manifest, selector)
    )
    batched_files = cut_batches(work_lists, [col("district")], rules.batch_size)
    return render_text_tables(
        batched_files, dict(zip(MANIFEST_COLUMNS, MANIFEST_HEADERS, strict=True))
    ).select(
        "batch_name",
        message_number(list_lengths, rules.batch_size).alias("message_no"),
        "file_count",
        "payload",
        to_json_message("batch_name", "payload").alias("message"),
    )


def read_batch_messages(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "import",
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Round-trip all of a feed's data rows through JSON messages and return the rows a loader would parse.

    Unlike a text table, these messages are lossless: nulls and empty strings remain distinct, and
    timestamps keep microsecond precision. Duplicate rows are preserved.
    """
    work_lists = build_work_lists(open_source(spark, location).listing(feed))
    # A unique ID, made stable by the checkpoint, lets heavily duplicated rows be spread across tasks.
    rows_with_id = checkpoint(
        work_lists.withColumn("copy", monotonically_increasing_id())
    )
    batched_files = cut_batches(
        rows_with_id, [*work_list_order(), col("copy")], rules.batch_size
    )
    batches = aggregate_batches(batched_files, struct(*LISTING_COLUMNS), "files")
    message_table = open_message_table(
        spark, resolve_output_dir(spark, output, "messages")
    )
    message_table.replace(
        batches.select(to_json_message("batch_name", "files").alias("value"))
    )
    return parse_listing_messages(message_table.read())
