"""Serialize and parse the newline-delimited JSON messages that deliver batches to loaders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    forall,
    from_json,
    lit,
    map_keys,
    map_values,
    posexplode,
    raise_error,
    size,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from filedocket.schemas import LISTING_SCHEMA, LISTING_COLUMNS
from filedocket.sinks.table import Table

LISTING_MESSAGE_SCHEMA = MapType(StringType(), ArrayType(LISTING_SCHEMA))

# Spark's defaults would truncate timestamps to milliseconds and omit null fields.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def to_json_message(batch_name: Column | str, payload: Column | str) -> Column:
    """Serialize a batch as a JSON object that maps its name to its payload."""
    return to_json(create_map(batch_name, payload), _JSON_OPTIONS)


def open_message_table(spark: SparkSession, path: str) -> Table:
    """Open a table of messages. Its only column, ``value``, holds each message's text."""
    return Table(spark, path, file_format="text")


def parse_listing_messages(messages_df: DataFrame) -> DataFrame:
    """Parse listing messages into ``batch_name``, ``slot`` and the typed listing columns.

    Each message must contain exactly one non-empty batch whose rows have exactly the listing's fields,
    each parseable as its type. Otherwise the job fails and reports the message. A loader that skipped
    a malformed message, or read a misspelled field as null, would silently drop files.
    """
    json_text = col("value")
    typed_message = from_json(json_text, LISTING_MESSAGE_SCHEMA, {"mode": "FAILFAST"})
    raw_batches = map_values(
        from_json(json_text, "map<string, array<map<string, string>>>")
    )
    expected_fields = lit(sorted(LISTING_COLUMNS))

    def is_valid_batch(rows: Column) -> Column:
        return (size(rows) > 0) & forall(
            rows, lambda row: sort_array(map_keys(row)) == expected_fields
        )

    validated = when(
        transform(raw_batches, is_valid_batch) == array(lit(True)), typed_message
    ).otherwise(raise_error(concat(lit("not a batch message: "), json_text)))
    return (
        messages_df.select(explode(validated).alias("batch_name", "files"))
        .select("batch_name", posexplode("files").alias("slot", "file"))
        .select("batch_name", "slot", "file.*")
    )
