"""Build a feed's listing from object store metadata, without reading object contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, isnotnull, isnull, lit

from filedocket.functions.ordering import ascending, largest_first, latest_first
from filedocket.operators.keyed import first_per_group
from filedocket.session import resolve_output_dir, run_concurrently
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source
from filedocket.sources.object_store import (
    list_objects,
    objects_to_listing,
    parse_file_key,
)


def get_latest_objects(entries: DataFrame) -> DataFrame:
    """Deduplicate to the latest entry per key, breaking ties by largest size. Nulls sort last."""
    time_order = [isnull("last_modified"), latest_first("last_modified")]
    dedup_order = [*time_order, isnull("file_size"), largest_first("file_size")]
    tiebreak_columns = [
        name
        for name in entries.columns
        if name not in ("file_key", "last_modified", "file_size")
    ]
    return first_per_group(
        entries.filter(isnotnull("file_key")),
        ["file_key"],
        [*dedup_order, *ascending(*tiebreak_columns)],
    )


def list_store_inventory(
    spark: SparkSession, location: Location, *, output: str | None = None
) -> DataFrame:
    """Build the table ``output/listing`` from an inventory report keyed by ``<district>/<type>/.../<name>``.

    Each key is deduplicated to its latest write. Keys ending in a slash are directories and are ignored.
    Entries for any other key that lacks a district or a type are written to ``output/quarantine``. Keys
    are not trimmed, decoded or resolved.
    """
    output_dir = resolve_output_dir(spark, output, "inventory")
    entries = (
        open_source(spark, location).inventory().filter(~col("file_key").endswith("/"))
    )
    key_parts = parse_file_key()
    is_valid = ifnull(
        (key_parts["district"] != "") & (key_parts["file_type"] != ""), lit(False)
    )
    listing_table, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_dir}/listing").replace(
            objects_to_listing(
                get_latest_objects(entries.filter(is_valid).drop("entry_id"))
            )
        ),
        lambda: Table(spark, f"{output_dir}/quarantine").replace(
            entries.filter(~is_valid)
        ),
    )
    return listing_table.read()


def build_listing_from_store(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None,
) -> DataFrame:
    """Build the table ``output``, with one row per object, from all entries reported by a feed's store.

    Every key is listed with the timestamp and size of its latest write. Keys in this store have the form
    ``<district>/.../<name>`` and do not encode the file type, so the type comes from that write's entry.
    The district and file name also come from that entry, and are parsed from the key when null.
    """
    key_parts = parse_file_key()
    listing = get_latest_objects(
        open_source(spark, location).listing(feed)
    ).withColumns(
        {name: ifnull(name, key_parts[name]) for name in ("district", "file_name")}
    )
    return (
        Table(spark, resolve_output_dir(spark, output, "listing"))
        .replace(listing)
        .read()
    )


def list_store(
    spark: SparkSession,
    location: str,
    *,
    district_level: int = 1,
    type_level: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Build the listing table ``output`` by recursively listing a store that has no inventory report.

    Here ``location`` is the root of the store. By default, keys are assumed to have the form
    ``<district>/<file_type>/.../<file_name>``.
    """
    listing = objects_to_listing(
        list_objects(spark, location), district_level, type_level
    )
    return (
        Table(spark, resolve_output_dir(spark, output, "listing"))
        .replace(listing)
        .read()
    )
