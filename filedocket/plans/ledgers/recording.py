"""Record loaded files in the ledgers, and union the ledgers for lookups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    ifnull,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    nullif,
    posexplode,
)

from filedocket.functions.files import has_type
from filedocket.functions.ordering import final_upload_first
from filedocket.functions.spelling import base_district
from filedocket.operators.keyed import first_per_group, semi_join, union_by_name
from filedocket.operators.selection import exclude_loaded
from filedocket.plans.selection.pending import build_feed_manifest
from filedocket.rules import DEFAULT_RULES, LEDGER_BY_TYPE, Rules, resolve_feed
from filedocket.session import checkpoint, resolve_output_dir, run_concurrently
from filedocket.sinks.manifest import read_manifest
from filedocket.sinks.table import Table
from filedocket.sources import Location, Source, open_source


class WorkingLedgers:
    """Writable copies of a feed's two ledgers in ``ledger_dir``, initialized from the source on first use.

    The ``added`` column is true for entries appended by :meth:`record`.
    """

    def __init__(self, source: Source, feed: str, ledger_dir: str) -> None:
        self._spark = source.spark
        self._tables = {
            ledger: Table(
                source.spark, f"{ledger_dir}/{resolve_feed(feed)}_{ledger}_ledger"
            )
            for ledger in LEDGER_BY_TYPE.values()
        }

        def copy_if_missing(ledger: str) -> None:
            if not self._tables[ledger].exists():
                source_entries = source.ledger(
                    feed, ledger, ["loaded_at", "rows_loaded", "qa_passed"]
                )
                self._tables[ledger].replace(
                    source_entries.withColumn("added", lit(False))
                )

        run_concurrently(
            self._spark, *[partial(copy_if_missing, ledger) for ledger in self._tables]
        )

    def entries(self) -> DataFrame:
        """Return the union of both ledgers, with a ``ledger`` column naming each row's ledger."""
        return union_by_name(
            table.read().withColumn("ledger", lit(name))
            for name, table in self._tables.items()
        )

    def loaded_keys(self) -> DataFrame:
        """Return the file keys recorded in either ledger."""
        return self.entries().select("file_key")

    def record(self, manifest: DataFrame) -> None:
        """Append each manifest key to the ledger for its file type, skipping keys already present.

        Each ledger is checked independently, so it is safe to retry after a failure between the two writes.
        """
        run_concurrently(
            self._spark,
            *[
                partial(self._record_type, manifest, file_type)
                for file_type in LEDGER_BY_TYPE
            ],
        )

    def _record_type(self, manifest: DataFrame, file_type: str) -> None:
        table = self._tables[LEDGER_BY_TYPE[file_type]]
        keys = manifest.filter(has_type(file_type)).select("file_key").distinct()
        new_entries = exclude_loaded(keys, table.read().select("file_key")).select(
            "file_key",
            localtimestamp().alias("loaded_at"),
            lit(None).cast("bigint").alias("rows_loaded"),
            lit(None).cast("boolean").alias("qa_passed"),
            lit(True).alias("added"),
        )
        table.append(new_entries)


def record_loaded_keys(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    manifest: str | None = None,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Record a feed's pending files exactly once in the ledger copies under ``output``.

    Pass the directory of a published ``manifest`` to record only its files, excluding any that became
    pending later. Returns each ledger's keys with their ``entries`` count and ``added`` flag.
    """
    source = open_source(spark, location)
    files = (
        read_published_files(source, feed, manifest)
        if manifest
        else checkpoint(build_feed_manifest(source, feed, rules))
    )
    ledgers = WorkingLedgers(source, feed, resolve_output_dir(spark, output, "ledgers"))
    ledgers.record(files)
    return (
        ledgers.entries()
        .groupBy("ledger", "file_key")
        .agg(count("*").alias("entries"), bool_or("added").alias("added"))
    )


def read_published_files(source: Source, feed: str, manifest_dir: str) -> DataFrame:
    """Return the ``file_type`` and original ``file_key`` of each file in the feed's manifest in ``manifest_dir``.

    CSV does not distinguish an empty key from a null one, so these records are joined to the listing on
    their other columns. A record that is no longer listed cannot be selected again and is dropped.
    """
    records = checkpoint(read_manifest(source.spark, manifest_dir))
    if not records.filter(col("bucket_type") != resolve_feed(feed)).isEmpty():
        raise ValueError(f"the manifest in {manifest_dir} is not that of feed {feed}")
    join_keys = ["district", "file_type", "file_name", "last_modified"]
    with_key = records.filter(isnotnull("file_key"))
    without_key = records.filter(isnull("file_key")).select(*join_keys)
    if without_key.isEmpty():
        return with_key.select("file_type", "file_key")

    district_variants = array(
        nullif("district", lit("")), base_district(col("district"))
    )
    candidates = (
        source.listing(feed)
        .filter(ifnull("file_key", lit("")) == "")
        .select(
            "*", posexplode(district_variants).alias("is_merged", "published_district")
        )
        .withColumns(
            {
                "district": col("published_district"),
                "file_name": nullif("file_name", lit("")),
            }
        )
    )
    matched = first_per_group(
        semi_join(candidates, without_key),
        join_keys,
        [col("is_merged"), *final_upload_first()],
    )
    return checkpoint(
        union_by_name([with_key, matched]).select("file_type", "file_key")
    )


def union_ledgers(
    spark: SparkSession, location: Location, *, output: str | None = None
) -> DataFrame:
    """Union each feed's two ledgers into the table ``output``, aggregated to one row per feed and key."""
    loads = open_source(spark, location).all_loads(["loaded_at"])
    load_stats = loads.groupBy("feed", "file_key").agg(
        *[
            count_if(col("ledger") == name).alias(f"{name}_entries")
            for name in LEDGER_BY_TYPE.values()
        ],
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        Table(spark, resolve_output_dir(spark, output, "loaded-keys"))
        .replace(load_stats)
        .read()
    )
