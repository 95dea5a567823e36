"""Resolve a feed name to its tables and validate each table's schema on read."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from filedocket.operators.keyed import union_by_name
from filedocket.rules import FEEDS, LEDGER_BY_TYPE, resolve_feed
from filedocket.schemas import (
    EVENTS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    INVENTORY_SCHEMA,
    LEDGER_SCHEMA,
    LISTING_SCHEMA,
    SchemaError,
    select_schema_columns,
)
from filedocket.session import run_concurrently
from filedocket.sources.naming import Naming


class Source(ABC):
    """Base class for a set of input tables named ``<feed>_listing``, ``<feed>_student_ledger`` and so on.

    Subclasses implement :meth:`open_table`. ``naming`` maps logical table and column names to physical
    ones; by default it is read from the session config.
    """

    def __init__(self, spark: SparkSession, naming: Naming | None = None) -> None:
        self.spark = spark
        self.naming = naming or Naming.of_session(spark)

    @abstractmethod
    def open_table(self, name: str) -> DataFrame:
        """Read the raw table without schema validation."""

    def listing(self, feed: str, *, exact: bool = False) -> DataFrame:
        """Read a feed's current file listing. With ``exact``, extra columns are rejected."""
        return self._read(f"{resolve_feed(feed)}_listing", LISTING_SCHEMA, exact=exact)

    def baseline(self, feed: str) -> DataFrame:
        """Read an earlier snapshot of a feed's listing."""
        return self._read(f"{resolve_feed(feed)}_baseline", LISTING_SCHEMA)

    def events(self, feed: str) -> DataFrame:
        """Read the change notifications from a feed's object store, one row per delivery."""
        return self._read(f"{resolve_feed(feed)}_events", EVENTS_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the raw lines of a CSV listing export."""
        return self._read("listing_export", EXPORT_LINES_SCHEMA)

    def inventory(self) -> DataFrame:
        """Read the object store's inventory report."""
        return self._read("store_inventory", INVENTORY_SCHEMA)

    def ledger(self, feed: str, ledger: str, columns: Sequence[str] = ()) -> DataFrame:
        """Read ``file_key`` and any extra ``columns`` from a feed's ``student`` or ``grade`` ledger."""
        schema = StructType([LEDGER_SCHEMA[name] for name in ("file_key", *columns)])
        return self._read(f"{resolve_feed(feed)}_{ledger}_ledger", schema)

    def loads(self, feed: str, columns: Sequence[str] = ()) -> DataFrame:
        """Union both of a feed's ledgers, keeping duplicates and tagging each row with its ``ledger``."""
        return union_by_name(
            self.ledger(feed, ledger, columns).withColumn("ledger", lit(ledger))
            for ledger in LEDGER_BY_TYPE.values()
        )

    def loaded_keys(self, feed: str) -> DataFrame:
        """Return the file keys recorded as loaded in either of a feed's ledgers."""
        return self.loads(feed).select("file_key")

    def all_listings(
        self, feeds: Sequence[str] = FEEDS, *, exact: bool = False
    ) -> DataFrame:
        """Union the listings of the given feeds, tagging each row with its ``feed``."""
        return self._of_feeds(feeds, partial(self.listing, exact=exact))

    def all_loads(
        self, columns: Sequence[str] = (), feeds: Sequence[str] = FEEDS
    ) -> DataFrame:
        """Union the :meth:`loads` of the given feeds, tagging each row with its ``feed``."""
        return self._of_feeds(feeds, partial(self.loads, columns=columns))

    def all_loaded_keys(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Union the :meth:`loaded_keys` of the given feeds, tagging each key with the ``feed`` that loaded it."""
        return self.all_loads(feeds=feeds).select("feed", "file_key")

    def _of_feeds(
        self, feeds: Sequence[str], read_feed: Callable[[str], DataFrame]
    ) -> DataFrame:
        feed_dfs = run_concurrently(
            self.spark, *[partial(read_feed, feed) for feed in feeds]
        )
        return union_by_name(
            df.withColumn("feed", lit(resolve_feed(feed)))
            for feed, df in zip(feeds, feed_dfs)
        )

    def _read(self, name: str, schema: StructType, *, exact: bool = False) -> DataFrame:
        column_mapping = {
            column: self.naming.column(name, column) for column in schema.names
        }
        return select_schema_columns(
            self.open_table(name),
            schema,
            self.naming.table(name),
            column_mapping,
            exact=exact,
        )


class ParquetSource(Source):
    """Read tables from ``<folder>/<name>.parquet``, which can be a single file or a directory."""

    def __init__(
        self, spark: SparkSession, folder: str, naming: Naming | None = None
    ) -> None:
        super().__init__(spark, naming)
        self.folder = str(folder).rstrip("/")

    def open_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.folder}/{self.naming.table(name)}.parquet"
        )


class CatalogSource(Source):
    """Read tables or views from the session catalog. Unqualified names resolve to ``database``, if given."""

    def __init__(
        self, spark: SparkSession, database: str, naming: Naming | None = None
    ) -> None:
        super().__init__(spark, naming)
        self.database = database

    def open_table(self, name: str) -> DataFrame:
        table = self.naming.table(name)
        qualified_name = (
            f"{self.database}.{table}" if self.database and "." not in table else table
        )
        if not self.spark.catalog.tableExists(qualified_name):
            raise SchemaError(f"{name}: there is no table or view {qualified_name}")
        return self.spark.table(qualified_name)
