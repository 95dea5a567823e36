"""Versioned tables with atomic commits.

Overwriting a plain Parquet directory deletes it first, so a job that fails midway loses the table. Here
each write goes to a new data directory and only becomes visible once a numbered commit file in ``_versions``
lists the directories that make up the table. Each table supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from filedocket.functions.ordering import largest_first
from filedocket.operators.changes import checksum, compare_rows, find_unchanged_groups
from filedocket.operators.keyed import first_per_group, semi_join
from filedocket.operators.sizing import (
    is_broadcastable,
    materialize_for_join,
    estimate_size_in_bytes,
)
from filedocket.schemas import create_literal_df
from filedocket.sinks.folder import Folder

logger = logging.getLogger(__name__)

MAX_DELTA_LAYERS = 16

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "part"
_KEY_COLUMNS_PROPERTY = "keyed_by"
_DATA_DIR_PATTERN = re.compile(r"v\d+-[0-9a-f]+")

_NUM_BUCKETS = 1 << 16
_ROWS_PER_PAGE = 512
# Reads that need more buckets than this use a full scan, since pushdown would skip few pages.
_MAX_PUSHDOWN_BUCKETS = 512


@dataclass(frozen=True)
class TableSnapshot:
    """Metadata for one table version, including the writer's progress metadata in ``notes``.

    ``row_count`` is only set for versions written by a full overwrite.
    """

    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    file_format: str | None = None
    notes: dict = field(default_factory=dict)
    needs_previous: bool = False
    row_count: int | None = None


class Table:
    """A directory-backed table in which each write atomically commits a new version.

    A write may specify its ``version``, and is a no-op if that is already the latest. The previous version
    then stays readable through ``before``, so a stream can safely replay a micro-batch after a restart.

    An instance only deletes data directories that it wrote itself: those it has superseded, and those that
    duplicate existing data. Superseded directories from earlier runs may still have readers, so they are
    left in place and reported by :meth:`unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        """If ``schema`` is given, reads return an empty DataFrame until the first write."""
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format
        self._write_options = write_options or {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions())

    def next_version(self) -> int:
        """Return the version number of the next write, starting at 0."""
        return max(self._versions(), default=-1) + 1

    def contents(self, before: int | None = None) -> TableSnapshot:
        """Return the latest snapshot, or the latest one ``before`` a given version."""
        versions = [
            version
            for version in self._versions()
            if before is None or version < before
        ]
        if not versions:
            return TableSnapshot()
        return TableSnapshot(
            **json.loads(self._folder.read_text(_version_file_path(max(versions))))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one ``before`` a given version."""
        return self._load(self.contents(before))

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        notes: dict | None = None,
        *,
        expect_repeat: bool = False,
    ) -> "Table":
        """Overwrite the table with ``df``.

        With ``expect_repeat``, the rows are checksummed during the write instead of being read back for comparison
        with the existing data. The result is the same, but the checksum is wasted work if the row counts differ.
        """
        if self._is_due(version):
            observation = Observation()
            checksum_metrics = [checksum(df).alias("checksum")] if expect_repeat else []
            written = self._store(
                df.observe(observation, count("*").alias("rows"), *checksum_metrics),
                notes,
            )
            new = replace(written, row_count=observation.get["rows"])
            old = self.contents()
            checksums = {"all": observation.get["checksum"]} if expect_repeat else None
            if version is None and self._repeated(new, old, lit("all"), checksums):
                new = replace(new, folders=old.folders)
            self._commit(new, keep_previous=version is not None)
        return self

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        notes: dict | None = None,
        *,
        max_layers: int = MAX_DELTA_LAYERS,
        merge: Callable[
            [DataFrame, bool], DataFrame
        ] = lambda df, is_full_compaction: df,
    ) -> "Table":
        """Append ``df`` to the table as a new layer (data directory).

        Once there are ``max_layers``, the newest layers are compacted into the new one, stopping at a layer
        more than twice their combined size. This keeps a small write from rewriting a large table. ``merge``
        receives the combined rows and a flag indicating whether they cover the whole table.
        """
        if self._is_due(version):
            old = self.contents()
            retained, compacted_bytes = list(old.folders), 0
            if len(retained) >= max_layers:
                while retained and (
                    not compacted_bytes
                    or self._folder.size_of(retained[-1]) <= 2 * compacted_bytes
                ):
                    compacted_bytes += self._folder.size_of(retained.pop())
                df = merge(
                    self._load(
                        replace(old, folders=old.folders[len(retained) :])
                    ).unionByName(df),
                    not retained,
                )
            new = self._store(df, notes)
            self._commit(
                replace(new, folders=retained + new.folders),
                keep_previous=version is not None,
            )
        return self

    def replace_partitions(
        self, df: DataFrame, column: str, values: Sequence[object]
    ) -> "Table":
        """Overwrite the partitions for the given ``values`` of ``column``, with one subdirectory per value.

        Other partitions are left unchanged. A listed partition with no rows in ``df`` is emptied.
        """
        data_dir = self._folder.new_name(f"v{self.next_version()}")
        writer = df.withColumn(_PARTITION_COLUMN, col(column)).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.save(self._folder.path_of(data_dir), self._format)

        target_parts = {f"{_PARTITION_COLUMN}={value}" for value in values}
        written_parts = self._partitions(data_dir)
        if unexpected_parts := set(written_parts) - target_parts:
            self._folder.discard(data_dir)
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected_parts)}"
            )
        old = self.contents()
        new = TableSnapshot(
            [f"{data_dir}/{part}" for part in written_parts],
            df.schema.jsonValue(),
            self._format,
        )
        existing_dirs = {folder.split("/")[-1]: folder for folder in old.folders}
        folders = [
            folder for part, folder in existing_dirs.items() if part not in target_parts
        ]
        old_subset = replace(
            old,
            folders=[
                existing_dirs[part] for part in written_parts if part in existing_dirs
            ],
        )
        unchanged_parts = {
            f"{_PARTITION_COLUMN}={value}"
            for value in self._repeated(new, old_subset, col(column))
        }
        folders += [
            existing_dirs[part] if part in unchanged_parts else f"{data_dir}/{part}"
            for part in written_parts
        ]
        self._commit(replace(new, folders=folders), keep_previous=False)
        return self

    def unused_folders(self) -> list[str]:
        """Return the paths of data directories and partitions that are no longer needed and can be deleted."""
        return [self._folder.path_of(name) for name in self._unused_names()]

    def _is_due(self, version: int | None) -> bool:
        """Return whether the write still needs to run. Raises if ``version`` is neither the latest nor the next."""
        expected = self.next_version()
        if version not in (None, expected - 1, expected):
            raise RuntimeError(
                f"{self._path} expects version {expected}, not {version}; was it or the progress lost?"
            )
        return version != expected - 1

    def _store(self, df: DataFrame, notes: dict | None) -> TableSnapshot:
        data_dir = self._folder.new_name(f"v{self.next_version()}")
        df.write.save(
            self._folder.path_of(data_dir), self._format, **self._write_options
        )
        return TableSnapshot(
            [data_dir], df.schema.jsonValue(), self._format, notes or {}
        )

    def _load(self, snapshot: TableSnapshot) -> DataFrame:
        schema = (
            StructType.fromJson(snapshot.schema) if snapshot.schema else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self._path}")
        if not snapshot.folders:
            return create_literal_df(self._spark, [], schema)
        paths = [self._folder.path_of(name) for name in snapshot.folders]
        return self._spark.read.load(
            paths, snapshot.file_format, schema, mode="FAILFAST"
        )

    def _repeated(
        self,
        new: TableSnapshot,
        old: TableSnapshot,
        group: Column,
        checksums: Mapping | None = None,
    ) -> set:
        """Return the groups whose rows are identical to those from an earlier run, to avoid storing them twice."""
        has_counts = None not in (new.row_count, old.row_count)
        if all(map(self._folder.owns, old.folders)) or (
            has_counts and new.row_count != old.row_count
        ):
            return set()
        return find_unchanged_groups(
            self._load(new),
            self._load(old),
            group,
            counted=has_counts,
            checksums=checksums,
        )

    def _commit(self, snapshot: TableSnapshot, *, keep_previous: bool) -> None:
        version = self.next_version()
        snapshot_json = json.dumps(
            asdict(replace(snapshot, needs_previous=keep_previous))
        )
        self._folder.create_text(_version_file_path(version), snapshot_json)
        logger.info("stored version %d of %s", version, self._path)
        if expired_versions := self._versions()[: -1 - keep_previous]:
            for name in [
                *map(_version_file_path, expired_versions),
                *self._unused_names(),
            ]:
                self._folder.discard(name)

    def _unused_names(self) -> list[str]:
        latest = self.contents()
        previous = (
            self.contents(before=self.next_version() - 1)
            if latest.needs_previous
            else latest
        )
        in_use = {*latest.folders, *previous.folders}
        unused = []
        for name in self._folder.names("."):
            if _DATA_DIR_PATTERN.fullmatch(name) and name not in in_use:
                partition_dirs = {f"{name}/{part}" for part in self._partitions(name)}
                unused += (
                    sorted(partition_dirs - in_use)
                    if partition_dirs & in_use
                    else [name]
                )
        return unused

    def _partitions(self, data_dir: str) -> list[str]:
        return [
            part
            for part in self._folder.names(data_dir)
            if part.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._folder.names(_VERSIONS_DIR)
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, where small lookups and upserts cost roughly the rows touched.

    Upserts and tombstones are appended as a delta layer, and reads take each key from its newest layer.
    Every file has small pages and is sorted by a hash bucket of the ``found_by`` columns, which default to
    the first key column. Parquet's page index then lets a read skip the buckets it does not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        found_by: Sequence[str] | None = None,
        max_layers: int = MAX_DELTA_LAYERS,
    ) -> None:
        layer_schema = (
            StructType(list(schema))
            .add("_version", "long")
            .add("_removed", "boolean")
            .add("_bucket", "integer")
        )
        self._layers = Table(
            spark,
            path,
            layer_schema,
            write_options={"parquet.page.row.count.limit": str(_ROWS_PER_PAGE)},
        )
        self._columns = schema.fieldNames()
        self._keys = keys
        self._bucket = (
            pmod(xxhash64(*(found_by or keys[:1])), lit(_NUM_BUCKETS))
            .cast("int")
            .alias("_bucket")
        )
        self._max_layers = max_layers

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._layers.exists()

    def notes(self) -> dict:
        """Return the writer metadata of the latest commit."""
        return self._layers.contents().notes

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        *,
        exact: bool = True,
    ) -> DataFrame:
        """Read the table, optionally semi-joined with ``among``, which must have the ``found_by`` columns.

        With ``exact=False``, a table no larger than ``among`` is returned unfiltered, which is cheaper than the join.
        """
        df = self._layers.read(before)
        should_filter = among is not None and (
            exact or estimate_size_in_bytes(among) < estimate_size_in_bytes(df)
        )
        if should_filter:
            df = semi_join(self._in_buckets_of(among, df), among)
        if len(self._layers.contents(before).folders) > 1:
            df = self._fold(df)
        df = df.filter(~col("_removed")).select(*self._columns)
        return materialize_for_join(df) if should_filter else df

    def replace(self, df: DataFrame, notes: dict) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        layer_df = self._as_layer(df, lit(False), self._layers.next_version())
        self._layers.replace(
            layer_df, notes=notes | {_KEY_COLUMNS_PROPERTY: list(self._keys)}
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update the rows of ``df``, which must have unique keys."""
        self._add_layer(df, lit(False), version)

    def rewrite(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        changes_df = compare_rows(new_df.select(*self._columns), old_df).filter(
            col("in_new") != col("in_old")
        )
        self._add_layer(changes_df, col("in_old"), version)

    def _in_buckets_of(self, keys_df: DataFrame, df: DataFrame) -> DataFrame:
        if is_broadcastable(df):
            return df
        buckets = [
            bucket
            for (bucket,) in keys_df.select(self._bucket)
            .distinct()
            .head(_MAX_PUSHDOWN_BUCKETS + 1)
        ]
        return (
            df.filter(_build_bucket_predicate(buckets))
            if len(buckets) <= _MAX_PUSHDOWN_BUCKETS
            else df
        )

    def _as_layer(self, df: DataFrame, is_tombstone: Column, version: int) -> DataFrame:
        metadata_cols = (
            lit(version).cast("long").alias("_version"),
            is_tombstone.alias("_removed"),
            self._bucket,
        )
        return df.select(*self._columns, *metadata_cols).sortWithinPartitions("_bucket")

    def _add_layer(
        self, df: DataFrame, is_tombstone: Column, version: int | None
    ) -> None:
        def compact(layers_df: DataFrame, is_full_compaction: bool) -> DataFrame:
            # A tombstone must be retained as long as an older layer may still contain its key.
            latest = self._fold(layers_df)
            return (
                latest.filter(~col("_removed")) if is_full_compaction else latest
            ).sortWithinPartitions("_bucket")

        version = self._layers.next_version() if version is None else version
        layer_df = self._as_layer(df, is_tombstone, version)
        notes = {_KEY_COLUMNS_PROPERTY: list(self._keys)}
        self._layers.append(
            layer_df, version, notes, max_layers=self._max_layers, merge=compact
        )

    def _fold(self, layers_df: DataFrame) -> DataFrame:
        # Within a layer, a key's new row takes precedence over the tombstone for its old row.
        return first_per_group(
            layers_df, self._keys, [largest_first("_version"), col("_removed")]
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the :class:`Table` or :class:`KeyedTable` at ``path``."""
    table = Table(spark, path)
    df = table.read()
    if keys := table.contents().notes.get(_KEY_COLUMNS_PROPERTY):
        return KeyedTable(
            spark, path, df.drop("_version", "_removed", "_bucket").schema, keys
        ).read()
    return df


def _version_file_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


def _build_bucket_predicate(buckets: Sequence[int]) -> str:
    """Build a balanced OR of equality predicates. With IN, the page index would only prune by the list's min/max."""
    if len(buckets) < 2:
        return f"_bucket = {buckets[0]}" if buckets else "false"
    return f"({_build_bucket_predicate(buckets[::2])} OR {_build_bucket_predicate(buckets[1::2])})"
