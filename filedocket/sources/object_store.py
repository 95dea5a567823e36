"""Build a listing by traversing an object store's directories, without reading object contents.

Spark's ``binaryFile`` source is unsuitable: it holds the entire file index on the driver, and it
skips empty files and names that begin with ``_`` or ``.``. Marker files can be empty.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import element_at, get, size, split, when

from filedocket.operators.keyed import union_by_name
from filedocket.schemas import LISTING_COLUMNS, create_literal_df
from filedocket.session import checkpoint

_ENTRY_SCHEMA = (
    "file_key string, is_folder boolean, last_modified timestamp_ntz, file_size bigint"
)
_ENTRIES_PER_BATCH = 10_000


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``file_key``, ``last_modified`` (in UTC) and ``file_size`` of all objects under ``root``.

    The traversal is breadth-first and distributes each level's directories across all executors, so a
    sender with many directories does not cause skew. Each directory is still a single request: if one
    holds many millions of entries, use the store's inventory report instead. ``root`` can be any URI
    supported by ``pyarrow.fs``.
    """
    filesystem, base_path = fs.FileSystem.from_uri(root)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"there is no store at {root}")
    prefix = base_path.rstrip("/") + "/"

    # Nested so that it is pickled by value; executors then only need pyarrow installed.
    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories = (
            prefix + key for batch in batches for key in batch["file_key"].to_pylist()
        )
        selectors = (
            fs.FileSelector(directory, allow_not_found=True)
            for directory in directories
        )
        file_infos = (
            entry
            for selector in selectors
            for entry in filesystem.get_file_info(selector)
        )
        while entries := list(islice(file_infos, _ENTRIES_PER_BATCH)):
            mtimes_ns = pa.array(
                [entry.mtime_ns for entry in entries], pa.timestamp("ns")
            )
            yield pa.record_batch(
                {
                    "file_key": [entry.path.removeprefix(prefix) for entry in entries],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                    "last_modified": mtimes_ns.cast(pa.timestamp("us"), safe=False),
                    "file_size": pa.array(
                        [entry.size for entry in entries], pa.int64()
                    ),
                }
            )

    level_dfs = []
    directories_df = create_literal_df(spark, [("",)], "file_key string")
    while not directories_df.isEmpty():
        repartitioned_df = directories_df.repartition(
            spark.sparkContext.defaultParallelism, "file_key"
        )
        level_dfs.append(
            checkpoint(repartitioned_df.mapInArrow(list_directories, _ENTRY_SCHEMA))
        )
        directories_df = level_dfs[-1].filter("is_folder").select("file_key")
    return union_by_name(level_dfs).filter("NOT is_folder").drop("is_folder")


def objects_to_listing(
    objects_df: DataFrame, district_level: int = 1, type_level: int = 2
) -> DataFrame:
    """Convert objects to listing rows using :func:`parse_file_key`."""
    return objects_df.withColumns(parse_file_key(district_level, type_level)).select(
        *LISTING_COLUMNS
    )


def parse_file_key(district_level: int = 1, type_level: int = 2) -> dict[str, Column]:
    """Return expressions that extract ``district``, ``file_type`` and ``file_name`` from ``file_key``.

    The levels are the 1-based positions of the district and file type directories in the key.
    Either column is null if the key has no directory at that level.
    """
    parts = split("file_key", "/")

    def get_directory(level: int) -> Column:
        return when(size(parts) > level, get(parts, level - 1))

    return {
        "district": get_directory(district_level),
        "file_type": get_directory(type_level),
        "file_name": element_at(parts, -1),
    }
