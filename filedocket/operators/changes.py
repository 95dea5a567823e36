"""Detect changes between two snapshots of a listing, and select the changed files to load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from filedocket.functions.files import has_type, is_data_file, is_relevant
from filedocket.operators.markers import DISTRICT_KEY, with_last_marker
from filedocket.operators.selection import newest_per_type
from filedocket.rules import STUDENT

# Spark's hash distinguishes all values of these types, whereas it conflates 0.0 and -0.0 and skips nulls in arrays.
_DIRECTLY_HASHABLE_TYPES = {
    "string",
    "bigint",
    "int",
    "boolean",
    "date",
    "timestamp_ntz",
}


def compare_rows(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return each distinct row of either DataFrame with the flags ``in_new`` and ``in_old``.

    The comparison is null-safe. Unlike a set difference, which runs as a join, this deduplicates
    rows before the shuffle and needs no sort.
    """
    combined_df = new_df.withColumn("_is_new", lit(True)).unionByName(
        old_df.withColumn("_is_new", lit(False))
    )
    return combined_df.groupBy(*new_df.columns).agg(
        bool_or("_is_new").alias("in_new"), bool_or(~col("_is_new")).alias("in_old")
    )


def checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate for ``df``: the sum of its 128-bit row hashes."""
    columns = [col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
    if all(dtype in _DIRECTLY_HASHABLE_TYPES for _, dtype in df.dtypes):
        # The hash skips nulls, so include a null indicator for each column.
        hash_inputs = *columns, *map(isnull, columns)
    else:
        # JSON distinguishes nulls and array elements, and the string cast preserves microseconds.
        hash_inputs = to_json(struct(*columns)), struct(*columns).cast("string")
    return struct(
        *[
            F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)"))
            for seed in range(2)
        ]
    )


def find_unchanged_groups(
    left: DataFrame,
    right: DataFrame,
    group: Column,
    *,
    counted: bool = False,
    checksums: Mapping | None = None
) -> set:
    """Return the values of ``group`` for which two stored tables have the same rows, ignoring order.

    ``group`` must have low cardinality. Groups are compared by :func:`checksum`, which is skipped if no
    group's row counts match. Set ``counted`` if the caller has already checked the counts, and pass
    ``checksums`` to reuse precomputed checksums for the groups of ``left``.
    """

    def find_matching_groups(metric: Column, precomputed: Mapping | None = None) -> set:
        left_metrics = precomputed or dict(left.groupBy(group).agg(metric).collect())
        return {
            key
            for key, value in right.groupBy(group).agg(metric).collect()
            if left_metrics.get(key) == value
        }

    if left.dtypes != right.dtypes or not (counted or find_matching_groups(count("*"))):
        return set()
    return find_matching_groups(checksum(left), checksums)


def find_changed_rows(
    listing: DataFrame, baseline: DataFrame, *, compared: DataFrame | None = None
) -> DataFrame:
    """Return the distinct data file and marker rows of ``listing`` that are not in ``baseline``.

    Pass a materialized :func:`compare_rows` result as ``compared`` to avoid rescanning both inputs.
    """
    if compared is None:
        compared = compare_rows(listing, baseline)
    return compared.filter(is_relevant() & ~col("in_old")).select(*listing.columns)


def select_changed(
    changes: DataFrame,
    *,
    strict: bool = False,
    by: Sequence[str] = DISTRICT_KEY,
    leaders: DataFrame | None = None
) -> DataFrame:
    """Select each sender's latest qualifying data file of each type from ``changes``.

    A file qualifies if ``changes`` has a later marker, with no limit on the gap. Unless ``strict``,
    student files follow a looser rule that existing loads rely on: any marker for their district is
    sufficient, and a file with a null district needs none. Such a file may also have a null timestamp.
    It then ranks first but is filtered out, so no file is selected for its group.

    Pass a materialized :func:`get_latest_candidates` result as ``leaders`` to avoid ranking the changes again.
    """
    if leaders is None:
        files = with_last_marker(changes.filter(is_data_file()), changes, by)
        latest_df = newest_per_type(
            files.filter(_qualifies(strict)).select(*changes.columns), by
        )
    else:
        latest_df = leaders.filter("qualifies").select(*changes.columns)
    return latest_df.filter(isnotnull("last_modified"))


def get_latest_candidates(files: DataFrame) -> DataFrame:
    """Return each district's latest student file and latest qualifying grade file.

    ``files`` is the output of :func:`with_last_marker`. The added ``qualifies`` flag uses the non-strict rule,
    under which all or none of a district's student files qualify, so they can be ranked before its marker arrives.
    """
    flagged_df = files.withColumn("qualifies", _qualifies(strict=False)).drop(
        "has_marker", "last_marker_at"
    )
    return newest_per_type(flagged_df.filter(col("qualifies") | has_type(STUDENT)))


def _qualifies(strict: bool) -> Column:
    has_later_marker = col("last_modified") < col("last_marker_at")
    if strict:
        return has_later_marker
    return has_later_marker | (
        has_type(STUDENT) & (col("has_marker") | isnull("district"))
    )
