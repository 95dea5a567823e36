"""Joins and per-key row selection that tolerate heavily skewed keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    ifnull,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from filedocket.functions.mappings import translate
from filedocket.functions.ordering import Order, sort_key
from filedocket.operators.sizing import is_broadcastable, shuffle_partitions
from filedocket.session import checkpoint

# Number of hash buckets per shuffle partition used when counting keys to detect skew.
_BUCKETS_PER_PARTITION = 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    costly: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Null-safe join of ``rows`` to a lookup ``table`` with one row, or a small fixed number, per key.

    The join keys in ``rows`` may be arbitrarily skewed. Unless either side is broadcastable, the keys are
    counted first. Hot keys are then salted across several tasks, with their table rows replicated to each.
    Adaptive query execution alone is not enough: it detects skew by compressed size, so it misses a hot key
    whose rows are duplicates.

    Args:
        costly: Checkpoint ``rows`` before counting to avoid computing them twice. Use when they come from a shuffle.
        distinct: Deduplicate ``table`` by key, reusing the join's shuffle if the keys are non-nullable.
    """

    def join(left: DataFrame, right: DataFrame, *salt: str) -> DataFrame:
        return null_safe_join(
            left,
            right.dropDuplicates([*keys, *salt]) if distinct else right,
            [*keys, *salt],
            how,
        )

    if is_broadcastable(table) or is_broadcastable(rows):
        return join(rows, table)
    if costly:
        rows = checkpoint(rows)

    num_partitions = shuffle_partitions(rows)
    typed_keys = [col(key).cast(rows.schema[key].dataType) for key in keys]
    bucket = pmod(
        xxhash64(*typed_keys), lit(_BUCKETS_PER_PARTITION * num_partitions)
    ).cast("int")
    skewed_buckets = _find_skewed_buckets(
        rows.select(bucket.alias("bucket")), num_partitions
    )
    if not skewed_buckets:
        return join(rows, table)

    # Salt by partition id because, unlike a random salt, it is stable across task retries.
    num_salts = ifnull(translate(bucket, skewed_buckets), lit(1))
    salted_df = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join(salted_df, replicated_df, "_salt").drop("_salt")


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, dropping the key columns of ``table``."""
    key_aliases = {key: f"_table_{key}" for key in keys}
    # The join can reuse the partitioning of an aggregation on the same keys only with plain equality.
    join_conditions = [
        (
            col(key).eqNullSafe(col(alias))
            if table.schema[key].nullable
            else col(key) == col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the ``rows`` that match a row of ``keys_df`` on all of its columns.

    Spark broadcasts ``keys_df`` if it is small enough, so a large history table can be filtered to
    the keys of an incremental batch without a shuffle.
    """
    return lookup(rows, keys_df, keys_df.columns, "left_semi", distinct=True)


def first_per_group(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Keep each group's first row. Partial aggregation leaves one row per group and task before the shuffle."""
    values = struct(*[name for name in rows.columns if name not in group])
    first_rows = rows.groupBy(*group).agg(
        min_by(values, sort_key(order)).alias("_first")
    )
    return first_rows.select(
        *[name if name in group else f"_first.{name}" for name in rows.columns]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _find_skewed_buckets(buckets: DataFrame, num_partitions: int) -> dict[int, int]:
    """Map each bucket larger than an average partition to its salt count, one per quarter partition of rows."""
    # There are fewer skewed buckets than partitions, so these top rows include all of them after the grand total.
    counts = dict(
        buckets.rollup("bucket").count().orderBy(desc("count")).head(num_partitions + 1)
    )
    avg_partition_rows = counts.pop(None, 0) / num_partitions
    return {
        bucket: math.ceil(4 * count / avg_partition_rows)
        for bucket, count in counts.items()
        if count > avg_partition_rows
    }
