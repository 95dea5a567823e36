"""Skew-resistant window calculations, for groups that may be too large for one task.

A plain window sorts each group in a single task. Here, large groups are split into slices, windows
run per slice, and the carry-over from the group's other slices is merged in from a table with one row
per slice. Smaller groups are not split, and the rows are shuffled once, as for a plain window.

The input is read more than once, so checkpoint it first if it is expensive or non-deterministic.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from filedocket.functions.ordering import Order, ascending
from filedocket.operators.keyed import null_safe_join, union_by_name
from filedocket.operators.sizing import materialize_for_join
from filedocket.operators.slices import (
    SAMPLES_PER_SLICE,
    SLICE_COLUMN,
    compute_slice_boundaries,
)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build an aggregate that sums an integer column, yielding 0 over no rows."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build an aggregate that yields the minimum non-null value, or null if there is none."""
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build an aggregate that yields the maximum non-null value, or null if there is none."""
    return MergeableAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over all rows ``before`` and ``after`` each row in its group.

    The current row is excluded from both, and null group keys are treated like any other value.
    """
    after = after or {}
    aggregates = {**(before or {}), **after}
    values = {name: agg.value for name, agg in aggregates.items()}

    def apply_windows(
        input_df: DataFrame, partition_cols: Sequence[str], sort_order: Order
    ) -> DataFrame:
        """Replace each value column with its aggregate over the preceding or following rows."""
        # A backward-looking frame over the reversed order is linear; a forward-looking frame is quadratic.
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        following = preceding.orderBy(*[sort_col.desc() for sort_col in sort_order])
        return input_df.withColumns(
            {
                name: aggregates[name]
                .aggregate(col(name))
                .over(following if name in after else preceding)
                for name in aggregates
            }
        )

    boundaries = compute_slice_boundaries(df, group_cols, order)
    if boundaries is None:
        windowed = apply_windows(df.withColumns(values), group_cols, order)
        return windowed.withColumns(
            {name: aggregates[name].merge(col(name), lit(None)) for name in aggregates}
        )

    non_null_rows = df.filter(
        reduce(operator.or_, map(isnotnull, values.values()))
    ).withColumns(values)
    carry_over = (
        union_by_name(
            [
                boundaries.place(non_null_rows, cut_groups_only=True),
                boundaries.all_slices(),
            ]
        )
        .groupBy(*boundaries.keys)
        .agg(
            *[agg.aggregate(col(name)).alias(name) for name, agg in aggregates.items()]
        )
        .transform(apply_windows, group_cols, [col(SLICE_COLUMN)])
        .withColumnsRenamed({name: f"_inherited_{name}" for name in aggregates})
    )
    within_slice = apply_windows(
        boundaries.place(df).withColumns(values), boundaries.keys, order
    )
    merged_cols = [
        aggregates[name].merge(col(name), col(f"_inherited_{name}")).alias(name)
        for name in aggregates
    ]
    # Only split groups have a carry-over, so this broadcasts at most two rows per boundary.
    return null_safe_join(within_slice, broadcast(carry_over), boundaries.keys).select(
        *df.columns, *merged_cols
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    output_col: str,
    *,
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers within each group as ``output_col``."""
    counted = with_running_aggregates(
        df, group_cols, order, before={output_col: total(lit(1))}
    )
    return counted.withColumn(output_col, col(output_col) + start)


def aggregate_later_events(
    df: DataFrame,
    events: DataFrame,
    group_cols: Sequence[str],
    time: str,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add aggregates over the strictly later ``events`` in each row's group.

    This is equivalent to a range join followed by an aggregation, without generating the pairs:
    rows and events are unioned into one timeline, which is scanned once in reverse. ``df`` should be
    deduplicated, since exact duplicates cannot be spread over several slices.
    """
    events_by_time = materialize_for_join(
        events.filter(isnotnull(time))
        .groupBy(*group_cols, time)
        .agg(
            *[
                agg.aggregate(agg.value).alias(f"_{name}")
                for name, agg in aggregates.items()
            ]
        )
    )
    # Events have a null tie-breaker, so they sort before rows with the same timestamp.
    timeline = union_by_name(
        [df.withColumn("_tie", xxhash64(*df.columns)), events_by_time]
    )
    event_aggregates = {
        name: replace(agg, value=col(f"_{name}")) for name, agg in aggregates.items()
    }
    aggregated = with_running_aggregates(
        timeline, group_cols, [*ascending(time), col("_tie")], after=event_aggregates
    )
    return aggregated.filter(isnotnull("_tie")).select(*df.columns, *aggregates)


def collect_preceding_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    value_col: str,
    count: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: an array of ``value_col`` from the ``count`` rows immediately before each row."""
    # Every slice except a group's last has at least SAMPLES_PER_SLICE rows, so looking back one slice is enough.
    if not 0 < count <= SAMPLES_PER_SLICE:
        raise ValueError(
            f"count must be between 1 and {SAMPLES_PER_SLICE}, got {count}"
        )

    def collect_preceding(partition_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return collect_list(value_col).over(window.rowsBetween(-count, -1))

    boundaries = compute_slice_boundaries(df, group_cols, order)
    if boundaries is None:
        return df.withColumn(output_col, collect_preceding(group_cols))

    reverse_window = Window.partitionBy(*boundaries.keys).orderBy(
        *[sort_col.desc() for sort_col in order]
    )
    overlap_rows = (
        boundaries.place(df, cut_groups_only=True)
        .withColumn("_lent", row_number().over(reverse_window))
        .filter(col("_lent") <= count)
        .withColumn(SLICE_COLUMN, col(SLICE_COLUMN) + 1)
    )
    return (
        union_by_name([boundaries.place(df), overlap_rows])
        .withColumn(output_col, collect_preceding(boundaries.keys))
        .filter(isnull("_lent"))
        .select(*df.columns, output_col)
    )
