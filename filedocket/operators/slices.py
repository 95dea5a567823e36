"""Range-partition groups that are too large for one task into consecutive slices.

The boundaries are sampled, but only affect load balancing: any choice of them gives the same results.
Once computed they are fixed, so a row is assigned to the same slice when a task is retried.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from filedocket.functions.ordering import Order, sort_key
from filedocket.operators.keyed import null_safe_join
from filedocket.operators.sizing import is_broadcastable, shuffle_partitions

SLICE_COLUMN = "_slice"

MIN_SLICE_ROWS_CONF = "spark.filedocket.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 4096
SAMPLES_PER_SLICE = 32
# Slices are hash-partitioned across tasks, so they are kept small enough for several to share one task.
SLICES_PER_PARTITION = 4
# Upper limit on the total number of boundaries across all groups, regardless of input or cluster size.
MAX_BOUNDARIES = 50_000

_HASH_RANGE = 2**64


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points for large groups. ``cuts`` has one row per split group, with its slices' inclusive upper bounds."""

    group: Sequence[str]
    order: Order
    cuts: DataFrame
    most_in_a_group: int

    @property
    def keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.group, SLICE_COLUMN]

    def all_slices(self) -> DataFrame:
        """Return one row per slice of each split group."""
        return self.cuts.select(
            *self.group, explode(sequence(lit(0), size("_cuts"))).alias(SLICE_COLUMN)
        )

    def place(self, df: DataFrame, *, cut_groups_only: bool = False) -> DataFrame:
        """Add each row's slice index: the number of its group's boundaries below its sort key, by binary search."""
        sliced = null_safe_join(
            df, broadcast(self.cuts), self.group, "inner" if cut_groups_only else "left"
        )
        sliced = sliced.withColumns(
            {
                "_key": when(isnotnull("_cuts"), sort_key(self.order)),
                SLICE_COLUMN: lit(0),
            }
        )
        for bit in reversed(range(self.most_in_a_group.bit_length())):
            candidate_slice = col(SLICE_COLUMN) + 2**bit
            exceeds_boundary = col("_key") > get("_cuts", candidate_slice - 1)
            sliced = sliced.withColumn(
                SLICE_COLUMN,
                when(exceeds_boundary, candidate_slice).otherwise(col(SLICE_COLUMN)),
            )
        return sliced.drop("_cuts", "_key")


def compute_slice_boundaries(
    df: DataFrame, group_cols: Sequence[str], order: Order
) -> SliceBoundaries | None:
    """Compute slice boundaries for the groups of ``df``, or return None if no group needs splitting.

    Every ``SAMPLES_PER_SLICE``-th sampled row of a group is a boundary. The sample size is capped,
    which limits the number of boundaries and makes it safe to collect and broadcast them.
    """
    if is_broadcastable(df):
        return None
    max_boundaries = min(SLICES_PER_PARTITION * shuffle_partitions(df), MAX_BOUNDARIES)
    boundaries = (
        _sample_keys(df, group_cols, order, SAMPLES_PER_SLICE * max_boundaries)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*group_cols).orderBy("_key"))
        )
        .filter(col("_place") % SAMPLES_PER_SLICE == 0)
        .groupBy(*group_cols)
        .agg(sort_array(collect_list("_key")).alias("_cuts"))
    )
    arrow_table = boundaries.toArrow()
    if not arrow_table.num_rows:
        return None
    return SliceBoundaries(
        group_cols,
        order,
        df.sparkSession.createDataFrame(arrow_table, boundaries.schema),
        max(map(len, arrow_table["_cuts"])),
    )


def _sample_keys(
    df: DataFrame, group_cols: Sequence[str], order: Order, max_samples: int
) -> DataFrame:
    """Uniformly sample the group and sort key of up to ``max_samples`` rows, in one pass and without a count.

    Rows whose hash is above a threshold are filtered out at the scan. The rest are bucketed by hash,
    and each bucket keeps the row with the lowest hash.
    """
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))
    )
    hash_threshold = (
        _HASH_RANGE // max(1, min_slice_rows // SAMPLES_PER_SLICE)
        - _HASH_RANGE // 2
        - 1
    )
    return (
        df.select(
            xxhash64(*group_cols, *order).alias("_lot"),
            *group_cols,
            sort_key(order).alias("_key"),
        )
        .filter(col("_lot") <= hash_threshold)
        .groupBy(pmod("_lot", lit(max_samples)))
        .agg(F.min(struct("_lot", *group_cols, "_key")).alias("drawn"))
        .select("drawn.*")
    )
