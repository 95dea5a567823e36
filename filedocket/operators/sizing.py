"""DataFrame size estimates. These affect the choice of query plan, never the result."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from filedocket.session import materialize

# Even with broadcast joins disabled, a DataFrame up to this size may be small enough for a lookup to skip pages.
_LOOKUP_BYTES = 2**20


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of ``df``."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, without reading the data."""
    return int(_optimized_plan(df).stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the auto-broadcast threshold, and so too small to overload a task."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(_optimized_plan(df).stats().sizeInBytes()) <= threshold


def is_too_large_for_lookup(df: DataFrame) -> bool:
    """Return whether ``df`` is too large to look up in a large table without a full scan and shuffle."""
    return not is_broadcastable(df) and estimate_size_in_bytes(df) > _LOOKUP_BYTES


def materialize_for_join(summary: DataFrame) -> DataFrame:
    """Materialize a summary of a large table so that its actual size determines the join strategy.

    Spark estimates an aggregate to be about as large as its input. By the time runtime statistics are
    available, it has already shuffled the other side, which a broadcast join would have avoided.
    """
    return summary if is_broadcastable(summary) else materialize(summary)


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
