"""Iterative graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and tolerates
executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    ifnull,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from filedocket.operators.keyed import lookup, union_by_name
from filedocket.operators.sizing import materialize_for_join
from filedocket.session import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Given one ``parent`` per ``node``, return each node's ``root`` and the number of ``hops`` to it.

    Both are null for a node whose path leads into a cycle. Uses pointer jumping: in each iteration, every
    unresolved node advances to its current ancestor's ancestor, doubling the distance covered. Depths
    along a path are contiguous, so once an iteration resolves no nodes, all remaining paths lead into cycles.
    """
    unresolved_df = materialize(
        parents.select(
            "node",
            col("parent").alias("root"),
            lit(1).cast("long").alias("hops"),
            lit(False).alias("done"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        ancestors_df = union_by_name([*resolved_dfs, unresolved_df]).toDF(
            "root", "next_root", "next_hops", "next_done"
        )
        updated_df = lookup(unresolved_df, ancestors_df, ["root"]).select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            ifnull("next_done", lit(True)).alias("done"),
        )
        updated_df, (num_resolved, num_unresolved) = _checkpoint_and_count(
            updated_df, col("done"), ~col("done")
        )
        resolved_dfs.append(updated_df.filter("done"))
        unresolved_df = updated_df.filter("NOT done")
        if not num_resolved or not num_unresolved:
            return union_by_name([*resolved_dfs, unresolved_df.select("node")]).drop(
                "done"
            )


def link_matching_nodes(
    df: DataFrame, node_col: str, match_keys: Sequence[str]
) -> DataFrame:
    """Return edges from ``high`` to ``low`` that connect all nodes with equal ``match_keys``.

    Each node is linked only to the minimum node of its group, so n matching nodes produce n - 1 edges.
    """
    group_bounds = df.groupBy(*match_keys).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("highest")
    )
    return (
        lookup(
            df,
            materialize_for_join(group_bounds.filter(col("low") < col("highest"))),
            match_keys,
            "inner",
        )
        .select(col(node_col).alias("high"), "low")
        .filter(col("low") < col("high"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from ``high`` to ``low``, link each node directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until convergence. The edge count never grows, and no node's
    adjacency list is ever collected in one place.
    """
    edges = materialize(edges.distinct())
    while True:
        next_edges = (
            _small_star(_large_star(edges))
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        next_edges, (num_moved,) = _checkpoint_and_count(next_edges, col("moved"))
        edges = next_edges.drop("moved")
        if not num_moved:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    return lookup(edges, _min_neighbours(edges, "low"), ["low"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and relink its other smaller neighbours to that minimum."""
    is_relinked = col("low") != col("lowest")
    return lookup(edges, _min_neighbours(edges, "high"), ["high"], costly=True).select(
        when(is_relinked, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_relinked).alias("moved"),
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _checkpoint_and_count(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and count the rows that match each condition in the same pass."""
    observation = Observation()
    metrics = [
        count_if(condition).alias(f"count_{i}")
        for i, condition in enumerate(conditions)
    ]
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, [
        observation.get[f"count_{i}"] for i in range(len(conditions))
    ]
