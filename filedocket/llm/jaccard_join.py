"""Exact Jaccard similarity self-join over word shingles, using signature trees.

1. Count shingle frequencies across the corpus. A document with too many unique shingles cannot match any other.
2. Collapse documents with the same shingle count and shared shingles into one *leaf*, since their similarity
   to every other document is identical. This covers any number of exact duplicates and filled-in templates.
3. Sort the leaves so that similar ones are adjacent, and partition them into trees of bounded size.
4. Apply prefix filtering: two similar sets must share one of their rarest shingles. Each root stores the
   union of its leaves' prefixes, so an equi-join finds the candidate tree pairs.
5. Search each candidate pair, and each tree against itself. Tasks return a link count per leaf and just
   enough edges to connect the leaves, never the matching pairs themselves.

Counting links within a cluster of distinct near-duplicates takes work proportional to the number of links,
spread evenly across tasks. Deduplication needs only the connected components, so it first links adjacent
trees within large clusters and then skips comparisons between leaves already known to be connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    floor,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from filedocket.llm.documents import ROW_KEY, releasing_shuffles, split_by_findings
from filedocket.llm.shingles import CHUNK_BYTES, find_shared_shingles
from filedocket.llm.signature_trees import TokenSets, find_similar_pairs
from filedocket.operators.graphs import connected_components
from filedocket.operators.keyed import lookup, union_by_name
from filedocket.operators.running import with_running_aggregates, total
from filedocket.session import materialize

_LEAF_KEY = ["leaf_hash", "leaf_check"]
_MOST_UNCHAINED_TREES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose ``width``-word shingles have a Jaccard similarity of at least ``least_percent`` percent.

    The other settings only affect performance: a tree holds about ``tree_shingles`` shingles and at most
    ``tree_leaves`` leaves, and shingles are counted in chunks of at least ``chunk_bytes`` of text.
    """

    width: int = 5
    least_percent: int = 80
    tree_shingles: int = 1 << 19
    tree_leaves: int = 1024
    chunk_bytes: int = CHUNK_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.least_percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be 1 to 100 percent"
            )


def link_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
    width forms a single shingle. A text with no words, including null, has no shingles and no links.
    ``n_links`` counts the other rows that a row matches, including its exact duplicates. ``component_id``
    is the lowest id in the connected component, and is null only if all of its ids are null. Matching uses
    only the full text, so sharing an id does not link rows. Shingles are compared by 64-bit hash. Empty
    input produces empty output, and extra columns are ignored.
    """
    clustered = _cluster_documents(docs, config, count_links=True)
    return clustered.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the lowest id, plus all unmatched rows.

    All columns are preserved. Most retained rows pass through without a shuffle.
    """
    is_first = (_row_key_struct() == col("first")).alias("is_first")
    duplicate_keys = materialize(
        _cluster_documents(docs, config, count_links=False)
        .filter(col("n_links") > 0)
        .groupBy(*ROW_KEY, is_first)
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    unaffected, candidates = split_by_findings(docs, duplicate_keys)
    unmatched = lookup(
        candidates, duplicate_keys.hint("shuffle_hash"), ROW_KEY, "left_anti"
    )
    canonical_copies = lookup(
        candidates, materialize(duplicate_keys.filter("is_first")), ROW_KEY, "left_semi"
    )
    return union_by_name(
        [unaffected, unmatched, canonical_copies.dropDuplicates(ROW_KEY)]
    ).select("row.*")


def _row_key_struct() -> Column:
    """Return the row key as a struct that sorts the row to keep first, with null ids last."""
    return struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, *, count_links: bool
) -> DataFrame:
    """Return each row's ``ROW_KEY``, ``n_shingles``, ``n_links`` and its cluster's canonical row key (``first``).

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    with releasing_shuffles(docs.sparkSession):
        can_link = size("shared") > 0
        hashes = [
            when(can_link, xxhash64(lit(name), "n_shingles", "shared")).alias(name)
            for name in _LEAF_KEY
        ]
        rows = find_shared_shingles(
            docs, config.width, config.least_percent, config.chunk_bytes
        )
        rows = materialize(rows.select("*", *hashes))
        leaves = materialize(_build_leaves(rows))
        trees, links = materialize(_build_trees(leaves, config)), []
        if (
            not count_links
            and not trees.filter(col("part") >= _MOST_UNCHAINED_TREES).isEmpty()
        ):
            links.append(_find_links(_adjacent_tree_pairs(trees), config))
            components = _find_leaf_components(links[0]).select("leaf", "family")
            regrouped = materialize(
                leaves.drop("family").join(components, "leaf", "left")
            )
            trees = materialize(_build_trees(regrouped, config))
        links.append(_find_links(_candidate_tree_pairs(trees, config), config))
        groups = materialize(_assign_leaf_groups(leaves, union_by_name(links)))
    rows = rows.drop("shared")
    clustered = union_by_name(
        [
            rows.filter(isnull("leaf_hash")),
            lookup(rows.filter(isnotnull("leaf_hash")), groups, _LEAF_KEY),
        ]
    )
    return clustered.withColumns(
        {"first": ifnull("first", _row_key_struct()), "n_links": zeroifnull("n_links")}
    )


def _build_leaves(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(isnotnull("leaf_hash"))
        .groupBy(*_LEAF_KEY, "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min(_row_key_struct()).alias("first"),
            first("shared").alias("shared"),
        )
        .withColumns(
            {"leaf": monotonically_increasing_id(), "family": lit(None).cast("long")}
        )
    )


def _build_trees(leaves: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per ``tree``, with its ``leaves`` sorted by size, size range and prefix shingles (``rarest``).

    Leaves are bucketed by minimum hash, which similar leaves usually share. Using only the rarer half of
    the shingles keeps a common footer from grouping unrelated leaves. This is only an optimization: any
    grouping finds all links. Leaves in a known connected component (``family``) get their own trees.
    """
    n_shared = size("shared")
    bucket_key = ifnull(
        "family", array_min(F.slice("shared", 1, ceil(n_shared / 2).cast("int")))
    )
    leaf_cost = greatest(n_shared, lit(-(-config.tree_shingles // config.tree_leaves)))
    order = [col("n_shingles"), col("leaf")]
    with_offsets = with_running_aggregates(
        leaves.withColumn("near", bucket_key),
        ["near", "family"],
        order,
        before={"ahead": total(leaf_cost)},
    )

    def get_prefix(leaf: Column) -> Column:
        """Return enough of the leaf's rarest shingles that any similar set must contain at least one."""
        min_overlap = ceil(leaf["n_shingles"] * config.least_percent / 100)
        return F.slice(
            leaf["shared"], 1, (size(leaf["shared"]) - min_overlap + 1).cast("int")
        )

    return (
        with_offsets.groupBy(
            "near", "family", floor(col("ahead") / config.tree_shingles).alias("part")
        )
        .agg(
            sort_array(
                collect_list(struct("n_shingles", "leaf", "copies", "shared"))
            ).alias("leaves"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.sum(n_shared).alias("weight"),
        )
        .select(
            monotonically_increasing_id().alias("tree"),
            "*",
            array_distinct(flatten(transform("leaves", get_prefix))).alias("rarest"),
        )
    )


def _adjacent_tree_pairs(trees: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` leaves of each pair of consecutive trees in the same bucket."""
    previous = trees.select(
        "near", (col("part") + 1).alias("part"), col("leaves").alias("left")
    )
    return previous.join(trees.filter("part > 0"), ["near", "part"]).select(
        "left", col("leaves").alias("right")
    )


def _candidate_tree_pairs(trees: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``left`` and ``right`` leaves of tree pairs that may add a link. ``right`` is null for a self-join."""
    root = struct("weight", "tree", "family", "smallest", "largest")
    light, heavy = (
        trees.select(root.alias(name), explode("rarest").alias("shingle"))
        for name in ("light", "heavy")
    )
    size_filter = 100 * least(
        "light.largest", "heavy.largest"
    ) >= config.least_percent * greatest("light.smallest", "heavy.smallest")
    not_connected = ifnull(col("light.family") != col("heavy.family"), lit(True))
    pairs = materialize(
        light.join(heavy, "shingle")
        .filter((col("light") < col("heavy")) & size_filter & not_connected)
        .select(col("light.tree").alias("light"), col("heavy.tree").alias("heavy"))
        .distinct()
    )
    # Shuffle the smaller tree of each pair to the larger tree's partition.
    tree_leaves = trees.select("tree", "leaves")
    pairs_with_left = materialize(
        lookup(pairs, tree_leaves.toDF("light", "left"), ["light"], "inner")
    )
    cross_pairs = lookup(
        pairs_with_left, tree_leaves.toDF("heavy", "right"), ["heavy"], "inner"
    )
    self_pairs = trees.filter(isnull("family")).select(col("leaves").alias("left"))
    return union_by_name([cross_pairs.select("left", "right"), self_pairs])


def _find_links(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    search_fn = partial(_search_tree_pairs, config.least_percent)
    return materialize(pairs.mapInArrow(search_fn, "leaf long, hub long, n_links long"))


def _search_tree_pairs(
    least_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["left"], batch["right"])
        results = [
            _find_links_between(left.values, right.values, least_percent)
            for left, right in pairs
        ]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["leaf", "hub", "n_links"],
        )


def _find_links_between(
    left: pa.StructArray, right: pa.StructArray | None, least_percent: int
) -> tuple[np.ndarray, ...]:
    """Return the linked leaves in a tree pair, each with its local component's lowest leaf and its matching row count."""
    sides = [left] if right is None else [left, right]
    token_sets = [_leaves_to_sets(side) for side in sides]
    leaf_ids, copies = (
        np.concatenate([side.field(name).to_numpy() for side in sides])
        for name in ("leaf", "copies")
    )
    src, dst = find_similar_pairs(token_sets[0], token_sets[-1], least_percent)
    dst = dst + len(leaf_ids) - len(sides[-1])
    is_self_pair = src == dst
    n_links = np.zeros(len(leaf_ids), np.int64)
    np.add.at(n_links, src, copies[dst] - is_self_pair)
    np.add.at(n_links, dst, copies[src] * ~is_self_pair)
    has_links = n_links > 0
    return (
        leaf_ids[has_links],
        _label_components(leaf_ids, src, dst)[has_links],
        n_links[has_links],
    )


def _leaves_to_sets(leaves: pa.StructArray) -> TokenSets:
    shared = leaves.field("shared")
    return TokenSets(
        shared.flatten().to_numpy(),
        np.diff(shared.offsets.to_numpy()),
        leaves.field("n_shingles").to_numpy(),
    )


def _label_components(
    node_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the lowest node id in its connected component."""
    sorted_ids, ranks = np.unique(node_ids, return_inverse=True)
    roots = np.arange(len(node_ids))
    src = ranks[src]
    dst = ranks[dst]
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return sorted_ids[roots[ranks]]


def _find_leaf_components(links: DataFrame) -> DataFrame:
    """Return each linked leaf's link count and ``family``, the lowest leaf id in its connected component."""
    edges = links.filter(col("hub") < col("leaf")).select(
        col("leaf").alias("high"), col("hub").alias("low")
    )
    components = connected_components(edges).select(col("high").alias("leaf"), "low")
    link_counts = links.groupBy("leaf").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(components, "leaf", "left").select(
        "leaf", "n_links", ifnull("low", "leaf").alias("family")
    )


def _assign_leaf_groups(leaves: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked leaf's link count and its cluster's canonical row key (``first``)."""
    linked = materialize(
        _find_leaf_components(links)
        .join(leaves.select("leaf", *_LEAF_KEY, "first"), "leaf")
        .drop("leaf")
    )
    canonical_keys = linked.groupBy("family").agg(F.min("first").alias("first"))
    return lookup(linked.drop("first"), canonical_keys, ["family"], "inner").drop(
        "family"
    )
