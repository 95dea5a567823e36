"""Tests for graph operators on chains and components whose diameter far exceeds the iteration count."""

from itertools import pairwise
from random import Random

from filedocket.operators.graphs import (
    connected_components,
    find_roots,
    link_matching_nodes,
)
from tests.support import create_df, to_row_multiset


def test_find_roots_resolves_long_chain_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4), (-6, -5)]
    roots = find_roots(create_df(spark, chain + cycles, "node int, parent int"))
    assert set(to_row_multiset(roots)) == {(node, 0, node) for node, _ in chain} | {
        (node, None, None) for node, _ in cycles
    }


def test_connected_components_on_shuffled_paths_and_star_graph(spark):
    nodes = Random(5).sample(range(400), 400)
    components = [nodes[:200], nodes[200:202], nodes[202:]]
    edges = [
        *pairwise(components[0]),
        *pairwise(components[1]),
        *[(nodes[-1], node) for node in nodes[202:-1]],
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high int, low int"
    )
    expected = {
        (node, min(members)): 1
        for members in components
        for node in members
        if node != min(members)
    }
    assert to_row_multiset(connected_components(edges_df)) == expected


def test_matching_nodes_link_only_to_group_minimum(spark):
    nodes_df = create_df(
        spark,
        [(node, "same") for node in range(50)] + [(99, "alone")],
        "node int, trait string",
    )
    assert to_row_multiset(link_matching_nodes(nodes_df, "node", ["trait"])) == {
        (node, 0): 1 for node in range(1, 50)
    }
