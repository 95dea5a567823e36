"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

from collections import Counter
from functools import cache
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filedocket.llm import signature_trees
from filedocket.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    link_near_duplicates,
)
from filedocket.llm.signature_trees import TokenSets, find_similar_pairs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    ascii_lower,
    create_documents_df,
    null_last,
    generate_text,
    texts_of,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_row_multiset


def generate_near_duplicates() -> list[str]:
    """Generate text variants on both sides of the similarity threshold, and chains linked only transitively."""
    rng, texts = Random(8), []
    for group_idx, (n_words, n_variants) in enumerate(
        [(45, 12), (60, 40), (90, 25), (200, 6), (12, 5)]
    ):
        base_words = generate_text(100 + group_idx, n_words).split()
        for _ in range(n_variants):
            words = list(base_words)
            for _ in range(rng.randint(0, 2)):
                idx = rng.randrange(len(words))
                words[idx : idx + rng.randint(0, 1)] = rng.choice(
                    [["new"], [str(rng.random())], []]
                )
            texts.append(" ".join(words))
    chain_words = generate_text(200, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        f"{generate_text(300, 25)} {generate_text(seed, seed % 7)}"
        for seed in range(400, 430)
    ]
    return [
        *texts,
        "One",
        "two Words",
        "TWO\nwords",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
        f"new {LONG_TEXT}",
    ]


TEXTS = generate_near_duplicates()
ROWS = [*EDGE_CASE_ROWS, *zip(Random(9).sample(range(10, 1000), len(TEXTS)), TEXTS)]


@cache
def compare_all_pairs(width: int, least_percent: int) -> list[tuple]:
    """Return each row's shingle count, the index of its connected component's representative, and its link count."""
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(ascii_lower(text)) for _, text in ROWS)
    ]
    components = [{idx} for idx in range(len(ROWS))]
    link_counts = Counter()
    for i, j in combinations(range(len(ROWS)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= least_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts.update([i, j])
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    representatives = [
        min(component, key=lambda idx: (null_last(ROWS[idx][0]), idx))
        for component in components
    ]
    return [
        (len(shingle_sets[idx]), representatives[idx], link_counts[idx])
        for idx in range(len(ROWS))
    ]


@pytest.mark.parametrize(
    ("session", "similarity"),
    [
        ("spark", SimilarityConfig()),
        (
            "at_scale",
            SimilarityConfig(tree_shingles=300, tree_leaves=5, chunk_bytes=20_000),
        ),
        ("spark", SimilarityConfig(width=2, least_percent=35, tree_leaves=7)),
    ],
)
def test_components_and_link_counts_match_brute_force(request, session, similarity):
    docs = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), ROWS)
    )
    expected = compare_all_pairs(similarity.width, similarity.least_percent)
    assert to_row_multiset(link_near_duplicates(docs, similarity)) == Counter(
        (doc_id, n_shingles, ROWS[representative][0], n_links)
        for (doc_id, _), (n_shingles, representative, n_links) in zip(ROWS, expected)
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(tree_leaves=3)],
    ids=["whole", "chained"],
)
def test_keeps_exactly_one_row_per_component(spark, similarity):
    representatives = {
        representative for _, representative, _ in compare_all_pairs(5, 80)
    }
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, ROWS)), similarity
    )
    assert texts_of(deduplicated) == Counter(ROWS[idx] for idx in representatives)


def test_threshold_is_inclusive_and_links_need_not_be_transitive(spark):
    rows = [
        (3, "a b c d e f g h"),
        (2, "a b c d e f g h x"),
        (1, "a b c d e f g h y"),
        (4, "a b c d e f g"),
    ]
    linked = link_near_duplicates(create_documents_df(spark, rows))
    assert set(to_row_multiset(linked)) == {
        (3, 4, 1, 2),
        (2, 5, 1, 1),
        (1, 5, 1, 1),
        (4, 3, 4, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(create_documents_df(spark, [])).collect() == []


def build_token_sets(sets: list[set[int]]) -> TokenSets:
    sizes = np.array([len(tokens) for tokens in sets])
    return TokenSets(
        np.array([token for tokens in sets for token in tokens]), sizes, sizes
    )


TOKEN_SETS_STRATEGY = st.lists(
    st.sets(st.integers(-4, 4), min_size=1), min_size=1, max_size=40
)


@settings(deadline=None)
@given(TOKEN_SETS_STRATEGY, TOKEN_SETS_STRATEGY, st.integers(1, 100))
def test_pruning_has_no_false_negatives(left, right, least_percent):
    assert set(
        zip(
            *find_similar_pairs(
                build_token_sets(left), build_token_sets(right), least_percent
            )
        )
    ) == {
        (i, j)
        for i, left_tokens in enumerate(left)
        for j, right_tokens in enumerate(right)
        if 100 * len(left_tokens & right_tokens)
        >= least_percent * len(left_tokens | right_tokens)
    }


def test_dissimilar_sets_are_pruned_near_tree_root():
    token_sets = build_token_sets(
        [{-1, *range(10 * i, 10 * i + 10)} for i in range(1000)]
    )
    with patch.object(
        signature_trees, "may_be_similar", wraps=signature_trees.may_be_similar
    ) as similarity_spy:
        left_indices, right_indices = find_similar_pairs(token_sets, token_sets, 80)
    assert (left_indices == right_indices).all()
    assert sum(len(call.args[1]) for call in similarity_spy.call_args_list) < 5000
