"""Tests that sources meet their target sizes and that sampling rates match the inclusion probabilities."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from filedocket.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from filedocket.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    null_last,
    texts_of,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_row_multiset


def compute_expected_targets(source_sizes: dict) -> dict:
    """Allocate the budget by weight, capping sources at twice their size and redistributing the excess."""
    weights = dict(zip(sorted(source_sizes, key=null_last), cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source
                for source in weights
                if targets[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )
        assert all(
            abs(row.copies - target / source_sizes[source]) < 1
            for row in rows
            if row.size
        )


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, at_scale):
    rng = Random(1)
    sources = [*["hot"] * 4, None, "", "B", "a", "é", "Ａ", "📄"]
    rows = [
        (doc_id, "w " * rng.randint(1, 900), rng.choice(sources))
        for doc_id in range(10, 900)
    ]
    rows += [(*row, "awkward") for row in EDGE_CASE_ROWS] + [(7, None, "wordless")]

    plan = plan_mix(
        with_conflicting_columns(create_documents_df(at_scale, rows))
    ).collect()
    assert_meets_targets(plan)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )

    mixed = texts_of(
        mix_sources(
            with_conflicting_columns(create_documents_df(spark, rows[::-1]).coalesce(1))
        )
    )
    assert Counter(
        (doc_id, len(split_words(text))) for doc_id, text in mixed.elements()
    ) == Counter((row.doc_id, row.size) for row in plan for _ in range(row.copies))
    assert all(split_words(text) for _, text in mixed)


def test_sample_data_sources_meet_targets(spark, sample_dir):
    assert_meets_targets(source_mix(spark, sample_dir("sf0.01")).collect())


def test_extra_copies_are_sampled_in_proportion_to_preference(spark):
    text = when(col("id") % 2 == 0, "w").otherwise("w w w")
    docs = spark.range(8000).select(
        col("id").alias("doc_id"), text.alias("text"), lit("only").alias("source")
    )
    plan = plan_mix(docs, MixConfig(preference=lambda size: size)).collect()
    assert abs(sum(row.taken for row in plan) - 24_000) <= 1
    for size, inclusion_probability in [(1, 0.2), (3, 0.6)]:
        rows = [row for row in plan if row.size == size]
        assert rows[0].inclusion == pytest.approx(inclusion_probability)
        assert np.mean([row.copies for row in rows]) == pytest.approx(
            1 + inclusion_probability, abs=0.025
        )


def test_excludes_unlisted_sources_and_caps_copies_even_if_budget_is_unmet(spark):
    docs = create_documents_df(
        spark, [(1, "a b", "wanted"), (2, "a " * 50, "other"), (3, "c", None)]
    )
    plan = plan_mix(docs, MixConfig(named_weights({"wanted": 1, None: 3})))
    assert set(to_row_multiset(plan.select("doc_id", "target", "copies"))) == {
        (1, 4.0, 2),
        (2, 0.0, 0),
        (3, 2.0, 2),
    }


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(create_documents_df(spark, [])).collect() == []
