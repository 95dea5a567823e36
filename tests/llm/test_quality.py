"""Tests for text quality statistics and boosted trees: reference counts, monotonic constraints and held-out accuracy."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filedocket.llm.boosting import fit_boosted_trees
from filedocket.llm.documents import sample_labelled_documents, read
from filedocket.llm.quality import (
    COUNT_COLUMNS,
    drop_low_quality,
    fit_quality_model,
    compute_text_stats,
    score_quality,
)
from filedocket.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    LABELS_SCHEMA,
    create_documents_df,
    read_sample_column,
    texts_of,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import create_df, to_row_multiset


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text: str | None) -> bool:
    word_count, *_, repeated_word_count = reference_quality_counts(text)
    return word_count < 10 or 100 * repeated_word_count > 20 * word_count


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "A\n",
    "\n",
    "\r",
    "é#",
    "\0",
    "a a a ",
    "sixteen-letters-",
    "eight888",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_stats_match_reference_for_any_batch(texts):
    counts, features = compute_text_stats(pa.array(texts))
    assert list(zip(*[counts[name] for name in COUNT_COLUMNS])) == [
        reference_quality_counts(text) for text in texts
    ]
    assert np.isfinite(features).all()


def test_without_labels_only_base_rules_apply_to_edge_cases(spark):
    numbers = [str(number) for number in range(40)]
    boundary_cases = [
        numbers[:9],
        numbers[:10],
        [*"abcde", *numbers, *"abcde"],
        [*"abcde", *numbers[1:], *"abcde"],
    ]
    rows = EDGE_CASE_ROWS + [
        (10 + index, " ".join(words)) for index, words in enumerate(boundary_cases)
    ]
    assert [fails_base_rules(text) for _, text in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]

    docs = with_conflicting_columns(create_documents_df(spark, rows))
    model = fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA))
    expected = [
        (
            doc_id,
            *reference_quality_counts(text),
            (fails := fails_base_rules(text)),
            not fails,
            0.5,
        )
        for doc_id, text in rows
    ]
    assert to_row_multiset(score_quality(docs, model)) == Counter(expected)
    assert texts_of(drop_low_quality(docs, model)) == Counter(
        row for row in rows if not fails_base_rules(row[1])
    )


def test_empty_corpus_returns_no_verdicts(spark, tmp_path):
    assert (
        quality_verdicts(spark, write_corpus(tmp_path, [], [(1, 1, 0)])).collect() == []
    )


def test_labelled_sample_is_bounded_deduplicated_and_skips_invalid_labels(spark):
    docs = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = create_df(
        spark,
        [(1, 0, 0), (1, 1, 0), (2, 0, 0), (3, None, 0), (4, 7, 0), (None, 1, 0)],
        LABELS_SCHEMA,
    )
    assert to_row_multiset(sample_labelled_documents(docs, labels, "quality", 9)) == {
        (1, 1, "a"): 1,
        (2, 0, ""): 1,
    }
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


def test_boosted_trees_respect_monotonic_constraints():
    rng = np.random.default_rng(5)
    features = rng.random((3000, 3))
    non_monotonic_signal = np.sin(9 * features).sum(axis=1) + 3 * (
        features[:, 0] - features[:, 1]
    )
    labels = (non_monotonic_signal > rng.normal(size=3000)).astype(int)

    def compute_score_deltas(feature_index: int, constraints: list[int]) -> np.ndarray:
        grid = np.repeat(rng.random((40, 3)), 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-0.1, 1.1, 50), 40)
        return np.diff(
            fit_boosted_trees(features, labels, constraints)
            .probabilities(grid)
            .reshape(40, 50)
        )

    increasing_deltas = compute_score_deltas(0, [1, -1, 0])
    decreasing_deltas = compute_score_deltas(1, [1, -1, 0])
    assert increasing_deltas.min() >= -1e-12 and increasing_deltas.max() > 0.05
    assert decreasing_deltas.max() <= 1e-12 and decreasing_deltas.min() < -0.05
    assert compute_score_deltas(0, [0, 0, 0]).min() < -0.05


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(6).random((3000, 2))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:2000], labels[:2000].astype(int), [0, 0])
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97


def test_model_outperforms_base_rules_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    docs = read(spark, data_dir)
    labels = read_sample_column(data_dir, "labels", "quality")
    model = fit_quality_model(
        docs, read(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    )
    held_out = [
        row
        for row in score_quality(docs, model).collect()
        if row.doc_id % 2 and row.doc_id in labels
    ]
    assert (
        np.mean([(row.score >= 0.5) == labels[row.doc_id] for row in held_out]) > 0.98
    )
    low_quality_rows = [row for row in held_out if not labels[row.doc_id]]
    assert sum(row.kept for row in low_quality_rows) < 0.1 * sum(
        not row.base_failed for row in low_quality_rows
    )
