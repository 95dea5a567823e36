"""Tests that the toxicity model learns toxic words from document-level labels and locates their sentences."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from filedocket.llm.queries import toxicity_scores
from filedocket.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    LABELS_SCHEMA,
    LONG_TEXT,
    create_documents_df,
    generate_text,
    read_sample_column,
    texts_of,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, to_row_multiset

# These insults are made up for the test.
INSULTS = ("grubnik", "zorphead", "wörmling")


def make_example(doc_id: int) -> tuple[int, str]:
    """Generate a document row. Every fourth document contains an insult at a random position."""
    rng = Random(doc_id)
    words = generate_text(doc_id, 400).split(" ")
    if doc_id % 4 == 0:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return doc_id, " ".join(words)


EXAMPLES = [make_example(doc_id) for doc_id in range(100, 500)]
EXAMPLE_LABELS = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in EXAMPLES]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    labels = create_df(
        spark,
        [*EXAMPLE_LABELS, (1, 1, 0), (2, 1, 0), (4, 1, 0), (4, 1, None), (None, 1, 1)],
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, EXAMPLES + EDGE_CASE_ROWS)),
        labels,
    )


def test_toxic_sentence_spans_use_code_point_offsets(spark, model):
    text = "📄 İs fine. You “WÖRMLING” you!\nAlso fine。Such grubniks"
    docs = create_documents_df(spark, [(1, "née"), (2, text)]).coalesce(1)
    flagged = score_toxicity(docs, model).filter("predicted = 1").collect()
    assert [row.doc_id for row in flagged] == [2]
    assert [text[span.start : span.end] for span in flagged[0].offending] == [
        "You “WÖRMLING” you",
        "Such grubniks",
    ]
    assert flagged[0].score == pytest.approx(
        1 - np.prod([1 - span.score for span in flagged[0].offending]), abs=0.01
    )


def test_edge_cases_are_flagged_only_with_an_insult_at_any_position(spark, model):
    toxic_rows = [(7, f"{LONG_TEXT} zorphead"), (None, "grubnik"), (4, "grubnik")]
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + toxic_rows)
    )
    scored = score_toxicity(docs, model).collect()
    assert Counter(row.doc_id for row in scored if row.predicted) == Counter(
        doc_id for doc_id, _ in toxic_rows
    )
    assert {row.score for row in scored if row.doc_id in (1, 2, 3)} == {
        min(row.score for row in scored)
    }
    assert all(0 <= row.score <= 1 for row in scored)
    assert texts_of(drop_toxic(docs, model)) == Counter(EDGE_CASE_ROWS)


@pytest.mark.parametrize("rows", [[], [(2, "grubnik"), (3, None)]])
def test_nothing_is_flagged_without_both_label_classes(spark, tmp_path, rows):
    scored = toxicity_scores(
        spark, write_corpus(tmp_path, rows, [(2, 1, 1), (3, 1, 1)])
    ).collect()
    assert [(row.score, row.predicted, row.offending) for row in scored] == [
        (0, 0, "")
    ] * len(rows)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(flip_labels: bool) -> Counter:
        held_out_ids = {
            doc_id
            for doc_id, _ in EXAMPLES
            if zlib.crc32(str(doc_id).encode()) % 3 == 1
        }
        labels = [
            (doc_id, 1, toxic ^ (flip_labels and doc_id in held_out_ids))
            for doc_id, _, toxic in EXAMPLE_LABELS
        ]
        (tmp_path / str(flip_labels)).mkdir()
        result = to_row_multiset(
            toxicity_scores(
                spark, write_corpus(tmp_path / str(flip_labels), EXAMPLES, labels)
            )
        )
        assert {row[0] for row in result if row[1]} == held_out_ids
        return result

    assert compute_scores(flip_labels=True) == compute_scores(flip_labels=False)


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    labels = read_sample_column(sample_dir("sf0.1"), "labels", "toxic")
    scored = toxicity_scores(spark, sample_dir("sf0.1")).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in scored if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.75 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
