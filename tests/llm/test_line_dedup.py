"""Tests that line window deduplication matches a sequential scan of the corpus in ``doc_id`` order."""

from collections import Counter
from random import Random

import pytest

from filedocket.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    find_repeated_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    create_documents_df,
    null_last,
    texts_of,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, to_row_multiset


def reference_line_dedup(rows: list[tuple], window_lines: int) -> list[tuple]:
    seen_windows, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: null_last(row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (idx, content)
            for idx, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        for start in range(len(non_blank_lines) - window_lines + 1):
            indices, window = zip(*non_blank_lines[start : start + window_lines])
            if window in seen_windows:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window)
        remaining_text = (
            "\n".join(
                line for idx, line in enumerate(lines) if idx not in removed_indices
            )
            if removed_indices
            else text
        )
        results[doc_id, text] = (
            doc_id,
            remaining_text,
            len(lines),
            len(removed_indices),
        )
    return [results[row] for row in rows]


def generate_random_rows() -> list[tuple]:
    rng = Random(4)
    lines = ["a", "b", "c", "d", " a\r", "A", "", " ", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(120)]
    hot_key_texts = [f"head\nof\npage\n{i}" for i in range(60)]
    return [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, *hot_key_texts, f"new\n{LONG_TEXT}\nend"], start=10),
        (20, texts[10]),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_removes_later_occurrences(at_scale, width):
    rows = generate_random_rows()
    result = deduplicate_lines(
        with_conflicting_columns(create_documents_df(at_scale, rows)),
        window_lines=width,
    )
    assert to_row_multiset(result) == Counter(reference_line_dedup(rows, width))


def test_preserves_columns_and_drops_only_documents_emptied_by_dedup(spark):
    rows = generate_random_rows()
    expected = [
        (doc_id, text)
        for doc_id, text, _, n_removed in reference_line_dedup(rows, 3)
        if not n_removed or split_words(text)
    ]
    assert texts_of(
        drop_repeated_lines(with_conflicting_columns(create_documents_df(spark, rows)))
    ) == Counter(expected)


def test_merges_overlapping_and_adjacent_windows_and_updates_n_chars(spark):
    rows = [
        (1, "a\nb\nc\nd", 99),
        (2, "x\na\nb\n\nc\nd\na\nb\nc\ny\nb\nc\nd", 99),
        (3, "a\nb", None),
    ]
    docs = create_df(spark, rows, "doc_id long, text string, n_chars long")
    (result_row,) = find_repeated_lines(docs).collect()
    assert (result_row.doc_id, result_row.cuts) == (2, [(1, 8), (10, 12)])
    assert set(to_row_multiset(drop_repeated_lines(docs))) == {
        rows[0],
        (2, "x\ny", 3),
        rows[2],
    }


def test_exactly_one_of_two_texts_with_same_id_keeps_shared_lines(spark):
    result = deduplicate_lines(
        create_documents_df(spark, [(None, "a\nb\nc\nx"), (None, "a\nb\nc\ny")])
    )
    assert sorted(row.n_removed for row in result.collect()) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
