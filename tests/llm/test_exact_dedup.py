"""Tests that the Bloom filter lets unique rows skip the shuffle without changing deduplication results."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, sha2, when

from filedocket.llm.bloom import MAX_FILTER_WORDS
from filedocket.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_unique_and_candidates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    create_documents_df,
    null_last,
    texts_of,
    with_conflicting_columns,
)
from tests.support import to_row_multiset

ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            "a b",
            "a \t\r\n b",
            "a\vb",
            " a b",
            "\na  b",
            "a b",
            "A b",
            LONG_TEXT,
            LONG_TEXT + ".",
        ],
        start=10,
    ),
    *[(1000 - i, "hot" if i % 3 == 0 else f"text {i % 250}") for i in range(400)],
]


def group_rows_by_text() -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: null_last(row[0])):
        groups[re.sub(r"[ \t-\r]+", " ", row[1] or "")].append(row)
    return groups


@pytest.mark.parametrize("most_filter_words", [1, MAX_FILTER_WORDS])
def test_keeps_lowest_id_even_with_saturated_bloom_filter(at_scale, most_filter_words):
    docs = with_conflicting_columns(create_documents_df(at_scale, ROWS))
    groups = group_rows_by_text()
    assert to_row_multiset(
        mark_exact_duplicates(docs, most_filter_words=most_filter_words)
    ) == Counter(
        (
            doc_id,
            rows[0][0],
            len(rows),
            doc_id == rows[0][0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in groups.items()
        for doc_id, _ in rows
    )
    deduplicated = texts_of(
        drop_exact_duplicates(docs, most_filter_words=most_filter_words)
    )
    assert deduplicated == Counter(rows[0] for rows in groups.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    n_copies = when(col("id") < 1000, col("id") % 4 + 2).otherwise(1).cast("int")
    df = spark.range(30_000).select(
        "id", explode(array_repeat(sha2(F.hex("id"), 256), n_copies)).alias("digest")
    )
    unique_df, _ = split_unique_and_candidates(df)
    unique_ids = [row.id for row in unique_df.select("id").collect()]
    assert min(unique_ids) >= 1000
    assert len(unique_ids) > 0.9 * 29_000


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
