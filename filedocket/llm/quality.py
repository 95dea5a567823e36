"""Filter documents by quality, using two heuristic rules and boosted trees over text statistics.

The model is trained on a bounded sample of labelled documents. Scoring is a single pass with no shuffle.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filedocket.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from filedocket.llm.documents import sample_labelled_documents
from filedocket.llm.texts import (
    WHITE_SPACE,
    Spans,
    TextBuffer,
    byte_class,
    hash_combine,
    map_chunks,
    make_struct_array,
    text_or_empty,
    window_hashes,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their monotonic constraints: increasing (1), decreasing (-1) or unconstrained (0).
FEATURE_DIRECTIONS = {
    "words": 1,
    "word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "top_word_share": -1,
    "repeated_word_share": -1,
    "repeated_line_share": -1,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "exclamation_share": -1,
    "punctuation_share": 0,
}

_WORD_CHARACTER = byte_class([*WHITE_SPACE, *range(0x80, 0xC0)], invert=True)
_WITHIN_LINE = byte_class(b"\n", invert=True)
_SYMBOL = byte_class(b"#*$%&|<>")
_CAPITAL = byte_class(string.ascii_uppercase.encode())
_DIGIT = byte_class(string.digits.encode())
_EXCLAMATION = byte_class(b"!")
_PUNCTUATION = byte_class(b".,;:?")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a classifier for ``label`` (1 is good) on the statistics of at most ``max_examples`` labelled documents.

    Only features are collected to the driver, never the texts. With no labels, the model accepts every document.
    """
    features = map_chunks(
        col("text"), lambda: _extract_feature_lists, "array<double>"
    ).alias("features")
    sample = sample_labelled_documents(docs, labels, label, max_examples).select(
        "doc_id", "label", features
    )
    examples = sample.toArrow().sort_by("doc_id")
    matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_DIRECTIONS))
    )
    return fit_boosted_trees(
        matrix,
        examples["label"].to_numpy(),
        list(FEATURE_DIRECTIONS.values()),
        boosting,
    )


def score_quality(
    docs: DataFrame, model: TreeEnsemble, *, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, its ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the model's ``score``.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in any five-word n-gram that occurs more than once. A document fails the base rules if it has
    fewer than ten words (including null or empty text) or if more than 20% of its words are repeated.
    Otherwise it is kept if it scores at least ``threshold``. Each row is scored independently on its full
    text, even if its id is null or duplicated. Empty input gives empty output, and extra columns are ignored.
    """
    scored = docs.select("doc_id", _score_column(model).alias("judged"))
    return scored.select(
        "doc_id",
        *[f"judged.{name}" for name in COUNT_COLUMNS],
        _fails_base_rules(col("judged")).alias("base_failed"),
        _passes_quality_filter(col("judged"), threshold).alias("kept"),
        "judged.score",
    )


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with all their columns."""
    return docs.filter(_passes_quality_filter(_score_column(model), threshold))


def compute_text_stats(chunk: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``COUNT_COLUMNS`` and the feature matrix for a chunk, with features in ``FEATURE_DIRECTIONS`` order."""
    texts = TextBuffer(chunk)
    words = texts.spans()
    hashes = texts.hashes(words)
    text_indices = words.owners()
    line_counts, duplicate_line_counts = _count_lines(texts, words)
    distinct_word_counts, top_word_counts = _count_vocabulary(
        hashes, text_indices, len(texts)
    )
    counts = {
        "n_words": words.counts,
        "word_chars": texts.count(_WORD_CHARACTER),
        "n_symbols": texts.count(_SYMBOL),
        "n_dup_lines": duplicate_line_counts,
        "n_repeat_words": _count_repeated_words(hashes, words, text_indices),
    }
    word_denom, char_denom, line_denom = (
        np.maximum(total, 1)
        for total in (words.counts, counts["word_chars"], line_counts)
    )
    features = {
        "words": words.counts,
        "word_length": counts["word_chars"] / word_denom,
        "words_per_line": words.counts / line_denom,
        "short_word_share": np.bincount(
            text_indices[words.ends - words.starts <= 3], minlength=len(texts)
        )
        / word_denom,
        "distinct_word_share": distinct_word_counts / word_denom,
        "top_word_share": top_word_counts / word_denom,
        "repeated_word_share": counts["n_repeat_words"] / word_denom,
        "repeated_line_share": duplicate_line_counts / line_denom,
        "symbol_share": counts["n_symbols"] / char_denom,
        "capital_share": texts.count(_CAPITAL) / char_denom,
        "digit_share": texts.count(_DIGIT) / char_denom,
        "exclamation_share": texts.count(_EXCLAMATION) / char_denom,
        "punctuation_share": texts.count(_PUNCTUATION) / char_denom,
    }
    return counts, np.column_stack([features[name] for name in FEATURE_DIRECTIONS])


def _count_lines(texts: TextBuffer, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = texts.spans(_WITHIN_LINE)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_indices = lines.owners()[has_word]
    distinct, _ = _count_vocabulary(
        texts.hashes(lines)[has_word], text_indices, len(texts)
    )
    total = np.bincount(text_indices, minlength=len(texts))
    return total, total - distinct


def _count_vocabulary(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of distinct hashes and the count of the most frequent one."""
    _, first_indices, counts = np.unique(
        hash_combine(hashes, text_indices), return_index=True, return_counts=True
    )
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_indices[first_indices], counts)
    return np.bincount(text_indices[first_indices], minlength=num_texts), max_counts


def _count_repeated_words(
    hashes: np.ndarray, words: Spans, text_indices: np.ndarray
) -> np.ndarray:
    ngrams, ngram_starts = window_hashes(hashes, words, REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        hash_combine(ngrams, text_indices[ngram_starts]),
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[ngram_starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))


def _extract_feature_lists(chunk: pa.Array) -> pa.Array:
    return pa.array(compute_text_stats(chunk)[1].tolist(), pa.list_(pa.float64()))


def _score_chunk(model: TreeEnsemble, chunk: pa.Array) -> pa.Array:
    counts, features = compute_text_stats(chunk)
    return make_struct_array(**counts, score=model.probabilities(features))


def _score_column(model: TreeEnsemble) -> Column:
    fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return map_chunks(
        text_or_empty(), lambda: partial(_score_chunk, model), f"{fields}, score double"
    )


def _fails_base_rules(metrics: Column) -> Column:
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    return (metrics["n_words"] < MIN_WORDS) | is_repetitive


def _passes_quality_filter(metrics: Column, threshold: float) -> Column:
    return ~_fails_base_rules(metrics) & (metrics["score"] >= threshold)
