"""Tests that the trigram prefilter for secret scanning has no false negatives. All credentials are synthetic."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from filedocket.llm.trigram_queries import MATCH_ALL, Query, trigram_query
from tests.llm.corpus import create_documents_df

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_scan_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    joined_spans = ",".join(span for *_, span in spans)
    counts = Counter(rule_index for _, rule_index, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(joined_spans.encode()).hexdigest(),
        joined_spans,
    )


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (any if query.any else all)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|d", "(abc)?", "(abc)*", "a.c", r"abc\p{L}", "abc[a-z&&[^b]]", "ééé"],
)
def test_pattern_without_required_trigram_falls_back_to_match_all(pattern):
    assert trigram_query(pattern) == MATCH_ALL


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "abc", "Bcd", "dabca", "[ab]", "[^a]", "[a-z]", ".", r"\d", "é"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}", "{0}"]),
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=200)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
