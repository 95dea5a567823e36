"""Tests that BPE token ids and decoded texts match the ``tokenizers`` library."""

import hashlib
import os
import struct
import sys
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filedocket.llm import bpe
from filedocket.llm.bpe import Encoder, decode_documents, encode_documents
from filedocket.llm.queries import TOKENIZER_FILE, token_digests
from filedocket.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_sample_column,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, to_row_multiset


def get_tokenizer_path(file_name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary(get_tokenizer_path())


@pytest.fixture(scope="module")
def assert_same_ids(library, vocabulary):
    def assert_matches_reference(texts: list[str]) -> None:
        expected = [
            pack_token_ids(library.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert Encoder(vocabulary).encode(texts).to_pylist() == expected

    return assert_matches_reference


TEXT_FRAGMENTS = [
    *" \n\t'sa0=.é\x1c\x85 ",
    "'ll",
    "'S",
    "the",
    "tion",
    "aaaa",
    "====",
    "<|endoftext|>",
    "<|",
    "📄",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_encode_matches_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_encode_matches_reference_across_unicode_ranges(assert_same_ids):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x34000, 7),
        sys.maxunicode,
    ]
    assert_same_ids(
        [f"a{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    )


def test_encode_matches_reference_for_all_tokens_and_concatenations(
    assert_same_ids, vocabulary
):
    tokens = [
        token_bytes.decode(errors="ignore") for token_bytes in vocabulary.spellings
    ]
    assert_same_ids(["\n".join(tokens), "".join(tokens[::7]).replace(" ", "")])


def test_token_digests_match_reference(spark, tmp_path, sample_dir, library):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "a<|endoftext|> b"),
        *read_sample_column(sample_dir("sf0.001"), "documents", "text").items(),
    ]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False).encode()
        expected[
            doc_id,
            len(token_ids),
            hashlib.sha256(pack_token_ids(token_ids)).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        ] += 1
    assert (
        to_row_multiset(token_digests(spark, write_corpus(tmp_path, rows))) == expected
    )


def test_encode_decode_round_trip(spark, vocabulary):
    encoded = encode_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), vocabulary
    )
    assert to_row_multiset(decode_documents(encoded, vocabulary)) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_matches_reference_for_truncated_and_unknown_ids(
    spark, vocabulary, library
):
    token_ids = [*library.encode("a📄").ids[:-1], 999_999, 50]
    encoded = create_df(
        spark,
        [(1, pack_token_ids(token_ids)), (2, None)],
        "doc_id long, token_ids binary",
    )
    assert set(to_row_multiset(decode_documents(encoded, vocabulary))) == {
        (1, library.decode(token_ids)),
        (2, ""),
    }


def test_shared_prefix_is_computed_once(vocabulary):
    edges = []

    class RecordingEncoder(Encoder):
        def _extend(self, states: list, path: bytes) -> None:
            edges.append(path[len(states) - 1 :])
            super()._extend(states, path)

    encoder = RecordingEncoder(vocabulary)
    encoder.encode(["nationhood", "nationality", "nation", "nationhood"])
    encoder.encode(["nationality"])
    assert sorted(filter(None, edges)) == [b"ality", b"hood", b"nation"]


def test_cache_eviction_does_not_change_token_ids(vocabulary):
    encoder = Encoder(vocabulary)
    initial_ids = encoder.encode(["one two<|endoftext|>", "three"])
    with patch.object(bpe, "CACHE_BYTES", 0):
        assert encoder.encode(["one two<|endoftext|>"]) == initial_ids[:1]
    assert sorted(encoder.known["word"].to_pylist()) == [
        b" two",
        b"<|endoftext|>",
        b"one",
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_documents(create_documents_df(spark, []), vocabulary).collect() == []
