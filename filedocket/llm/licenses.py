"""Detect license notices and SPDX tags in a single pass over each text with an Aho-Corasick automaton.

Text is normalized to lowercase words separated by single spaces, so matching ignores case, punctuation,
line breaks and comment markers within a notice. No shuffle is required.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from filedocket.llm.license_expressions import (
    LicenseTerms,
    evaluate_expression,
    get_license_terms,
)
from filedocket.llm.texts import map_chunks, text_or_empty

# Maps each normalized notice phrase (lowercase, no punctuation) to its license family.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free and unencumbered software released into the public domain": "unlicense",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

# Normalized form of the tag that precedes an SPDX license expression.
SPDX_TAG = "spdx license identifier"

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    value if value in _WORD_BYTES else ord(" ") for value in range(256)
).lower()
_FINDING_TYPE = pa.struct([("word", pa.int64()), ("phrase", pa.string())])
_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("findings", pa.list_(_FINDING_TYPE)),
        ("families", pa.list_(pa.string())),
        ("restriction", pa.float64()),
    ]
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``findings``, license ``families`` and ``restriction``.

    Words are runs of ASCII letters, digits and non-ASCII characters. ``findings`` lists every matched
    notice or tag with the zero-based index of its first ``word`` and its ``phrase``. ``families`` and
    ``restriction`` ignore notices nested within longer ones. ``restriction`` is the score of the strictest
    notice or expression, from 0 (no match, as for null or empty text) to 1. "All rights reserved" affects
    the score only if no other license is found. Each row is scanned independently on its full text, even
    if ids are null or duplicated. Empty input produces empty output, and extra columns are ignored.
    """
    scanned = map_chunks(
        text_or_empty(),
        lambda: _LicenseScanner(notices),
        from_arrow_type(_RESULT_TYPE).simpleString(),
    )
    return docs.select("doc_id", scanned.alias("scanned")).select("doc_id", "scanned.*")


@dataclass(frozen=True)
class _Finding:
    first_word: int
    last_word: int
    phrase: str


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str]) -> None:
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for phrase in [*notices, SPDX_TAG]:
            words = _split_words(phrase.encode())
            self.automaton.add_word(_join_padded(words), (phrase, len(words)))
        self.automaton.make_automaton()

    def __call__(self, chunk: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan(raw) for raw in chunk.cast(pa.large_binary()).to_pylist()],
            _RESULT_TYPE,
        )

    def _scan(self, raw: bytes) -> tuple:
        words = _split_words(raw)
        findings = sorted(
            self._find(_join_padded(words)),
            key=lambda finding: (finding.first_word, -finding.last_word),
        )
        all_terms = [*self._noticed_terms(findings), *_parse_spdx_tags(raw, findings)]
        non_proprietary = [
            terms for terms in all_terms if terms.families != {"proprietary"}
        ]
        return (
            len(words),
            [(finding.first_word, finding.phrase) for finding in findings],
            sorted({family for terms in all_terms for family in terms.families}),
            max(
                (terms.restriction for terms in non_proprietary or all_terms),
                default=0.0,
            ),
        )

    def _find(self, padded_text: str) -> Iterator[_Finding]:
        word_count, prev_end = 0, 0
        for end, (phrase, length) in self.automaton.iter(padded_text):
            word_count = word_count + padded_text.count(" ", prev_end, end)
            prev_end = end
            yield _Finding(word_count - length, word_count - 1, phrase)

    def _noticed_terms(self, findings: list[_Finding]) -> Iterator[LicenseTerms]:
        last_covered_word = -1
        for finding in findings:
            if finding.phrase != SPDX_TAG and finding.last_word > last_covered_word:
                last_covered_word = finding.last_word
                family = self.notices[finding.phrase]
                yield LicenseTerms(
                    frozenset([family]), get_license_terms(family).restriction
                )


def _parse_spdx_tags(raw: bytes, findings: list[_Finding]) -> Iterator[LicenseTerms]:
    """Evaluate the expression after each SPDX tag, using the raw text because punctuation is significant."""
    tags = [finding for finding in findings if finding.phrase == SPDX_TAG]
    if not tags:
        return
    in_word = np.frombuffer(
        b" " + raw.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    ) != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    for tag, limit in zip(
        tags, [*(starts[next_tag.first_word] for next_tag in tags[1:]), len(raw)]
    ):
        yield evaluate_expression(
            raw[ends[tag.last_word] : limit].lstrip(b": \t\"'").decode("latin-1")
        )


def _split_words(raw: bytes) -> list[bytes]:
    return raw.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, decoding as Latin-1 so that each byte is one character."""
    return f" {b' '.join(words).decode('latin-1')} "
