r"""Vectorized pre-tokenization: split texts into the words within which byte-level BPE applies merges.

The words are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys
import unicodedata
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from filedocket.llm.texts import STARTS_CODE_POINT, counts_to_offsets

_SYMBOL, _LETTER, _DIGIT, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    """Splits texts into words. Each special token is a single word and delimits the surrounding text."""

    def __init__(self, special_tokens: Collection[str]) -> None:
        self.kinds = _build_char_category_table()
        self.special = regex.compile(
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 encoded words, and the offsets that delimit each text's words."""
        joined = "".join(texts)
        bounds = counts_to_offsets([len(text) for text in texts])
        special_spans = [
            start + match.span()
            for start, text in zip(bounds, texts)
            for match in self.special.finditer(text)
        ]
        # Pad the end so that lookahead from the last character stays in bounds.
        code_points = np.frombuffer(f"{joined}\0\0\0".encode("utf-32-le"), "<u4")
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[np.concatenate([bounds, *special_spans])] = True
        is_word_start = self._starts(code_points, is_hard_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        utf8 = f"{joined}\0".encode()
        char_offsets = np.flatnonzero(is_word_start[: len(joined) + 1])
        byte_offsets = np.flatnonzero(
            np.frombuffer(utf8.translate(STARTS_CODE_POINT), bool)
        )[char_offsets]
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(char_offsets) - 1, buffers
        ), np.searchsorted(char_offsets, bounds)

    def _starts(
        self, code_points: np.ndarray, is_hard_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word. No rule looks across a hard boundary."""
        categories = self.kinds[code_points]
        category_changed = (categories != np.roll(categories, 1)) & (
            np.roll(code_points, 1) != ord(" ")
        )
        space_before_word = (categories == _SPACE) & np.roll(
            (categories != _SPACE) & ~is_hard_boundary, -1
        )
        is_word_start = is_hard_boundary | category_changed | space_before_word
        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_hard_boundary[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start


def _build_char_category_table() -> np.ndarray:
    """Build a lookup table of each code point's category according to the ``tokenizers`` library.

    The library may use an older Unicode version than ``regex``, so recently added letters and digits are checked
    against it. It treats those it does not know as symbols, which it does not split from a preceding ``!``.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    categories = np.full(len(all_chars), _SYMBOL, np.uint8)
    for category, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            categories[match.start() : match.end()] = category
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.flatnonzero(categories).tolist():
        if (
            unicodedata.category(chr(code_point)) == "Cn"
            and len(pre_tokenizer.pre_tokenize_str(f"!{chr(code_point)}")) == 1
        ):
            categories[code_point] = _SYMBOL
    return categories
