"""A byte-level BPE vocabulary, loaded from a file in the JSON format of the ``tokenizers`` library."""

import json
import math
from dataclasses import dataclass, field

from tokenizers import Tokenizer

from filedocket.llm.word_splitting import WordSplitter

# Sentinel id for a token prefix that is not itself a token.
INCOMPLETE = -1


@dataclass
class Vocabulary:
    """The byte sequence of every token, and the merge rules that produce them.

    ``starts`` maps every token prefix to its own token id, or to ``INCOMPLETE``. ``special`` holds
    the special tokens, which are matched whole and never merged.
    """

    spellings: list[bytes]
    special: dict[str, int]
    splitter: WordSplitter
    starts: dict[bytes, int] = field(default_factory=dict)
    merge_ranks: dict[tuple[int, int], int] = field(default_factory=dict)
    made_by: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as those same two tokens.

        Their merges are undone in reverse order. At no step may the pair at the boundary have a
        merge rule that would have been applied earlier.
        """
        next_rank = math.inf
        while self.merge_ranks.get((left, right), math.inf) >= next_rank:
            left_rank, _, left_suffix = self.made_by.get(left, (-1, left, left))
            right_rank, right_prefix, _ = self.made_by.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, next_rank = left_suffix, left_rank
            elif right_rank >= 0:
                # When the same merge applies at two positions, the leftmost is applied first.
                right, next_rank = right_prefix, right_rank + 1
            else:
                return True
        return False

    def add_merge(self, rank: int, left: int, right: int, merged: int) -> None:
        """Add the next merge rule, unless earlier merges make its token pair unreachable."""
        parts_reachable = all(
            self.starts.get(self.spellings[part]) == part for part in (left, right)
        )
        if parts_reachable and self.stay_apart(left, right):
            self.merge_ranks[left, right] = rank
            self.made_by[merged] = (rank, left, right)
            token_bytes = self.spellings[merged]
            for length in range(2, len(token_bytes)):
                self.starts.setdefault(token_bytes[:length], INCOMPLETE)
            self.starts[token_bytes] = merged


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file, refusing one that needs anything but plain byte-level BPE."""
    config = json.loads(Tokenizer.from_file(path).to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    token_ids = model["vocab"]
    char_to_byte = _build_char_to_byte_map()
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    token_bytes = [b""] * (max(*token_ids.values(), *special_tokens.values()) + 1)
    for text, token_id in (token_ids | special_tokens).items():
        token_bytes[token_id] = (
            text.encode()
            if text in special_tokens
            else bytes(map(char_to_byte.get, text))
        )
    vocabulary = Vocabulary(token_bytes, special_tokens, WordSplitter(special_tokens))
    vocabulary.starts = {
        bytes([byte]): token_ids[char] for char, byte in char_to_byte.items()
    }
    known_tokens = set(char_to_byte)
    for rank, (left, right) in enumerate(model["merges"]):
        if left not in known_tokens or right not in known_tokens:
            raise ValueError(
                f"merge {rank} of {path} uses a token that no earlier merge makes"
            )
        known_tokens.add(left + right)
        vocabulary.add_merge(
            rank, token_ids[left], token_ids[right], token_ids[left + right]
        )
    return vocabulary


def _build_char_to_byte_map() -> dict[str, int]:
    """Invert the file's byte encoding: visible Latin-1 bytes are unchanged, the rest use code points from 256 up."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
