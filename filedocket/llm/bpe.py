"""Byte-level BPE encoding and decoding that processes shared word prefixes only once.

Removing the last token from an encoding leaves the encoding of the remaining prefix, so it is enough
to track the last token of every prefix: the unique token that ends there and would not merge with the
preceding token. Each task inserts its distinct uncached words into a trie and propagates these states
depth-first. No shuffle is needed, and the ids match those of the ``tokenizers`` library.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from os.path import commonprefix
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, length, lit

from filedocket.llm.texts import (
    Kernel,
    map_chunks,
    counts_to_offsets,
    make_struct_array,
    text_or_empty,
)
from filedocket.llm.vocabulary import INCOMPLETE, Vocabulary

# Approximate size at which a task clears its cache of word encodings.
CACHE_BYTES = 32 << 20

ID_BYTES = 4
_PAIR_CACHE_SIZE = 1 << 16


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``token_ids``, packed as little-endian uint32 values.

    No tokens are added and nothing is truncated, but a special token that appears in the text maps to
    its id. With ``decode``, a ``decoded`` column is produced in the same pass to verify a lossless round
    trip. Null or empty text yields no tokens. Each row is encoded independently from its full text, even
    if its id is null or duplicated. Empty input produces empty output, and extra columns are ignored.
    """

    def make_kernel() -> Kernel:
        return partial(
            _encode_chunk,
            Encoder(vocabulary),
            _make_decoder(vocabulary) if decode else None,
        )

    schema = "token_ids binary, decoded string" if decode else "token_ids binary"
    encoded = map_chunks(text_or_empty(), make_kernel, schema)
    n_tokens = (length("encoded.token_ids") / ID_BYTES).cast("long").alias("n_tokens")
    return docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", n_tokens, "encoded.*"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``token_ids``, including special tokens.

    Null ``token_ids`` are treated as empty. Out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    text = map_chunks(
        ifnull("token_ids", lit(b"")), partial(_make_decoder, vocabulary), "string"
    )
    return encoded_df.select("doc_id", text.alias("text"))


@dataclass(slots=True)
class _Node:
    """A node in a radix tree (path-compressed trie)."""

    prefix: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    is_word: bool = False

    def insert(self, word: bytes) -> None:
        node = self
        while len(node.prefix) < len(word):
            next_byte = word[len(node.prefix)]
            child = node.children.get(next_byte) or _Node(word)
            if not word.startswith(child.prefix):
                shared_prefix = commonprefix([word, child.prefix])
                child = _Node(shared_prefix, {child.prefix[len(shared_prefix)]: child})
            node.children[next_byte] = child
            node = child
        node.is_word = True


class Encoder:
    """BPE encoder with a bounded cache of word encodings."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.stay_apart = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.stay_apart)
        special_tokens = {
            text.encode(): [token] for text, token in vocabulary.special.items()
        }
        self.special = self.known = _build_encoding_table(special_tokens.items())

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Return the packed token ids of each text."""
        if self.known.nbytes > CACHE_BYTES:
            self.known = self.special
        words, offsets = self.vocabulary.splitter.split(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary
        trie = _Node(b"")
        cache_hits = self.known.filter(pc.is_in(self.known["word"], distinct_words))
        for word in distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        ).to_pylist():
            trie.insert(word)
        new_entries = _build_encoding_table(self._walk(trie))
        self.known, encodings = pa.concat_tables(
            [self.known, new_entries]
        ), pa.concat_tables([cache_hits, new_entries])
        ids = (
            encodings["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_words, encodings["word"]))
        )
        return _concat_by_offsets(ids.take(words.indices), offsets)

    def _walk(self, trie: _Node) -> Iterator[tuple[bytes, list[int]]]:
        """Encode all words in a trie depth-first. ``states[n]`` is the state after n bytes of the current path."""
        states = [(INCOMPLETE, 0)]
        stack = [(trie, 0)]
        while stack:
            node, parent_depth = stack.pop()
            del states[parent_depth + 1 :]
            self._extend(states, node.prefix)
            stack += [(child, len(node.prefix)) for child in node.children.values()]
            if node.is_word:
                ids, end = [], len(node.prefix)
                while end:
                    ids.append(states[end][0])
                    end -= len(self.vocabulary.spellings[ids[-1]])
                yield node.prefix, ids[::-1]

    def _extend(self, states: list[tuple[int, int]], path: bytes) -> None:
        """Append a state per remaining byte of ``path``: the last token and how far back a longer one could start."""
        lookup_token = self.vocabulary.starts.get
        stay_apart = self.stay_apart
        lookback = states[-1][1]
        for end in range(len(states), len(path) + 1):
            min_start, lookback = end - 1 - lookback, 0
            for start in range(min_start, end):
                token = lookup_token(path[start:end])
                if token is not None:
                    lookback = lookback or end - start
                    if token != INCOMPLETE and (
                        not start or stay_apart(states[start][0], token)
                    ):
                        break
            states.append((token, lookback))


def _build_encoding_table(words: Iterable[tuple[bytes, list[int]]]) -> pa.Table:
    packed = {word: pack(f"<{len(ids)}I", *ids) for word, ids in words}
    return pa.table(
        {
            "word": pa.array(packed.keys(), pa.large_binary()),
            "ids": pa.array(packed.values(), pa.binary()),
        }
    )


def _encode_chunk(
    encoder: Encoder, decoder: Kernel | None, chunk: pa.Array
) -> pa.Array:
    token_ids = encoder.encode(chunk.to_pylist())
    return (
        make_struct_array(token_ids=token_ids, decoded=decoder(token_ids))
        if decoder
        else make_struct_array(token_ids=token_ids)
    )


def _make_decoder(vocabulary: Vocabulary) -> Kernel:
    return partial(_decode_chunk, pa.array([*vocabulary.spellings, b""], pa.binary()))


def _decode_chunk(spellings: pa.Array, chunk: pa.Array) -> pa.Array:
    ids_per_row = [np.frombuffer(packed, "<u4") for packed in chunk.to_pylist()]
    token_bytes = spellings.take(
        np.minimum(np.concatenate(ids_per_row), len(spellings) - 1)
    )
    text_bytes = _concat_by_offsets(
        token_bytes, counts_to_offsets([len(ids) for ids in ids_per_row])
    )
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), values), b""
    )
