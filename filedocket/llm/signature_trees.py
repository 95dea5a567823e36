"""Find similar pairs between two bounded collections of sets with a dual traversal of their signature trees.

Each leaf stores one set as a token bitmap. An inner node stores the bitwise OR of its children's bitmaps and
the range of their set sizes. The overlap of two nodes' bitmaps is an upper bound on the overlap of any two
sets below them, so a node pair is pruned as soon as that bound is too small for their sizes. Every token has
its own bit, so the same test is exact for two leaves.
"""

from dataclasses import dataclass

import numpy as np

FAN_OUT = 4

# Node pairs are tested in batches of about this many 64-bit words.
_BATCH_WORDS = 1 << 19


@dataclass(frozen=True)
class TokenSets:
    """A collection of sets, stored as concatenated ``tokens`` and the number of tokens stored per set (``lengths``).

    ``sizes`` holds the full set sizes, including tokens omitted because they occur in no other set.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Level:
    """One tree level. Node n is the parent of the ``FAN_OUT`` nodes starting at ``FAN_OUT * n`` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> "Level":
        """Build the parent level."""
        group_starts = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def find_similar_pairs(
    left: TokenSets, right: TokenSets, least_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of all set pairs whose Jaccard similarity is at least ``least_percent``.

    In a self-join (``right`` is ``left``), each pair is returned once. A set paired with itself then represents
    two sets with the same size and stored tokens.
    """
    vocabulary = (
        np.unique(left.tokens)
        if right is left
        else np.intersect1d(left.tokens, right.tokens)
    )
    left_tree = build_tree(left, vocabulary, len(right.sizes))
    right_tree = (
        left_tree if right is left else build_tree(right, vocabulary, len(left.sizes))
    )
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left_idx = right_idx = np.zeros(1, np.int64)
    for left_level, right_level in zip(left_tree, right_tree):
        left_idx = (FAN_OUT * left_idx[:, None] + left_child).ravel()
        right_idx = (FAN_OUT * right_idx[:, None] + right_child).ravel()
        is_valid = (
            (left_idx < len(left_level))
            & (right_idx < len(right_level))
            & ((left_idx <= right_idx) | (right is not left))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = may_be_similar(
            left_level, left_idx, right_level, right_idx, least_percent
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    return left_idx, right_idx


def build_tree(
    sets: TokenSets, vocabulary: np.ndarray, min_capacity: int = 1
) -> list[Level]:
    """Build a signature tree deep enough for at least ``min_capacity`` leaves and return its levels, root first.

    Each token in the sorted ``vocabulary`` is assigned a bit. Out-of-vocabulary tokens are ignored.
    """
    bits = np.searchsorted(vocabulary, sets.tokens)
    set_indices = np.repeat(np.arange(len(sets.sizes)), sets.lengths)
    in_vocab = np.flatnonzero(bits < len(vocabulary))
    in_vocab = in_vocab[vocabulary[bits[in_vocab]] == sets.tokens[in_vocab]]
    bitmaps = np.zeros((len(sets.sizes), len(vocabulary) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices[in_vocab], bits[in_vocab] >> 6),
        1 << (bits[in_vocab] & 63).astype(np.uint64),
    )
    levels = [Level(bitmaps, sets.sizes, sets.sizes)]
    while FAN_OUT ** (len(levels) - 1) < max(min_capacity, len(sets.sizes)):
        levels.append(levels[-1].parents())
    return levels[::-1]


def may_be_similar(
    left: Level, ones: np.ndarray, right: Level, others: np.ndarray, least_percent: int
) -> np.ndarray:
    """Return whether each node pair's Jaccard upper bound (max overlap / min union) reaches ``least_percent``."""
    overlap = np.minimum(left.largest[ones], right.largest[others])
    batch_size = _BATCH_WORDS // left.bitmaps.shape[1] + 1
    for start in range(0, len(ones), batch_size):
        batch = slice(start, start + batch_size)
        popcounts = np.bitwise_count(
            left.bitmaps[ones[batch]] & right.bitmaps[others[batch]]
        )
        overlap[batch] = np.minimum(
            overlap[batch], popcounts.sum(axis=1, dtype=np.int64)
        )
    union = (
        np.maximum(left.smallest[ones], overlap)
        + np.maximum(right.smallest[others], overlap)
        - overlap
    )
    return 100 * overlap >= least_percent * union
