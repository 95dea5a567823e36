"""Blocked Bloom filter stored as a DataFrame of 64-bit words, built and probed with built-in functions only.

Each hash sets one bit in each 16-bit quarter of a single word, so a probe is one lookup in a broadcast join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from filedocket.session import materialize

BITS_PER_HASH = 4

# Caps the broadcast size of a filter. Large enough for 30 million hashes.
MAX_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` words. ``words`` has one row per ``word`` with non-zero ``bits``."""

    words: DataFrame
    size: int

    @classmethod
    def folded(
        cls, words_df: DataFrame, size: int, max_words: int = MAX_FILTER_WORDS
    ) -> "BloomFilter":
        """Materialize a filter from ``word`` and ``bits`` rows, OR-folding it in half until it fits ``max_words``."""
        size = min(size, 1 << max_words.bit_length() - 1)
        folded_df = words_df.groupBy((col("word") % size).alias("word")).agg(
            bit_or("bits").alias("bits")
        )
        return cls(materialize(folded_df), size)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and possible matches, without a shuffle."""
        word, mask = get_word_and_mask(hash_col, self.size)
        probed_df = df.withColumn("word", word).join(
            broadcast(self.words), "word", "left"
        )
        might_contain = col("bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.filter(~might_contain).select(*df.columns), probed_df.filter(
            might_contain
        ).select(*df.columns)


def optimal_num_words(num_hashes: int) -> int:
    """Return the power-of-two filter size that averages one to two hashes per word."""
    return 1 << (num_hashes // 2).bit_length()


def get_word_and_mask(hash_col: Column, size: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a hash."""
    positions = [
        16 * quarter + shiftright(hash_col, 4 * quarter).bitwiseAND(15)
        for quarter in range(BITS_PER_HASH)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]
    return shiftrightunsigned(hash_col, 16) % size, reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
