"""A blocked Bloom filter stored as a table of 64-bit words, so it never has to fit on one machine.

Each key sets a few bits within a single word. Building the filter is therefore an aggregation, and
probing it is a join on the word index.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

# These settings give a false positive rate of about 1 in 250.
KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6


def optimal_num_words(key_count: int) -> int:
    """Return the filter size, in words, for up to ``key_count`` distinct keys."""
    return key_count // KEYS_PER_WORD + 1


def build_bloom_filter(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a filter over column ``key``, as at most ``num_words`` rows of ``word_no`` and ``bits``."""
    return df.groupBy(_word_index(key, num_words).alias("word_no")).agg(
        bit_or(_bit_mask(key)).alias("bits")
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    """Add Boolean column ``output_col``, which is false only if ``key`` is definitely not in the filter."""
    all_bits_set = _bit_mask(key).bitwiseAND(bitwise_not(zeroifnull("bits"))) == 0
    return (
        df.withColumn("word_no", _word_index(key, num_words))
        .join(bloom_filter, "word_no", "left")
        .select(*df.columns, all_bits_set.alias(output_col))
    )


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    positions = [
        pmod(xxhash64(lit(seed), key), lit(64)).cast("int")
        for seed in range(BITS_SET_PER_KEY)
    ]
    single_bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(Column.bitwiseOR, single_bits)
