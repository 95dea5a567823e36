"""Exact deduplication of whitespace-normalized texts that shuffles only candidate duplicates.

The first pass inserts every text's hash into a Bloom filter and tracks which bits were set more than
once. Those bits form a second, smaller filter. The second pass probes it with each row: rows that miss
are guaranteed unique and skip the shuffle, and the remaining candidates are compared by SHA-256.
A false positive only shuffles an extra row and never changes the result. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    conv,
    count,
    lit,
    regexp_replace,
    sha2,
    substring,
    when,
)

from filedocket.functions.ordering import ascending
from filedocket.llm.bloom import (
    BITS_PER_HASH,
    MAX_FILTER_WORDS,
    BloomFilter,
    get_word_and_mask,
    optimal_num_words,
)
from filedocket.llm.documents import pack_rows
from filedocket.llm.texts import text_or_empty
from filedocket.operators.keyed import first_per_group, lookup
from filedocket.session import materialize


def build_duplicate_filter(
    digests_df: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> BloomFilter:
    """Run the first pass and return a Bloom filter containing at least every duplicated ``digest``.

    The filter of all hashes scales with the row count and stays distributed across executors. Rows are
    partially aggregated by word before the shuffle, so even a heavily duplicated text sends one word per task.
    A bit set twice appears in a word's OR but not in its XOR. If that does not account for all the
    inserted bits, some bit was set three or more times, so all of the word's set bits are kept as candidates.
    """
    num_words = optimal_num_words(digests_df.count())
    word, mask = get_word_and_mask(_digest_hash(), num_words)
    set_bits = bit_or(mask)
    repeated_bits = bit_or(mask).bitwiseXOR(bit_xor(mask))
    counts_match = bit_count(set_bits) + bit_count(
        repeated_bits
    ) == BITS_PER_HASH * count("*")
    words_df = digests_df.groupBy(word.alias("word")).agg(
        when(counts_match, repeated_bits).otherwise(set_bits).alias("bits")
    )
    return BloomFilter.folded(
        words_df.filter(bit_count("bits") >= BITS_PER_HASH), num_words, max_words
    )


def split_unique_and_candidates(
    df: DataFrame, most_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Run both passes and return the rows with a guaranteed unique ``digest`` and the candidate duplicates."""
    return build_duplicate_filter(df, most_filter_words).split(df, _digest_hash())


def text_digest() -> Column:
    """Return the hex SHA-256 of the text after collapsing each run of ASCII whitespace to a single space."""
    # The pattern skips single spaces, which are already normalized.
    return sha2(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "), 256)


def mark_exact_duplicates(
    docs: DataFrame, *, most_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The lowest id in each duplicate group is kept. Null and empty texts are treated as equal. Identical
    rows each count towards ``group_size`` and get the same result. A row with a null id is kept only if
    all ids in its group are null. Texts are hashed in full regardless of length. Empty input produces
    empty output, and extra columns are ignored.
    """
    digests_df = materialize(docs.select("doc_id", text_digest().alias("digest")))
    unique_df, candidates_df = split_unique_and_candidates(
        digests_df, most_filter_words
    )
    candidates_df = materialize(candidates_df)
    groups_df = candidates_df.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        lookup(candidates_df, groups_df, ["digest"], "inner")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, most_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate by normalized text, keeping exactly one row with the lowest id and preserving all columns."""
    packed_df = pack_rows(docs, col("doc_id"), text_digest().alias("digest"))
    unique_df, candidates_df = split_unique_and_candidates(packed_df, most_filter_words)
    return unique_df.unionByName(
        first_per_group(candidates_df, ["digest"], ascending("doc_id"))
    ).select("row.*")


def _digest_hash() -> Column:
    return conv(substring("digest", 1, 15), 16, 10).cast("long")
