"""Helpers for reading documents, sampling labelled examples and joining findings back to their source rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, struct, transform, xxhash64

from filedocket.llm.bloom import (
    MAX_FILTER_WORDS,
    BloomFilter,
    get_word_and_mask,
    optimal_num_words,
)
from filedocket.llm.texts import text_or_empty
from filedocket.session import materialize
from filedocket.sources import ParquetSource

# Composite key that identifies a document. The hash distinguishes different texts that share an id.
ROW_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table ``<folder>/<name>.parquet``."""
    return ParquetSource(spark, folder).open_table(name)


def row_key() -> list[Column]:
    """Return the expressions that compute a document's ``ROW_KEY`` columns."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(struct("*").alias("row"), *columns)


def split_by_findings(
    docs: DataFrame, findings_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into definite non-matches and join candidates for the materialized ``findings_df``.

    Both outputs contain the packed ``row`` and its ``ROW_KEY``. Only the candidates' texts need to be shuffled
    for the join. If there are too many findings for a Bloom filter to be selective, all documents are candidates.
    """
    packed_df = pack_rows(docs, *row_key())
    num_words = optimal_num_words(findings_df.count())
    id_hash = xxhash64("doc_id")
    if num_words > 8 * MAX_FILTER_WORDS:
        return packed_df.limit(0), packed_df
    words_df = findings_df.select(*get_word_and_mask(id_hash, num_words)).toDF(
        "word", "bits"
    )
    unmatched_df, candidates_df = BloomFilter.folded(words_df, num_words).split(
        packed_df, id_hash
    )
    return unmatched_df, materialize(candidates_df)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often the array functions in ``func`` reference it."""
    return transform(array(value), lambda x: func(x))[0]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup, so each step's shuffle files are deleted as soon as its result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_labelled_documents(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of up to ``max_docs`` documents, sampled by id hash.

    Only labels of 0 or 1 with a non-null id are used. Duplicate ids resolve to the maximum label and
    the first text in code point order.
    """
    valid_labels_df = (
        labels_df.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    # Filter out high hashes during the scan so that only a small multiple of ``max_docs`` rows is sorted.
    sample_fraction = (4 * max_docs + 100) / max(1, valid_labels_df.count())
    sampled_df = (
        valid_labels_df.filter(xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
