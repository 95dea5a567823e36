"""Jobs that run each operator on a folder of tables with production settings.

The folder contains ``documents.parquet`` and, for jobs that train a model, ``labels.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from filedocket.functions.mappings import translate
from filedocket.llm.bpe import encode_documents
from filedocket.llm.documents import read
from filedocket.llm.exact_dedup import mark_exact_duplicates
from filedocket.llm.jaccard_join import link_near_duplicates
from filedocket.llm.licenses import NOTICE_PHRASES, scan_licenses
from filedocket.llm.line_dedup import deduplicate_lines
from filedocket.llm.mixing import plan_mix
from filedocket.llm.quality import fit_quality_model, score_quality
from filedocket.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    is_held_out,
    score_toxicity,
)
from filedocket.llm.vocabulary import Vocabulary, load_vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"

# Notice phrases that the license report counts separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the quality model."""
    docs = read(spark, folder)
    return score_quality(docs, fit_quality_model(docs, read(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(read(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, holdout flag and offending ``start:end`` spans."""
    docs = read(spark, folder)
    return score_toxicity(docs, train_toxicity_model(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        _format_spans(col("offending"), "start", "end").alias("offending"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_duplicates(read(spark, folder))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's ``BASE_PHRASES`` match positions, license families and restriction score."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    ).alias("base")
    base_labels = transform(
        "base.phrase", lambda phrase: translate(phrase, NOTICE_PHRASES)
    )
    scanned = scan_licenses(read(spark, folder)).select("*", base_findings)
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct(base_labels)), ",").alias("base_labels"),
        array_join(sort_array(array_union(base_labels, "families")), ",").alias(
            "labels"
        ),
        col("restriction").alias("score"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links."""
    return link_near_duplicates(read(spark, folder))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen three-line spans removed."""
    return deduplicate_lines(read(spark, folder))


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_documents(
        read(spark, folder), vocabulary(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``folder``, excluding the holdout set."""
    return fit_toxicity_model(
        docs, read(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *[span[name] for name in fields])),
        ",",
    )
